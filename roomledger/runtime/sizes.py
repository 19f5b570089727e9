"""DataFrame size estimates from Spark's query plan statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Approximate ratio of shuffle size to Parquet size for the same rows.
SHUFFLE_EXPANSION = 8


def _get_sql_conf(spark: SparkSession):
    return spark._jsparkSession.sessionState().conf()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate. For a scan, it is derived from the file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's auto-broadcast join threshold."""
    return (
        estimate_size_bytes(df)
        <= _get_sql_conf(df.sparkSession).autoBroadcastJoinThreshold()
    )


def fits_one_task(df: DataFrame) -> bool:
    """Return whether the estimated shuffle size of ``df`` is within the session's skewed partition threshold."""
    spark = df.sparkSession
    threshold = spark.conf.get(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
    )
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    return SHUFFLE_EXPANSION * estimate_size_bytes(df) <= parse_bytes(threshold)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return _get_sql_conf(spark).numShufflePartitions()
