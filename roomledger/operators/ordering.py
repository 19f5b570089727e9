"""Global ordering and ranking without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    spark_partition_id,
)

from roomledger.runtime.scratch import materialize

# Maximum rows that a top-k merges in one task. Larger limits use a range-partitioned sort.
TOP_K_ROWS = 10_000


def with_row_number(
    df: DataFrame, order_by: Sequence[Column], output_column: str
) -> DataFrame:
    """Add a global 1-based row number ordered by ``order_by``, which must have no ties.

    Each partition of a distributed sort numbers its own rows, which are then offset by the sizes
    of the preceding partitions. Only one summary row per partition is collected to the driver.
    """
    numbered_df = materialize(
        df.orderBy(*order_by).withColumns(
            {"_range": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        numbered_df.groupBy("_range").agg(count("*"), F.min("_row")).collect()
    )
    offsets = [0] * (
        1 + max((partition_id for partition_id, _, _ in partition_stats), default=0)
    )
    next_row_number = 1
    for partition_id, row_count, first_row_id in partition_stats:
        offsets[partition_id] = next_row_number - first_row_id
        next_row_number += row_count
    row_number = col("_row") + get(lit(offsets), "_range")
    return numbered_df.select(*df.columns, row_number.alias(output_column))


def top_n(df: DataFrame, order_by: Sequence[Column], limit: int) -> DataFrame:
    """Return the first ``limit`` rows sorted by ``order_by``, with their 1-based rank as ``place``."""
    if limit <= TOP_K_ROWS:
        return (
            df.orderBy(*order_by)
            .limit(limit)
            .withColumn("place", F.row_number().over(Window.orderBy(*order_by)))
        )
    rank = col("place")
    top_df = with_row_number(materialize(df), order_by, "place").where(rank <= limit)
    return top_df.withColumn("place", rank.cast("int")).orderBy("place")


def split_in_order(df: DataFrame, column: str, num_splits: int) -> list[DataFrame]:
    """Split ``df`` on a non-null integer column into up to ``num_splits`` consecutive ranges of similar row count."""
    if num_splits < 2:
        return [df]
    value = col(column)
    quantiles = [index / num_splits for index in range(1, num_splits)]
    boundaries = sorted(
        set(df.select(percentile_approx(value, quantiles, 100)).first()[0] or [])
    )
    lower_bounds = [lit(True)] + [value > boundary for boundary in boundaries]
    upper_bounds = [value <= boundary for boundary in boundaries] + [lit(True)]
    return [df.where(lower & upper) for lower, upper in zip(lower_bounds, upper_bounds)]
