"""Room segmentation by occupancy, mean age and age difference."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, exp, lit, ln, stddev_pop, when

from roomledger.operators.reports import age_difference, age_sum
from roomledger.runtime.scratch import ScratchSpace

_FEATURES = ("students_count", "mean_age", "age_difference")


def segment_rooms(
    measures: DataFrame, num_segments: int = 5, as_of: date | None = None, seed: int = 7
) -> DataFrame:
    """Assign a k-means ``segment`` to each room with a known age, using three standardized features.

    Most rooms are small and share a feature vector with many others, so training uses the distinct
    vectors weighted by room count. This has the same optimum with far fewer rows.
    """
    rooms = measures.where("known_ages > 0").select(
        "room_id",
        "students_count",
        (age_sum(as_of) / col("known_ages")).alias("mean_age"),
        age_difference().alias("age_difference"),
    )
    features = {
        "age": col("mean_age"),
        "gap": col("age_difference"),
        "size": ln("students_count"),
    }
    stat_exprs = {}
    for name, feature in features.items():
        stat_exprs[f"{name}_mean"] = avg(feature)
        stat_exprs[f"{name}_scale"] = when(
            F.min(feature) < F.max(feature), 1 / stddev_pop(feature)
        ).otherwise(0.0)
    rooms, stats = ScratchSpace(measures.sparkSession).measure(rooms, **stat_exprs)
    if not any(stats[f"{name}_scale"] for name in features):
        return rooms.withColumn("segment", lit(0))

    scaled = [
        (feature - stats[f"{name}_mean"]) * stats[f"{name}_scale"]
        for name, feature in features.items()
    ]
    feature_vector = array_to_vector(array(scaled))
    training_df = (
        rooms.groupBy(*_FEATURES).count().withColumn("features", feature_vector)
    )
    k_means = KMeans(
        k=num_segments,
        seed=seed,
        weightCol="count",
        predictionCol="segment",
        maxIter=100,
        tol=1e-3,
    )
    return (
        k_means.fit(training_df)
        .transform(rooms.withColumn("features", feature_vector))
        .drop("features")
    )


def describe_segments(segmented: DataFrame) -> DataFrame:
    """Return each segment's room count and unscaled centroid; ``students_count`` is a geometric mean."""
    return segmented.groupBy("segment").agg(
        count("*").alias("rooms"),
        exp(avg(ln("students_count"))).alias("students_count"),
        avg("mean_age").alias("mean_age"),
        avg("age_difference").alias("age_difference"),
    )
