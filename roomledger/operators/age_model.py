"""Estimate the missing ages that the reports exclude, using the ages of students in the same room."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    median,
    when,
)

from roomledger.functions.times import age
from roomledger.operators.relational import skew_join, union

# Students whose id is a multiple of this are held out of training for evaluation.
HOLDOUT_MODULUS = 5


def build_examples(students: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return ``student_id``, ``room_id``, ``age`` and a ``held_out`` flag for each student."""
    is_held_out = isnotnull("birthday") & (col("student_id") % HOLDOUT_MODULUS == 0)
    return students.select(
        "student_id",
        "room_id",
        age("birthday", as_of).alias("age"),
        is_held_out.alias("held_out"),
    )


def fit(examples: DataFrame) -> DataFrame:
    """Fit a ``typical_age`` per room, storing the overall median in a row with a null ``room_id``.

    The median minimises absolute error and is robust to outliers, such as birthdays that are off by a century.
    If a room has two middle ages, any value between them is optimal, so the one closest to the overall
    median is used. Medians are computed from a histogram, so even a large room has only one row per age.
    """
    training = examples.where("age IS NOT NULL AND NOT held_out")
    overall_median = lit(training.select(median("age")).first()[0]).cast("double")

    room_window = Window.partitionBy("room_id")
    histogram = (
        training.where("room_id IS NOT NULL")
        .groupBy("room_id", "age")
        .count()
        .withColumns(
            {
                "up_to": F.sum("count").over(room_window.orderBy("age")),
                "total": F.sum("count").over(room_window),
            }
        )
    )
    lower_median = F.min(when(expr("2 * up_to >= total"), col("age")))
    upper_median = F.min(when(expr("2 * up_to > total"), col("age")))
    typical_age = greatest(lower_median, least(upper_median, overall_median))
    room_medians = histogram.groupBy("room_id").agg(typical_age.alias("typical_age"))
    return union(
        [
            room_medians,
            examples.sparkSession.range(1, numPartitions=1).select(
                overall_median.alias("typical_age")
            ),
        ]
    )


def predict_held_out(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Return ``estimated_age`` and ``baseline_age`` for students who are held out or have no age."""
    overall_median = lit(model.where("room_id IS NULL").first().typical_age).cast(
        "double"
    )
    return skew_join(
        examples.where("held_out OR age IS NULL"),
        model,
        ["room_id"],
        "left",
        ["student_id"],
    ).select(
        "student_id",
        "held_out",
        coalesce("typical_age", overall_median).alias("estimated_age"),
        overall_median.alias("baseline_age"),
        "age",
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the model and of the overall-median baseline on the holdout set."""
    return predictions.where("held_out").selectExpr(
        "count(*) AS held_out_students",
        "avg(abs(age - estimated_age)) AS model_error",
        "avg(abs(age - baseline_age)) AS baseline_error",
    )
