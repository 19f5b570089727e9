"""The four room reports.

All reports read the same per-room measures. Students are aggregated before the join with rooms, so
a skewed room shuffles only one row per task, and the join is one-to-one. Catalyst prunes
the measures and columns that a report does not use.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_first,
    col,
    count_distinct,
    desc_nulls_last,
    lit,
    row_number,
    when,
    xxhash64,
    year,
)

from roomledger.functions.numbers import quotient
from roomledger.functions.text import normalize_sex
from roomledger.functions.times import as_of_year
from roomledger.operators import totals
from roomledger.operators.ordering import top_n, with_row_number
from roomledger.operators.relational import union
from roomledger.runtime.scratch import materialize

OCCUPANCY_REPORT = "rooms_students_count"
MIN_AVG_AGE_REPORT = "min_avg_age_rooms"
MAX_AGE_DIFFERENCE_REPORT = "max_age_difference_rooms"
GENDER_MISMATCH_REPORT = "gender_mismatch_rooms"
AGE_REPORTS = (MIN_AVG_AGE_REPORT, MAX_AGE_DIFFERENCE_REPORT)
REPORTS = (
    OCCUPANCY_REPORT,
    MIN_AVG_AGE_REPORT,
    MAX_AGE_DIFFERENCE_REPORT,
    GENDER_MISMATCH_REPORT,
)
DEFAULT_LIMIT = 5

_UNMATCHED_DEFAULTS = {
    "listed": False,
    "students_count": 0,
    "known_ages": 0,
    "mixed": False,
    "sex_count": 0,
}


def check_limit(limit: int) -> int:
    if type(limit) is not int or limit < 0:
        raise ValueError(f"the limit must be a whole number from 0, not {limit!r}")
    return limit


def check_report(name: str) -> str:
    if name not in REPORTS:
        raise ValueError(f"unknown report {name!r}; choose from {', '.join(REPORTS)}")
    return name


def room_measures(
    rooms: DataFrame, students: DataFrame, unlisted: bool = False
) -> DataFrame:
    """Join ``rooms`` to the student aggregates: :data:`~.totals.AGGREGATE_SPECS`, ``mixed`` and ``sex_count``.

    Students whose ``room_id`` is null or not in ``rooms`` are excluded by default. Set ``unlisted``
    to include rows for those unmatched room ids, with ``listed`` set to false.
    """
    sex = normalize_sex("sex")
    # Compare hashes, because min/max on a string column would force a sort-based aggregation.
    sex_hash = when(sex.isNotNull(), xxhash64(sex))
    room_aggregates = students.groupBy("room_id").agg(
        *totals.build_student_aggregates(),
        (F.min(sex_hash) < F.max(sex_hash)).alias("mixed"),
        count_distinct(sex).alias("sex_count"),
    )
    listed_rooms = rooms.withColumn("listed", lit(True))
    return listed_rooms.join(
        room_aggregates, "room_id", "full" if unlisted else "left"
    ).fillna(_UNMATCHED_DEFAULTS)


def age_sum(as_of: date | None) -> Column:
    """Return the sum of a room's known ages."""
    return as_of_year(as_of) * col("known_ages") - col("birth_year_sum")


def average_age(as_of: date | None) -> Column:
    """Return a room's mean age truncated toward zero, or null if no birthday is known."""
    return quotient(age_sum(as_of), col("known_ages")).cast("int")


def age_difference() -> Column:
    """Return a room's maximum age minus its minimum age, or null if no birthday is known."""
    return year("latest_birthday") - year("earliest_birthday")


def _avg_age_order() -> list[Column]:
    return [asc_nulls_first("avg_age"), asc("room_id")]


def _age_difference_order() -> list[Column]:
    return [desc_nulls_last("age_difference"), asc("room_id")]


def _filter_occupied(measures: DataFrame) -> DataFrame:
    return measures.where("students_count > 0")


def rooms_students_count(measures: DataFrame) -> DataFrame:
    """Return the student count for every room."""
    return measures.select("room_id", "students_count")


def min_avg_age_rooms(
    measures: DataFrame, limit: int = DEFAULT_LIMIT, as_of: date | None = None
) -> DataFrame:
    """Return the occupied rooms with the lowest mean age. Nulls sort first; ties go to the lower id."""
    avg_ages = _filter_occupied(measures).select(
        "room_id", average_age(as_of).alias("avg_age")
    )
    return top_n(avg_ages, _avg_age_order(), check_limit(limit))


def max_age_difference_rooms(
    measures: DataFrame, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Return the occupied rooms with the largest age difference. Nulls sort last; ties go to the lower id."""
    age_differences = _filter_occupied(measures).select(
        "room_id", age_difference().alias("age_difference")
    )
    return top_n(age_differences, _age_difference_order(), check_limit(limit))


def gender_mismatch_rooms(measures: DataFrame) -> DataFrame:
    """Return the rooms with students of more than one sex."""
    return measures.where("mixed").select("room_id")


def rank_rooms_by_age(measures: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return every occupied room with its rank in both age reports, without applying a limit."""
    age_measures = _filter_occupied(measures).select(
        "room_id",
        average_age(as_of).alias("avg_age"),
        age_difference().alias("age_difference"),
    )
    ranked = with_row_number(
        materialize(age_measures), _avg_age_order(), "youngest_place"
    )
    return with_row_number(ranked, _age_difference_order(), "widest_place")


def report(
    measures: DataFrame,
    name: str,
    limit: int = DEFAULT_LIMIT,
    as_of: date | None = None,
) -> DataFrame:
    """Build the named report as ``report, room_id, measure, place``. ``limit`` applies only to age reports."""
    check_limit(limit)
    if check_report(name) == OCCUPANCY_REPORT:
        report_df = rooms_students_count(measures)
        measure = col("students_count")
    elif name == MIN_AVG_AGE_REPORT:
        report_df = min_avg_age_rooms(measures, limit, as_of)
        measure = col("avg_age")
    elif name == MAX_AGE_DIFFERENCE_REPORT:
        report_df = max_age_difference_rooms(measures, limit)
        measure = col("age_difference")
    else:
        report_df = gender_mismatch_rooms(measures)
        measure = lit(None)
    rank = "place" if name in AGE_REPORTS else lit(None).cast("int").alias("place")
    return report_df.select(
        lit(name).alias("report"),
        "room_id",
        measure.cast("bigint").alias("measure"),
        rank,
    )


def reports(
    measures: DataFrame,
    names: Iterable[str] = REPORTS,
    limit: int = DEFAULT_LIMIT,
    as_of: date | None = None,
) -> DataFrame:
    """Union the named reports. Each reads ``measures``, so apply :func:`materialize_shared_measures` first."""
    return union(report(measures, name, limit, as_of) for name in names)


def age_reports(
    measures: DataFrame, limit: int = DEFAULT_LIMIT, as_of: date | None = None
) -> DataFrame:
    """Build both age reports, in one pass if ``limit`` is within Spark's window group limit threshold."""
    if check_limit(limit) > int(
        measures.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return reports(materialize(measures), AGE_REPORTS, limit, as_of)
    age_measures = _filter_occupied(measures).select(
        "room_id",
        average_age(as_of).alias(MIN_AVG_AGE_REPORT),
        age_difference().alias(MAX_AGE_DIFFERENCE_REPORT),
    )
    measure = col("measure")
    sort_keys = (
        when(col("report") == MIN_AVG_AGE_REPORT, measure).asc_nulls_first(),
        measure.desc_nulls_last(),
        "room_id",
    )
    rank = (
        row_number()
        .over(Window.partitionBy("report").orderBy(*sort_keys))
        .alias("place")
    )
    unpivoted = age_measures.unpivot("room_id", list(AGE_REPORTS), "report", "measure")
    return unpivoted.select("report", "room_id", measure.cast("bigint"), rank).where(
        col("place") <= limit
    )


def materialize_shared_measures(measures: DataFrame) -> DataFrame:
    """Materialize the measures used by the four reports. Omitting the distinct count saves a shuffle."""
    return materialize(measures.select("room_id", *totals.AGGREGATE_SPECS, "mixed"))
