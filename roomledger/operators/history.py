"""Report history. ``new_students`` are the students that a load inserts, with their ``sent_at``.

A new student without a ``sent_at`` is treated as part of the initial state.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    collect_set,
    count,
    date_from_unix_date,
    desc_nulls_last,
    equal_null,
    explode,
    isnull,
    lead,
    lit,
    row_number,
    unix_date,
    when,
)

from roomledger.functions.times import week_start
from roomledger.operators import reports, totals
from roomledger.operators.relational import union
from roomledger.runtime.scratch import ScratchSpace


def report_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the rooms that ``entered`` or ``left`` a report, or whose measure ``changed``."""
    old = before.selectExpr(
        "report", "room_id", "measure AS old_measure", "true AS was_listed"
    )
    new = after.selectExpr(
        "report", "room_id", "measure AS new_measure", "true AS is_listed"
    )
    change_type = (
        when(isnull("was_listed"), "entered")
        .when(isnull("is_listed"), "left")
        .when(~equal_null("old_measure", "new_measure"), "changed")
    )
    return (
        old.join(new, ["report", "room_id"], "full")
        .select(
            "report",
            "room_id",
            change_type.alias("change"),
            "old_measure",
            "new_measure",
        )
        .where("change IS NOT NULL")
    )


def daily_occupancy(students: DataFrame, new_students: DataFrame) -> DataFrame:
    """Return each room's additions and running total on days with additions, aggregating by day before the window."""
    all_students = union(
        [
            students.select("room_id"),
            new_students.selectExpr("room_id", "date(sent_at) AS sent_day"),
        ]
    )
    cumulative_window = Window.partitionBy("room_id").orderBy(
        asc_nulls_first("sent_day")
    )
    return (
        all_students.where("room_id IS NOT NULL")
        .groupBy("room_id", "sent_day")
        .agg(count("*").alias("students_added"))
        .withColumn("students_count", F.sum("students_added").over(cumulative_window))
        .where("sent_day IS NOT NULL")
    )


def _validity_intervals(weekly_deltas: DataFrame) -> DataFrame:
    """Return each room's running totals, valid over ``[first_week, next_week)``. A null bound is open-ended."""
    cumulative_window = Window.partitionBy("room_id").orderBy(asc_nulls_first("week"))
    return weekly_deltas.select(
        "room_id",
        col("week").alias("first_week"),
        lead("week").over(cumulative_window).alias("next_week"),
        *(
            spec.merge(name).over(cumulative_window).alias(name)
            for name, spec in totals.AGGREGATE_SPECS.items()
        ),
    )


def _top_rooms_per_group(
    entries: DataFrame, group_columns: list[str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rooms per age report and ``group_columns``, with their rank as ``place``."""
    youngest_first = when(
        col("report") == reports.MIN_AVG_AGE_REPORT, col("measure")
    ).asc_nulls_first()
    rank_window = Window.partitionBy("report", *group_columns).orderBy(
        youngest_first, desc_nulls_last("measure"), "room_id"
    )
    return entries.withColumn("place", row_number().over(rank_window)).where(
        col("place") <= limit
    )


def _in_validity_interval(week: Column) -> Column:
    has_started = isnull("first_week") | (week >= col("first_week"))
    return has_started & (isnull("next_week") | (week < col("next_week")))


def weekly_age_reports(
    rooms: DataFrame,
    students: DataFrame,
    new_students: DataFrame,
    limit: int = reports.DEFAULT_LIMIT,
    as_of: date | None = None,
) -> DataFrame:
    """Return end-of-week snapshots of both age reports for each week in which a student was added.

    This avoids a cross join of rooms and weeks. A room's measures are valid from one week with
    additions to the next, and among rooms with the same interval only the top ``limit`` can appear
    in any of its weekly reports. Only those candidates are exploded by week and ranked again. Spark
    applies both rank filters within each task before the shuffle.
    """
    reports.check_limit(limit)
    sent_week = unix_date(week_start(col("sent_at"))).alias("week")
    all_students = union(
        [
            students.select("room_id", "birthday"),
            new_students.select("room_id", "birthday", sent_week),
        ]
    )
    weekly_deltas, metrics = ScratchSpace(rooms.sparkSession).measure(
        all_students.groupBy("room_id", "week").agg(*totals.build_student_aggregates()),
        weeks=collect_set("week"),
    )
    entries = (
        _validity_intervals(
            weekly_deltas.join(rooms.select("room_id"), "room_id", "left_semi")
        )
        .withColumns(
            {
                reports.MIN_AVG_AGE_REPORT: reports.average_age(as_of),
                reports.MAX_AGE_DIFFERENCE_REPORT: reports.age_difference(),
            }
        )
        .unpivot(
            ["room_id", "first_week", "next_week"],
            list(reports.AGE_REPORTS),
            "report",
            "measure",
        )
    )
    weeks = lit(sorted(metrics["weeks"])).cast("array<int>")
    candidates = _top_rooms_per_group(entries, ["first_week", "next_week"], limit)
    return _top_rooms_per_group(
        candidates.withColumn("week", explode(F.filter(weeks, _in_validity_interval))),
        ["week"],
        limit,
    ).select(
        date_from_unix_date("week").alias("week_start"),
        "report",
        "room_id",
        col("measure").cast("bigint"),
        "place",
    )
