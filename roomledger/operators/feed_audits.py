"""Read-only data quality checks on the feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    when,
)

from roomledger.functions.times import birthday_to_utc, offset_minutes
from roomledger.operators.records import Records, entity_label
from roomledger.operators.relational import first_per_key, skew_join
from roomledger.runtime.scratch import materialize


def birthdays_to_utc(student_feed: DataFrame) -> DataFrame:
    """Convert each record's birthday to a UTC timestamp and report its original offset."""
    raw_birthday = col("birthday")
    is_converted = isnotnull("birthday_utc")
    status = (
        when(is_converted, "ok")
        .when(raw_birthday.isNull(), "missing")
        .otherwise("unconvertible")
    )
    return (
        student_feed.select("seq", "birthday")
        .distinct()
        .withColumn("birthday_utc", birthday_to_utc(raw_birthday))
        .select(
            "seq",
            status.alias("status"),
            "birthday_utc",
            when(is_converted, offset_minutes(raw_birthday)).alias("offset_minutes"),
        )
    )


def _first_new_records(
    student_feed: DataFrame, students: DataFrame, *fields: str
) -> DataFrame:
    """Return ``seq`` and ``fields`` from the first record of each id that is not in ``students``."""
    records = student_feed.where("student_id IS NOT NULL").select(
        "student_id", "seq", *fields
    )
    first_records = first_per_key(records, ["student_id"], ["seq"])
    return first_records.join(students.select("student_id"), "student_id", "left_anti")


def first_unseen_students(student_feed: DataFrame, students: DataFrame) -> DataFrame:
    """Return the first record of each new id, without validation, and the id's record count as ``records``."""
    counts = student_feed.groupBy("student_id").agg(
        count_distinct("seq").alias("records")
    )
    return _first_new_records(
        student_feed, students, "birthday", "student_name", "room_id", "sex"
    ).join(counts, "student_id")


def orphan_students(
    student_feed: DataFrame, students: DataFrame, known_room_ids: DataFrame
) -> DataFrame:
    """Find new students whose first record references a room not in ``known_room_ids``, which must be distinct."""
    with_room = _first_new_records(student_feed, students, "room_id").where(
        "room_id IS NOT NULL"
    )
    orphans = materialize(
        skew_join(
            with_room, known_room_ids, ["room_id"], "left_anti", ["seq"], student_feed
        )
    )
    counts = orphans.groupBy("room_id").agg(count("*").alias("orphans_in_room"))
    orphans_with_counts = skew_join(orphans, counts, ["room_id"], "inner", ["seq"])
    return orphans_with_counts.select("student_id", "seq", "room_id", "orphans_in_room")


def _change_type(field: str) -> Column:
    """Classify a field's change from its stored value as ``filled``, ``cleared`` or ``changed``; null if unchanged."""
    incoming = col(field)
    stored = col(f"stored_{field}")
    is_unconvertible = coalesce(
        col("faults").contains(f"{field}:unconvertible"), lit(False)
    )
    is_provided = incoming.isNotNull() | is_unconvertible
    return (
        when(stored.isNull(), when(is_provided, "filled"))
        .when(~is_provided, "cleared")
        .when(~incoming.eqNullSafe(stored), "changed")
    )


def skipped_conflicts(feed: Records, stored: DataFrame) -> DataFrame:
    """Return the fields where a record differs from the stored row with the same id. A load ignores these changes."""
    fields = [column for column in feed.entity.columns if column != feed.key]
    stored_values = stored.select(
        feed.key, *(col(field).alias(f"stored_{field}") for field in fields)
    )
    return (
        skew_join(feed.rows, stored_values, [feed.key], "inner", feed.origin)
        .withColumns({field: _change_type(field) for field in fields})
        .unpivot(["seq", feed.key], fields, "field", "change")
        .where("change IS NOT NULL")
        .select(
            entity_label(feed.entity),
            "seq",
            "field",
            col(feed.key).alias("entity_id"),
            "change",
        )
        .distinct()
    )
