"""Record-level rules for loading incoming records into an insert-only table.

Stored rows are never updated. For each new id, the first *valid* record is inserted: one that has no
validation faults and, for a student, references either no room or a known room.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    split,
    struct,
    substring_index,
    to_json,
    when,
    xxhash64,
)

from roomledger.operators.records import IS_VALID, IS_INVALID, Records, entity_label
from roomledger.operators.relational import first_per_key, skew_join, union
from roomledger.runtime.scratch import materialize


def unknown_room_fault(students: Records) -> str:
    return f"{students.fields['room_id']}:unknown_room"


def check_room_references(
    students: Records, rooms: DataFrame, drawn_from: DataFrame | None = None
) -> Records:
    """Add the ``unknown_room`` fault to students whose room is not in ``rooms``, which must have distinct ids.

    ``drawn_from`` is forwarded to :func:`~roomledger.operators.relational.skew_join`.
    """
    known_rooms = rooms.selectExpr("room_id", "true AS room_known")
    joined = skew_join(
        students.rows, known_rooms, ["room_id"], "left", students.origin, drawn_from
    )
    with_room_fault = concat_ws(",", "faults", lit(unknown_room_fault(students)))
    faults = when(
        isnotnull("room_id") & isnull("room_known"), with_room_fault
    ).otherwise(col("faults"))
    return students.with_rows(joined.withColumn("faults", faults).drop("room_known"))


def room_ids(*sources: DataFrame) -> DataFrame:
    """Return the distinct ``room_id`` values across all sources."""
    return union(source.select("room_id") for source in sources).distinct()


def _first_new_records(records: Records, stored: DataFrame) -> DataFrame:
    """Return the first record per new id. Deduplicating first partitions by id, so the join needs no extra shuffle."""
    first_records = first_per_key(
        records.rows.where(isnotnull(records.key)), [records.key], records.origin
    )
    return first_records.join(stored.select(records.key), records.key, "left_anti")


def select_inserts(records: Records, stored: DataFrame) -> DataFrame:
    """Return the first valid record for each id that is not in ``stored``."""
    return _first_new_records(
        records.with_rows(records.rows.where(IS_VALID).drop("faults", "as_sent")),
        stored,
    )


def known_room_ids(rooms: Records, stored_rooms: DataFrame) -> DataFrame:
    """Return the room ids that exist after loading ``rooms``: the stored ids and those with a valid record."""
    return room_ids(stored_rooms, rooms.rows.where(IS_VALID))


def candidates(records: Records, stored: DataFrame) -> Records:
    """Return the records that a strict load validates: those with a null id, and the first for each new id."""
    null_id_rows = records.rows.where(isnull(records.key)).distinct()
    return records.with_rows(union([_first_new_records(records, stored), null_id_rows]))


def select_load_candidates(
    records: Records, stored: DataFrame, drawn_from: DataFrame
) -> DataFrame:
    """Return the first valid record and all distinct invalid records for each id that is not in ``stored``.

    A single aggregation finds both, so the input is scanned once and duplicates are reduced before the shuffle.
    ``drawn_from`` is forwarded to :func:`~roomledger.operators.relational.skew_join`.
    """
    rows = records.keeping(*records.entity.columns, "as_sent").rows
    invalid_row_hash = when(expr(IS_INVALID), xxhash64(*rows.columns))
    first_records = first_per_key(
        rows.withColumn("apart", invalid_row_hash),
        [records.key, "apart"],
        records.origin,
    ).drop("apart")
    return skew_join(
        first_records,
        stored.select(records.key),
        [records.key],
        "left_anti",
        records.origin,
        drawn_from,
    )


def select_rejections(records: Records) -> DataFrame:
    """Return the invalid records from :func:`select_load_candidates` that have no earlier valid record for their id.

    One row per record: ``entity``, ``entity_id``, the origin columns, ``reasons`` and the ``record`` as JSON.
    """
    arrival_order = struct(*records.origin)
    inserts = records.rows.where(IS_VALID).select(
        records.key, arrival_order.alias("added_at")
    )
    string_fields = struct(
        *(
            col(column).cast("string").alias(records.fields[column])
            for column in records.entity.columns
        )
    )
    return (
        skew_join(
            records.rows.where(IS_INVALID),
            inserts,
            [records.key],
            "left",
            records.origin,
        )
        .where(isnull("added_at") | (col("added_at") > arrival_order))
        .select(
            entity_label(records.entity),
            col(records.key).alias("entity_id"),
            *records.origin,
            col("faults").alias("reasons"),
            coalesce("as_sent", to_json(string_fields)).alias("record"),
        )
    )


def violations(records: Records) -> DataFrame:
    """Return one row per record and invalid field: ``entity``, origin, ``field``, ``entity_id``, ``fault``."""
    return records.rows.withColumn("finding", explode(split("faults", ","))).select(
        entity_label(records.entity),
        *records.origin,
        substring_index("finding", ":", 1).alias("field"),
        col(records.key).alias("entity_id"),
        substring_index("finding", ":", -1).alias("fault"),
    )


def classify_load_outcomes(feed: Records, stored: DataFrame) -> DataFrame:
    """Return the load outcome of each distinct record in a feed.

    ``outcome`` is the first match among ``stored``, ``added``, ``repeat`` (an earlier record with
    the same id was inserted), ``faulty`` and ``unknown_room``.
    """
    distinct_records = materialize(
        feed.rows.select("seq", feed.key, "faults").distinct()
    )
    key_status = (
        union([stored.select(feed.key), distinct_records.where(IS_VALID)])
        .groupBy(feed.key)
        .agg(bool_or(isnull("seq")).alias("stored"), F.min("seq").alias("added_seq"))
    )
    seq, added_seq = col("seq"), col("added_seq")
    outcome = (
        when(col("stored"), "stored")
        .when(added_seq == seq, "added")
        .when(added_seq < seq, "repeat")
        .when(col("faults") == unknown_room_fault(feed), "unknown_room")
        .otherwise("faulty")
    )
    return skew_join(distinct_records, key_status, [feed.key], "left", ["seq"]).select(
        entity_label(feed.entity),
        "seq",
        col(feed.key).alias("entity_id"),
        outcome.alias("outcome"),
    )
