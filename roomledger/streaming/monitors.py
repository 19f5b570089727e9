"""Streaming queries that monitor the feeds without ingesting them. Late records are never dropped."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when
from pyspark.sql.streaming import StreamingQuery

from roomledger.functions.numbers import quotient
from roomledger.functions.times import hour_start, to_micros
from roomledger.operators.records import IS_INVALID, feed_records
from roomledger.operators.relational import (
    skew_join,
    prefilter_by_batch,
    semi_join,
    union,
)
from roomledger.plans.bulk import read_stored_ids
from roomledger.runtime.parallel import run_actions_concurrently
from roomledger.runtime.sizes import is_broadcastable
from roomledger.schema import (
    BIGINT,
    DEFAULT_WIDTHS,
    INT,
    ROOM,
    STUDENT,
    TEXT,
    UTC_TIME,
    ColumnWidths,
    struct,
)
from roomledger.store import Load, Snapshot, Store, Table
from roomledger.streaming.batches import make_idempotent_handler, start

HOURLY_INTAKE = Table(
    "hourly_intake",
    struct(hour_start=UTC_TIME, records=BIGINT, already_stored=BIGINT, faulty=BIGINT),
)
COUNTED_RECORDS = Table(
    "counted_records",
    struct(seq=BIGINT, hour_start=UTC_TIME, student_id=BIGINT, faulty=INT),
)

ROOM_ANNOUNCEMENTS = Table(
    "room_announcements", struct(room_id=BIGINT, announced_at=UTC_TIME)
)
EARLY_STUDENTS = Table(
    "early_students",
    struct(seq=BIGINT, student_id=BIGINT, room_id=BIGINT, sent_at=UTC_TIME),
)
ROOM_WAITS = Table(
    "room_waits",
    struct(
        seq=BIGINT, student_id=BIGINT, room_id=BIGINT, status=TEXT, wait_seconds=BIGINT
    ),
)

MAX_ROOM_WAIT = timedelta(hours=24)


def _read_processed_seqs(load: Load, table: Table, batch: DataFrame) -> DataFrame:
    """Return ``seq`` values from ``table``, including at least those that also appear in ``batch``.

    Each earlier batch wrote its own ``seq`` range, so a lower bound lets the scan skip most files.
    """
    processed_seqs = load.read(table).select("seq")
    if is_broadcastable(processed_seqs):
        return processed_seqs
    (min_seq,) = batch.select(F.min("seq")).first()
    return prefilter_by_batch(
        processed_seqs.where(col("seq") >= min_seq), batch, "seq", load.scratch
    )


def _aggregate_by_hour(increments: DataFrame) -> DataFrame:
    sums = (
        F.sum(column).alias(column)
        for column in ("records", "already_stored", "faulty")
    )
    return increments.groupBy("hour_start").agg(*sums)


def hourly_intake(snapshot: Snapshot) -> DataFrame:
    """Return the record counts per hour as of ``snapshot``."""
    return _aggregate_by_hour(snapshot.read(HOURLY_INTAKE))


def _update_hourly_intake(load: Load, batch: DataFrame, widths: ColumnWidths) -> None:
    hour = hour_start(col("sent_at")).alias("hour_start")
    is_invalid = expr(IS_INVALID).cast(INT).alias("faulty")
    records = (
        feed_records(batch, STUDENT, widths)
        .rows.select("seq", hour, "student_id", is_invalid)
        .distinct()
    )
    new_records = load.append(
        COUNTED_RECORDS,
        records.join(
            _read_processed_seqs(load, COUNTED_RECORDS, batch), "seq", "left_anti"
        ),
    )

    stored_ids = read_stored_ids(load, STUDENT, new_records).selectExpr(
        "student_id", "1 AS already_stored"
    )
    increments = skew_join(
        new_records, stored_ids, ["student_id"], "left", ["seq"]
    ).selectExpr(
        "hour_start",
        "1 AS records",
        "coalesce(already_stored, 0) AS already_stored",
        "faulty",
    )
    load.append(HOURLY_INTAKE, _aggregate_by_hour(increments))


def stream_hourly_intake(
    store: Store,
    student_feed: DataFrame,
    widths: ColumnWidths = DEFAULT_WIDTHS,
    name: str = "hourly_intake",
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain :func:`hourly_intake`: total, already stored and invalid record counts by ``sent_at`` hour.

    Each batch appends only its increments per hour. Records are deduplicated against
    :data:`COUNTED_RECORDS` so that a redelivered record is not counted twice.
    """
    handler = make_idempotent_handler(
        store, partial(_update_hourly_intake, widths=widths)
    )
    return start(
        store, student_feed.where("sent_at IS NOT NULL"), name, handler, interval
    )


def _get_earliest_announcements(announcements: DataFrame) -> DataFrame:
    return announcements.groupBy("room_id").agg(
        F.min("announced_at").alias("announced_at")
    )


def _with_announcements(students: DataFrame, announcements: DataFrame) -> DataFrame:
    return skew_join(
        students,
        announcements.select("room_id", "announced_at"),
        ["room_id"],
        "left",
        ["seq"],
    )


def _append_early_students(load: Load, students: DataFrame) -> DataFrame:
    """Append and return the unprocessed ``students`` whose room is not stored, deduplicated by ``seq``."""
    unmatched_students = skew_join(
        students,
        read_stored_ids(load, ROOM, students),
        ["room_id"],
        "left_anti",
        ["seq"],
    )
    new_students = unmatched_students.dropDuplicates(["seq"]).join(
        _read_processed_seqs(load, EARLY_STUDENTS, students), "seq", "left_anti"
    )
    return load.append(EARLY_STUDENTS, new_students)


def _match_batch_to_rooms(load: Load, batch: DataFrame) -> None:
    existing_students = load.read(EARLY_STUDENTS)
    new_students, new_announcements = run_actions_concurrently(
        load.spark,
        lambda: _append_early_students(
            load, batch.where("announced_at IS NULL").drop("announced_at")
        ),
        lambda: load.append(
            ROOM_ANNOUNCEMENTS,
            _get_earliest_announcements(batch.where("announced_at IS NOT NULL")),
        ),
    )
    new_waits = _with_announcements(
        new_students,
        _get_earliest_announcements(
            semi_join(load.read(ROOM_ANNOUNCEMENTS), new_students, ["room_id"])
        ),
    )
    pending_waits = _with_announcements(existing_students, new_announcements).join(
        load.read(ROOM_WAITS).select("seq"), "seq", "left_anti"
    )
    ready = union([new_waits, pending_waits]).where("announced_at <= sent_at")
    load.append(
        ROOM_WAITS, ready.selectExpr("*", "'ready' AS status", "0 AS wait_seconds")
    )


def stream_room_waits(
    store: Store,
    room_feed: DataFrame,
    student_feed: DataFrame,
    name: str = "room_waits",
    interval: str | None = None,
) -> StreamingQuery:
    """Join students whose room is not stored to the room's earliest record in the room feed.

    A student whose room was announced by ``sent_at`` is written to :data:`ROOM_WAITS` as ``ready``
    immediately. The others stay only in :data:`EARLY_STUDENTS` until they become ready or
    :func:`finalize_room_waits` closes the period, because a late room record can still shorten their
    wait. Batches are append-only and re-evaluate earlier students only if they announce their room.

    These tables hold the state. A stream-stream join would need a watermark, which drops late
    records, and would put all students with a skewed room key in one task.
    """
    not_null_filter = "room_id IS NOT NULL AND sent_at IS NOT NULL"
    announcements = room_feed.where(not_null_filter).selectExpr(
        "room_id", "sent_at AS announced_at"
    )
    students = student_feed.where(not_null_filter).select(
        *EARLY_STUDENTS.schema.fieldNames()
    )
    return start(
        store,
        union([students, announcements]),
        name,
        make_idempotent_handler(store, _match_batch_to_rooms),
        interval,
    )


def finalize_room_waits(store: Store, max_wait: timedelta = MAX_ROOM_WAIT) -> Load:
    """Mark every pending wait as ``waited`` or ``expired``. Call this after the feeds have ended."""
    wait_micros = to_micros(col("announced_at")) - to_micros(col("sent_at"))
    within_limit = wait_micros <= max_wait // timedelta(microseconds=1)
    outcome_columns = {
        "status": when(within_limit, "waited").otherwise("expired"),
        "wait_seconds": when(within_limit, quotient(wait_micros, lit(1_000_000))),
    }

    def close_pending_waits(load: Load) -> None:
        waits = _with_announcements(
            load.read(EARLY_STUDENTS),
            _get_earliest_announcements(load.read(ROOM_ANNOUNCEMENTS)),
        )
        load.append(
            ROOM_WAITS,
            waits.join(load.read(ROOM_WAITS), "seq", "left_anti").withColumns(
                outcome_columns
            ),
        )

    return store.transact(close_pending_waits)
