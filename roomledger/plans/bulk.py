"""Bulk loads with record-level rather than delivery-level validation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count_if, expr, lit, xxhash64

from roomledger.operators import admission
from roomledger.operators.documents import (
    DOCUMENT_KEY,
    IS_RECORD,
    IS_UNREADABLE,
    Deliveries,
)
from roomledger.operators.records import (
    IS_VALID,
    IS_INVALID,
    Records,
    entity_label,
    feed_records,
)
from roomledger.operators.relational import prefilter_by_batch, semi_join, union
from roomledger.runtime.parallel import parallel_map, run_actions_concurrently
from roomledger.runtime.scratch import ScratchSpace
from roomledger.schema import (
    BIGINT,
    DEFAULT_WIDTHS,
    ENTITIES,
    ROOM,
    STUDENT,
    TEXT,
    Entity,
    ColumnWidths,
    struct,
)
from roomledger.store import ROOMS, STUDENTS, Load, Snapshot, Store, Table, table_of
from roomledger.store.tables import LINEAGE_SCHEMA

QUARANTINE = Table(
    "quarantine",
    struct(
        struct(entity=TEXT, entity_id=BIGINT), LINEAGE_SCHEMA, reasons=TEXT, record=TEXT
    ),
    # Include the record text in the deduplication key, because a later feed may reuse sequence numbers.
    identity=("entity", *LINEAGE_SCHEMA.fieldNames(), "record"),
)
UNREADABLE_DOCUMENTS = Table(
    "unreadable_documents",
    struct(delivery_id=BIGINT, entity=TEXT, status=TEXT, document=TEXT),
    tuple(DOCUMENT_KEY),
)


def read_stored_ids(load: Load, entity: Entity, incoming: DataFrame) -> DataFrame:
    """Read the entity's stored ids. Ids not referenced by ``incoming`` may be filtered out."""
    return prefilter_by_batch(
        load.read(table_of(entity)).select(entity.key),
        incoming,
        entity.key,
        load.scratch,
    )


def split_new_and_rejected(
    records: Records,
    stored_ids: DataFrame,
    room_ids: DataFrame | None,
    scratch: ScratchSpace,
) -> tuple[DataFrame, DataFrame]:
    """Return the valid rows not in ``stored_ids`` and the rejected records. Students require ``room_ids``."""
    validated = (
        admission.check_room_references(records, room_ids)
        if records.entity is STUDENT
        else records
    )
    candidates = validated.with_rows(
        scratch.materialize(
            admission.select_load_candidates(validated, stored_ids, records.rows)
        )
    )
    return candidates.rows.where(IS_VALID), admission.select_rejections(candidates)


def insert_new_records(load: Load, records: Records) -> DataFrame:
    """Append the first valid record for each new id and return the rejected records."""
    room_ids = (
        read_stored_ids(load, ROOM, records.rows) if records.entity is STUDENT else None
    )
    new_df, rejected_df = split_new_and_rejected(
        records,
        read_stored_ids(load, records.entity, records.rows),
        room_ids,
        load.scratch,
    )
    load.append(table_of(records.entity), new_df)
    return rejected_df


def append_if_absent(load: Load, table: Table, df: DataFrame) -> None:
    """Append only the rows not already in ``table``, so that reruns over the same input are idempotent."""
    if load.has_rows(table):
        join_keys = [column for column in table.identity if column in df.columns]
        df = df.join(
            semi_join(load.read(table).select(*join_keys), df, join_keys),
            join_keys,
            "left_anti",
        )
    load.append(table, df)


def quarantine_records(load: Load, rejected_df: DataFrame) -> None:
    """Append rejected records to :data:`QUARANTINE`, skipping those already quarantined."""
    append_if_absent(load, QUARANTINE, rejected_df)


def _recheck_after_conflict(lost: Load, load: Load) -> None:
    """After a commit conflict, recheck the staged rows against only the concurrently committed rows."""
    tables = [
        table
        for table in (ROOMS, STUDENTS, QUARANTINE, UNREADABLE_DOCUMENTS)
        if lost.written[table.name]
    ]
    parallel_map(load.spark, partial(load.take_over, lost), tables)


def load_records(store: Store, batches: Sequence[Records]) -> Load:
    """Load the batches in order in one transaction, writing invalid records to :data:`QUARANTINE`."""
    return store.transact(
        lambda load: quarantine_records(
            load, union([insert_new_records(load, batch) for batch in batches])
        ),
        _recheck_after_conflict,
    )


def load_feeds(
    store: Store,
    room_feed: DataFrame | None = None,
    student_feed: DataFrame | None = None,
    widths: ColumnWidths = DEFAULT_WIDTHS,
) -> Load:
    """Load one or both feeds, rooms first, writing invalid records to :data:`QUARANTINE`.

    A later record can correct an earlier invalid one with the same id. The load is idempotent.
    """
    feeds = [
        (entity, feed)
        for entity, feed in zip(ENTITIES, (room_feed, student_feed))
        if feed is not None
    ]
    if not feeds:
        raise ValueError("give a room feed, a student feed or both")
    return load_records(
        store, [feed_records(feed, entity, widths) for entity, feed in feeds]
    )


def parse_deliveries(
    deliveries: Deliveries, widths: ColumnWidths, scratch: ScratchSpace
) -> list[Records]:
    """Parse the room and student records of ``deliveries`` once and materialize them in ``scratch``."""

    def parse(entity: Entity) -> Records:
        records = deliveries.records(entity, widths)
        parsed_df, metrics = scratch.measure(
            records.rows, checksum=bit_xor(xxhash64(*records.origin, "digest"))
        )
        return replace(records, rows=parsed_df, checksum=metrics["checksum"])

    return parallel_map(scratch.spark, parse, ENTITIES)


def load_documents(
    store: Store, deliveries: Deliveries, widths: ColumnWidths = DEFAULT_WIDTHS
) -> Load:
    """Load a backlog of documents, validating per record so that one invalid record does not reject its file.

    Invalid records go to :data:`QUARANTINE`. Documents that are missing or are not JSON arrays go to
    :data:`UNREADABLE_DOCUMENTS`.
    """

    def append_unreadable_documents(load: Load, parsed: list[Records]) -> None:
        parse_failures = union(
            records.rows.where(IS_UNREADABLE).select(
                "delivery_id", entity_label(records.entity), "status"
            )
            for records in parsed
        )
        unreadable = load.scratch.materialize(parse_failures)
        documents = deliveries.among(unreadable).rows.join(unreadable, DOCUMENT_KEY)
        append_if_absent(load, UNREADABLE_DOCUMENTS, documents)

    def ingest_documents(load: Load) -> None:
        parsed = parse_deliveries(deliveries, widths, load.scratch)
        run_actions_concurrently(
            store.spark,
            lambda: quarantine_records(
                load,
                union(
                    [
                        insert_new_records(load, records.where(IS_RECORD))
                        for records in parsed
                    ]
                ),
            ),
            lambda: append_unreadable_documents(load, parsed),
        )

    return store.transact(ingest_documents, _recheck_after_conflict)


@dataclass(frozen=True)
class StrictLoadResult:
    """The result of :func:`load_feeds_strictly`.

    ``tally`` has one row of counts per entity, and ``violations`` lists the reasons a load was rejected.
    """

    committed: bool
    tally: DataFrame
    violations: DataFrame


class _ValidatedFeed(NamedTuple):
    """One feed's candidate records for a strict load, with its counts for ``StrictLoadResult.tally``."""

    candidates: Records
    counts: dict[str, int]


def _validate_feed(
    snapshot: Snapshot, records: Records, room_feed: DataFrame, scratch: ScratchSpace
) -> _ValidatedFeed:
    stored_df = snapshot.read(table_of(records.entity))
    candidates = admission.candidates(
        records.keeping(*records.entity.columns), stored_df
    )
    if records.entity is STUDENT:
        candidates = admission.check_room_references(
            candidates, admission.room_ids(room_feed, snapshot.rooms), records.rows
        )
    (candidates_df, metrics), received_count, stored_count = run_actions_concurrently(
        snapshot.spark,
        lambda: scratch.measure(
            candidates.rows, candidates=F.count("*"), bad=count_if(expr(IS_INVALID))
        ),
        records.rows.select("seq").distinct().count,
        stored_df.count,
    )
    counts = {
        "stored_before": stored_count,
        "skipped": received_count - metrics["candidates"],
        **metrics,
    }
    return _ValidatedFeed(candidates.with_rows(candidates_df), counts)


def load_feeds_strictly(
    store: Store,
    room_feed: DataFrame,
    student_feed: DataFrame,
    widths: ColumnWidths = DEFAULT_WIDTHS,
) -> StrictLoadResult:
    """Load both feeds atomically: a single invalid candidate leaves both tables unchanged.

    Only the first record for each new id is a candidate; the others are skipped without validation.
    """
    feeds = feed_records(room_feed, ROOM, widths), feed_records(
        student_feed, STUDENT, widths
    )
    scratch = ScratchSpace(store.spark)
    validated_feeds: list[_ValidatedFeed] = []
    committed = False

    def validate_and_append(load: Load) -> None:
        nonlocal validated_feeds, committed
        validated_feeds = parallel_map(
            store.spark,
            lambda records: _validate_feed(load, records, room_feed, scratch),
            feeds,
        )
        committed = not any(feed.counts["bad"] for feed in validated_feeds)
        if committed:
            for feed in validated_feeds:
                load.append(table_of(feed.candidates.entity), feed.candidates.rows)

    completed_load = store.transact(validate_and_append)
    counts_df = union(
        completed_load.read(table_of(feed.candidates.entity)).select(
            entity_label(feed.candidates.entity),
            *(
                lit(count).cast(BIGINT).alias(name)
                for name, count in feed.counts.items()
            ),
            lit(committed).alias("committed"),
            F.count("*").alias("stored_after"),
        )
        for feed in validated_feeds
    )
    return StrictLoadResult(
        committed,
        counts_df,
        union(admission.violations(feed.candidates) for feed in validated_feeds),
    )
