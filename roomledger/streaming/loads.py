"""Streaming ingestion. The stored tables hold the state, so duplicate ids are rejected however late they arrive."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from roomledger.operators.documents import Deliveries
from roomledger.operators.records import feed_records
from roomledger.plans.bulk import insert_new_records, quarantine_records
from roomledger.plans.deliveries import load_deliveries
from roomledger.runtime.parallel import run_actions_concurrently
from roomledger.schema import DEFAULT_WIDTHS, STUDENT, ColumnWidths
from roomledger.store import Load, Store
from roomledger.streaming.batches import make_idempotent_handler, start


def stream_deliveries(
    store: Store,
    deliveries: DataFrame,
    widths: ColumnWidths = DEFAULT_WIDTHS,
    name: str = "deliveries",
    interval: str | None = None,
) -> StreamingQuery:
    """Load deliveries as they arrive, each as one transaction.

    The delivery log records one outcome per id, which also makes batch replays idempotent.
    """

    def process_batch(batch: DataFrame, _: int) -> None:
        load_deliveries(store, Deliveries.from_table(batch), widths)

    return start(store, deliveries, name, process_batch, interval)


def stream_students(
    store: Store,
    student_feed: DataFrame,
    followers: Sequence[Callable[[Load], None]] = (),
    widths: ColumnWidths = DEFAULT_WIDTHS,
    name: str = "students",
    interval: str | None = None,
) -> StreamingQuery:
    """Insert the first valid record for each new student and quarantine invalid records.

    ``followers`` are refresh functions from :mod:`roomledger.plans.summaries`. They first backfill
    from the stored students, then commit with each batch, so the summaries never lag the table.
    """

    def refresh_summaries(load: Load) -> None:
        for refresh in followers:
            refresh(load)

    def process_batch(load: Load, batch: DataFrame) -> None:
        rejected = insert_new_records(load, feed_records(batch, STUDENT, widths))
        run_actions_concurrently(
            store.spark,
            lambda: quarantine_records(load, rejected),
            lambda: refresh_summaries(load),
        )

    store.transact(refresh_summaries)
    return start(
        store,
        student_feed,
        name,
        make_idempotent_handler(store, process_batch),
        interval,
    )
