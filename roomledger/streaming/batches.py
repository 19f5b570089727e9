"""Shared streaming helpers: file source, checkpointing and idempotent micro-batch commits.

These streams accept arbitrarily late data, so a watermark could never evict their state. They keep
it in the store's tables instead, where it is compact, queryable and committed atomically with the results.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from roomledger.store import Load, Store


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType, batch_bytes: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``folder``, oldest first, with about ``batch_bytes`` per micro-batch."""
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader
    ).parquet(str(folder))


def start(
    store: Store,
    stream_df: DataFrame,
    name: str,
    batch_handler: Callable[[DataFrame, int], object],
    interval: str | None,
) -> StreamingQuery:
    """Start the streaming query or resume it from its checkpoint, which the store keeps under ``name``.

    A micro-batch is triggered every ``interval`` (such as ``"1 minute"``). Without an interval, the
    query processes all available data and then stops.
    """
    writer = (
        stream_df.writeStream.queryName(f"{store.namespace}_{name}")
        .option("checkpointLocation", f"{store.location}/streams/{name}")
        .foreachBatch(batch_handler)
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()


def make_idempotent_handler(
    store: Store, process_batch: Callable[[Load, DataFrame], None]
) -> Callable[[DataFrame, int], None]:
    """Return a ``foreachBatch`` handler that commits the writes of ``process_batch`` atomically with the batch ID.

    Spark replays a batch if the query stopped before checkpointing its completion. The batch ID in
    the store shows whether it was already committed. Such a batch is still fully consumed, because
    Spark requires that if the caller's stream has its own stateful operators.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        progress_key = f"stream {store.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"

        def process_if_new(load: Load) -> None:
            if load.progress(progress_key, -1) < batch_id:
                process_batch(load, batch_df)
                load.marker.progress[progress_key] = batch_id
            else:
                batch_df.write.format("noop").mode("append").save()

        store.transact(process_if_new)

    return handle_batch
