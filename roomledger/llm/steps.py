"""Utilities for bounding disk and memory usage in jobs that process a full corpus."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from roomledger.runtime.scratch import ScratchSpace

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MiB, unless the session already configures a limit.

    Each running task holds several copies of a batch off-heap, and Spark's default is 64 MiB.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, 2**22)


@contextmanager
def transient_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle cleanup within the block, so each write's shuffle files are released as soon as it finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


class StepMaterializer(ScratchSpace):
    """Materializes the steps of a job as scratch tables, keeping shuffle files on disk for one step at a time."""

    def materialize(self, df: DataFrame) -> DataFrame:
        with transient_shuffles(self.spark):
            return super().materialize(df)
