"""Intermediate tables written to the cluster's shared folder so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from roomledger.runtime.folders import Folder, ManagedFolder, unique_name

_SCOPE = "roomledger.scratch.scope"


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the folder set by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="roomledger-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


class ScratchSpace:
    """Temporary storage for intermediate tables, removed when its ``with`` block or the application exits.

    Parquet is used rather than ``checkpoint()`` so that downstream steps benefit from column pruning
    and Spark chooses join strategies from the actual size instead of an estimate.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        scope_uri = spark.sparkContext.getLocalProperty(_SCOPE)
        self._folder = ManagedFolder(
            Folder(spark, scope_uri) if scope_uri else get_shared_folder(spark),
            "scratch",
        )
        if not scope_uri:
            self._folder.remove_at_exit()

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_) -> None:
        self.close()

    def close(self) -> None:
        self._folder.remove()

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to Parquet and read them back to truncate their lineage."""
        path = f"{self._folder.uri}/{unique_name('table')}"
        # Dictionary encoding would more than double the write cost for data that is read only a few times.
        rows.write.option("parquet.enable.dictionary", False).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def measure(self, rows: DataFrame, **aggregates: Column) -> tuple[DataFrame, dict]:
        """Materialize ``rows`` and evaluate the ``aggregates`` over them in the same pass."""
        observation = Observation()
        metrics = [aggregate.alias(name) for name, aggregate in aggregates.items()]
        return self.materialize(rows.observe(observation, *metrics)), observation.get


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, remove the scratch tables backing the results of jobs run inside the block.

    Long-running sessions should wrap each job, and the code that reads its result, in a scope.
    """
    outer_scope_uri = spark.sparkContext.getLocalProperty(_SCOPE)
    with ScratchSpace(spark) as scope:
        spark.sparkContext.setLocalProperty(_SCOPE, scope._folder.uri)
        try:
            yield
        finally:
            spark.sparkContext.setLocalProperty(_SCOPE, outer_scope_uri)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` for results read lazily. Files are kept until the :func:`scratch_scope` or application ends."""
    return ScratchSpace(rows.sparkSession).materialize(rows)
