"""Atomic multi-table loads with optimistic concurrency control.

A load writes new, unreferenced Parquet folders and then publishes a small numbered commit marker
that lists them. The marker's rename is the commit, so a load that fails before it has no visible
effect. If two loads race for the same version, only one succeeds, and no stale lock can be left behind.
"""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable
from functools import partial
from weakref import WeakValueDictionary

from pyspark.sql import DataFrame, SparkSession

from roomledger.runtime.folders import VersionedFolder
from roomledger.runtime.parallel import run_actions_concurrently
from roomledger.runtime.scratch import ScratchSpace
from roomledger.schema import ENTITIES, Entity
from roomledger.store.catalog import Catalog
from roomledger.store.snapshot import Load, Snapshot
from roomledger.store.tables import ROOMS, STUDENTS, CommitMarker, table_of

log = logging.getLogger(__name__)

_COMMIT_MARKER_FILE = "load.json"

_writer_locks = WeakValueDictionary()
_writer_locks_guard = threading.Lock()


def _get_writer_lock(location: str) -> threading.RLock:
    """Return the store's in-process writer lock. It only reduces retries; the commit marker ensures correctness."""
    with _writer_locks_guard:
        return _writer_locks.setdefault(location, threading.RLock())


class Store:
    """The tables of one namespace. Opening a store creates any missing objects and preserves existing data.

    ``location`` defaults to the namespace's folder in Spark's warehouse.
    """

    def __init__(
        self, spark: SparkSession, namespace: str, location: str | None = None
    ):
        self.spark = spark
        self.namespace = namespace
        self._catalog = Catalog(spark, namespace, location)
        self.location = self._catalog.folder.uri
        if self._catalog.folder.holds("manifests"):
            raise ValueError(
                f"{self.location} was written by roomledger 0.1; dump it with that and restore the dump"
            )
        self._commits = VersionedFolder(self._catalog.folder / "commits")
        self._markers: list[CommitMarker] = []
        self._reading = threading.Lock()
        self.snapshot()

    def snapshot(self) -> Snapshot:
        """Return a snapshot as of the latest committed load and update the catalog views to match."""
        with self._reading:
            while True:
                for version in range(
                    len(self._markers) + 1, self._commits.latest() + 1
                ):
                    self._markers.append(
                        CommitMarker.from_json(
                            self._commits[version].read_text(_COMMIT_MARKER_FILE)
                        )
                    )
                latest = Snapshot(self._catalog, self._markers.copy())
                self._catalog.show(
                    latest.layout, latest.parts_of(ROOMS) + latest.parts_of(STUDENTS)
                )
                # Retry if another writer committed meanwhile, so the views are not left at an older version.
                if self._commits.latest() == latest.version:
                    return latest

    def transact(
        self,
        operation: Callable[[Load], object],
        on_conflict: Callable[[Load, Load], object] | None = None,
    ) -> Load:
        """Run ``operation`` as the next load, commit its writes and return the finished load.

        If another writer commits first, ``on_conflict(conflicted_load, load)`` rebases the uncommitted
        rows onto a new attempt; without it, ``operation`` is retried. If the operation raises or writes
        nothing, nothing is committed.

        Writers in one process run concurrently but commit serially, so each conflicts with the others at most once.
        """
        load = self._attempt(operation)
        with _get_writer_lock(self.location):
            while load.marker != CommitMarker() and not self._commit(load):
                log.info(
                    "another writer made load %d of %s", load.version, self.namespace
                )
                conflicted_load = load
                try:
                    load = self._attempt(
                        partial(on_conflict, conflicted_load)
                        if on_conflict
                        else operation
                    )
                finally:
                    conflicted_load.discard()
        if load.marker == CommitMarker():
            load.markers.pop()
        else:
            log.info(
                "load %d of %s wrote %s",
                load.version,
                self.namespace,
                dict(load.written),
            )
            self.snapshot()
        return load

    def _attempt(self, operation: Callable[[Load], object]) -> Load:
        with ScratchSpace(self.spark) as scratch:
            load = Load(self.snapshot(), scratch)
            try:
                operation(load)
            except Exception:
                load.discard()
                raise
        return load

    def _commit(self, load: Load) -> bool:
        """Publish the load's commit marker. Return False if another writer has already committed that version."""
        draft = self._commits.draft()
        draft.write_text(_COMMIT_MARKER_FILE, load.marker.to_json())
        if self._commits.publish(draft, load.version):
            return True
        draft.remove()
        return False

    def import_tables(
        self, rooms: DataFrame | None = None, students: DataFrame | None = None
    ) -> Load:
        """Import external rooms, students or both as is, without validation. The target tables must be empty."""
        sources = [
            (entity, df)
            for entity, df in zip(ENTITIES, (rooms, students))
            if df is not None
        ]

        def import_table(load: Load, entity: Entity, df: DataFrame) -> None:
            if load.has_rows(table_of(entity)):
                raise ValueError(f"{self.namespace}.{entity.table} already holds rows")
            load.append(table_of(entity), df.select(*entity.columns))

        return self.transact(
            lambda load: run_actions_concurrently(
                self.spark,
                *(partial(import_table, load, *source) for source in sources),
            )
        )
