"""Table clustering and compaction. Clustering by room speeds up the reports as indexes would in a row store."""

from __future__ import annotations

from collections.abc import Sequence

from roomledger.runtime.parallel import parallel_map
from roomledger.runtime.sizes import estimate_size_bytes
from roomledger.store import ROOMS, STUDENTS, Load, Store, Table
from roomledger.store.layout import BucketLayout, find_skewed_rooms

BYTES_PER_BUCKET = 256 * 2**20
MIN_BUCKETS = 8
# Rebucket once the required bucket count reaches this multiple of the current count.
REBUCKET_FACTOR = 2


def _rewrite_tables(load: Load, tables: Sequence[Table]) -> None:
    parallel_map(
        load.spark, lambda table: load.replace(table, load.read(table)), tables
    )


def cluster_by_room(
    store: Store, buckets: int | None = None, rebuild: bool = False
) -> Load:
    """Bucket both tables identically by room, sorting students by room, birthday and sex.

    By default the bucket count is derived from the size of the students table. Later loads preserve
    the layout, so clustered tables are rewritten only if they have outgrown it, if ``buckets``
    differs, or on ``rebuild``, which compacts the folders of many small loads. Otherwise this only
    records rooms that have gradually become skewed.
    """
    if buckets is not None and (type(buckets) is not int or buckets < 1):
        raise ValueError(f"buckets must be a whole number from 1, not {buckets!r}")

    def update_layout(load: Load) -> None:
        max_buckets = int(
            store.spark.conf.get("spark.sql.sources.bucketing.maxBuckets")
        )
        required_buckets = min(
            estimate_size_bytes(load.students) // BYTES_PER_BUCKET, max_buckets
        )
        current_layout = load.layout
        can_reuse_layout = current_layout and (
            buckets == current_layout.buckets
            if buckets
            else required_buckets < REBUCKET_FACTOR * current_layout.buckets
        )
        if rebuild or not can_reuse_layout:
            load.marker.layout = BucketLayout(
                load.version,
                buckets or max(required_buckets, MIN_BUCKETS),
                [],
                load.version,
            )
            _rewrite_tables(load, (ROOMS, STUDENTS))
        elif load.has_rows(STUDENTS, after=current_layout.generation):
            updated_layout = current_layout.with_crowded(
                find_skewed_rooms(load.students, 0.5 / current_layout.buckets),
                load.version,
            )
            load.marker.layout = (
                None if updated_layout == current_layout else updated_layout
            )

    return store.transact(update_layout)


def compact(store: Store, tables: Sequence[Table]) -> Load:
    """Compact the folders written to each table by many small loads, such as streaming micro-batches.

    Rows and their ``load_no`` are preserved. Use :func:`cluster_by_room` to compact rooms and students.
    """
    if ROOMS in tables or STUDENTS in tables:
        raise ValueError("rooms and students are merged by rebuilding their clustering")
    return store.transact(
        lambda load: _rewrite_tables(
            load, [table for table in tables if len(load.parts_of(table)) > 1]
        )
    )
