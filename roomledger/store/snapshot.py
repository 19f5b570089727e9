"""Snapshot reads of the store as of a given load, and writes for the next load."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, pmod

from roomledger.operators.relational import empty_dataframe, union
from roomledger.runtime.folders import ManagedFolder, unique_name
from roomledger.runtime.scratch import ScratchSpace
from roomledger.runtime.sizes import estimate_size_bytes
from roomledger.store.catalog import Catalog
from roomledger.store.layout import (
    BucketLayout,
    find_skewed_rooms,
    repartition_with_salt,
)
from roomledger.store.tables import (
    ROOMS,
    SORT_ORDERS,
    STUDENTS,
    CommitMarker,
    TablePart,
    Table,
)

# Target on-disk size of the student rows that each task sorts in a clustered write.
BYTES_PER_WRITE_TASK = 64 * 2**20
# A room with fewer new students than this is not treated as skewed, even if it dominates a small load.
MIN_SKEWED_ROOM_ROWS = 10_000

# These columns have very high cardinality, so dictionary encoding would only slow the write.
_WRITE_OPTIONS = {
    f"parquet.enable.dictionary#{column}": "false"
    for column in ("student_id", "birthday", "student_name", "seq")
}


class Snapshot:
    """A point-in-time view of all tables as of the commits in ``markers``, isolated from later loads."""

    def __init__(self, catalog: Catalog, markers: list[CommitMarker]):
        self.spark = catalog.spark
        self.catalog = catalog
        self.markers = markers

    @property
    def version(self) -> int:
        return len(self.markers)

    @property
    def layout(self) -> BucketLayout | None:
        return next(
            (marker.layout for marker in reversed(self.markers) if marker.layout), None
        )

    @property
    def rooms(self) -> DataFrame:
        return self.read(ROOMS)

    @property
    def students(self) -> DataFrame:
        return self.read(STUDENTS)

    def progress(self, name: str, default: int | None = None) -> int | None:
        """Return the latest progress recorded for the named stream or summary, or ``default``."""
        return next(
            (
                marker.progress[name]
                for marker in reversed(self.markers)
                if name in marker.progress
            ),
            default,
        )

    def parts_of(self, table: Table, after: int = 0) -> list[TablePart]:
        """Return the table's active parts from loads later than ``after``, newest first."""
        parts = []
        for marker in reversed(self.markers[after:]):
            parts += [part for part in marker.parts if part.table == table.name]
            if table.name in marker.replaced:
                break
        return parts

    def _scan(self, table: Table, parts: list[TablePart]) -> DataFrame:
        if not parts:
            return empty_dataframe(self.spark, table.stored_schema)
        paths = [f"{self.catalog.folder.uri}/{part.path}" for part in parts]
        return self.spark.read.schema(table.stored_schema).parquet(*paths)

    def has_rows(self, table: Table, after: int = 0) -> bool:
        """Return whether a load later than ``after`` wrote rows to the table, without running a Spark job."""
        return bool(self.parts_of(table, after))

    def read(self, table: Table) -> DataFrame:
        return self._scan(table, self.parts_of(table))

    def since(self, table: Table, version: int) -> DataFrame:
        """Return the rows appended after load ``version``, without scanning older folders."""
        return self._scan(table, self.parts_of(table, version)).where(
            col("load_no") > version
        )

    def per_room(
        self, transform: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``transform(rooms, students)``, which must process each room independently.

        On clustered tables it runs twice, on disjoint sets of rooms. Non-skewed rooms use a bucketed
        scan and need no shuffle. Skewed rooms would overload their bucket's single task, so they
        are read as plain files, with parallelism determined by their size.
        """
        layout = self.layout
        if layout is None:
            return transform(self.rooms, self.students)

        def read_non_skewed(table: Table) -> DataFrame:
            paths = [part.path for part in self.parts_of(table) if not part.crowded]
            rows = self.spark.table(self.catalog.table_name(table, layout))
            return rows.where(col("part").isin(paths) & ~layout.is_crowded).drop("part")

        parts_with_skew = [
            part
            for part in self.parts_of(STUDENTS)
            if part.crowded or part.load_no < layout.crowded_since
        ]
        skewed_dfs = (
            rows.where(layout.is_crowded)
            for rows in (self.rooms, self._scan(STUDENTS, parts_with_skew))
        )
        return union(
            [
                transform(read_non_skewed(ROOMS), read_non_skewed(STUDENTS)),
                transform(*skewed_dfs),
            ]
        )


class Load(Snapshot):
    """An in-progress load. Its writes are invisible to other readers until its ``marker`` is published.

    Different tables may be written from different threads. ``written`` holds row counts by table name.
    """

    def __init__(self, base: Snapshot, scratch: ScratchSpace):
        self.marker = CommitMarker()
        super().__init__(base.catalog, [*base.markers, self.marker])
        self.scratch = scratch
        self.written: Counter[str] = Counter()
        self._folders: list[ManagedFolder] = []

    def added(self, table: Table) -> DataFrame:
        """Return the rows that this load has written to the table."""
        return self._scan(
            table, [part for part in self.marker.parts if part.table == table.name]
        )

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append ``rows`` and return them as written. Columns are matched by name; missing columns are null."""
        rows, min_skew_share = rows.drop("load_no"), 0.0
        if table is STUDENTS and self.layout:
            # Materialize first so that write sizing and skew detection use the actual data.
            rows, metrics = self.scratch.measure(rows, rows_count=F.count("*"))
            min_skew_share = MIN_SKEWED_ROOM_ROWS / max(metrics["rows_count"], 1)
        return self._scan(table, self._write(table, rows, min_skew_share))

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``. Rows read from the store keep their ``load_no``."""
        self.marker.replaced.append(table.name)
        self._write(table, rows)

    def take_over(self, conflicted_load: Load, table: Table) -> DataFrame:
        """Append the rows of a load that hit a commit conflict, skipping keys that concurrent loads have added."""
        rows = conflicted_load.added(table).alias("own")
        committed_rows = self.since(table, conflicted_load.version - 1).alias("rival")
        join_conditions = [
            col(f"own.{column}").eqNullSafe(col(f"rival.{column}"))
            for column in table.identity
        ]
        return self.append(
            table, rows.join(committed_rows, join_conditions, "left_anti")
        )

    def begin_with(self, name: str, step: Callable[[], object]) -> None:
        """Run the load's first ``step`` and checkpoint its output, or resume from an interrupted run's checkpoint.

        ``name`` must identify the input. A checkpoint is valid only until another load commits.
        """
        checkpoint_folder = self.catalog.folder / "progress"
        checkpoint_file = f"load{self.version:08d}-{name}.json"
        if checkpoint_folder.holds(checkpoint_file):
            self.marker.parts += CommitMarker.from_json(
                checkpoint_folder.read_text(checkpoint_file)
            ).parts
        else:
            step()
            self._folders.clear()
            checkpoint_folder.write_text(
                temp_file := unique_name("_note"), self.marker.to_json()
            )
            checkpoint_folder.rename(temp_file, checkpoint_file)

    def discard(self) -> None:
        """Remove the folders this load wrote, except checkpointed ones. Only call on a load that will not commit."""
        for folder in self._folders:
            folder.remove()

    def _write(
        self, table: Table, rows: DataFrame, min_skew_share: float = 0.0
    ) -> list[TablePart]:
        """Write ``rows`` to a new folder, counting them in the same pass. Remove the folder if there are none."""
        missing_columns = [
            column
            for column in table.stored_schema.fieldNames()
            if column not in rows.columns
        ]
        defaults = {
            column: lit(self.version if column == "load_no" else None)
            for column in missing_columns
        }
        rows = rows.withColumns(defaults).to(table.stored_schema)
        folder = ManagedFolder(
            self.catalog.folder / f"data/{table.name}", f"load{self.version:08d}"
        )
        self._folders.append(folder)
        base_part = TablePart(
            table.name, self.version, f"data/{table.name}/{folder.name}"
        )
        observation = Observation()

        if self.layout and table in (ROOMS, STUDENTS):
            count_exprs = count_if(~col("crowded")).alias("false"), count_if(
                "crowded"
            ).alias("true")
            self._write_buckets(
                table,
                self._by_bucket(table, rows, min_skew_share).observe(
                    observation, *count_exprs
                ),
                folder,
            )
            row_counts = {
                base_part._replace(
                    path=f"{base_part.path}/crowded={partition_value}",
                    crowded=partition_value == "true",
                ): count
                for partition_value, count in observation.get.items()
            }
        else:
            rows.observe(observation, F.count("*").alias("rows")).write.options(
                **_WRITE_OPTIONS
            ).parquet(folder.uri)
            row_counts = {base_part: observation.get["rows"]}

        parts = [part for part, count in row_counts.items() if count]
        if parts:
            self.written[table.name] += sum(row_counts.values())
            self.marker.parts.extend(parts)
        else:
            folder.remove()
        return parts

    def _by_bucket(
        self, table: Table, rows: DataFrame, min_skew_share: float
    ) -> DataFrame:
        """Repartition ``rows`` for a bucketed write based on their size, and add the ``crowded`` skew flag."""
        num_buckets = self.layout.buckets
        if table is ROOMS:
            bucketed = rows.withColumn(
                "bucket", pmod(F.hash("room_id"), lit(num_buckets))
            )
            return (
                bucketed.hint("rebalance", "bucket")
                .drop("bucket")
                .withColumn("crowded", lit(False))
            )
        num_partitions = num_buckets * max(
            1,
            math.ceil(estimate_size_bytes(rows) / (num_buckets * BYTES_PER_WRITE_TASK)),
        )
        skew_shares = find_skewed_rooms(rows, max(0.5 / num_partitions, min_skew_share))
        self.marker.layout = self.layout.with_crowded(skew_shares, self.version)
        return repartition_with_salt(rows, num_partitions, skew_shares).withColumn(
            "crowded", self.layout.is_crowded
        )

    def _write_buckets(
        self, table: Table, rows: DataFrame, folder: ManagedFolder
    ) -> None:
        """Write bucketed files through a temporary external table.

        Spark supports bucketed writes only through the catalog. Dropping an external table keeps its files.
        """
        staging_table = f"`{self.catalog.namespace}`.{unique_name('staging')}"
        writer = (
            rows.write.options(**_WRITE_OPTIONS)
            .partitionBy("crowded")
            .bucketBy(self.layout.buckets, "room_id")
        )
        writer.sortBy(*SORT_ORDERS[table.name]).saveAsTable(
            staging_table, format="parquet", path=folder.uri
        )
        self.spark.sql(f"DROP TABLE {staging_table}")
