"""Summary tables maintained incrementally from the rooms and students tables.

Each stores a watermark of the last load it processed. The watermark commits with the rows, so no
load is processed twice. ``refresh`` can run as its own load or as the last step of one that adds rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, when

from roomledger.functions.text import normalize_sex
from roomledger.operators import reports, totals
from roomledger.operators.relational import first_per_key, semi_join, union
from roomledger.schema import BIGINT, INT, TEXT, struct
from roomledger.store import ROOMS, STUDENTS, Load, Snapshot, Table
from roomledger.store.tables import LINEAGE_SCHEMA

# One row per room and distinct sex, with the first student loaded for that pair.
ROOM_SEXES = Table(
    "room_sexes",
    struct(
        struct(room_id=BIGINT, sex_value=TEXT, arrived_in=BIGINT),
        LINEAGE_SCHEMA,
        student_id=BIGINT,
        sex=TEXT,
    ),
)
MIXED_ROOM_ALERTS = Table(
    "mixed_room_alerts", struct(room_id=BIGINT, seq=BIGINT, student_id=BIGINT, sex=TEXT)
)
AGE_RANKINGS = Table(
    "age_rankings", struct(report=TEXT, room_id=BIGINT, measure=BIGINT, place=INT)
)

_ARRIVAL_ORDER = ("arrived_in", *LINEAGE_SCHEMA.fieldNames(), "student_id")
_COUNT_COLUMNS = ("students_count", "known_ages", "sex_count")


def _advance_watermark(load: Load, target: Table, *sources: Table) -> int | None:
    """Advance the target's watermark to this load and return its previous value, or None if there are no new rows."""
    watermark = load.progress(target.name, 0)
    if not any(load.has_rows(source, after=watermark) for source in sources):
        return None
    load.marker.progress[target.name] = load.version
    return watermark


def refresh_room_sexes(load: Load) -> None:
    """Append new room and sex pairs to :data:`ROOM_SEXES`, enabling an exact incremental distinct count."""
    if (watermark := _advance_watermark(load, ROOM_SEXES, STUDENTS)) is None:
        return
    keys = ["room_id", "sex_value"]
    new_students = (
        load.since(STUDENTS, watermark)
        .where("room_id IS NOT NULL AND sex IS NOT NULL")
        .withColumns({"sex_value": normalize_sex("sex"), "arrived_in": col("load_no")})
        .select(*ROOM_SEXES.schema.fieldNames())
    )
    first_occurrences = first_per_key(new_students, keys, _ARRIVAL_ORDER)
    if load.has_rows(ROOM_SEXES):
        first_occurrences = first_occurrences.join(
            semi_join(load.read(ROOM_SEXES).select(*keys), new_students, keys),
            keys,
            "left_anti",
        )
    load.append(ROOM_SEXES, first_occurrences)


@dataclass(frozen=True)
class RoomTotals:
    """A per-room table of selected :data:`~roomledger.operators.totals.AGGREGATE_SPECS` and an optional ``sex_count``.

    A refresh appends one delta row per affected room, so its cost does not depend on the length of
    the history. ``listed_in`` is the load that added the room. Aggregates are also kept for rooms
    referenced only by students so far, so that they are correct if a later load adds the room.
    """

    name: str
    measures: tuple[str, ...]
    counts_sexes: bool = False

    @property
    def table(self) -> Table:
        columns = {name: totals.AGGREGATE_SPECS[name].kind for name in self.measures}
        if self.counts_sexes:
            columns["sex_count"] = BIGINT
        return Table(self.name, struct(room_id=BIGINT, listed_in=BIGINT, **columns))

    def _per_room(self, deltas: DataFrame) -> DataFrame:
        sex_count_aggs = (
            [F.sum("sex_count").alias("sex_count")] if self.counts_sexes else []
        )
        version_aggs = F.min("listed_in").alias("listed_in"), F.max("load_no").alias(
            "load_no"
        )
        merged = deltas.groupBy("room_id").agg(
            *totals.merge_aggregates(self.measures), *sex_count_aggs, *version_aggs
        )
        return merged.fillna(
            0, [name for name in _COUNT_COLUMNS if name in merged.columns]
        )

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Return one row per existing room, in the schema the reports expect. ``load_no`` is the last load to change it."""
        return self._per_room(snapshot.read(self.table)).where("listed_in IS NOT NULL")

    def refresh(self, load: Load) -> None:
        """Append deltas for rooms that were added or received new students since the last refresh."""
        if (watermark := _advance_watermark(load, self.table, ROOMS, STUDENTS)) is None:
            return
        new_students = load.since(STUDENTS, watermark).where("room_id IS NOT NULL")
        deltas = [
            new_students.select(
                "room_id", "load_no", *totals.contribution_columns(self.measures)
            ),
            load.since(ROOMS, watermark).selectExpr("room_id", "load_no AS listed_in"),
        ]
        if self.counts_sexes:
            refresh_room_sexes(load)
            deltas.append(
                load.since(ROOM_SEXES, watermark).selectExpr(
                    "room_id", "1 AS sex_count"
                )
            )
        load.append(self.table, self._per_room(union(deltas)))


ROOM_OCCUPANCY = RoomTotals("room_occupancy", ("students_count",))
ROOM_AGES = RoomTotals("room_ages", tuple(totals.AGGREGATE_SPECS))
ROOM_SUMMARY = RoomTotals(
    "room_summary", tuple(totals.AGGREGATE_SPECS), counts_sexes=True
)


def get_summary_changes(
    snapshot: Snapshot, since_version: int, as_of: date | None = None
) -> DataFrame:
    """Return :data:`ROOM_SUMMARY` with age measures and each room's change type after load ``since_version``."""
    change_type = when(col("listed_in") > since_version, "inserted").when(
        col("load_no") > since_version, "updated"
    )
    return ROOM_SUMMARY.read(snapshot).select(
        "room_id",
        "students_count",
        reports.average_age(as_of).alias("avg_age"),
        reports.age_difference().alias("age_difference"),
        "sex_count",
        change_type.otherwise("unchanged").alias("change"),
    )


def refresh_age_rankings(
    load: Load, limit: int = reports.DEFAULT_LIMIT, as_of: date | None = None
) -> None:
    """Overwrite :data:`AGE_RANKINGS` with both age reports.

    Ranks are recomputed from the aggregates of all rooms, because a room that dropped out can re-enter.
    """
    ROOM_AGES.refresh(load)
    load.replace(AGE_RANKINGS, reports.age_reports(ROOM_AGES.read(load), limit, as_of))


def refresh_mixed_room_alerts(load: Load) -> None:
    """Append an alert to :data:`MIXED_ROOM_ALERTS` for each student who first made a room mixed-sex.

    The first call only sets a baseline: rooms that are already mixed never trigger an alert.
    """
    refresh_room_sexes(load)
    if load.progress(MIXED_ROOM_ALERTS.name) is None:
        load.marker.progress[MIXED_ROOM_ALERTS.name] = load.version
    if (watermark := _advance_watermark(load, MIXED_ROOM_ALERTS, ROOM_SEXES)) is None:
        return
    affected_room_sexes = semi_join(
        load.read(ROOM_SEXES), load.since(ROOM_SEXES, watermark), ["room_id"]
    )
    arrival_rank = row_number().over(
        Window.partitionBy("room_id").orderBy(*_ARRIVAL_ORDER)
    )
    alert_candidates = affected_room_sexes.withColumn("place", arrival_rank).where(
        "place = 2"
    )
    load.append(MIXED_ROOM_ALERTS, alert_candidates.where(col("load_no") > watermark))
