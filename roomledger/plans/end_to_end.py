"""End-to-end pipelines that set up, load, cluster, report and export in one call."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from roomledger.operators.documents import Deliveries
from roomledger.operators.reports import DEFAULT_LIMIT, REPORTS, room_measures
from roomledger.plans.bulk import load_feeds
from roomledger.plans.deliveries import load_deliveries, next_delivery_id
from roomledger.plans.exports import validate_export_arguments, export_reports
from roomledger.plans.maintenance import cluster_by_room
from roomledger.runtime.folders import Folder
from roomledger.schema import DEFAULT_WIDTHS, ColumnWidths
from roomledger.sources.files import read_deliveries
from roomledger.store import Snapshot, Store


@dataclass(frozen=True)
class ReportConfig:
    """Report export settings, validated on construction so that invalid arguments fail before any load."""

    folder: str
    out_format: str = "json"
    as_of: date | None = None
    limit: int = DEFAULT_LIMIT
    reports: Sequence[str] = REPORTS

    def __post_init__(self) -> None:
        validate_export_arguments(self.out_format, self.reports, self.limit)

    def export(self, measures: DataFrame) -> DataFrame:
        return export_reports(
            measures, self.folder, self.out_format, self.reports, self.limit, self.as_of
        )


def export_snapshot_reports(snapshot: Snapshot, config: ReportConfig) -> DataFrame:
    """Export the reports for ``snapshot`` and return their rows."""
    return config.export(snapshot.per_room(room_measures))


def deliveries_at(store: Store, rooms_path: str, students_path: str) -> Deliveries:
    """Read deliveries from two folders of numbered files. If both paths are files, assign the next delivery id."""
    paths_are_files = all(
        Folder(store.spark, path).is_file() for path in (rooms_path, students_path)
    )
    delivery_id = next_delivery_id(store.snapshot()) if paths_are_files else None
    return read_deliveries(store.spark, rooms_path, students_path, delivery_id)


def load_files_and_report(
    store: Store,
    rooms_path: str,
    students_path: str,
    config: ReportConfig,
    widths: ColumnWidths = DEFAULT_WIDTHS,
) -> DataFrame:
    """Load JSON files delivery by delivery, cluster the tables and export the reports."""
    load_deliveries(store, deliveries_at(store, rooms_path, students_path), widths)
    return export_snapshot_reports(cluster_by_room(store), config)


def load_feeds_and_report(
    store: Store,
    room_feed: DataFrame,
    student_feed: DataFrame,
    config: ReportConfig,
    widths: ColumnWidths = DEFAULT_WIDTHS,
) -> DataFrame:
    """Load both feeds, quarantining invalid records, then cluster the tables and export the reports.

    Every step is idempotent, so an interrupted run can be completed by rerunning it.
    """
    load_feeds(store, room_feed, student_feed, widths)
    return export_snapshot_reports(cluster_by_room(store), config)
