"""Jobs that compute report changes and historical backfills from the feeds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roomledger.operators import admission, history, reports
from roomledger.operators.relational import union
from roomledger.plans.bulk import load_feeds
from roomledger.plans.summaries import ROOM_SUMMARY, get_summary_changes
from roomledger.queries.workspace import AS_OF, Workspace, get_feed_records
from roomledger.runtime.parallel import run_actions_concurrently
from roomledger.sources.dataset import Dataset


def _preview_feed_load(
    dataset: Dataset, *student_columns: str
) -> tuple[DataFrame, DataFrame]:
    """Return the room ids that would exist after loading the feeds and the students that would be inserted."""
    room_records, student_records = get_feed_records(dataset)
    room_ids_df = admission.known_room_ids(room_records, dataset.rooms)
    checked_records = admission.check_room_references(
        student_records.keeping("room_id", *student_columns), room_ids_df
    )
    return room_ids_df, admission.select_inserts(checked_records, dataset.students)


def refresh_room_summary(
    spark: SparkSession, data_dir: str, as_of: date | None = AS_OF
) -> DataFrame:
    """Materialize a per-room summary, load the feeds, then refresh the summary incrementally.

    Returns one row per room with its student count, mean age, age difference and distinct sex count.
    ``change`` is ``inserted`` for a new room, ``updated`` if it gained students, or ``unchanged``.
    """
    dataset = Dataset(spark, data_dir)
    store = Workspace(spark, "summary").copy_of(dataset)
    base_version = store.transact(ROOM_SUMMARY.refresh).version
    load_feeds(store, dataset.room_feed, dataset.student_feed)
    return get_summary_changes(
        store.transact(ROOM_SUMMARY.refresh), base_version, as_of
    )


def report_changes_after_load(
    spark: SparkSession, data_dir: str, as_of: date | None = AS_OF
) -> DataFrame:
    """Show how loading the feeds would change each of the four reports.

    Returns one row per report and room that ``entered``, ``left`` or ``changed``, with old and new measures.
    """
    dataset = Dataset(spark, data_dir)
    room_ids_df, new_students_df = _preview_feed_load(dataset, "birthday", "sex")

    def build_reports(rooms_df: DataFrame, students_df: DataFrame) -> DataFrame:
        return reports.reports(
            reports.materialize_shared_measures(
                reports.room_measures(rooms_df, students_df)
            ),
            as_of=as_of,
        )

    before_df, after_df = run_actions_concurrently(
        spark,
        lambda: build_reports(dataset.rooms, dataset.students),
        lambda: build_reports(room_ids_df, union([dataset.students, new_students_df])),
    )
    return history.report_changes(before_df, after_df)


def occupancy_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill daily room occupancy over the period covered by the feed.

    Returns one row per room and UTC day with new students, with the number added and the running total.
    """
    dataset = Dataset(spark, data_dir)
    _, new_students_df = _preview_feed_load(dataset, "sent_at")
    return history.daily_occupancy(dataset.students, new_students_df)


def age_reports_backfill(
    spark: SparkSession, data_dir: str, as_of: date | None = AS_OF
) -> DataFrame:
    """Backfill end-of-week snapshots of both age reports over the period covered by the feed.

    Returns one row per week (keyed by its Monday), report and room, with the room's measure and rank.
    """
    dataset = Dataset(spark, data_dir)
    room_ids_df, new_students_df = _preview_feed_load(dataset, "birthday", "sent_at")
    return history.weekly_age_reports(
        room_ids_df, dataset.students, new_students_df, as_of=as_of
    )
