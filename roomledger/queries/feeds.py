"""Jobs that load and audit the room and student feeds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roomledger.operators import admission, feed_audits
from roomledger.operators.relational import union
from roomledger.plans import bulk, end_to_end
from roomledger.queries.workspace import AS_OF, Workspace, get_feed_records
from roomledger.schema import DEFAULT_WIDTHS, ROOM, STUDENT, ColumnWidths
from roomledger.sources.dataset import Dataset


def load_room_feed(
    spark: SparkSession, data_dir: str, widths: ColumnWidths = DEFAULT_WIDTHS
) -> DataFrame:
    """Insert new rooms from the feed, quarantine invalid records and return the rooms table.

    Existing rooms are never updated. ``source_seq`` identifies the feed record that inserted a room.
    """
    dataset = Dataset(spark, data_dir)
    store = Workspace(spark, "room_feed").open_store()
    store.import_tables(dataset.rooms)
    snapshot = bulk.load_feeds(store, dataset.room_feed, widths=widths)
    return snapshot.rooms.selectExpr(*ROOM.columns, "seq AS source_seq")


def load_student_feed(
    spark: SparkSession, data_dir: str, widths: ColumnWidths = DEFAULT_WIDTHS
) -> DataFrame:
    """Insert new rooms, then new students, quarantine invalid records and return the students table.

    A record is invalid if it has a null id, an unparseable birthday, a string over the length limit or an
    unknown room. A later record can correct it. ``source_seq`` identifies the record that inserted a student.
    """
    dataset = Dataset(spark, data_dir)
    snapshot = bulk.load_feeds(
        Workspace(spark, "feeds").copy_of(dataset),
        dataset.room_feed,
        dataset.student_feed,
        widths,
    )
    return snapshot.students.selectExpr(*STUDENT.columns, "seq AS source_seq")


def quarantined_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both feeds and return the quarantined records with their rejection reasons."""
    dataset = Dataset(spark, data_dir)
    snapshot = bulk.load_feeds(
        Workspace(spark, "feeds").copy_of(dataset),
        dataset.room_feed,
        dataset.student_feed,
    )
    return snapshot.read(bulk.QUARANTINE).select(
        "entity", "seq", "entity_id", "reasons"
    )


def load_feeds_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both feeds in one atomic commit. If the load is rejected, write the causes to ``violations``.

    Returns one row for rooms and one for students, with counts of skipped, checked and invalid records
    and the table's row count before and after the load.
    """
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, "strict")
    result = bulk.load_feeds_strictly(
        workspace.copy_of(dataset), dataset.room_feed, dataset.student_feed
    )
    if not result.committed:
        result.violations.write.parquet(workspace.path("violations"))
    return result.tally


def load_feeds_and_report(
    spark: SparkSession,
    data_dir: str,
    out_format: str = "json",
    as_of: date | None = AS_OF,
) -> DataFrame:
    """Load both feeds, cluster the tables and export the four reports.

    Returns one row per report and room, with its ``measure`` and, for age reports, its rank (``place``).
    """
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, "feeds_report")
    report_config = end_to_end.ReportConfig(
        workspace.path("reports"), out_format, as_of
    )
    return end_to_end.load_feeds_and_report(
        workspace.copy_of(dataset),
        dataset.room_feed,
        dataset.student_feed,
        report_config,
    )


def feed_record_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each incoming record by whether a load would insert, skip or reject it.

    ``outcome`` is ``stored``, ``added``, ``repeat``, ``faulty`` or ``unknown_room``. No tables are
    modified.
    """
    dataset = Dataset(spark, data_dir)
    room_records, student_records = get_feed_records(dataset)
    student_records = admission.check_room_references(
        student_records, admission.known_room_ids(room_records, dataset.rooms)
    )
    return union(
        [
            admission.classify_load_outcomes(room_records, dataset.rooms),
            admission.classify_load_outcomes(student_records, dataset.students),
        ]
    )


def first_unseen_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the student feed, keeping the first record for each id that is not yet stored.

    Records are neither validated nor modified. ``records`` is the number of feed records with that id.
    """
    dataset = Dataset(spark, data_dir)
    return feed_audits.first_unseen_students(dataset.student_feed, dataset.students)


def feed_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List key, type and length constraint violations in the feeds' new records.

    Returns one row per record and invalid field. Checks records with a null id and the first record for
    each new id; room references are checked by :func:`orphan_students`.
    """
    dataset = Dataset(spark, data_dir)
    return union(
        admission.violations(admission.candidates(records.keeping(), stored_df))
        for records, stored_df in zip(
            get_feed_records(dataset), (dataset.rooms, dataset.students)
        )
    )


def orphan_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new students whose room is in neither the rooms table nor the room feed.

    ``orphans_in_room`` helps distinguish a missing room that affects many students from a single mistyped id.
    """
    dataset = Dataset(spark, data_dir)
    room_ids_df = admission.room_ids(dataset.room_feed, dataset.rooms)
    return feed_audits.orphan_students(
        dataset.student_feed, dataset.students, room_ids_df
    )


def birthdays_to_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert incoming birthday strings, with or without an offset, to UTC.

    Returns one row per record. ``status`` is ``ok``, ``missing`` or ``unconvertible``.
    """
    return feed_audits.birthdays_to_utc(Dataset(spark, data_dir).student_feed)


def skipped_record_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the updates to existing rows that an insert-only load silently drops.

    Returns one row per record and field that would have been ``filled``, ``cleared`` or ``changed``.
    """
    dataset = Dataset(spark, data_dir)
    return union(
        map(
            feed_audits.skipped_conflicts,
            get_feed_records(dataset),
            (dataset.rooms, dataset.students),
        )
    )
