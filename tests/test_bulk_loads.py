"""Tests for record-level loads: quarantine, idempotency and all-or-nothing commits."""

import json

import pytest

from roomledger.plans import bulk
from roomledger.plans.summaries import ROOM_SUMMARY
from roomledger.queries import feeds_sql
from roomledger.schema import ROOM_FEED, STUDENT, STUDENT_FEED, ColumnWidths
from roomledger.sources.dataset import Dataset
from tests.model import KEYS, ReferenceTables, parse_delivery_documents
from tests.support import (
    assert_rows_equal,
    create_df,
    read_rows,
    run_sql,
    settings,
    collect_tuples,
)


def make_feeds(spark, rooms, students):
    """Build feeds from ``(room_id, name)`` and ``(student_id, birthday, room_id)`` rows, with ``seq`` in list order."""
    return (
        create_df(
            spark, ROOM_FEED, [(seq, None, *row) for seq, row in enumerate(rooms)]
        ),
        create_df(
            spark,
            STUDENT_FEED,
            [
                (seq, None, *row[:2], "S", row[2], "F")
                for seq, row in enumerate(students)
            ],
        ),
    )


@pytest.fixture
def data(spark, store, odd_dir):
    dataset = Dataset(spark, odd_dir)
    store.import_tables(dataset.rooms, dataset.students)
    return dataset


def test_loads_corrected_record_and_quarantines_raw_invalid_records(spark, store):
    students = [
        (1, "junk", 9),
        (1, "2003-12-31", 9),
        (1, "2003-12-31", 1),
        (1, "junk", 1),
    ]
    result = bulk.load_feeds(store, *make_feeds(spark, [(1, "Room")], students))
    assert collect_tuples(result.students.select("student_id", "seq")) == [(1, 2)]
    quarantined_rows = sorted(
        collect_tuples(result.read(bulk.QUARANTINE).select("seq", "reasons", "record"))
    )
    assert [row[:2] for row in quarantined_rows] == [
        (0, "birthday:unconvertible,room_id:unknown_room"),
        (1, "room_id:unknown_room"),
    ]
    assert json.loads(quarantined_rows[0][2])["birthday"] == "junk"


def test_quarantine_keeps_records_with_reused_sequence_numbers(spark, store):
    for student_id in (1, 2):
        result = bulk.load_feeds(
            store, student_feed=make_feeds(spark, [], [(student_id, "junk", None)])[1]
        )
    assert_rows_equal(
        result.read(bulk.QUARANTINE).select("seq", "entity_id"), [(0, 1), (0, 2)]
    )


def test_column_widths_are_configurable(spark, store):
    rooms_df, _ = make_feeds(spark, [(1, "Room #1000"), (2, "Room #10000")], [])
    assert collect_tuples(
        bulk.load_feeds(
            store, rooms_df, widths=ColumnWidths(room_name=10)
        ).rooms.select("room_id")
    ) == [(1,)]
    with pytest.raises(ValueError, match="width"):
        ColumnWidths(sex=-1)


def test_load_feeds_is_idempotent(store, data):
    first_load = bulk.load_feeds(store, data.room_feed, data.student_feed)
    second_load = bulk.load_feeds(store, data.room_feed, data.student_feed)
    assert (
        first_load.written["quarantine"]
        and not second_load.written
        and second_load.version == first_load.version
    )


def test_validates_small_batch_against_table_above_broadcast_threshold(
    spark, store, tmp_path
):
    store.import_tables(
        spark.range(50_000).selectExpr("id AS room_id", "'Room' AS room_name"),
        spark.range(50_000).selectExpr(
            "id AS student_id", *(f"NULL AS {column}" for column in STUDENT.columns[1:])
        ),
    )
    _, students_df = make_feeds(
        spark, [], [(5, "junk", 1), (60_000, None, 1), (60_001, None, 70_000)]
    )
    students_df.coalesce(1).write.parquet(str(tmp_path / "batch"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "5000"}):
        result = bulk.load_feeds(
            store, student_feed=spark.read.parquet(str(tmp_path / "batch"))
        )
    assert collect_tuples(
        result.students.where("seq IS NOT NULL").select("student_id")
    ) == [(60_000,)]
    assert collect_tuples(result.read(bulk.QUARANTINE).select("entity_id")) == [
        (60_001,)
    ]


def test_load_documents_quarantines_per_record_and_is_idempotent(store, data, odd_dir):
    rows = read_rows(odd_dir, "deliveries")
    result = bulk.load_documents(store, data.deliveries)
    quarantine_df = result.read(bulk.QUARANTINE).select(
        "entity", "entity_id", "delivery_id", "pos", "reasons"
    )
    assert_rows_equal(quarantine_df, ReferenceTables.of(odd_dir).load_records(rows))
    assert_rows_equal(
        result.read(bulk.UNREADABLE_DOCUMENTS).select(
            "delivery_id", "entity", "document"
        ),
        [
            (delivery_id, entity, text)
            for entity in KEYS
            for delivery_id, text, records in parse_delivery_documents(rows, entity)
            if records is None
        ],
    )
    assert not bulk.load_documents(store, data.deliveries).written


def test_strict_load_commits_when_only_skipped_duplicates_are_invalid(spark, store):
    feeds = make_feeds(
        spark, [(1, "Room"), (1, "x" * 10)], [(1, None, 1), (1, "junk", 9)]
    )
    result = bulk.load_feeds_strictly(store, *feeds)
    assert result.committed and result.violations.isEmpty()
    assert_rows_equal(
        result.tally, [("room", 0, 1, 1, 0, True, 1), ("student", 0, 1, 1, 0, True, 1)]
    )


def test_strict_load_aborts_and_reports_foreign_key_violation(spark, store):
    result = bulk.load_feeds_strictly(
        store, *make_feeds(spark, [(1, "Room")], [(1, None, 1), (2, None, 9)])
    )
    assert not result.committed and store.snapshot().version == 0
    assert collect_tuples(result.violations) == [
        ("student", 1, "room_id", 2, "unknown_room")
    ]


def test_summary_refresh_writes_only_affected_rooms_and_is_idempotent(
    store, data, odd_dir
):
    store.transact(ROOM_SUMMARY.refresh)
    bulk.load_feeds(store, data.room_feed, data.student_feed)
    affected_rooms = run_sql(
        odd_dir,
        f"{feeds_sql.WITH_BULK_LOAD} SELECT room_id FROM added_rooms "
        "UNION SELECT room_id FROM added_students WHERE room_id IS NOT NULL",
    )
    assert (
        store.transact(ROOM_SUMMARY.refresh).written["room_summary"]
        == affected_rooms.num_rows
    )
    assert not store.transact(ROOM_SUMMARY.refresh).written
