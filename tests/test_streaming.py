"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

from datetime import date, datetime, timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from roomledger.plans import summaries
from roomledger.plans.bulk import QUARANTINE, load_feeds
from roomledger.plans.maintenance import compact
from roomledger.queries import feeds_sql
from roomledger.runtime.folders import unique_name
from roomledger.schema import ROOM, ROOM_FEED, STUDENT, STUDENT_FEED
from roomledger.sources.dataset import Dataset
from roomledger.store import Store
from roomledger.streaming import loads, monitors
from roomledger.streaming.batches import read_parquet_stream
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    create_df,
    read_rows,
    collect_tuples,
)

NOON = datetime(2023, 8, 1, 12)


class FileStreamSource:
    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self.folder = folder
        self.schema = schema
        self.stream = read_parquet_stream(spark, folder, schema)

    def send(self, rows):
        pq.write_table(
            create_arrow_table(self.schema, rows),
            self.folder / f"{unique_name('wave')}.parquet",
        )


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "students", STUDENT_FEED)


@pytest.fixture(params=["small tables", "large tables"])
def any_join(request):
    if request.param == "large tables":
        request.getfixturevalue("without_broadcast")


@pytest.fixture
def crash_after_commit(monkeypatch):
    """Return a runner that fails a stream after the store commits a batch but before Spark checkpoints it."""
    original_transact = Store.transact

    def transact_then_crash(store, *steps):
        load = original_transact(store, *steps)
        if store.spark.sparkContext.getLocalProperty("sql.streaming.queryId"):
            raise ConnectionError("stopped on purpose")
        return load

    def run_until_crash(start_query):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped on purpose"
        ):
            patch.setattr(Store, "transact", transact_then_crash)
            start_query().awaitTermination()

    return run_until_crash


def make_feed_record(
    seq, student_id=None, room_id=None, sent_at=NOON, birthday=None, sex="F"
):
    return (seq, sent_at, student_id, birthday, "S", room_id, sex)


def test_streamed_students_and_derived_tables_match_bulk_load(
    spark, store, inbox, odd_dir, crash_after_commit
):
    data = Dataset(spark, odd_dir)
    store.import_tables(data.rooms, data.students)
    load_feeds(store, data.room_feed)
    refresh_steps = [
        summaries.ROOM_OCCUPANCY.refresh,
        partial(summaries.refresh_age_rankings, as_of=date(2024, 1, 1)),
    ]
    start_query = partial(loads.stream_students, store, inbox.stream, refresh_steps)

    rows = read_rows(odd_dir, "student_feed")
    inbox.send([row for row in rows if row[0] < 900])
    crash_after_commit(start_query)
    for end_seq in (2000, 3000):
        inbox.send([row for row in rows if row[0] < end_seq])
        start_query().awaitTermination()

    snapshot = store.snapshot()
    reports_subquery = f"({feeds_sql.REPORTS_AFTER_LOAD})"
    for actual_df, sql in (
        (
            snapshot.students.selectExpr(*STUDENT.columns, "seq AS source_seq"),
            feeds_sql.LOADED_STUDENTS,
        ),
        (
            snapshot.read(QUARANTINE).select("entity", "seq", "entity_id", "reasons"),
            feeds_sql.QUARANTINED_FEED_RECORDS,
        ),
        (
            snapshot.read(summaries.AGE_RANKINGS).drop("load_no"),
            f"FROM {reports_subquery} WHERE place IS NOT NULL",
        ),
        (
            summaries.ROOM_OCCUPANCY.read(snapshot).selectExpr(
                "room_id", "students_count AS measure"
            ),
            f"SELECT room_id, measure FROM {reports_subquery} WHERE report = 'rooms_students_count'",
        ),
    ):
        assert_matches_sql(actual_df, odd_dir, sql)


def test_evicted_room_can_reenter_top_k_ranking(spark, store, inbox):
    store.import_tables(create_df(spark, ROOM.schema, [(1, None), (2, None)]))
    refresh_steps = [partial(summaries.refresh_age_rankings, limit=1)]
    top_room_ids = []
    for seq, (room_id, birthday) in enumerate(
        [(1, "2000-01-01"), (2, "2004-01-01"), (2, "1980-01-01")]
    ):
        inbox.send([make_feed_record(seq, seq, room_id, birthday=birthday)])
        loads.stream_students(store, inbox.stream, refresh_steps).awaitTermination()
        top_room_ids.append(
            store.snapshot()
            .read(summaries.AGE_RANKINGS)
            .where("report LIKE 'min%'")
            .first()
            .room_id
        )
    assert top_room_ids == [1, 2, 1]


def test_alert_is_emitted_once_when_room_becomes_mixed(
    spark, store, inbox, crash_after_commit
):
    residents = [
        (100, None, "S", 1, "M"),
        (101, None, "S", 2, "M"),
        (102, None, "S", 2, "F"),
    ]
    rooms = [(room_id, None) for room_id in range(5)]
    store.import_tables(
        create_df(spark, ROOM.schema, rooms),
        create_df(spark, STUDENT.schema, residents),
    )
    start_query = partial(
        loads.stream_students,
        store,
        inbox.stream,
        [summaries.refresh_mixed_room_alerts],
    )

    def send_students(first_seq, records):
        inbox.send(
            [
                make_feed_record(seq, 50 - seq, room_id, sex=sex)
                for seq, (room_id, sex) in enumerate(records, first_seq)
            ]
        )

    def read_alerts():
        return sorted(
            collect_tuples(
                store.snapshot().read(summaries.MIXED_ROOM_ALERTS).drop("load_no")
            )
        )

    send_students(
        0,
        [
            (1, "m"),
            (1, None),
            (1, "f"),
            (1, "X"),
            (2, "X"),
            (3, "F"),
            (None, "F"),
            (None, "M"),
            (4, ""),
            (4, " "),
        ],
    )
    crash_after_commit(start_query)
    assert read_alerts() == [(1, 2, 48, "f")]
    assert compact(store, [summaries.ROOM_SEXES]).written
    send_students(20, [(1, "U"), (3, "f"), (3, " "), (3, "M"), (0, "M"), (0, "F")])
    start_query().awaitTermination()
    assert read_alerts() == [(0, 25, 25, "F"), (1, 2, 48, "f"), (3, 22, 28, " ")]


@pytest.mark.usefixtures("any_join")
def test_hourly_intake_counts_late_records_and_ignores_duplicates(
    spark, store, inbox, crash_after_commit
):
    store.import_tables(
        students=create_df(spark, STUDENT.schema, [(7, None, None, None, None)])
    )
    start_query = partial(monitors.stream_hourly_intake, store, inbox.stream)
    dst_gap_hour = datetime(2023, 3, 12, 2)
    first_batch = [
        make_feed_record(1, 7),
        make_feed_record(1, 7),
        make_feed_record(2, 7, sex="MF"),
        make_feed_record(3, 8, sent_at=None),
    ]
    inbox.send(first_batch)
    crash_after_commit(start_query)
    inbox.send(
        [
            *first_batch,
            make_feed_record(4, None),
            make_feed_record(
                5, 9, sent_at=dst_gap_hour + timedelta(seconds=3599.999999)
            ),
        ]
    )
    start_query().awaitTermination()
    hourly_df = monitors.hourly_intake(store.snapshot())
    assert_rows_equal(hourly_df, [(NOON, 3, 2, 2), (dst_gap_hour, 1, 0, 0)])


@pytest.mark.usefixtures("any_join")
def test_room_waits_use_earliest_room_event_even_if_it_arrives_late(
    spark, store, inbox, tmp_path, crash_after_commit
):
    store.import_tables(create_df(spark, ROOM.schema, [(0, None)]))
    room_source = FileStreamSource(spark, tmp_path / "rooms", ROOM_FEED)
    start_query = partial(
        monitors.stream_room_waits, store, room_source.stream, inbox.stream
    )

    def send_rooms(*room_delays):
        room_source.send(
            [
                (int(delay), NOON + timedelta(seconds=delay), room_id, None)
                for room_id, delay in room_delays
            ]
        )

    students = [make_feed_record(room_id, None, room_id) for room_id in range(7)] + [
        make_feed_record(7, 1, None),
        make_feed_record(8, 1, 1, None),
    ]
    inbox.send(students)
    send_rooms((1, 0), (2, 500), (3, 900), (4, 86400), (5, 86400.000001))
    crash_after_commit(start_query)
    assert collect_tuples(
        store.snapshot().read(monitors.ROOM_WAITS).select("seq", "status")
    ) == [(1, "ready")]

    inbox.send(students)
    send_rooms((2, -1), (3, 60.9), (4, 90000))
    start_query().awaitTermination()
    assert not any(marker.replaced for marker in store.snapshot().markers)
    monitors.finalize_room_waits(store)
    waits_df = monitors.finalize_room_waits(store).read(monitors.ROOM_WAITS)
    assert sorted(collect_tuples(waits_df.select("seq", "status", "wait_seconds"))) == [
        (1, "ready", 0),
        (2, "ready", 0),
        (3, "waited", 60),
        (4, "waited", 86400),
        (5, "expired", None),
        (6, "expired", None),
    ]
