"""Tests for store initialization, commits, recovery and table clustering."""

import threading
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from roomledger.operators.reports import room_measures
from roomledger.plans import maintenance
from roomledger.plans.bulk import QUARANTINE, load_feeds
from roomledger.plans.maintenance import cluster_by_room, compact
from roomledger.runtime.folders import Folder, VersionedFolder, unique_name
from roomledger.runtime.parallel import parallel_map
from roomledger.schema import BIGINT, ROOM, ROOM_FEED, STUDENT, STUDENT_FEED, struct
from roomledger.store import ROOMS, STUDENTS, Load, Store, Table, snapshot
from tests.support import assert_rows_equal, create_df, room, collect_tuples


class SimulatedCrash(Exception):
    pass


def ids(store, table):
    """Return a table's sorted IDs, read through the catalog as a SQL user would."""
    return sorted(
        row[0] for row in store.spark.table(f"{store.namespace}.{table}").collect()
    )


def populate_store(store):
    """Import 40 rooms and 600 students, with about a third of the students in room 7."""
    spark = store.spark
    students = [
        (
            student_id,
            datetime(1990 + student_id % 17, 1, 1),
            "S",
            (7, student_id % 45, student_id % 41 or None)[student_id % 3],
            "MF"[student_id % 2],
        )
        for student_id in range(600)
    ]
    rooms = [(room_id, "Room") for room_id in range(40)]
    store.import_tables(
        create_df(spark, ROOM.schema, rooms), create_df(spark, STUDENT.schema, students)
    )


def list_data_files(root):
    return set(root.rglob("*.parquet"))


def list_skewed_room_files(clustered, tmp_path):
    (part,) = [part for part in clustered.marker.parts if part.crowded]
    return list_data_files(tmp_path / "store" / part.path)


def test_new_store_has_empty_rooms_and_students_tables(store):
    assert store.spark.catalog.databaseExists(store.namespace)
    assert (ids(store, "rooms"), ids(store, "students")) == ([], [])


def test_reopening_store_recreates_dropped_table_without_data_loss(spark, store):
    populate_store(store)
    spark.sql(f"DROP VIEW {store.namespace}.students")
    spark.sql(f"DROP TABLE {store.namespace}.students_v0")
    reopened_store = Store(spark, store.namespace)
    assert (
        len(ids(reopened_store, "rooms")),
        len(ids(reopened_store, "students")),
    ) == (40, 600)


def test_existing_store_is_readable_under_new_namespace(spark, store):
    populate_store(store)
    cluster_by_room(store)
    assert (
        len(ids(Store(spark, unique_name("other"), store.location), "students")) == 600
    )


def test_location_supports_spaces_and_quotes(spark, tmp_path):
    store = Store(spark, unique_name("test"), str(tmp_path / "it's a störe"))
    populate_store(store)
    assert cluster_by_room(store).per_room(room_measures).count() == 40
    assert len(ids(store, "students")) == 600


def test_rejects_invalid_namespace_and_conflicting_location(spark, store, tmp_path):
    with pytest.raises(ValueError, match="namespace"):
        Store(spark, "a; DROP DATABASE b")
    with pytest.raises(ValueError, match="already exists"):
        Store(spark, store.namespace, str(tmp_path / "elsewhere"))


def test_import_rejects_non_empty_target_table(store):
    populate_store(store)
    with pytest.raises(ValueError, match="already holds rows"):
        populate_store(store)


def test_failure_before_commit_rolls_back_load(spark, store, tmp_path):
    def append_then_crash(load):
        load.append(ROOMS, create_df(spark, ROOM.schema, [(1, "Room")]))
        raise SimulatedCrash

    with pytest.raises(SimulatedCrash):
        store.transact(append_then_crash)
    assert (store.snapshot().version, ids(store, "rooms")) == (0, [])
    assert not list_data_files(tmp_path)


def simulate_crash():
    raise SimulatedCrash


def test_commit_conflict_retries_against_latest_snapshot(spark, store, tmp_path):
    concurrent_store = Store(spark, store.namespace)
    room_counts = []

    def append_with_conflict(load):
        room_counts.append(load.rooms.count())
        new_rooms_df = create_df(spark, ROOM.schema, [(1, "late"), (2, "late")]).join(
            load.rooms, "room_id", "left_anti"
        )
        load.append(ROOMS, new_rooms_df)
        if len(room_counts) == 1:
            concurrent_store.import_tables(
                create_df(spark, ROOM.schema, [(1, "early")])
            )

    assert_rows_equal(
        store.transact(append_with_conflict).rooms.select(*ROOM.columns),
        [(1, "early"), (2, "late")],
    )
    assert room_counts == [0, 1]
    committed_dirs = {
        tmp_path / "store" / part.path for part in store.snapshot().parts_of(ROOMS)
    }
    assert {file.parent for file in list_data_files(tmp_path)} == committed_dirs


def test_concurrent_bulk_loads_insert_or_quarantine_each_record_once(spark, store):
    feed_df = create_df(
        spark, ROOM_FEED, [(1, None, 1, "Room"), (2, None, None, "Room")]
    )
    parallel_map(
        spark, lambda _: load_feeds(Store(spark, store.namespace), feed_df), range(3)
    )
    assert (ids(store, "rooms"), store.snapshot().read(QUARANTINE).count()) == ([1], 1)


def test_exactly_one_writer_publishes_each_version(spark, tmp_path):
    versions = VersionedFolder(Folder(spark, str(tmp_path)))
    barrier = threading.Barrier(6)

    def publish_versions(writer_id):
        published = []
        for version in range(1, 16):
            staging_folder = versions.draft()
            staging_folder.write_text("writer", str(writer_id))
            barrier.wait(timeout=60)
            if versions.publish(staging_folder, version):
                published.append((version, str(writer_id)))
        return published

    commits = sorted(
        commit
        for published in parallel_map(spark, publish_versions, range(6))
        for commit in published
    )
    assert commits == [
        (version, versions[version].read_text("writer")) for version in range(1, 16)
    ]


def test_commit_marker_lists_only_parts_from_its_own_load(spark, store):
    for room_id in range(3):
        store.transact(
            lambda load, rows=((room_id, None),): load.append(
                ROOMS, create_df(spark, ROOM.schema, rows)
            )
        )
    assert [
        len(marker.parts) for marker in Store(spark, store.namespace).snapshot().markers
    ] == [1, 1, 1]


def test_compaction_preserves_load_numbers_and_is_idempotent(spark, store):
    table = Table("events", struct(id=BIGINT))
    for event_id in (10, 20, 30):
        store.transact(
            lambda load, rows=((event_id,),): load.append(
                table, create_df(spark, table.schema, rows)
            )
        )
    compacted = compact(store, [table])
    assert len(compacted.parts_of(table)) == 1
    assert_rows_equal(compacted.read(table), [(10, 1), (20, 2), (30, 3)])
    assert_rows_equal(compacted.since(table, 2), [(30, 3)])
    assert compact(store, [table]).version == compacted.version
    with pytest.raises(ValueError, match="clustering"):
        compact(store, [STUDENTS])


def test_clustering_preserves_rows_and_sorts_each_file(store, tmp_path):
    populate_store(store)
    before = store.snapshot()
    old_files = list_data_files(tmp_path)
    after = cluster_by_room(store, 4)
    assert_rows_equal(after.students, before.students)
    assert_rows_equal(after.rooms, before.rooms)
    assert_rows_equal(store.spark.table(f"{store.namespace}.students"), before.students)
    for file in list_data_files(tmp_path / "store" / "data" / "students") - old_files:
        rows = collect_tuples(pq.ParquetFile(file).read(["room_id", "birthday", "sex"]))
        assert rows == sorted(rows, key=lambda row: (row[0] is not None, row))


def test_clustering_splits_skewed_room_across_files(store, tmp_path):
    populate_store(store)
    clustered = cluster_by_room(store, 4)
    assert clustered.layout.crowded_rooms == [7]
    assert (
        max(
            pq.ParquetFile(file).metadata.num_rows
            for file in list_skewed_room_files(clustered, tmp_path)
        )
        < 80
    )


def test_file_count_is_bounded_with_many_skewed_rooms(spark, store, tmp_path):
    students = [
        (student_id, None, "S", student_id % 12, "F") for student_id in range(2400)
    ]
    store.import_tables(students=create_df(spark, STUDENT.schema, students))
    clustered = cluster_by_room(store, 16)
    assert len(clustered.layout.crowded_rooms) == 12
    assert len(list_skewed_room_files(clustered, tmp_path)) <= 16 + 12


def test_clustering_is_idempotent(store, tmp_path):
    populate_store(store)
    version = cluster_by_room(store).version
    files_before = list_data_files(tmp_path)
    assert (cluster_by_room(store).version, list_data_files(tmp_path)) == (
        version,
        files_before,
    )


def test_interrupted_clustering_causes_no_data_loss(store, monkeypatch):
    populate_store(store)
    original_replace = Load.replace

    def crash_on_students(load, table, df):
        if table is STUDENTS:
            raise SimulatedCrash
        original_replace(load, table, df)

    monkeypatch.setattr(Load, "replace", crash_on_students)
    with pytest.raises(SimulatedCrash):
        cluster_by_room(store)
    assert store.snapshot().layout is None
    assert (len(ids(store, "rooms")), len(ids(store, "students"))) == (40, 600)


def make_large_feed(spark, num_rows, room_id_expr):
    columns = (
        "id AS seq",
        "NULL AS sent_at",
        "1000 + id AS student_id",
        "NULL AS birthday",
        "'S' AS student_name",
    )
    return (
        spark.range(num_rows)
        .selectExpr(*columns, f"{room_id_expr} AS room_id", "'F' AS sex")
        .to(STUDENT_FEED)
    )


def test_large_load_into_small_clustered_table_splits_newly_skewed_room(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(snapshot, "BYTES_PER_WRITE_TASK", 2**16)
    populate_store(store)
    cluster_by_room(store, 2)
    loaded = load_feeds(
        store, student_feed=make_large_feed(spark, 60_000, "if(id % 2 = 0, 3, id % 40)")
    )
    assert 3 in loaded.layout.crowded_rooms
    task_expr = "regexp_extract(input_file_name(), 'part-([0-9]+)') AS task"
    counts_by_task = collect_tuples(
        loaded.added(STUDENTS)
        .selectExpr(task_expr, "room_id = 3 AS hot")
        .groupBy("task", "hot")
        .count()
    )
    assert max(count for _, is_hot_key, count in counts_by_task if is_hot_key) < 10_000
    assert (
        sum(not is_hot_key for _, is_hot_key, _ in counts_by_task)
        > loaded.layout.buckets
    )
    assert_rows_equal(
        loaded.per_room(room_measures), room_measures(loaded.rooms, loaded.students)
    )


def test_clustering_detects_gradual_skew_and_rebuckets_oversized_buckets(
    spark, store, tmp_path, monkeypatch
):
    populate_store(store)
    cluster_by_room(store, 2)
    assert (
        3
        not in load_feeds(
            store, student_feed=make_large_feed(spark, 900, "3")
        ).layout.crowded_rooms
    )
    files_before = list_data_files(tmp_path)
    reclustered = cluster_by_room(store)
    assert (
        3 in reclustered.layout.crowded_rooms
        and list_data_files(tmp_path) == files_before
    )
    assert_rows_equal(
        reclustered.per_room(room_measures),
        room_measures(reclustered.rooms, reclustered.students),
    )
    monkeypatch.setattr(maintenance, "BYTES_PER_BUCKET", 2000)
    assert cluster_by_room(store).layout.buckets > 2
