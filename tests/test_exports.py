"""Tests for exported files, parsed with the standard library's JSON and XML parsers."""

import json
from datetime import date, datetime
from xml.etree import ElementTree

import pytest

from roomledger.operators.ordering import TOP_K_ROWS
from roomledger.operators.reports import MIN_AVG_AGE_REPORT, room_measures
from roomledger.plans import exports
from roomledger.plans.backups import restore_tables
from roomledger.plans.bulk import QUARANTINE
from roomledger.queries import reports_sql
from roomledger.schema import ROOM, STUDENT, ColumnWidths
from roomledger.sinks.documents import (
    export,
    export_json,
    export_xml,
    get_latest_export_path,
)
from roomledger.sources.dataset import Dataset
from tests.support import (
    assert_rows_equal,
    list_exported_files,
    run_sql,
    settings,
    collect_tuples,
)


def objects(spark, folder):
    return [
        record
        for file in list_exported_files(spark, folder)
        for record in json.loads(file.read_text())
    ]


def elements(spark, folder):
    roots = [
        ElementTree.parse(file).getroot() for file in list_exported_files(spark, folder)
    ]
    assert {root.tag for root in roots} == {"Records"}
    return [
        {child.tag: child.text for child in row}
        for root in roots
        for row in root.findall("Data")
    ]


@pytest.fixture
def data(spark, odd_dir):
    return Dataset(spark, odd_dir)


@pytest.fixture
def row(spark):
    return spark.sql(
        "SELECT 4 AS RoomID, int(NULL) AS AvgAge, TIMESTAMP_NTZ'2021-03-14 02:30:00.5' AS At"
    )


def test_json_export_preserves_column_order_and_nulls(spark, tmp_path, row):
    export(row, str(tmp_path), "JSON")
    (record,) = objects(spark, tmp_path)
    assert list(record.items()) == [
        ("RoomID", 4),
        ("AvgAge", None),
        ("At", "2021-03-14T02:30:00.500000"),
    ]


def test_xml_export_indents_two_spaces_and_writes_null_as_none(spark, tmp_path, row):
    export(row, str(tmp_path), "Xml")
    (file,) = list_exported_files(spark, tmp_path)
    assert file.read_text().splitlines()[1:] == [
        "<Records>",
        "  <Data>",
        "    <RoomID>4</RoomID>",
        "    <AvgAge>None</AvgAge>",
        f"    <At>{datetime(2021, 3, 14, 2, 30, 0, 500000)}</At>",
        "  </Data>",
        "</Records>",
    ]


@pytest.mark.parametrize(("out_format", "read"), [("json", objects), ("xml", elements)])
def test_empty_export_is_valid_and_replaces_previous_export(
    spark, tmp_path, row, out_format, read
):
    export(row, str(tmp_path), out_format)
    export(row.limit(0), str(tmp_path), out_format)
    assert [file.suffix for file in list_exported_files(spark, tmp_path)] == [
        f".{out_format}"
    ]
    assert read(spark, tmp_path) == []
    assert list(tmp_path.rglob("part-*")) == list_exported_files(spark, tmp_path)


def test_export_from_another_run_is_superseded_but_not_deleted(spark, tmp_path, row):
    previous_file = tmp_path / "v00000001" / "part-00000000.json"
    previous_file.parent.mkdir()
    previous_file.write_text("[]")
    export(row, str(tmp_path), "json")
    assert previous_file.exists() and len(objects(spark, tmp_path)) == 1


def test_failed_export_raises_and_leaves_folder_unchanged(spark, tmp_path, row):
    (tmp_path / "notes.txt").write_text("not ours")
    export(row, str(tmp_path), "xml")
    paths_before = set(tmp_path.rglob("*"))
    with pytest.raises(Exception, match="Invalid white space character"):
        export(spark.sql("SELECT chr(7) AS Name"), str(tmp_path), "xml")
    assert set(tmp_path.rglob("*")) == paths_before


@pytest.mark.parametrize("out_format", ["csv", "json ", "", None])
def test_export_rejects_unsupported_formats(tmp_path, row, out_format):
    with pytest.raises(ValueError, match="unsupported format"):
        export(row, str(tmp_path), out_format)


def test_json_export_splits_files_by_size_and_preserves_order(spark, tmp_path):
    df = spark.range(25_000, numPartitions=2).selectExpr(
        "id", "repeat('é', if(id = 77, 30000, id % 9)) AS text"
    )
    export_json(df, str(tmp_path), file_bytes=40_000)
    assert [record["id"] for record in objects(spark, tmp_path)] == list(range(25_000))
    (oversized_file,) = [
        file
        for file in list_exported_files(spark, tmp_path)
        if file.stat().st_size > 40_000
    ]
    assert len(json.loads(oversized_file.read_text())) == 1


def test_xml_export_splits_files_by_row_count_and_preserves_order(spark, tmp_path):
    export_xml(spark.range(250, numPartitions=2), str(tmp_path), file_rows=50)
    assert len(list_exported_files(spark, tmp_path)) == 6
    assert elements(spark, tmp_path) == [{"id": str(row_id)} for row_id in range(250)]


def test_age_report_exports_single_file_in_rank_order(spark, tmp_path, data, odd_dir):
    exports.export_reports(
        room_measures(data.rooms, data.students),
        str(tmp_path),
        "xml",
        as_of=date(2024, 1, 1),
    )
    ranked_rows = collect_tuples(
        run_sql(odd_dir, f"{reports_sql.MIN_AVG_AGE_ROOMS} ORDER BY place")
    )
    folder = tmp_path / "min_avg_age_rooms"
    assert len(list_exported_files(spark, folder)) == 1
    assert elements(spark, folder) == [
        {"RoomID": str(room_id), "AvgAge": str(age)} for room_id, age, _ in ranked_rows
    ]


@pytest.mark.parametrize("limit", [5, TOP_K_ROWS + 1, 300_000])
@pytest.mark.parametrize(("out_format", "read"), [("json", objects), ("xml", elements)])
def test_age_report_exports_single_file_for_any_limit(
    spark, tmp_path, limit, out_format, read
):
    rooms_df = spark.range(limit + 500).selectExpr(
        "id AS room_id", "'Room' AS room_name"
    )
    students_df = rooms_df.selectExpr(
        "room_id", "make_date(1950 + room_id % 70, 1, 1) AS birthday", "'F' AS sex"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        exports.export_reports(
            room_measures(rooms_df, students_df),
            str(tmp_path),
            out_format,
            [MIN_AVG_AGE_REPORT],
            limit,
        )
    ranked_ids = sorted(
        range(limit + 500), key=lambda room_id: (-(room_id % 70), room_id)
    )
    assert len(list_exported_files(spark, tmp_path / MIN_AVG_AGE_REPORT)) == 1
    assert [
        int(record["RoomID"]) for record in read(spark, tmp_path / MIN_AVG_AGE_REPORT)
    ] == ranked_ids[:limit]


def test_exports_only_accepted_requests_in_requested_format(spark, tmp_path, data):
    results_df = exports.process_report_requests(
        data.report_requests, room_measures(data.rooms, data.students), str(tmp_path)
    )
    completed_rows = collect_tuples(
        results_df.where("status = 'done'")
        .orderBy("place", "room_id")
        .select("request_id", "room_id", "place")
    )
    formats = dict(
        collect_tuples(data.report_requests.select("request_id", "out_format"))
    )
    assert {folder.name for folder in tmp_path.iterdir()} == {
        f"request_{request_id}" for request_id, *_ in completed_rows
    }
    for request_id in {request_id for request_id, *_ in completed_rows}:
        read = objects if formats[request_id].lower() == "json" else elements
        exported_ids = [
            int(record["RoomID"])
            for record in read(spark, tmp_path / f"request_{request_id}")
        ]
        expected = [
            (room_id, rank)
            for row_request_id, room_id, rank in completed_rows
            if row_request_id == request_id and room_id is not None
        ]
        assert (
            exported_ids if expected and expected[0][1] else sorted(exported_ids)
        ) == [room_id for room_id, _ in expected]


@pytest.mark.parametrize("lines", [False, True])
def test_exported_tables_round_trip_except_for_orphan_students(
    spark, store, tmp_path, data, lines
):
    exports.export_tables(data.rooms, data.students, str(tmp_path / "dump"), lines)
    restored = restore_tables(store, str(tmp_path / "dump"), ColumnWidths(99, 99, 99))
    assert_rows_equal(restored.rooms.select(*ROOM.columns), data.rooms)
    orphans_df = data.students.where("room_id IS NOT NULL").join(
        data.rooms, "room_id", "left_anti"
    )
    assert_rows_equal(
        restored.students.select(*STUDENT.columns),
        data.students.join(orphans_df, "student_id", "left_anti"),
    )
    assert_rows_equal(
        restored.read(QUARANTINE).select("entity_id", "reasons"),
        orphans_df.selectExpr("student_id", "'room:unknown_room'"),
    )

    (file,) = list_exported_files(spark, tmp_path / "dump" / "students")
    records = (
        map(json.loads, file.read_bytes().splitlines())
        if lines
        else json.loads(file.read_text())
    )
    assert {tuple(record) for record in records} == {
        ("birthday", "id", "name", "room", "sex")
    }


@pytest.mark.parametrize("lines", [False, True])
def test_restore_from_corrupt_dump_raises_and_commits_nothing(
    spark, store, tmp_path, data, lines
):
    exports.export_tables(data.rooms, data.students, str(tmp_path / "dump"), lines)
    # Simulate corruption by adding a part file with truncated JSON.
    list_exported_files(spark, tmp_path / "dump" / "students")[0].with_stem(
        "part-99"
    ).write_text('[{"id": 1')
    with pytest.raises(ValueError, match="part-99.* is damaged"):
        restore_tables(store, str(tmp_path / "dump"))
    assert store.snapshot().version == 0


def test_get_latest_export_path_raises_when_no_export_exists(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        get_latest_export_path(spark, str(tmp_path))
