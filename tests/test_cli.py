"""End-to-end CLI tests, from input files to exported reports."""

import json

import pyarrow.parquet as pq
import pytest

from roomledger.cli import EXIT_INPUT_REJECTED, main
from roomledger.operators.reports import REPORTS
from roomledger.plans.exports import export_tables
from roomledger.runtime.folders import unique_name
from roomledger.schema import ROOM_FEED, STUDENT_FEED
from tests.support import create_arrow_table, list_exported_files, room, make_student


@pytest.fixture
def run(spark, tmp_path):
    store_args = ["--namespace", unique_name("cli"), "--store", str(tmp_path / "store")]
    return lambda *args: main([*map(str, args), *store_args])


def write_input_files(input_dir, rooms, students):
    (input_dir / "rooms.json").write_text(json.dumps(rooms))
    (input_dir / "students.json").write_text(json.dumps(students))
    return (
        "--rooms",
        input_dir / "rooms.json",
        "--students",
        input_dir / "students.json",
    )


def read(spark, export_dir):
    return [
        record
        for file in list_exported_files(spark, export_dir)
        for record in json.loads(file.read_text())
    ]


def test_run_exports_all_reports_and_load_appends_new_records(spark, run, tmp_path):
    output_dir = tmp_path / "out"
    assert (
        run(
            "run",
            *write_input_files(tmp_path, [room(1)], [make_student(1, 1)]),
            "--out",
            output_dir,
            "--as-of",
            "2024-01-01",
        )
        == 0
    )
    assert {report_dir.name for report_dir in output_dir.iterdir()} == set(REPORTS)
    assert read(spark, output_dir / "min_avg_age_rooms") == [
        {"RoomID": 1, "AvgAge": 21}
    ]
    assert read(spark, output_dir / "gender_mismatch_rooms") == []

    assert (
        run(
            "load",
            *write_input_files(
                tmp_path, [], [make_student(1, 1), make_student(2, 1, sex="M")]
            ),
        )
        == 0
    )
    assert (
        run(
            "report",
            "--query",
            "rooms_students_count",
            "--format",
            "JSON",
            "--out",
            output_dir,
        )
        == 0
    )
    assert read(spark, output_dir / "rooms_students_count") == [
        {"RoomID": 1, "StudentsCount": 2}
    ]


def test_run_on_database_loads_files_and_exports_reports(spark, run, tmp_path):
    url = f"jdbc:derby:memory:{unique_name('cli')};create=true"
    input_args = write_input_files(
        tmp_path, [room(1)], [make_student(1, 1), make_student(2, 1, sex="M")]
    )
    assert (
        run("run-on-database", "--url", url, *input_args, "--out", tmp_path / "out")
        == 0
    )
    assert read(spark, tmp_path / "out" / "gender_mismatch_rooms") == [{"RoomID": 1}]


def test_rejected_delivery_can_be_dumped_repaired_and_reloaded(spark, run, tmp_path):
    assert (
        run("load", *write_input_files(tmp_path, [], [make_student(1, 7)]))
        == EXIT_INPUT_REJECTED
    )
    run("export", "delivery_log", "--out", tmp_path / "log")
    assert [entry["reasons"] for entry in read(spark, tmp_path / "log")] == [
        "room:unknown_room"
    ]

    repair_dir = tmp_path / "repair"
    run("dump", "--voided", "--out", repair_dir)
    (repair_dir / "rooms" / "1.json").write_text(json.dumps([room(7)]))
    assert (
        run(
            "load",
            "--retry",
            "--rooms",
            repair_dir / "rooms",
            "--students",
            repair_dir / "students",
        )
        == 0
    )


def test_restore_handles_unequal_file_counts_and_inserts_only_new_ids(
    spark, run, tmp_path, capsys
):
    def export_and_restore(room_count, student_count):
        rooms_df = spark.range(room_count, numPartitions=1).selectExpr(
            "id AS room_id", "'Room' AS room_name"
        )
        students_df = spark.range(student_count, numPartitions=4).selectExpr(
            "id AS student_id",
            "string(NULL) AS birthday",
            "'S' AS student_name",
            "id % 400 AS room_id",
            "'F' AS sex",
        )
        export_tables(rooms_df, students_df, str(tmp_path / "dump"))
        assert [
            len(list_exported_files(spark, tmp_path / "dump" / table))
            for table in ("rooms", "students")
        ] == [1, 4]
        assert run("restore", "--dump", tmp_path / "dump") == 0
        return json.loads(capsys.readouterr().out)["rows_written"]

    assert export_and_restore(400, 1600) == {"rooms": 400, "students": 1600}
    assert export_and_restore(401, 1610) == {"rooms": 1, "students": 10}


def test_set_up_database_copies_stored_rows(run, tmp_path, capsys):
    run("load", *write_input_files(tmp_path, [room(1)], [make_student(1, 1)]))
    assert (
        run(
            "set-up-database",
            "--url",
            f"jdbc:derby:memory:{unique_name('cli')}",
            "--out",
            tmp_path / "sql",
        )
        == 0
    )
    assert capsys.readouterr().out.count("copied") == 2


def test_load_by_record_treats_each_file_pair_as_separate_delivery(
    spark, run, tmp_path
):
    for load_number in (1, 2):
        assert (
            run(
                "load",
                "--by-record",
                *write_input_files(tmp_path, {"no array": load_number}, []),
            )
            == 0
        )
    assert run("compact") == 0
    run("export", "unreadable_documents", "--out", tmp_path / "kept")
    assert sorted(
        json.loads(entry["document"])["no array"]
        for entry in read(spark, tmp_path / "kept")
    ) == [1, 2]


def test_stream_processes_available_files_and_refreshes_derived_table(
    spark, run, tmp_path
):
    inbox_dir = tmp_path / "inbox"
    rooms_path = tmp_path / "rooms.parquet"
    inbox_dir.mkdir()
    pq.write_table(create_arrow_table(ROOM_FEED, [(1, None, 5, "Room")]), rooms_path)
    pq.write_table(
        create_arrow_table(
            STUDENT_FEED, [(seq, None, 9, None, "S", 5, "F") for seq in (1, 2)]
        ),
        inbox_dir / "a.parquet",
    )
    assert run("load-feeds", "--room-feed", rooms_path) == 0
    assert run("stream", "students", "--inbox", inbox_dir, "--follow", "occupancy") == 0
    run("export", "room_occupancy", "--out", tmp_path / "out")
    assert [
        (entry["room_id"], entry["students_count"])
        for entry in read(spark, tmp_path / "out")
    ] == [(5, 1)]


def test_partially_invalid_feed_loads_after_import_unless_all_or_nothing(
    run, sample_dir, capsys
):
    feed_args = "--room-feed", f"{sample_dir}/room_feed.parquet"
    assert (
        run(
            "import",
            "--rooms",
            f"{sample_dir}/rooms.parquet",
            "--students",
            f"{sample_dir}/students.parquet",
        )
        == 0
    )
    assert run("load-feeds", *feed_args, "--all-or-nothing") == EXIT_INPUT_REJECTED
    assert "too_long" in capsys.readouterr().out
    assert run("load-feeds", *feed_args) == 0
    assert run("cluster", "--buckets", 2) == 0
    assert "INTO 2 BUCKETS" in capsys.readouterr().out


@pytest.mark.parametrize(
    "argument",
    [("--format", "csv"), ("--limit", "-1"), ("--limit", "2.5"), ("--query", "oldest")],
)
def test_rejects_invalid_arguments_before_creating_files(run, tmp_path, argument):
    with pytest.raises(SystemExit):
        run("report", "--out", tmp_path / "out", *argument)
    assert not list(tmp_path.iterdir())
