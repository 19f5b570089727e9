"""Load room and student records into a store, and export reports on them."""

from __future__ import annotations

import argparse
import json
import logging
import re
import sys
from collections.abc import Sequence
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roomledger.operators.relational import empty_dataframe
from roomledger.operators.reports import DEFAULT_LIMIT, REPORTS
from roomledger.plans import (
    backups,
    bulk,
    database,
    deliveries,
    end_to_end,
    exports,
    summaries,
)
from roomledger.plans.maintenance import cluster_by_room, compact
from roomledger.schema import (
    DEFAULT_WIDTHS,
    DELIVERIES,
    ROOM_FEED,
    STUDENT_FEED,
    ColumnWidths,
)
from roomledger.sinks.documents import FORMATS, export
from roomledger.sinks.files import write_delivery_files
from roomledger.sources.database import Database
from roomledger.store import ROOMS, STUDENTS, Load, Snapshot, Store
from roomledger.streaming import loads, monitors
from roomledger.streaming.batches import read_parquet_stream

# Exit code for voided or rejected input. All other failures raise an exception.
EXIT_INPUT_REJECTED = 3

_AUXILIARY_TABLES = (
    deliveries.DELIVERY_LOG,
    deliveries.HELD_DELIVERIES,
    deliveries.VOIDED_DOCUMENTS,
    bulk.QUARANTINE,
    bulk.UNREADABLE_DOCUMENTS,
    summaries.ROOM_OCCUPANCY.table,
    summaries.ROOM_AGES.table,
    summaries.ROOM_SUMMARY.table,
    summaries.ROOM_SEXES,
    summaries.AGE_RANKINGS,
    summaries.MIXED_ROOM_ALERTS,
    monitors.HOURLY_INTAKE,
    monitors.COUNTED_RECORDS,
    monitors.ROOM_ANNOUNCEMENTS,
    monitors.EARLY_STUDENTS,
    monitors.ROOM_WAITS,
)
# Reader for each exportable table. Tables that store deltas or multiple status rows are aggregated on read.
_READERS = {
    **{
        table.name: partial(Snapshot.read, table=table)
        for table in (ROOMS, STUDENTS, *_AUXILIARY_TABLES)
    },
    **{
        view.name: view.read
        for view in (
            summaries.ROOM_OCCUPANCY,
            summaries.ROOM_AGES,
            summaries.ROOM_SUMMARY,
        )
    },
    deliveries.DELIVERY_LOG.name: deliveries.delivery_log,
    monitors.HOURLY_INTAKE.name: monitors.hourly_intake,
}
_REFRESH_CALLBACKS = {
    "occupancy": summaries.ROOM_OCCUPANCY.refresh,
    "summary": summaries.ROOM_SUMMARY.refresh,
    "rankings": summaries.refresh_age_rankings,
    "alerts": summaries.refresh_mixed_room_alerts,
}


def _non_negative_int(text: str) -> int:
    if not re.fullmatch(exports.LIMIT_PATTERN, text):
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a whole number of up to nine digits"
        )
    return int(text)


def _widths_from_args(args: argparse.Namespace) -> ColumnWidths:
    return ColumnWidths(args.room_name_width, args.student_name_width, args.sex_width)


def _output_from_args(args: argparse.Namespace) -> end_to_end.ReportConfig:
    return end_to_end.ReportConfig(
        args.out, args.format, args.as_of, args.limit, args.query or REPORTS
    )


def _database_from_args(store: Store, args: argparse.Namespace) -> Database:
    return Database(
        store.spark,
        args.url,
        json.loads(Path(args.properties).read_text()) if args.properties else {},
    )


def _print_load_result(load: Load) -> None:
    print(json.dumps({"version": load.version, "rows_written": load.written}))


def _report_voided_since(store: Store, version: int) -> int:
    log_df = store.snapshot().since(deliveries.DELIVERY_LOG, version)
    if not (voided_count := log_df.where("status != 'loaded'").count()):
        return 0
    print(
        f"voided deliveries: {voided_count}; the table delivery_log says why",
        file=sys.stderr,
    )
    return EXIT_INPUT_REJECTED


def _run(store: Store, args: argparse.Namespace) -> int:
    """Load JSON files, cluster the tables and export the reports."""
    start_version = store.snapshot().version
    end_to_end.load_files_and_report(
        store,
        args.rooms,
        args.students,
        _output_from_args(args),
        _widths_from_args(args),
    )
    return _report_voided_since(store, start_version)


def _run_on_database(store: Store, args: argparse.Namespace) -> int:
    """Load JSON files into an SQL database and export its reports, using the store as the journal."""
    target_db = _database_from_args(store, args)
    report_config = _output_from_args(args)
    start_version = store.snapshot().version
    input_deliveries = end_to_end.deliveries_at(store, args.rooms, args.students)
    database.load_deliveries_into_database(
        target_db, input_deliveries, store, _widths_from_args(args)
    )
    report_config.export(database.database_measures(target_db))
    return _report_voided_since(store, start_version)


def _set_up_database(store: Store, args: argparse.Namespace) -> None:
    """Create the tables, keys and indexes in an SQL database and populate it from the store."""
    snapshot = store.snapshot()
    result_df = database.set_up_database(
        _database_from_args(store, args),
        snapshot.rooms,
        snapshot.students,
        args.out,
        _widths_from_args(args),
    )
    result_df.groupBy("entity", "status").count().show()


def _load(store: Store, args: argparse.Namespace) -> int:
    """Load JSON files."""
    start_version = store.snapshot().version
    input_deliveries = end_to_end.deliveries_at(store, args.rooms, args.students)
    load_fn = (
        bulk.load_documents
        if args.by_record
        else partial(deliveries.load_deliveries, retry=args.retry)
    )
    _print_load_result(load_fn(store, input_deliveries, _widths_from_args(args)))
    return _report_voided_since(store, start_version)


def _load_feeds(store: Store, args: argparse.Namespace) -> int | None:
    """Load records from Parquet feeds."""

    def read_feed(path: str | None, schema: StructType) -> DataFrame:
        return (
            store.spark.read.schema(schema).parquet(path)
            if path
            else empty_dataframe(store.spark, schema)
        )

    feeds = read_feed(args.room_feed, ROOM_FEED), read_feed(
        args.student_feed, STUDENT_FEED
    )
    if not args.all_or_nothing:
        return _print_load_result(
            bulk.load_feeds(store, *feeds, _widths_from_args(args))
        )
    result = bulk.load_feeds_strictly(store, *feeds, _widths_from_args(args))
    result.tally.show()
    if not result.committed:
        result.violations.groupBy("entity", "field", "fault").count().show()
    return None if result.committed else EXIT_INPUT_REJECTED


def _import(store: Store, args: argparse.Namespace) -> None:
    """Import Parquet tables into an empty store without validation."""
    _print_load_result(
        store.import_tables(
            store.spark.read.parquet(args.rooms),
            store.spark.read.parquet(args.students),
        )
    )


def _report(store: Store, args: argparse.Namespace) -> None:
    """Export reports on the stored tables."""
    end_to_end.export_snapshot_reports(store.snapshot(), _output_from_args(args))


def _cluster(store: Store, args: argparse.Namespace) -> None:
    """Cluster the tables by room and print their DDL."""
    load = cluster_by_room(store, args.buckets, args.rebuild)
    for table in (ROOMS, STUDENTS):
        print(f"{load.catalog.create_statement(table, load.layout)};")


def _compact(store: Store, args: argparse.Namespace) -> None:
    """Compact small load directories in all tables except rooms and students."""
    _print_load_result(compact(store, _AUXILIARY_TABLES))


def _export(store: Store, args: argparse.Namespace) -> None:
    """Export a stored table, such as the delivery log or the quarantine."""
    print(export(_READERS[args.table](store.snapshot()), args.out, args.format))


def _dump(store: Store, args: argparse.Namespace) -> None:
    """Write both tables as JSON files for `restore`, or the voided deliveries for repair and `load --retry`."""
    snapshot = store.snapshot()
    if args.voided:
        folders = write_delivery_files(deliveries.awaiting_repair(snapshot), args.out)
    else:
        folders = exports.export_tables(
            snapshot.rooms, snapshot.students, args.out, args.lines
        )
    print(*folders, sep="\n")


def _restore(store: Store, args: argparse.Namespace) -> int | None:
    """Restore rooms and students from a dump, skipping those already stored."""
    _print_load_result(
        load := backups.restore_tables(store, args.dump, _widths_from_args(args))
    )
    return EXIT_INPUT_REJECTED if load.written[bulk.QUARANTINE.name] else None


def _stream(store: Store, args: argparse.Namespace) -> None:
    """Load Parquet files as they arrive in an inbox directory."""
    options = {"widths": _widths_from_args(args), "interval": args.interval}
    if args.kind == "deliveries":
        query = loads.stream_deliveries(
            store, read_parquet_stream(store.spark, args.inbox, DELIVERIES), **options
        )
    else:
        callbacks = [_REFRESH_CALLBACKS[name] for name in args.follow]
        query = loads.stream_students(
            store,
            read_parquet_stream(store.spark, args.inbox, STUDENT_FEED),
            callbacks,
            **options,
        )
    query.awaitTermination()


def _parser() -> argparse.ArgumentParser:
    store_opts, jdbc_opts, file_opts, width_opts, output_opts, report_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    store_opts.add_argument(
        "--namespace",
        default="housing",
        help="the catalog namespace (default: housing)",
    )
    store_opts.add_argument(
        "--store",
        help="the store's folder (default: the namespace's folder in Spark's warehouse)",
    )
    jdbc_opts.add_argument("--url", required=True, help="a JDBC URL")
    jdbc_opts.add_argument(
        "--properties",
        help="a JSON file of connection properties, such as user and password",
    )
    file_opts.add_argument(
        "--rooms", required=True, help="a file, or a folder of files"
    )
    file_opts.add_argument(
        "--students", required=True, help="a file, or a folder of files"
    )
    for column, width in vars(DEFAULT_WIDTHS).items():
        width_opts.add_argument(
            f"--{column.replace('_', '-')}-width",
            type=_non_negative_int,
            default=width,
            metavar="N",
        )
    output_opts.add_argument("--out", required=True, help="the folder to export to")
    output_opts.add_argument(
        "--format", type=str.lower, choices=FORMATS, default="json"
    )
    report_opts.add_argument(
        "--query",
        action="append",
        choices=REPORTS,
        help="a report to export (default: all)",
    )
    report_opts.add_argument(
        "--limit",
        type=_non_negative_int,
        default=DEFAULT_LIMIT,
        help="rooms in each age report",
    )
    report_opts.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="the day to count ages to (default: today)",
    )

    parser = argparse.ArgumentParser(prog="roomledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action, *parent_parsers: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            parents=[store_opts, *parent_parsers],
            help=action.__doc__,
            description=action.__doc__,
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command("run", _run, file_opts, width_opts, output_opts, report_opts)
    add_command(
        "run-on-database",
        _run_on_database,
        jdbc_opts,
        file_opts,
        width_opts,
        output_opts,
        report_opts,
    )
    setup_parser = add_command(
        "set-up-database", _set_up_database, jdbc_opts, width_opts
    )
    setup_parser.add_argument(
        "--out", required=True, help="the folder for the SQL of the indexes"
    )
    load_mode = add_command(
        "load", _load, file_opts, width_opts
    ).add_mutually_exclusive_group()
    load_mode.add_argument(
        "--retry",
        action="store_true",
        help="try voided deliveries again until none loads",
    )
    load_mode.add_argument(
        "--by-record",
        action="store_true",
        help="quarantine bad records instead of voiding deliveries",
    )
    feeds_parser = add_command("load-feeds", _load_feeds, width_opts)
    feeds_parser.add_argument("--room-feed")
    feeds_parser.add_argument("--student-feed")
    feeds_parser.add_argument(
        "--all-or-nothing",
        action="store_true",
        help="refuse the load if any new record is bad",
    )
    add_command("import", _import, file_opts)
    add_command("report", _report, output_opts, report_opts)
    cluster_parser = add_command("cluster", _cluster)
    cluster_parser.add_argument(
        "--buckets",
        type=_non_negative_int,
        help="default: from the size of the students table",
    )
    cluster_parser.add_argument(
        "--rebuild",
        action="store_true",
        help="rewrite tables that are clustered already",
    )
    add_command("compact", _compact)
    add_command("export", _export, output_opts).add_argument("table", choices=_READERS)
    dump_parser = add_command("dump", _dump)
    dump_parser.add_argument("--out", required=True)
    dump_mode = dump_parser.add_mutually_exclusive_group()
    dump_mode.add_argument(
        "--lines", action="store_true", help="JSON Lines instead of arrays"
    )
    dump_mode.add_argument(
        "--voided", action="store_true", help="the voided deliveries, for repair"
    )
    add_command("restore", _restore, width_opts).add_argument(
        "--dump", required=True, help="the folder given to `dump --out`"
    )
    stream_parser = add_command("stream", _stream, width_opts)
    stream_parser.add_argument("kind", choices=("deliveries", "students"))
    stream_parser.add_argument("--inbox", required=True)
    stream_parser.add_argument(
        "--follow",
        action="append",
        default=[],
        choices=_REFRESH_CALLBACKS,
        help="a table to keep current",
    )
    stream_parser.add_argument(
        "--interval",
        help="such as '1 minute' (default: stop when the inbox is drained)",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Validate the arguments before starting Spark, then run the selected command."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("roomledger").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName("roomledger")
        .config("spark.ui.enabled", False)
        .getOrCreate()
    )
    return args.action(Store(spark, args.namespace, args.store), args) or 0
