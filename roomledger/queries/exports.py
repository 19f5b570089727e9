"""Export jobs. Unless noted otherwise, each job reads its output files back and returns their contents."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get_json_object, lit, when

from roomledger.operators.documents import IS_RECORD
from roomledger.operators.profiles import both_tables
from roomledger.operators.relational import union
from roomledger.operators.reports import AGE_REPORTS, REPORTS
from roomledger.plans import backups, exports
from roomledger.queries.workspace import AS_OF, Workspace, load_room_measures
from roomledger.schema import ENTITIES
from roomledger.sinks.documents import read_json_export, read_xml_export
from roomledger.sources.dataset import Dataset


def export_reports_json(
    spark: SparkSession, data_dir: str, as_of: date | None = AS_OF
) -> DataFrame:
    """Export the four reports as JSON and return one row per exported object."""
    output_dir = Workspace(spark, "reports_json").folder
    exports.export_reports(
        load_room_measures(spark, data_dir), output_dir, "json", as_of=as_of
    )
    records_df = union(
        read_json_export(spark, f"{output_dir}/{name}").withColumn("report", lit(name))
        for name in REPORTS
    )
    return records_df.select(
        "report",
        get_json_object("record", "$.RoomID").cast("bigint").alias("room_id"),
        "record",
        when(col("report").isin(*AGE_REPORTS), col("pos") + 1).alias("place"),
    )


def export_reports_xml(
    spark: SparkSession, data_dir: str, as_of: date | None = AS_OF
) -> DataFrame:
    """Export the four reports as XML and return one row per exported child element."""
    output_dir = Workspace(spark, "reports_xml").folder
    exports.export_reports(
        load_room_measures(spark, data_dir), output_dir, "xml", as_of=as_of
    )

    def read_child_elements(report_name: str) -> DataFrame:
        tags = list(exports.REPORT_TAGS[report_name].values())
        elements_df = read_xml_export(spark, f"{output_dir}/{report_name}", tags)
        keyed_df = elements_df.withColumns(
            {"report": lit(report_name), "room_id": col("RoomID").cast("bigint")}
        )
        return keyed_df.unpivot(["report", "room_id"], tags, "tag", "content")

    return union(map(read_child_elements, REPORTS))


def export_tables_json(
    spark: SparkSession, data_dir: str, lines: bool = False
) -> DataFrame:
    """Export both tables as JSON arrays or JSON Lines, then read them back with the restore reader.

    Returns one row per room and per student. The round trip is lossless, including microseconds and
    control characters.
    """
    dataset = Dataset(spark, data_dir)
    output_dir = Workspace(spark, "tables_json").folder
    exports.export_tables(dataset.rooms, dataset.students, output_dir, lines)
    return both_tables(
        *(
            backups.read_dump_records(spark, output_dir, entity).rows.where(IS_RECORD)
            for entity in ENTITIES
        )
    )


def reload_exported_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test a restore by exporting both tables and loading the files into a new namespace.

    Returns one row per stored room and student, marked ``restored``, or ``refused`` with the loader's
    rejection ``reasons``.
    """
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, "restore")
    return backups.verify_backup_round_trip(
        dataset.rooms,
        dataset.students,
        workspace.path("backup"),
        workspace.open_store(),
    )


def export_students_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export students as XML, quarantining records that contain invalid XML characters.

    Returns one row per student with the text of each element, where ``None`` represents null. All text
    columns are null when ``exported`` is false.
    """
    output_dir = Workspace(spark, "students_xml").folder
    exports.export_students_as_xml(Dataset(spark, data_dir).students, output_dir)
    exported_df = read_xml_export(
        spark, f"{output_dir}/students", list(exports.STUDENT_TAGS.values())
    ).selectExpr(
        "bigint(StudentID) AS student_id",
        "true AS exported",
        "Birthday AS birthday_text",
        "Name AS name_text",
        "RoomID AS room_text",
        "Sex AS sex_text",
    )
    quarantined_df = read_json_export(spark, f"{output_dir}/set_aside").selectExpr(
        "bigint(get_json_object(record, '$.id')) AS student_id", "false AS exported"
    )
    return union([exported_df, quarantined_df])


def run_report_requests(
    spark: SparkSession, data_dir: str, as_of: date | None = AS_OF
) -> DataFrame:
    """Validate each request's report name, limit and format, then export the requested report.

    Returns the exported rows, one per request and room. A ``refused`` request, or one with an empty
    result, produces a single row with a null room id.
    """
    requests_df = Dataset(spark, data_dir).report_requests
    output_dir = Workspace(spark, "requests").folder
    return exports.process_report_requests(
        requests_df, load_room_measures(spark, data_dir), output_dir, as_of
    )
