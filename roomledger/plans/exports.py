"""Export reports and stored tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lower, when

from roomledger.functions.text import is_xml_safe
from roomledger.operators import reports
from roomledger.operators.relational import skew_join, union
from roomledger.operators.reports import (
    AGE_REPORTS,
    DEFAULT_LIMIT,
    GENDER_MISMATCH_REPORT,
    OCCUPANCY_REPORT,
    REPORTS,
    MAX_AGE_DIFFERENCE_REPORT,
    MIN_AVG_AGE_REPORT,
)
from roomledger.runtime.parallel import parallel_map, run_actions_concurrently
from roomledger.runtime.scratch import materialize
from roomledger.schema import ENTITIES, STUDENT, Entity
from roomledger.sinks.documents import (
    FORMATS,
    validate_format,
    export,
    export_sorted,
    export_json,
    export_xml,
)

# Column name to exported field name mappings for each report and for the students table.
REPORT_TAGS = {
    OCCUPANCY_REPORT: {"room_id": "RoomID", "measure": "StudentsCount"},
    MIN_AVG_AGE_REPORT: {"room_id": "RoomID", "measure": "AvgAge"},
    MAX_AGE_DIFFERENCE_REPORT: {"room_id": "RoomID", "measure": "AgeDifference"},
    GENDER_MISMATCH_REPORT: {"room_id": "RoomID"},
}
STUDENT_TAGS = {
    "birthday": "Birthday",
    "student_id": "StudentID",
    "student_name": "Name",
    "room_id": "RoomID",
    "sex": "Sex",
}
# Accepted format for a user-supplied limit.
LIMIT_PATTERN = "[0-9]{1,9}"


def _select_and_rename(df: DataFrame, column_mapping: dict[str, str]) -> DataFrame:
    return df.select(*column_mapping).toDF(*column_mapping.values())


def _rename_to_json_keys(df: DataFrame, entity: Entity) -> DataFrame:
    return _select_and_rename(
        df, {column: key for key, column in entity.json_keys.items()}
    )


def _export_report(
    report_df: DataFrame, name: str, limit: int, folder: str, out_format: str
) -> None:
    """Export one report. An age report is written as a single document in rank order, regardless of the limit."""
    if name in AGE_REPORTS:
        ranked = _select_and_rename(
            report_df.where(col("place") <= limit),
            REPORT_TAGS[name] | {"place": "place"},
        )
        export_sorted(ranked, "place", folder, out_format)
    else:
        export(_select_and_rename(report_df, REPORT_TAGS[name]), folder, out_format)


def export_reports(
    measures: DataFrame,
    folder: str,
    out_format: str,
    names: Sequence[str] = REPORTS,
    limit: int = DEFAULT_LIMIT,
    as_of: date | None = None,
) -> DataFrame:
    """Export each named report to ``<folder>/<name>`` and return their rows.

    The students are scanned once for all reports. Any failure propagates to the caller.
    """
    validate_export_arguments(out_format, names, limit)
    measures = reports.materialize_shared_measures(measures)

    def build_and_export(name: str) -> DataFrame:
        report_df = reports.report(measures, name, limit, as_of)
        _export_report(report_df, name, limit, f"{folder}/{name}", out_format)
        return report_df

    return union(
        parallel_map(measures.sparkSession, build_and_export, dict.fromkeys(names))
    )


def validate_export_arguments(
    out_format: str, names: Sequence[str], limit: int
) -> None:
    """Fail fast on an invalid format, report name or limit."""
    validate_format(out_format)
    reports.check_limit(limit)
    if not names:
        raise ValueError("name at least one report")
    for name in names:
        reports.check_report(name)


def validate_requests(requests: DataFrame) -> DataFrame:
    """Parse each request's raw arguments and set ``status`` to ``done`` if valid, otherwise ``refused``."""
    raw_limit = col("row_limit")
    limit = when(raw_limit.isNull(), DEFAULT_LIMIT).when(
        raw_limit.rlike(rf"\A{LIMIT_PATTERN}\z"), raw_limit.cast("int")
    )
    is_valid = (
        col("report").isin(*REPORTS)
        & col("out_format").isin(*FORMATS)
        & isnotnull("row_limit")
    )
    parsed = requests.withColumns(
        {"row_limit": limit, "out_format": lower("out_format")}
    )
    return parsed.withColumn("status", when(is_valid, "done").otherwise("refused"))


def process_report_requests(
    requests: DataFrame, measures: DataFrame, folder: str, as_of: date | None = None
) -> DataFrame:
    """Export each valid request to ``<folder>/request_<id>``. Rejected requests do not block the others.

    Each report is computed once, at the highest requested limit. Returns one row per request and
    room, or a single row with a null ``room_id`` for a rejected request or an empty result.
    """
    spark = requests.sparkSession
    validated = validate_requests(requests)
    accepted = validated.where("status = 'done'")
    measures, max_limits = run_actions_concurrently(
        spark,
        lambda: reports.materialize_shared_measures(measures),
        accepted.groupBy("report").max("row_limit").collect,
    )

    def compute_report(name: str) -> DataFrame:
        report_df = reports.report(measures, name, dict(max_limits).get(name, 0), as_of)
        return materialize(report_df) if name in AGE_REPORTS else report_df

    def export_request(request: Row) -> None:
        output_path = f"{folder}/request_{request.request_id}"
        _export_report(
            reports_by_name[request.report],
            request.report,
            request.row_limit,
            output_path,
            request.out_format,
        )

    reports_by_name = dict(zip(REPORTS, parallel_map(spark, compute_report, REPORTS)))
    parallel_map(spark, export_request, accepted.toLocalIterator())

    all_reports = union(reports_by_name.values())
    within_limit = "place IS NULL OR place <= row_limit"
    request_results = skew_join(
        all_reports, accepted, ["report"], "inner", ["room_id"]
    ).where(within_limit)
    min_ranks = all_reports.groupBy("report").agg(F.min("place").alias("place"))
    matched_requests = accepted.join(min_ranks, "report").where(within_limit)
    unmatched_requests = validated.join(
        matched_requests.select("request_id"), "request_id", "left_anti"
    )
    return union([request_results, unmatched_requests]).select(
        "request_id", "status", "room_id", "measure", "place"
    )


def export_tables(
    rooms: DataFrame, students: DataFrame, folder: str, json_lines: bool = False
) -> list[str]:
    """Export both tables in full as a restorable JSON dump and return the two output folders."""

    def export_table(task: tuple[Entity, DataFrame]) -> str:
        entity, df = task
        return export_json(
            _rename_to_json_keys(df, entity), f"{folder}/{entity.table}", json_lines
        )

    return parallel_map(
        rooms.sparkSession, export_table, zip(ENTITIES, (rooms, students))
    )


def export_students_as_xml(students: DataFrame, folder: str) -> None:
    """Export the students to ``<folder>/students`` as XML.

    Rows with characters that are invalid in XML 1.0 are written unchanged to ``<folder>/set_aside`` as JSON.
    """
    xml_safe = is_xml_safe("student_name", "sex")
    run_actions_concurrently(
        students.sparkSession,
        lambda: export_xml(
            _select_and_rename(students.where(xml_safe), STUDENT_TAGS),
            f"{folder}/students",
        ),
        lambda: export_json(
            _rename_to_json_keys(students.where(~xml_safe), STUDENT),
            f"{folder}/set_aside",
        ),
    )
