"""Helpers for building small inputs and comparing results."""

import json
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from roomledger.operators.documents import Deliveries
from roomledger.schema import (
    DELIVERIES,
    REPORT_REQUESTS,
    ROOM,
    ROOM_FEED,
    STUDENT,
    STUDENT_FEED,
)
from roomledger.sinks.documents import get_latest_export_path

SCHEMAS = {
    "rooms": ROOM.schema,
    "students": STUDENT.schema,
    "deliveries": DELIVERIES,
    "room_feed": ROOM_FEED,
    "student_feed": STUDENT_FEED,
    "report_requests": REPORT_REQUESTS,
}


def create_arrow_table(schema, rows):
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def create_df(spark, schema, rows):
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def collect_tuples(table):
    """Collect the rows of a DataFrame or Arrow table as tuples, preserving order."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(actual, expected):
    """Assert that both inputs contain the same rows with the same counts, ignoring order."""
    actual, expected = (
        Counter(rows if isinstance(rows, list) else collect_tuples(rows))
        for rows in (actual, expected)
    )
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"surplus: {unexpected[:5]}, missing: {missing[:5]}"


def read_rows(data_dir, table_name):
    return collect_tuples(pq.read_table(f"{data_dir}/{table_name}.parquet"))


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(result_df, data_dir, sql):
    actual = result_df.toArrow()
    expected = run_sql(data_dir, sql)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_rows_equal(actual, expected)


def get_final_plan(df):
    """Execute ``df`` and return its final physical plan, excluding the initial adaptive query execution plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark, values):
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def room(room_id, **changes):
    return {"id": room_id, "name": "Room"} | changes


def make_student(student_id, room_id=None, **changes):
    return {
        "birthday": "2003-12-31",
        "id": student_id,
        "name": "S",
        "room": room_id,
        "sex": "F",
    } | changes


def make_delivery(delivery_id, rooms=(), students=()):
    """Build a delivery row, serializing each document as JSON. Strings and None pass through unchanged."""
    texts = (
        doc if doc is None or isinstance(doc, str) else json.dumps(list(doc))
        for doc in (rooms, students)
    )
    return (delivery_id, *texts)


def make_deliveries(spark, *rows):
    return Deliveries.from_table(create_df(spark, DELIVERIES, rows))


def delivery_rows(deliveries):
    rooms_df = deliveries.documents(ROOM)
    students_df = deliveries.documents(STUDENT)
    assert rooms_df.count() == students_df.count()
    return rooms_df.join(
        students_df.toDF("delivery_id", "students_json"), "delivery_id"
    )


def list_exported_files(spark, export_dir):
    return sorted(
        Path(get_latest_export_path(spark, str(export_dir)).removeprefix("file:")).glob(
            "part-*"
        )
    )
