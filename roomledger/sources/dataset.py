"""Read the library's input tables from a folder of Parquet data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roomledger.operators.documents import Deliveries
from roomledger.schema import (
    DELIVERIES,
    REPORT_REQUESTS,
    ROOM,
    ROOM_FEED,
    STUDENT,
    STUDENT_FEED,
)


@dataclass(frozen=True)
class Dataset:
    """Reads ``<folder>/<table>.parquet`` (a file or a folder) with the table's declared schema."""

    spark: SparkSession
    folder: str

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self.folder}/{table_name}.parquet"
        )

    @property
    def rooms(self) -> DataFrame:
        return self._read("rooms", ROOM.schema)

    @property
    def students(self) -> DataFrame:
        return self._read("students", STUDENT.schema)

    @property
    def delivery_rows(self) -> DataFrame:
        return self._read("deliveries", DELIVERIES)

    @property
    def deliveries(self) -> Deliveries:
        return Deliveries.from_table(self.delivery_rows)

    @property
    def room_feed(self) -> DataFrame:
        return self._read("room_feed", ROOM_FEED)

    @property
    def student_feed(self) -> DataFrame:
        return self._read("student_feed", STUDENT_FEED)

    @property
    def report_requests(self) -> DataFrame:
        return self._read("report_requests", REPORT_REQUESTS)
