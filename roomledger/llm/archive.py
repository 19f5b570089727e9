"""A content-addressed archive of WARC records.

The archive has two Parquet tables: ``payloads`` stores deduplicated payloads keyed by SHA-256 ``address``,
and ``headers`` stores each record's exact header with its payload address. Joining them restores the
records byte for byte. Payloads are bucketed by address, so the join shuffles only the headers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    count,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    sha2,
    size,
    struct,
    when,
)

from roomledger.llm.steps import transient_shuffles
from roomledger.llm.warc import get_header_field, revisit_header
from roomledger.operators.relational import skew_join
from roomledger.runtime.folders import Folder, unique_name
from roomledger.runtime.scratch import materialize
from roomledger.runtime.sizes import get_shuffle_partitions

# Written last, so an archive without this file is incomplete.
_BUCKETS_FILE = "buckets.txt"


def _address() -> Column:
    return sha2("payload", 256)


@dataclass(frozen=True)
class Archive:
    """A content-addressed WARC archive stored under ``path``."""

    spark: SparkSession
    path: str

    @staticmethod
    def create(records: DataFrame, path: str) -> Archive:
        """Write ``records`` to a new archive at ``path``. The input is read twice and must not change between reads.

        Payloads with the same digest are deduplicated by byte comparison, starting with a map-side
        aggregation. A hash collision raises an error instead of silently losing a payload. Duplicate
        records all keep their headers, null payloads are stored as empty, and rows with a null header
        are dropped. Other columns are ignored.
        """
        spark = records.sparkSession
        folder = Folder(spark, path)
        table_name = unique_name("payloads")
        if folder.names():
            raise FileExistsError(f"{folder.uri} is not empty")
        num_buckets = min(
            get_shuffle_partitions(spark),
            int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
        )
        records = records.select(
            "header", coalesce("payload", lit(b"")).alias("payload")
        )
        records = records.where("header IS NOT NULL").withColumn("address", _address())

        variants_df = records.groupBy("address").agg(
            collect_set("payload").alias("variants")
        )
        collision_error = raise_error(
            concat(lit("different payloads have the digest "), "address")
        )
        payload = when(size("variants") == 1, variants_df.variants[0]).otherwise(
            collision_error
        )
        writer = variants_df.select("address", payload.alias("payload")).write.bucketBy(
            num_buckets, "address"
        )
        with transient_shuffles(spark):
            writer.saveAsTable(
                table_name,
                format="parquet",
                path=(folder / "payloads").uri,
                compression="zstd",
            )
        spark.sql(f"DROP TABLE {table_name}")

        headers = records.select(
            monotonically_increasing_id().alias("serial"), "header", "address"
        )
        headers.write.parquet(f"{path}/headers", compression="zstd")
        folder.write_text(_BUCKETS_FILE, str(num_buckets))
        return Archive(spark, path)

    @property
    def payloads(self) -> DataFrame:
        """The payloads, read through a temporary external table because Spark gets bucket metadata from the catalog."""
        folder = Folder(self.spark, self.path)
        table_name = unique_name("payloads")
        self.spark.sql(
            f"CREATE TABLE {table_name} (address string, payload binary) USING parquet"
            f" CLUSTERED BY (address) INTO {int(folder.read_text(_BUCKETS_FILE))} BUCKETS LOCATION {{location}}",
            location=(folder / "payloads").uri,
        )
        payloads = self.spark.table(table_name)
        self.spark.sql(f"DROP TABLE {table_name}")
        return payloads

    @property
    def headers(self) -> DataFrame:
        return self.spark.read.schema(
            "serial long, header binary, address string"
        ).parquet(f"{self.path}/headers")

    def restore(self, headers: DataFrame | None = None) -> DataFrame:
        """Restore the original records for ``headers`` (default: all). Fails on a missing or corrupt payload."""
        joined_df = skew_join(
            self.headers if headers is None else headers,
            self.payloads,
            ["address"],
            "left",
            ["serial"],
        )
        integrity_error = raise_error(
            concat(lit("the archive has no intact payload for "), "address")
        )
        payload = when(_address() == col("address"), col("payload")).otherwise(
            integrity_error
        )
        return joined_df.select("header", payload.alias("payload"))

    def with_revisits(
        self, order: Column | None = None, min_bytes: int = 0
    ) -> DataFrame:
        """Return all records, keeping the first response per payload and converting its duplicates to revisit records.

        :param order: sort expression on ``header`` that selects the first response, ``WARC-Date`` by default.
            Nulls sort last, and ties are broken by insertion order.
        :param min_bytes: responses with a smaller payload are never converted to revisits.
        """
        order = get_header_field("WARC-Date") if order is None else order
        is_response = get_header_field("WARC-Type").eqNullSafe("response")
        header_fields = {
            "id": "WARC-Record-ID",
            "uri": "WARC-Target-URI",
            "date": "WARC-Date",
        }
        sort_key = struct(
            order.isNull(),
            order,
            "serial",
            *(get_header_field(name).alias(key) for key, name in header_fields.items()),
        )
        by_address = self.headers.where(is_response).groupBy("address")
        duplicates_df = by_address.agg(
            F.min(sort_key).alias("original"), count("*").alias("copies")
        ).where("copies > 1")
        if min_bytes > 0:
            duplicates_df = duplicates_df.join(
                self.payloads.where(length("payload") >= min_bytes),
                "address",
                "left_semi",
            )

        headers = skew_join(
            self.headers, materialize(duplicates_df), ["address"], "left", ["serial"]
        )
        is_revisit = (
            is_response & (col("serial") != col("original.serial"))
        ).eqNullSafe(True)
        new_header = when(
            is_revisit, revisit_header(col("original"), col("serial"))
        ).otherwise(col("header"))
        headers = materialize(
            headers.select(
                "serial",
                new_header.alias("header"),
                "address",
                is_revisit.alias("revisit"),
            )
        )
        return self.restore(headers.where("NOT revisit")).union(
            headers.where("revisit").select("header", lit(b""))
        )
