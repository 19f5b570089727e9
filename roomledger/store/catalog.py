"""Register the store's tables and views in the Spark catalog.

``<namespace>.rooms`` and ``<namespace>.students`` are views over external Parquet tables with one
partition per written folder. Both expose only the loads up to the number in a third view,
``committed``, so one statement makes a load's rooms and students visible atomically. Clustering creates
a new pair of tables and repoints the views, so queries running on the old pair are unaffected.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

from roomledger.runtime.folders import Folder
from roomledger.store.layout import BucketLayout
from roomledger.store.tables import ROOMS, SORT_ORDERS, STUDENTS, TablePart, Table


def _quote_literal(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Catalog:
    """A catalog namespace, created if it does not exist. All DDL statements are idempotent."""

    def __init__(self, spark: SparkSession, namespace: str, location: str | None):
        if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", namespace):
            raise ValueError(
                f"a namespace is a letter followed by letters, digits or '_', not {namespace!r}"
            )
        self.spark = spark
        self.namespace = namespace
        self._registered: dict[str, set[str]] = {}

        requested_uri = Folder(spark, location).uri if location else None
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{namespace}`"
            + (f" LOCATION {_quote_literal(requested_uri)}" if requested_uri else "")
        )
        self.folder = Folder.from_url(
            spark, spark.catalog.getDatabase(namespace).locationUri
        )
        if requested_uri not in (None, self.folder.uri):
            raise ValueError(
                f"the namespace {namespace} already exists at {self.folder.uri}"
            )
        self._committed = f"`{namespace}`.committed"
        spark.sql(
            f"CREATE VIEW IF NOT EXISTS {self._committed} AS SELECT 0L AS last_load"
        )

    def table_name(self, table: Table, layout: BucketLayout | None) -> str:
        return f"`{self.namespace}`.{table.name}_v{layout.generation if layout else 0}"

    def create_statement(self, table: Table, layout: BucketLayout | None) -> str:
        """Return the ``CREATE TABLE`` statement for ``table`` with the given bucket layout."""
        columns = ", ".join(
            f"{field.name} {field.dataType.simpleString()}"
            for field in table.stored_schema
        )
        clauses = [
            f"CREATE TABLE IF NOT EXISTS {self.table_name(table, layout)} ({columns}, part string)",
            "USING parquet PARTITIONED BY (part)",
            f"LOCATION {_quote_literal(f'{self.folder.uri}/data/{table.name}')}",
        ]
        if layout:
            sort_columns = ", ".join(SORT_ORDERS[table.name])
            clauses.append(
                f"CLUSTERED BY (room_id) SORTED BY ({sort_columns}) INTO {layout.buckets} BUCKETS"
            )
        return "\n".join(clauses)

    def show(self, layout: BucketLayout | None, parts: list[TablePart]) -> None:
        """Expose the committed ``parts`` through the rooms and students views."""
        attached = [self._attach(table, layout, parts) for table in (ROOMS, STUDENTS)]
        if any(attached):
            last_load = max(part.load_no for part in parts)
            self.spark.sql(
                f"ALTER VIEW {self._committed} AS SELECT {last_load}L AS last_load"
            )

    def _attach(
        self, table: Table, layout: BucketLayout | None, parts: list[TablePart]
    ) -> bool:
        """Register the table's folders as partitions. Return True if any were new."""
        table_name = self.table_name(table, layout)
        first_use = table_name not in self._registered
        if first_use:
            self.spark.sql(self.create_statement(table, layout))

        registered_paths = self._registered.get(table_name, set())
        new_paths = [
            part.path
            for part in parts
            if part.table == table.name and part.path not in registered_paths
        ]
        if new_paths:
            partitions = " ".join(
                f"PARTITION (part = {_quote_literal(path)}) LOCATION {_quote_literal(f'{self.folder.uri}/{path}')}"
                for path in new_paths
            )
            self.spark.sql(f"ALTER TABLE {table_name} ADD IF NOT EXISTS {partitions}")

        if first_use:
            view_definition = (
                f"`{self.namespace}`.{table.name} AS SELECT * EXCEPT (part) FROM {table_name} "
                f"WHERE load_no <= (SELECT last_load FROM {self._committed})"
            )
            self.spark.sql(f"CREATE VIEW IF NOT EXISTS {view_definition}")
            if layout:
                self.spark.sql(f"ALTER VIEW {view_definition}")
        self._registered[table_name] = registered_paths.union(new_paths)
        return bool(new_paths)
