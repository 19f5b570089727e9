"""Shared helpers for the built-in jobs."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roomledger.operators.records import Records, feed_records
from roomledger.operators.reports import room_measures
from roomledger.runtime.folders import unique_name
from roomledger.runtime.scratch import get_shared_folder
from roomledger.schema import ROOM, STUDENT
from roomledger.sources.dataset import Dataset
from roomledger.store import Store

log = logging.getLogger(__name__)

# The built-in jobs calculate ages as of a fixed date so that results are reproducible.
AS_OF = date(2024, 1, 1)


class Workspace:
    """A unique namespace and output folder for one job run, under the cluster's shared folder."""

    def __init__(self, spark: SparkSession, job_name: str):
        self.spark = spark
        self.namespace = unique_name(job_name)
        self.folder = (get_shared_folder(spark) / self.namespace).uri
        log.info("%s writes to %s", job_name, self.folder)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as Parquet and return a DataFrame backed by the written files."""
        df.write.parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def open_store(self, **options) -> Store:
        return Store(self.spark, self.namespace, self.path("store"), **options)

    def copy_of(self, dataset: Dataset) -> Store:
        """Import the dataset's rooms and students into the workspace's store and return the store."""
        store = self.open_store()
        store.import_tables(dataset.rooms, dataset.students)
        return store


def load_room_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    return room_measures(dataset.rooms, dataset.students)


def get_feed_records(dataset: Dataset) -> tuple[Records, Records]:
    return feed_records(dataset.room_feed, ROOM), feed_records(
        dataset.student_feed, STUDENT
    )
