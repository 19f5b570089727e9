"""Read JSON files as typed rows without loading them into the store."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, expr

from roomledger.operators.documents import IS_RECORD, IS_UNREADABLE, document_records
from roomledger.runtime.scratch import ScratchSpace
from roomledger.schema import Entity
from roomledger.sinks.documents import export_json
from roomledger.sources.files import read_documents

log = logging.getLogger(__name__)


def scan_files(
    spark: SparkSession, path: str, entity: Entity, report_folder: str
) -> DataFrame:
    """Return all records from the readable files under ``path``, with ``delivery_id`` and ``pos``.

    Values that are missing or cannot be cast become null; no other validation is applied. Unreadable
    files produce no rows and are listed in a report exported to ``report_folder``.
    """
    columns = ["delivery_id", "pos", *entity.columns]
    records = document_records(read_documents(spark, path), entity).rows.select(
        "status", *columns
    )
    records, metrics = ScratchSpace(spark).measure(
        records, unreadable=count_if(expr(IS_UNREADABLE))
    )
    export_json(
        records.where(IS_UNREADABLE).select("delivery_id", "status"), report_folder
    )
    if metrics["unreadable"]:
        log.warning(
            "%d files under %s are unreadable; see %s",
            metrics["unreadable"],
            path,
            report_folder,
        )
    return records.where(IS_RECORD).select(*columns)
