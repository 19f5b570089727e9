"""Restore tables from a JSON dump and verify backups with a round-trip check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, expr, isnotnull, struct, when

from roomledger.operators.documents import IS_RECORD, IS_UNREADABLE, document_records
from roomledger.operators.records import Records, entity_label
from roomledger.operators.relational import union
from roomledger.plans.bulk import QUARANTINE, load_records
from roomledger.plans.exports import export_tables
from roomledger.runtime.parallel import parallel_map
from roomledger.runtime.scratch import ScratchSpace
from roomledger.schema import DEFAULT_WIDTHS, ENTITIES, Entity, ColumnWidths
from roomledger.sinks.documents import get_latest_export_path
from roomledger.sources.files import read_dump
from roomledger.store import Load, Snapshot, Store, table_of


def read_dump_records(
    spark: SparkSession,
    folder: str,
    entity: Entity,
    widths: ColumnWidths = DEFAULT_WIDTHS,
) -> Records:
    """Read one table's records from the dump in ``folder``."""
    return document_records(
        read_dump(spark, get_latest_export_path(spark, f"{folder}/{entity.table}")),
        entity,
        widths,
        "seq",
    )


def restore_tables(
    store: Store, folder: str, widths: ColumnWidths = DEFAULT_WIDTHS
) -> Load:
    """Restore the dump in ``folder``, loading all rooms before any students regardless of file layout.

    Existing ids are skipped, so a later dump adds only new rows. Rows that fail validation are
    quarantined. A corrupt file raises ``ValueError`` and nothing is loaded.
    """

    def parse(entity: Entity) -> Records:
        records = read_dump_records(store.spark, folder, entity, widths)
        parsed_df, metrics = scratch.measure(
            records.rows, damaged=F.max(when(expr(IS_UNREADABLE), col("file")))
        )
        if metrics["damaged"]:
            raise ValueError(f"{metrics['damaged']} is damaged")
        return records.with_rows(parsed_df.where(IS_RECORD))

    with ScratchSpace(store.spark) as scratch:
        return load_records(store, parallel_map(store.spark, parse, ENTITIES))


def _compare_restored_rows(
    entity: Entity, original: DataFrame, restored: Snapshot
) -> DataFrame:
    def to_keyed_struct(df: DataFrame, struct_name: str) -> DataFrame:
        return df.select(
            col(entity.key).alias("entity_id"),
            struct(*entity.columns).alias(struct_name),
        )

    quarantined = (
        restored.read(QUARANTINE)
        .where(col("entity") == entity.name)
        .select("entity_id", "reasons")
    )
    outcome = (
        when(equal_null("original", "restored"), "restored")
        .when(isnotnull("restored"), "altered")
        .when(isnotnull("reasons"), "refused")
        .otherwise("lost")
    )
    return (
        to_keyed_struct(original, "original")
        .join(
            to_keyed_struct(restored.read(table_of(entity)), "restored"),
            "entity_id",
            "left",
        )
        .join(quarantined, "entity_id", "left")
        .select(entity_label(entity), "entity_id", outcome.alias("outcome"), "reasons")
    )


def verify_backup_round_trip(
    rooms: DataFrame,
    students: DataFrame,
    folder: str,
    empty_store: Store,
    widths: ColumnWidths = DEFAULT_WIDTHS,
) -> DataFrame:
    """Export both tables to ``folder``, restore them into ``empty_store`` and compare every row.

    ``outcome`` is ``restored`` for a row that matches the original. It is ``refused``, with
    ``reasons``, for a row that fails validation, which can happen if it was imported unvalidated.
    ``altered`` and ``lost`` indicate a bug in the export or the load.
    """
    export_tables(rooms, students, folder)
    restored = restore_tables(empty_store, folder, widths)
    return union(
        _compare_restored_rows(entity, original, restored)
        for entity, original in zip(ENTITIES, (rooms, students))
    )
