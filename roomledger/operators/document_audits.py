"""Read-only data quality checks on delivered documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    bool_or,
    broadcast,
    col,
    count_distinct,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    when,
)

from roomledger.functions.text import to_id
from roomledger.operators import admission
from roomledger.operators.documents import (
    IS_RECORD,
    IS_UNREADABLE,
    Deliveries,
    explode_elements,
    get_field_text,
)
from roomledger.operators.records import IS_VALID, Records, entity_label
from roomledger.operators.relational import union
from roomledger.runtime.scratch import materialize
from roomledger.schema import ENTITIES


def check_documents(deliveries: Deliveries) -> DataFrame:
    """Return each document's ``status`` and, if it is readable, its record and id counts."""
    counts = {
        "records": F.count("pos"),
        "without_id": F.count("pos") - F.count("id"),
        "distinct_ids": count_distinct("id"),
    }
    return (
        explode_elements(deliveries.rows)
        .withColumn("id", to_id(get_field_text("id")))
        .groupBy("delivery_id", "entity", "status")
        .agg(
            *(
                when(~expr(IS_UNREADABLE), count).alias(name)
                for name, count in counts.items()
            )
        )
    )


def audit_keys(deliveries: Deliveries) -> DataFrame:
    """Count the records in which each expected or observed JSON key is populated, null or absent.

    A null key is added to every record so that the same pass also counts the records per entity.
    """
    observed_keys = (
        explode_elements(deliveries.rows)
        .where(IS_RECORD)
        .withColumn("json_key", explode(array_union("keys", lit([None]))))
        .select(
            "entity",
            "json_key",
            isnotnull(get_field_text(col("json_key"))).alias("filled"),
        )
    )
    one_row = deliveries.rows.sparkSession.sql("SELECT true AS declared")
    expected_keys = (
        one_row.select(
            "*",
            entity_label(entity),
            explode(lit([*entity.json_keys, None])).alias("json_key"),
        )
        for entity in ENTITIES
    )
    counts = materialize(
        union([observed_keys, *expected_keys])
        .groupBy("entity", "json_key")
        .agg(
            (F.count("declared") > 0).alias("expected"),
            count_if("filled").alias("with_value"),
            count_if(~col("filled")).alias("with_null"),
        )
    )
    entity_totals = counts.where("json_key IS NULL").selectExpr(
        "entity", "with_null AS records"
    )
    return (
        counts.where("json_key IS NOT NULL")
        .join(broadcast(entity_totals), "entity")
        .withColumn("absent", expr("records - with_value - with_null"))
        .drop("records")
    )


def dry_run_constraints(
    rooms: Records,
    students: Records,
    stored_rooms: DataFrame,
    stored_students: DataFrame,
) -> DataFrame:
    """Return the constraint violations that loading all new records as one batch would cause."""
    new_rooms = admission.candidates(rooms.keeping(), stored_rooms)
    new_students = admission.check_room_references(
        admission.candidates(students.keeping("room_id"), stored_students),
        admission.room_ids(rooms.rows, stored_rooms),
        drawn_from=students.rows,
    )
    return union([admission.violations(new_rooms), admission.violations(new_students)])


def find_unloaded_ids(
    rooms: Records,
    students: Records,
    stored_rooms: DataFrame,
    stored_students: DataFrame,
) -> DataFrame:
    """Return each delivered id missing from its table, with its delivery count, last delivery and ``status``.

    The status is ``loadable`` if a load would now accept one of its records, ``room_missing`` if
    a record fails only the room reference check, and ``faulty`` otherwise.
    """

    def find_missing_ids(records: Records, stored: DataFrame) -> DataFrame:
        status = (
            when(bool_or(expr(IS_VALID)), "loadable")
            .when(
                bool_or(col("faults") == admission.unknown_room_fault(students)),
                "room_missing",
            )
            .otherwise("faulty")
        )
        delivered_ids = (
            records.rows.where(isnotnull(records.key))
            .groupBy(col(records.key).alias("entity_id"))
            .agg(
                count_distinct("delivery_id").alias("deliveries_count"),
                F.max("delivery_id").alias("last_delivery_id"),
                status.alias("status"),
            )
        )
        missing_ids = delivered_ids.join(
            stored, delivered_ids.entity_id == stored[records.key], "left_anti"
        )
        return missing_ids.select(entity_label(records.entity), "*")

    validated_students = admission.check_room_references(
        students.keeping("room_id"), stored_rooms
    )
    return union(
        [
            find_missing_ids(rooms, stored_rooms),
            find_missing_ids(validated_students, stored_students),
        ]
    )
