"""A common typed and validated representation of incoming records from any source."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat_ws,
    expr,
    isnotnull,
    isnull,
    lit,
    nullif,
    struct,
    to_json,
    when,
)

from roomledger.functions.text import exceeds_length, to_id
from roomledger.functions.times import birthday_to_utc
from roomledger.schema import (
    BIGINT,
    DEFAULT_WIDTHS,
    TEXT,
    UTC_TIME,
    Entity,
    ColumnWidths,
)

IS_VALID = "faults IS NULL"
IS_INVALID = "faults IS NOT NULL"

_CONVERSIONS = {BIGINT: to_id, UTC_TIME: birthday_to_utc}


@dataclass(frozen=True)
class Records:
    """Records of one entity with their validation results.

    ``rows`` has the entity's columns, null where a value is missing or unconvertible, and:

    * the ``origin`` columns, which identify a record and define arrival order;
    * ``faults``, such as ``birthday:unconvertible,sex:too_long``, null for a valid record;
    * ``as_sent``, the raw fields of an invalid record as JSON, so that it can be corrected.

    ``fields`` maps each column to its source field name. ``checksum``, if computed, is used to
    detect whether a later run has the same input.
    """

    entity: Entity
    rows: DataFrame
    origin: tuple[str, ...]
    fields: dict[str, str]
    checksum: int | None = None

    @property
    def key(self) -> str:
        return self.entity.key

    def with_rows(self, rows: DataFrame) -> Records:
        return replace(self, rows=rows)

    def where(self, condition: Column | str) -> Records:
        return self.with_rows(self.rows.where(condition))

    def keeping(self, *columns: str) -> Records:
        """Select only the id, origin, faults and ``columns`` to reduce shuffle size."""
        return self.with_rows(
            self.rows.select(
                *dict.fromkeys([self.key, *self.origin, "faults", *columns])
            )
        )


def entity_label(entity: Entity) -> Column:
    """Return a literal ``entity`` column that distinguishes rooms from students in a combined result."""
    return lit(entity.name).alias("entity")


def _first_violation(field: str, rules: dict[str, Column]) -> Column:
    """Return ``field:fault`` for the first violated rule, or null if all rules pass."""
    return coalesce(
        *(when(is_violated, f"{field}:{fault}") for fault, is_violated in rules.items())
    )


def check_records(
    raw_df: DataFrame,
    entity: Entity,
    origin: tuple[str, ...],
    fields: dict[str, str],
    widths: ColumnWidths,
) -> Records:
    """Convert the strings in ``raw_df`` to the entity's types and list each record's validation errors.

    ``raw_df`` must have all of the entity's columns. If the source can omit fields, it also has a
    ``keys`` array listing the fields present in each record. Other columns are passed through.
    """
    input_types = {field.name: field.dataType for field in raw_df.schema}
    conversions, faults = {}, []
    for field in entity.schema:
        column, source_name = field.name, fields[field.name]
        value = col(column)
        raw_value = col(f"sent.{source_name}")
        rules = {}
        if "keys" in input_types:
            rules["missing_key"] = ~array_contains("keys", source_name)
        if column == entity.key:
            rules["null_id"] = isnull(raw_value)
        if field.dataType == TEXT:
            rules["too_long"] = exceeds_length(value, getattr(widths, column))
        elif input_types[column] == TEXT:
            conversions[column] = _CONVERSIONS[field.dataType](value)
            rules["unconvertible"] = isnotnull(raw_value) & isnull(value)
        if rules:
            faults.append(_first_violation(source_name, rules))

    raw_struct = struct(
        *(col(column).alias(fields[column]) for column in entity.columns)
    )
    validated_df = (
        raw_df.withColumns({"sent": raw_struct, **conversions})
        .withColumn("faults", nullif(concat_ws(",", *faults), lit("")))
        .withColumn("as_sent", when(expr(IS_INVALID), to_json("sent")))
        .drop("sent", "keys")
    )
    return Records(entity, validated_df, origin, fields)


def feed_records(
    feed: DataFrame, entity: Entity, widths: ColumnWidths = DEFAULT_WIDTHS
) -> Records:
    """Validate a feed's records, using ``seq`` as the arrival order. Duplicates are handled downstream."""
    return check_records(
        feed, entity, ("seq",), {column: column for column in entity.columns}, widths
    )
