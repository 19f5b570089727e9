"""Parse JSON documents into records with Spark's built-in parser.

A *delivery* is a rooms document and a students document that were sent together. A document is
*readable* if its entire content is one valid JSON array; each element is then a record.
"""

from __future__ import annotations

import secrets
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    isnull,
    lit,
    map_keys,
    map_values,
    posexplode_outer,
    regexp_replace,
    reverse,
    size,
    when,
    xxhash64,
    zip_with,
)

from roomledger.operators.records import Records, check_records, entity_label
from roomledger.operators.relational import union
from roomledger.schema import DEFAULT_WIDTHS, ENTITIES, Entity, ColumnWidths

DOCUMENT_KEY = ["delivery_id", "entity"]
IS_RECORD = "pos IS NOT NULL"
IS_UNREADABLE = "status != 'readable'"

_OBJECT_TYPE = "map<string, string>"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
# Randomly generated so that senders cannot predict it.
_SENTINEL = f"seal_{secrets.token_hex(12)}"

# The parser normalizes numbers other than plain integers (1.50 becomes 1.5) and rejects very long ones.
_LOSSY_NUMBER_PREFILTER = r"[.eE-](?:[+-]?\d++\s*+[,}\]])|\d{100}"
# From the previous match, consume strings, plain integers and punctuation, then capture any other numeric value.
_NEXT_LOSSY_NUMBER_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|(?:0|-?[1-9]\d{0,98}+)(?![\d.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?=\s*+[,}\]])"
)


@dataclass(frozen=True)
class Deliveries:
    """Delivered documents. ``rows`` has one row per document, with ``delivery_id``, ``entity`` and ``document``."""

    rows: DataFrame

    @classmethod
    def from_table(cls, table: DataFrame) -> Deliveries:
        """Unpivot and deduplicate a table of ``delivery_id``, ``rooms_json`` and ``students_json``."""
        documents = union(
            table.select(
                "delivery_id",
                entity_label(entity),
                col(entity.document_column).alias("document"),
            )
            for entity in ENTITIES
        )
        return cls(documents.dropDuplicates(DOCUMENT_KEY))

    def documents(self, entity: Entity) -> DataFrame:
        return self.rows.where(col("entity") == entity.name).drop("entity")

    def records(self, entity: Entity, widths: ColumnWidths = DEFAULT_WIDTHS) -> Records:
        """Return the entity's records, each with the ``digest`` of its document."""
        return document_records(self._digested().documents(entity), entity, widths)

    def digests(self) -> DataFrame:
        """Return each ``delivery_id`` with a ``digest`` of its content."""
        return self._digested().rows.groupBy("delivery_id").agg(delivery_digest())

    def _digested(self) -> Deliveries:
        return Deliveries(
            self.rows.withColumn("digest", xxhash64("entity", "document"))
        )

    def among(self, delivery_ids: DataFrame) -> Deliveries:
        """Return the deliveries whose ``delivery_id`` is in ``delivery_ids``."""
        return self._filtered(delivery_ids, "left_semi")

    def without(self, delivery_ids: DataFrame) -> Deliveries:
        """Return the deliveries whose ``delivery_id`` is not in ``delivery_ids``."""
        return self._filtered(delivery_ids, "left_anti")

    def _filtered(self, delivery_ids: DataFrame, how: str) -> Deliveries:
        # Joining on both keys reuses the partitioning from deduplication, so documents are shuffled only once.
        entities = explode(lit([entity.name for entity in ENTITIES])).alias("entity")
        return Deliveries(
            self.rows.join(
                delivery_ids.select("delivery_id", entities), DOCUMENT_KEY, how
            )
        )


def delivery_digest() -> Column:
    """Return an aggregate that hashes a delivery's content from the ``digest`` of each of its two documents."""
    return xxhash64(F.min("digest"), F.max("digest")).alias("digest")


def _escape_numbers(document: Column) -> Column:
    """Wrap numbers that the parser would normalize in sentinel-tagged strings to preserve their original text."""
    escaped = regexp_replace(
        document, _NEXT_LOSSY_NUMBER_PATTERN, f'$1"{_SENTINEL}<$2>"'
    )
    return when(document.rlike(_LOSSY_NUMBER_PREFILTER), escaped).otherwise(document)


def _unescape_numbers(text: Column) -> Column:
    """Restore any escaped numbers in ``text``, including nested ones, to their original form."""
    return when(
        text.contains(_SENTINEL),
        regexp_replace(text, f'"?{_SENTINEL}<([^>]*)>"?', "$1"),
    ).otherwise(text)


def _parse_with_envelope(document: Column, element_type: str) -> Column:
    """Parse ``{"<sentinel>": [<document>, [{"<sentinel>": 0}]]}``; :func:`_unwrap_envelope` extracts the document.

    ``from_json`` stops after the first value and would accept ``[1] junk``. Inside this envelope,
    trailing content either causes a syntax error or displaces the closing sentinel.
    """
    envelope = concat(
        lit(f'{{"{_SENTINEL}": ['), document, lit(f', [{{"{_SENTINEL}": 0}}]]}}')
    )
    return from_json(
        envelope,
        f"{_SENTINEL} array<array<{element_type}>>, error string",
        _STRICT_JSON_OPTIONS,
    )


def _unwrap_envelope(frame: str) -> Column:
    """Extract the elements from the envelope column ``frame``; null unless the document was exactly one array."""
    parts = col(f"{frame}.{_SENTINEL}")
    is_intact = (size(parts) == 2) & get(parts, 1).cast("string").contains(_SENTINEL)
    return when(isnull(f"{frame}.error") & is_intact, get(parts, 0))


def _object_or_null(text: Column, shape: Column) -> Column:
    """Parse an element as a map if it is a JSON object. ``shape`` is its text with escape sequences masked.

    Masking distinguishes an object from a string containing a serialized one: only the object still has quotes.
    """
    return when(shape.like('{%"%'), from_json(text, _OBJECT_TYPE))


def parse_documents(documents: DataFrame) -> DataFrame:
    """Replace the ``document`` column with its parse ``status`` and ``elements``.

    ``status`` is ``missing``, ``unreadable`` or ``readable``. Each element is a map from key to text,
    or null if it is not an object. An array of objects is parsed once. Only documents that fail
    this first pass fall back to per-element parsing.
    """
    passthrough_columns = [
        column for column in documents.columns if column != "document"
    ]
    document = col("document")
    unparsed = when(isnull("objects"), document)
    fallback_elements = zip_with(
        _unwrap_envelope("texts"), _unwrap_envelope("shapes"), _object_or_null
    )
    status = (
        when(isnull(document), "missing")
        .when(isnull("elements"), "unreadable")
        .otherwise("readable")
    )
    return (
        documents.withColumn("document", _escape_numbers(document))
        .withColumn("frame", _parse_with_envelope(document, _OBJECT_TYPE))
        .withColumn("objects", _unwrap_envelope("frame"))
        .withColumns(
            {
                "texts": _parse_with_envelope(unparsed, "string"),
                "shapes": _parse_with_envelope(
                    regexp_replace(unparsed, r"\\.", "_"), "string"
                ),
            }
        )
        .withColumn("elements", coalesce("objects", fallback_elements))
        .select(*passthrough_columns, status.alias("status"), "elements")
    )


def explode_elements(documents: DataFrame) -> DataFrame:
    """Return one row per element with ``pos``, plus its ``keys`` and ``texts`` in reverse order.

    Reversing them makes a lookup return the last value of a duplicate key. A document without
    records keeps one row with a null ``pos`` to preserve its ``status``.
    """
    element = col("element")
    keys = coalesce(reverse(map_keys(element)), array())
    texts = reverse(map_values(element))
    return (
        parse_documents(documents)
        .select("*", posexplode_outer("elements").alias("pos", "element"))
        .withColumns({"keys": keys, "texts": texts})
        .drop("elements", "element")
    )


def get_field_text(key: Column | str) -> Column:
    """Return the text value of a JSON key in a row from :func:`explode_elements`; null if absent or JSON null."""
    return _unescape_numbers(get("texts", array_position("keys", key) - 1))


def document_records(
    documents: DataFrame,
    entity: Entity,
    widths: ColumnWidths = DEFAULT_WIDTHS,
    order_column: str = "delivery_id",
) -> Records:
    """Parse and validate the records in ``documents``. ``order_column`` and ``pos`` define their arrival order.

    Rows also include their document's ``status``. Rows that do not satisfy :data:`IS_RECORD` are
    placeholders for documents without records.
    """
    fields = {column: key for key, column in entity.json_keys.items()}
    raw_df = explode_elements(documents).withColumns(
        {column: get_field_text(fields[column]) for column in entity.columns}
    )
    return check_records(
        raw_df.drop("texts"), entity, (order_column, "pos"), fields, widths
    )
