"""Spans of a text, with built-in functions only. Offsets count code points from 0, and ends are exclusive.

Every expression takes time nearly in proportion to the text, however many spans it has.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    coalesce,
    concat,
    decode,
    element_at,
    encode,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from roomledger.llm.columns import let

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def span(kind: Column, start: Column, end: Column) -> Column:
    return struct(kind.alias("kind"), start.alias("start"), end.alias("end"))


def encode_utf32(text: Column) -> Column:
    """The text with four bytes per code point, from which ``excerpt`` cuts without counting from the start."""
    return encode(text, "UTF-32")


def slice_utf32(units: Column, start: Column, end: Column) -> Column:
    return decode(
        concat(
            lit(_BYTE_ORDER_MARK), substring(units, 4 * start + 1, 4 * (end - start))
        ),
        "UTF-32",
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each value combined with all before it. Every pass doubles how far back that reaches."""

    def reach_back(partial: Column, done: Column) -> Column:
        distance = F.pow(2, done).cast("int")
        return transform(
            partial,
            lambda own, at: when(at < distance, own).otherwise(
                combine(own, partial[at - distance])
            ),
        )

    def scan(own: Column) -> Column:
        passes = sequence(lit(0), log2(greatest(size(own), lit(1))).cast("int"))
        return aggregate(passes, own, reach_back)

    return let(values, scan)


def find_match_spans(text: Column, kind: str, pattern: str) -> Column:
    """The spans of the leftmost matches of ``pattern`` that do not overlap. It must not match the empty text."""

    def located(found: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(found))
        steps = zip_with(gaps, found, lambda gap, value: length(gap) + length(value))
        ends = _prefix_scan(steps, lambda a, b: a + b)
        spans = transform(
            ends, lambda end, at: span(lit(kind), end - length(found[at]), end)
        )
        return when(size(found) > 0, spans).otherwise(array().cast(SPANS_TYPE))

    return let(regexp_extract_all(text, lit(pattern), 0), located)


def drop_nested_spans(spans: Column) -> Column:
    """The spans that lie in no other, in the order of the text. Of equal ones, the first listed stays."""
    keys = transform(
        spans, lambda own, at: struct(own["start"], -own["end"], at, own.alias("span"))
    )

    def uncovered(ordered: Column) -> Column:
        reached = concat(array(lit(0)), _prefix_scan(ordered["end"], greatest))
        return array_compact(
            zip_with(
                ordered, reached, lambda own, before: when(own["end"] > before, own)
            )
        )

    return let(sort_array(keys)["span"], uncovered)


def mask_spans(text: Column, spans: Column) -> Column:
    """The text with each outermost span replaced by its kind, as in ``[EMAIL]``."""

    def rebuilt(units: Column, outer: Column) -> Column:
        def up_to_mask(own: Column, at: Column) -> Column:
            resume = coalesce(get(outer, at - 1)["end"], lit(0))
            between = slice_utf32(units, resume, greatest(own["start"], resume))
            return concat(between, lit("["), upper(own["kind"]), lit("]"))

        tail = slice_utf32(units, element_at(outer, -1)["end"], length(text))
        return concat(array_join(transform(outer, up_to_mask), ""), tail)

    replaced = let(
        encode_utf32(text),
        lambda units: let(
            drop_nested_spans(spans), lambda outer: rebuilt(units, outer)
        ),
    )
    return when(size(spans) > 0, replaced).otherwise(text)
