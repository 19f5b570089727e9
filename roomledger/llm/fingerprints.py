"""Document fingerprinting with closed syncmers, using only built-in functions and no shuffle.

A k-mer (``k`` consecutive tokens) is a closed syncmer if its first or last s-mer (``s`` consecutive tokens)
has the minimum hash (Edgar, "Syncmers are more sensitive than minimizers", 2021). Selection depends only
on the k-mer, so a passage has the same anchors regardless of its context, and every passage of
``2k - s - 1`` tokens has at least one. About ``2 / (k - s + 1)`` of all k-mers are selected.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_repeat,
    array_union,
    coalesce,
    concat,
    least,
    lit,
    lpad,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from roomledger.llm.columns import let, null_to_empty, with_struct_fields

# Thai, kana and Chinese characters, which are written without spaces.
_UNSPACED_SCRIPT_RANGES = r"\x{0E00}-\x{0E7F}\x{3040}-\x{9FFF}"
# Token patterns: word-level (one character at a time for unspaced scripts) and character-level.
WORD_TOKEN_PATTERN = rf"[^\s{_UNSPACED_SCRIPT_RANGES}]+|\S"
CHAR_TOKEN_PATTERN = r"(?s)."

_HASH_DIGITS = 10


@dataclass(frozen=True)
class SyncmerConfig:
    """Anchor selection settings. Fingerprints are only comparable if computed with the same settings."""

    k: int = 6
    s: int = 2
    symbol: str = WORD_TOKEN_PATTERN

    def __post_init__(self):
        if not 0 < self.s < self.k:
            raise ValueError("s must lie between 0 and k")

    def _closed_starts(self, smer_hashes: Column) -> Column:
        """Return the start positions of the k-mers whose first or last s-mer has the minimum hash."""
        last = self.k - self.s
        boundary_mins = zip_with(
            F.slice(smer_hashes, 1, size(smer_hashes) - last),
            F.slice(smer_hashes, last + 1, size(smer_hashes)),
            lambda a, b: least(a, b),
        )

        def start_if_closed(boundary_min: Column, start: Column) -> Column:
            conditions = [
                boundary_min <= smer_hashes[start + offset] for offset in range(1, last)
            ]
            return when(
                reduce(lambda acc, condition: condition & acc, conditions, lit(True)),
                start,
            )

        return array_compact(transform(boundary_mins, start_if_closed))

    def _anchors(self, tokens: Column) -> Column:
        def build_anchor(start: Column, width: Column | int) -> Column:
            hash_value = shiftrightunsigned(
                xxhash64(F.slice(tokens, start + 1, width)), 64 - 4 * _HASH_DIGITS
            )
            return struct(hash_value.alias("hash"), start.alias("position"))

        smer_hashes = transform(
            sequence(lit(0), size(tokens) - self.s),
            lambda start: xxhash64(
                *(tokens[start + offset] for offset in range(self.s))
            ),
        )
        starts = when(size(tokens) >= self.k, let(smer_hashes, self._closed_starts))
        selected = let(
            starts,
            lambda arr: when(
                size(arr) > 0, transform(arr, lambda start: build_anchor(start, self.k))
            ),
        )
        return coalesce(
            selected,
            array_repeat(
                build_anchor(lit(0), size(tokens)), least(size(tokens), lit(1))
            ),
        )

    def anchors(self, text: Column | str) -> Column:
        """Return the text's anchors in order, each with its ``hash`` and zero-based token ``position``.

        A text too short to contain a syncmer becomes a single anchor. Null or token-free text has no anchors.
        """
        return let(
            regexp_extract_all(null_to_empty(text), lit(self.symbol), 0), self._anchors
        )


def fingerprint(anchors: Column) -> Column:
    """Concatenate the anchor hashes in order, as ten hexadecimal digits each."""
    return array_join(
        transform(anchors["hash"], lambda value: lpad(F.hex(value), _HASH_DIGITS, "0")),
        "",
    )


def likeness(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two anchor arrays, from 0 to 1. Two empty arrays have similarity 1."""

    def jaccard(hash_sets: Column) -> Column:
        total = size(hash_sets[0]) + size(hash_sets[1])
        return let(
            size(array_union(hash_sets[0], hash_sets[1])),
            lambda union: try_divide(total - union, union),
        )

    hash_sets = array(array_distinct(left["hash"]), array_distinct(right["hash"]))
    return coalesce(let(hash_sets, jaccard), lit(1.0))


def matched_positions(left: Column, right: Column) -> Column:
    """Return the ``left`` and ``right`` position of each shared anchor hash, ordered by left position.

    All anchors of a copied passage have the same offset between their two positions. If a hash occurs
    more than once in a text, its first position is used.
    """
    # Encode left positions as negatives so that sorting makes each side's first occurrence of a hash adjacent.
    tagged = concat(
        transform(
            left,
            lambda anchor: struct(
                anchor["hash"].alias("hash"), (-1 - anchor["position"]).alias("at")
            ),
        ),
        transform(
            right,
            lambda anchor: struct(
                anchor["hash"].alias("hash"), anchor["position"].alias("at")
            ),
        ),
    )

    def match_pair(first: Column, second: Column) -> Column:
        is_match = (
            (first["hash"] == second["hash"]) & (first["at"] < 0) & (second["at"] >= 0)
        )
        return when(
            is_match,
            struct((-1 - first["at"]).alias("left"), second["at"].alias("right")),
        )

    matches = let(
        sort_array(tagged),
        lambda arr: zip_with(arr, F.slice(arr, 2, size(arr)), match_pair),
    )
    return sort_array(array_compact(matches))


def fingerprint_documents(
    docs: DataFrame, config: SyncmerConfig = SyncmerConfig()
) -> DataFrame:
    """Add ``anchors`` and ``fingerprint`` columns computed from each row's full ``text``.

    Rows are processed independently, so ids and duplicates have no effect and identical texts get identical
    results. Null or empty text gets an empty fingerprint. Input columns are preserved unless their names clash.
    """

    def build_result(anchors: Column) -> Column:
        return struct(
            anchors.alias("anchors"), fingerprint(anchors).alias("fingerprint")
        )

    return with_struct_fields(docs, let(config.anchors("text"), build_result))
