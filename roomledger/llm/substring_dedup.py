"""Substring deduplication using difference-cover anchors.

A difference cover is a set of residues whose pairwise differences give every residue modulo its period.
Any two positions can therefore be shifted by the same small offset onto cover positions, so every
repeated window contains an *anchor* (a shorter n-gram at a cover position) that its duplicate shares.

1. Hash only the anchors and count their occurrences.
2. Expand each duplicate anchor to the windows that contain it, and count those by a 96-bit hash.
3. Remove the words of every window that occurs more than once.

Occurrences are counted rather than joined pairwise. Counts are partially aggregated before each shuffle,
and only *unique* positions are joined back, so even a passage in a third of all documents causes no skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    xxhash64,
)

from roomledger.llm.batches import WordBatch, text_slices, window_hashes
from roomledger.llm.columns import with_struct_fields
from roomledger.llm.steps import StepMaterializer, use_small_batches
from roomledger.operators.relational import unique_column_name

# Perfect difference sets, keyed by period. Each is a minimum-size cover for its period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    91: (0, 1, 3, 9, 27, 49, 56, 61, 77, 81),
}

_POSITION_SCHEMA = "doc_id long, text_hash long, position int"
_DEDUP_RESULT_TYPE = pa.struct(
    [("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())]
)


def _rolling_any(mask: np.ndarray, width: int) -> np.ndarray:
    """Return, for each index, whether ``mask`` is true anywhere in the trailing window of size ``width``."""
    running_count = np.cumsum(mask)
    return (
        running_count
        > np.concatenate([np.zeros(width, int), running_count])[: len(mask)]
    )


class _AnchoredWords(WordBatch):
    """A word batch with an anchor mask. Anchors span at least a third of the window to limit chance matches."""

    def __init__(self, texts: pa.Array, window: int):
        super().__init__(texts)
        self.window = window
        self.period = max(
            period for period in DIFFERENCE_COVERS if period <= max(1, 2 * window // 3)
        )
        self.anchor_width = window - self.period + 1
        self.row = np.repeat(np.arange(len(texts)), self.counts)
        self.position = np.arange(len(self)) - self.offsets[self.row]
        self.remaining = self.counts[self.row] - self.position
        in_cover = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])
        self.anchors = in_cover[self.position % self.period] & (
            self.remaining >= self.anchor_width
        )

    def without(self, mask: np.ndarray, positions: pa.Array) -> np.ndarray:
        """Return a copy of ``mask`` with ``positions`` (one list per text) cleared."""
        mask = mask.copy()
        rows = np.repeat(
            np.arange(len(positions)),
            pc.list_value_length(positions).fill_null(0).to_numpy(),
        )
        mask[self.offsets[rows] + positions.flatten().to_numpy()] = False
        return mask

    def extended(self, unique_anchors: pa.Array) -> np.ndarray:
        """Return a mask of the start positions of all windows that contain a duplicate anchor."""
        duplicate_anchors = self.without(self.anchors, unique_anchors)
        return _rolling_any(duplicate_anchors[::-1], self.period)[::-1] & (
            self.remaining >= self.window
        )

    def hashed(
        self, batch: pa.RecordBatch, mask: np.ndarray, width: int, *hash_types: type
    ) -> pa.RecordBatch:
        """Return the location and independent hashes of each ``width``-word n-gram whose start is in ``mask``."""
        starts = np.flatnonzero(mask)
        occurrences = batch.select(["doc_id", "text_hash"]).take(self.row[starts])
        occurrences = occurrences.append_column(
            "position", pa.array(self.position[starts], pa.int32())
        )
        for seed, hash_type in enumerate(hash_types):
            hashes = window_hashes(self.hashes(seed), width)[starts].astype(hash_type)
            occurrences = occurrences.append_column(f"hash_{seed}", pa.array(hashes))
        return occurrences


def _anchors(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in (
        batch[rows] for batch in batches for rows in text_slices(batch["text"])
    ):
        words = _AnchoredWords(batch["text"], window)
        yield words.hashed(batch, words.anchors, words.anchor_width, np.int64)


def _hash_windows(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in (
        batch[rows] for batch in batches for rows in text_slices(batch["text"])
    ):
        words = _AnchoredWords(batch["text"], window)
        yield words.hashed(
            batch, words.extended(batch["lone_anchors"]), window, np.int64, np.int32
        )


def _remove_repeated_words(
    window: int, texts: pa.Array, unique_anchors: pa.Array, unique_windows: pa.Array
) -> Iterator[tuple]:
    words = _AnchoredWords(texts, window)
    removal_mask = _rolling_any(
        words.without(words.extended(unique_anchors), unique_windows), window
    )
    for row, is_valid in enumerate(texts.is_valid().to_pylist()):
        doc_slice = slice(words.offsets[row], words.offsets[row + 1])
        n_removed = np.count_nonzero(removal_mask[doc_slice])
        cut_offsets = (
            words.starts[doc_slice][np.diff(removal_mask[doc_slice], prepend=False)]
            if n_removed
            else []
        )
        bounds = [words.text_starts[row], *cut_offsets, words.text_starts[row + 1] - 1]
        deduped_text = b"".join(
            words.data[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )
        yield deduped_text if is_valid else None, words.counts[row], n_removed


def _document_key() -> list[Column]:
    """Return the document join key. Rows with the same key have the same text, and so the same result."""
    return [
        coalesce(col("doc_id").cast("long"), lit(0)).alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    ]


def _find_unique_positions(occurrences: DataFrame, hash_cols: list[str]) -> DataFrame:
    """Collect, for each document, the positions whose hash occurs exactly once across all documents."""
    hash_counts = occurrences.groupBy(*hash_cols).agg(
        count("*").alias("places"),
        *(F.max(name).alias(name) for name in ("doc_id", "text_hash", "position")),
    )
    return (
        hash_counts.where("places = 1")
        .groupBy("doc_id", "text_hash")
        .agg(collect_list("position"))
    )


def _attach(docs: DataFrame, positions: DataFrame, output_col: str) -> DataFrame:
    join_keys = [
        unique_column_name(docs, "listed_id"),
        unique_column_name(docs, "listed_hash"),
    ]
    join_condition = [
        doc_key == col(key) for doc_key, key in zip(_document_key(), join_keys)
    ]
    return docs.join(
        positions.toDF(*join_keys, output_col), join_condition, "left"
    ).drop(*join_keys)


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once in the corpus.

    Returns each row with its deduplicated ``text``, ``n_words`` (before removal) and ``n_removed``. A word
    is removed with its trailing whitespace; other whitespace is preserved. All occurrences are removed,
    including repeats within one document, and duplicates are detected on the original input.

    A null text stays null and has zero words. Ids may be null or duplicated: each row is a separate document,
    so duplicate rows match each other. Other columns are preserved unless they share an output column's name.
    If none of them is used downstream, the last two steps reuse one shuffle of the texts.
    """
    if window < 1:
        raise ValueError("a window holds at least one word")
    use_small_batches(docs.sparkSession)
    unique_anchors_col = unique_column_name(docs, "lone_anchors")
    unique_windows_col = unique_column_name(docs, "lone_windows")

    anchor_hashes = docs.select(*_document_key(), "text").mapInArrow(
        partial(_anchors, window), f"{_POSITION_SCHEMA}, hash_0 long"
    )
    with_anchors = _attach(
        docs,
        StepMaterializer(docs.sparkSession).materialize(
            _find_unique_positions(anchor_hashes, ["hash_0"])
        ),
        unique_anchors_col,
    )

    window_input = with_anchors.select(
        *_document_key(), "text", col(unique_anchors_col).alias("lone_anchors")
    )
    candidate_hashes = window_input.mapInArrow(
        partial(_hash_windows, window), f"{_POSITION_SCHEMA}, hash_0 long, hash_1 int"
    )
    with_windows = _attach(
        with_anchors,
        _find_unique_positions(candidate_hashes, ["hash_0", "hash_1"]),
        unique_windows_col,
    )

    @arrow_udf("text string, n_words long, n_removed long")
    def deduplicate_texts(
        texts: pa.Array, unique_anchors: pa.Array, unique_windows: pa.Array
    ) -> pa.Array:
        chunks = (
            _remove_repeated_words(
                window, texts[rows], unique_anchors[rows], unique_windows[rows]
            )
            for rows in text_slices(texts)
        )
        return pa.concat_arrays(
            [pa.array(list(chunk), _DEDUP_RESULT_TYPE) for chunk in chunks]
        )

    return with_struct_fields(
        with_windows, deduplicate_texts("text", unique_anchors_col, unique_windows_col)
    ).drop(unique_anchors_col, unique_windows_col)
