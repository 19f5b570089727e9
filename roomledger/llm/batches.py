"""Executor-side Arrow batch utilities: size-bounded slicing, grouping by key and vectorized word hashing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text processed per slice. The working arrays are about 20x larger and still fit in the CPU cache.
SLICE_BYTES = 2**18

# Odd multipliers of the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices with about ``slice_bytes`` bytes of text. A single text is never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // slice_bytes, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def iter_group_streams(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Yield a batch iterator per group of consecutive rows with equal integer ``keys``.

    Each group must be consumed before advancing to the next.
    """

    def iter_keyed_slices() -> Iterator[tuple[list[int], pa.RecordBatch]]:
        for batch in filter(len, batches):
            key_values = np.column_stack([batch[key].to_numpy() for key in keys])
            boundaries = (
                np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
            )
            for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
                yield key_values[start].tolist(), batch.slice(start, end - start)

    return (
        map(itemgetter(1), group)
        for _, group in groupby(iter_keyed_slices(), itemgetter(0))
    )


def iter_group_batches(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group of consecutive rows with equal integer ``keys``.

    This has much lower per-group overhead than a grouped map.
    """
    for chunks in map(list, iter_group_streams(batches, keys)):
        yield chunks[0] if len(chunks) == 1 else pa.concat_batches(chunks)


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values in place."""
    values ^= values >> 30
    values *= _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes by combining overlapping windows of doubling width."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = _mix64(hashes[:-step] * _GOLDEN + hashes[step:])
        current_width += step
    return hashes.view(np.int64)


class WordBatch:
    """A batch of whitespace-tokenized texts, flattened into one word sequence. Null texts have no words.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` begins at byte ``text_starts[t]`` and contains
    the words from ``offsets[t]`` up to ``offsets[t + 1]``.
    """

    def __init__(self, texts: pa.Array):
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        self.data = b" ".join([b"", *encoded, b" " * 8])
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in encoded)])
        byte_values = np.frombuffer(self.data, np.uint8)
        is_whitespace = (byte_values == 32) | (byte_values - np.uint8(9) <= 4)
        boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading eight bytes at a time."""
        lengths = self.ends - self.starts
        chunk_counts = (lengths + 7) >> 3
        chunk_offsets = np.cumsum(chunk_counts) - chunk_counts
        word_idx = np.repeat(np.arange(len(self)), chunk_counts)
        remaining_bytes = lengths[word_idx] - 8 * (
            np.arange(len(word_idx)) - chunk_offsets[word_idx]
        )
        unaligned = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        values = unaligned[self.ends[word_idx] - remaining_bytes] << (
            8 * np.maximum(8 - remaining_bytes, 0)
        ).view(np.uint64)
        values += _mix64(remaining_bytes.view(np.uint64) + np.uint64(seed << 32))
        return np.add.reduceat(_mix64(values), chunk_offsets)
