"""Shingle sets, bottom-k sketches and pairwise comparison of a bounded block within a task.

Each set is a sorted array of 64-bit shingle hashes from a single hash function, so its sketch is
its first ``k`` values (Cohen and Kaplan, "Summarizing Data using Bottom-k Sketches", 2007).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roomledger.llm.batches import WordBatch, text_slices, window_hashes

# Maximum number of incidence matrix cells per multiplication block.
MATRIX_CELLS = 2**22


def min_similarity_estimate(
    threshold: float, sketch_size: int, false_negative_rate: float
) -> float:
    """Return an estimate cutoff that misses at most ``false_negative_rate`` of pairs at ``threshold`` (Chernoff bound)."""
    if threshold == 1:
        return 1.0
    for estimate in np.arange(threshold, 0.001, -0.001):
        outcomes = (estimate, threshold), (1 - estimate, 1 - threshold)
        if sketch_size * sum(p * math.log(p / q) for p, q in outcomes) >= -math.log(
            false_negative_rate
        ):
            return float(estimate)
    raise ValueError("the sketch is too small for this threshold")


def pairwise_intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes using an inverted index of the values found in multiple sets."""
    values = np.concatenate(sets)
    order = np.argsort(values)
    values = values[order]
    set_ids = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[order]
    is_duplicate = np.concatenate([[False], values[1:] == values[:-1], [False]])
    is_shared = is_duplicate[:-1] | is_duplicate[1:]
    set_ids = set_ids[is_shared]
    value_ids = np.cumsum(~is_duplicate[:-1][is_shared]) - 1

    intersections = np.zeros((len(sets), len(sets)), np.int64)
    num_values = value_ids.max(initial=-1) + 1
    block_size = max(1, MATRIX_CELLS // len(sets))
    for start in range(0, num_values, block_size):
        block = slice(*np.searchsorted(value_ids, [start, start + block_size]))
        incidence = np.zeros(
            (len(sets), min(block_size, num_values - start)), np.float32
        )
        incidence[set_ids[block], value_ids[block] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersections, 0)
    return intersections


def find_clusters(adjacency: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the node indices of each connected component of an adjacency matrix, excluding singletons."""
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        component = frontier = np.arange(len(adjacency)) == unvisited.argmax()
        while frontier.any():
            frontier = adjacency[frontier].any(axis=0) & ~component
            component = component | frontier
        unvisited &= ~component
        yield np.flatnonzero(component)


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate detection settings. ``floor`` is the minimum estimated similarity for exact verification."""

    shingle_words: int
    threshold: Fraction
    sketch_size: int
    floor: float

    def sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's shingle set after ASCII lowercasing. A text shorter than ``shingle_words`` is one shingle."""
        for row_slice in text_slices(texts):
            words = WordBatch(pc.ascii_lower(texts[row_slice]))
            hashes = words.hashes()
            shingles = window_hashes(hashes, self.shingle_words)
            for start, end in pairwise(words.offsets.tolist()):
                if end - start < self.shingle_words:
                    yield window_hashes(hashes[start:end], end - start)
                else:
                    doc_shingles = np.sort(
                        shingles[start : end - self.shingle_words + 1]
                    )
                    yield doc_shingles[
                        np.concatenate([[True], doc_shingles[1:] != doc_shingles[:-1]])
                    ]

    def promising(self, sketches: Sequence[np.ndarray]) -> np.ndarray:
        """Return a boolean matrix of candidate pairs whose estimated similarity is at least ``floor``.

        Two sketches contain every value in the union of their sets up to the smaller of their maximums.
        Those values form a sketch of the union, and the fraction found in both estimates Jaccard similarity.
        """
        upper_bounds = np.array(
            [
                sketch[-1] if len(sketch) == self.sketch_size else 2**63 - 1
                for sketch in sketches
            ],
            np.int64,
        )
        prefix_sizes = np.array(
            [sketch.searchsorted(upper_bounds, "right") for sketch in sketches]
        )
        intersections = pairwise_intersection_sizes(sketches)
        return intersections >= self.floor * (
            prefix_sizes + prefix_sizes.T - intersections
        )

    def linked(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return the adjacency matrix of candidate pairs whose exact Jaccard similarity meets the threshold."""
        adjacency = self.promising([s[: self.sketch_size] for s in sets])
        candidates = np.flatnonzero(adjacency.any(axis=1))
        if len(candidates):
            sets = [sets[index] for index in candidates]
            intersections = pairwise_intersection_sizes(sets)
            sizes = np.array([len(s) for s in sets])
            unions = sizes + sizes[:, None] - intersections
            adjacency[np.ix_(candidates, candidates)] &= (
                self.threshold.denominator * intersections
                >= self.threshold.numerator * unions
            )
        return adjacency
