"""Exact top-k search by integer inner product, over a forest of M-trees.

Vectors are hash-partitioned by id into trees of bounded size, so duplicate vectors cause no skew. The
index is an ordinary table of entries that can be stored and reused. Each task searches one tree for one
block of queries and emits only the top ``k`` hits per query.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from roomledger.llm import mtree
from roomledger.runtime.scratch import ScratchSpace, materialize

# The inner product of two vectors fits in 64 bits if both squared norms are below this limit.
MAX_SQUARED_LENGTH = 2.0**62

_INDEX_SCHEMA = "tree long, page long, child long, radius double, parent_distance double, vec_id long, vector array<long>"
_HIT_COLUMNS = ["query_id", "vec_id", "score"]


def quantize(embedding: Column | str, scale: int = 256) -> Column:
    """Quantize each component to ``floor(scale * x)``, or null if it is null, non-finite or overflows 64 bits."""

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(embedding, quantize_component)


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    """Drop rows that cannot be scored and deduplicate by ``vec_id``, keeping the minimum ``vector``."""
    squared_length = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid_vectors = vectors.where(
        col("vec_id").isNotNull() & (squared_length < MAX_SQUARED_LENGTH)
    )
    by_id = valid_vectors.groupBy(col("vec_id").cast("long").alias("vec_id"))
    return by_id.agg(F.min(col("vector").cast("array<long>")).alias("vector"))


def _to_padded_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert each table's vectors to a matrix, zero-padding all matrices to the same width."""
    lengths_by_table = [
        pc.list_value_length(table["vector"]).to_numpy() for table in tables
    ]
    columns = np.arange(max(lengths.max() for lengths in lengths_by_table))
    matrices = [
        np.zeros((len(lengths), len(columns)), np.int64) for lengths in lengths_by_table
    ]
    for matrix, lengths, table in zip(matrices, lengths_by_table, tables):
        matrix[columns < lengths[:, None]] = pc.list_flatten(table["vector"]).to_numpy()
    return matrices


def _hash_block_id(n_blocks: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_blocks))


def _explode_block_ids(n_blocks: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(n_blocks - 1)))


def build_index(
    vectors: DataFrame, tree_rows: int = 16_384, page_size: int = 64
) -> DataFrame:
    """Index rows of ``vec_id`` and integer ``vector`` in trees of about ``tree_rows`` vectors each.

    A row is dropped if its id or vector is null, or if the vector contains a null or is too large for
    64-bit scores. For duplicate ids, the minimum vector is kept. Other columns are ignored.
    """
    if page_size < 2:
        raise ValueError("a page holds at least two entries")

    def build_tree_table(key, rows):
        rows = rows.sort_by("vec_id")
        entries = mtree.build_tree(
            rows["vec_id"].to_numpy(), *_to_padded_matrices(rows), page_size
        )
        n_entries, width = entries.vector.shape
        vector = pa.ListArray.from_arrays(
            np.arange(n_entries + 1) * width, entries.vector.ravel()
        )
        return pa.table(
            {
                "tree": pa.repeat(key[0], n_entries),
                **entries._replace(vector=vector)._asdict(),
            }
        )

    with ScratchSpace(vectors.sparkSession) as scratch:
        valid_vectors = scratch.materialize(_clean_vectors(vectors))
        n_trees = max(1, math.ceil(valid_vectors.count() / tree_rows))
        return materialize(
            valid_vectors.withColumn("tree", _hash_block_id(n_trees))
            .groupBy("tree")
            .applyInArrow(build_tree_table, _INDEX_SCHEMA)
        )


def top_k(
    index: DataFrame, queries: DataFrame, k: int, query_rows: int = 2048
) -> DataFrame:
    """Return up to ``k`` hits per query, ranked by descending inner product with ties broken by smaller id.

    ``queries`` are cleaned like the input of ``build_index``, and a query never matches its own id. Vectors of
    different dimensions are zero-padded. Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``.

    :param query_rows: approximate number of queries that one task runs against one tree.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def search_tree(entries, query_block):
        if not len(entries) or not len(query_block):
            return pa.table([pa.array([], pa.int64())] * 3, _HIT_COLUMNS)
        entries = entries.sort_by("page")
        entry_vectors, query_vectors = _to_padded_matrices(entries, query_block)
        tree = mtree.TreeEntries(
            *(entries[name].to_numpy() for name in mtree.TreeEntries._fields[:-1]),
            entry_vectors,
        )
        return pa.table(
            list(
                mtree.BestFirstSearch(
                    tree, query_block["vec_id"].to_numpy(), query_vectors, k
                ).run()
            ),
            _HIT_COLUMNS,
        )

    queries = materialize(_clean_vectors(queries))
    n_trees = (index.agg(F.max("tree")).first()[0] or 0) + 1
    n_blocks = max(1, math.ceil(queries.count() / query_rows))
    grouped_entries = index.withColumn("block", _explode_block_ids(n_blocks)).groupBy(
        "tree", "block"
    )
    grouped_queries = (
        queries.withColumn("tree", _explode_block_ids(n_trees))
        .withColumn("block", _hash_block_id(n_blocks))
        .groupBy("tree", "block")
    )
    hits = grouped_entries.cogroup(grouped_queries).applyInArrow(
        search_tree, "query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )
