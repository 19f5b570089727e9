"""Near-duplicate document detection using bottom-k MinHash sketches.

1. Identical texts are deduplicated into one *node* with one sketch.
2. Prefix filtering indexes each node by just enough of its rarest sketch values that every candidate
   pair shares a posting list. Lists with the same minimum node are merged into a candidate *pool*.
3. Within a pool, pairs are filtered by the union-sketch estimate and verified by exact Jaccard similarity.
   A task compares one bounded-size *tile* at a time and returns a spanning forest rather than all pairs.
4. The connected components of the resulting edges are the duplicate groups.

A pool too large for one tile is pruned and then compared in random tiles, which connects large duplicate
clusters in linear time. Only nodes outside its largest component are then compared with all others to preserve recall.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    first,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from roomledger.llm.batches import iter_group_batches
from roomledger.llm.bottom_k import (
    SimilarityConfig,
    find_clusters,
    min_similarity_estimate,
)
from roomledger.llm.columns import text_digest
from roomledger.llm.steps import StepMaterializer, use_small_batches
from roomledger.operators.components import connected_components
from roomledger.operators.relational import skew_join, unique_column_name
from roomledger.runtime.scratch import materialize

# A block holds about BLOCK_SHINGLES shingles, and a tile holds two blocks. Each node adds a fixed
# overhead of NODE_SHINGLES, which also bounds the number of nodes in a tile.
BLOCK_SHINGLES = 400_000
NODE_SHINGLES = 1_000
BATCH_ROWS = 65_536

Batches = Iterator[pa.RecordBatch]


def _pairs_as_batches(pairs: Iterator[tuple[int, int]], names: list[str]) -> Batches:
    while chunk := list(islice(pairs, BATCH_ROWS)):
        yield pa.record_batch(
            [pa.array(column, pa.int64()) for column in zip(*chunk)], names
        )


def _compute_sketches(similarity: SimilarityConfig, batches: Batches) -> Batches:
    for batch in filter(len, batches):
        shingle_sets = similarity.sets(batch["text"])
        sizes, sketches = zip(
            *(
                (len(shingles), shingles[: similarity.sketch_size].copy())
                for shingles in shingle_sets
            )
        )
        batch = batch.drop_columns("text").append_column(
            "n_shingles", pa.array(sizes, pa.int64())
        )
        yield batch.append_column("sketch", pa.array(sketches, pa.list_(pa.int64())))


def _compute_shingles(similarity: SimilarityConfig, batches: Batches) -> Batches:
    for batch in batches:
        shingle_sets = pa.array(
            list(similarity.sets(batch["text"])), pa.list_(pa.int64())
        )
        yield pa.record_batch({"node": batch["node"], "shingles": shingle_sets})


def _screen_candidates(similarity: SimilarityConfig, batches: Batches) -> Batches:
    def iter_candidates() -> Iterator[tuple[int, int]]:
        for pool in iter_group_batches(batches, ["pool"]):
            is_candidate = similarity.promising(
                [sketch.values.to_numpy() for sketch in pool["sketch"]]
            ).any(axis=1)
            yield from zip(
                pool["pool"].to_numpy()[is_candidate],
                pool["node"].to_numpy()[is_candidate],
            )

    return _pairs_as_batches(iter_candidates(), ["pool", "node"])


def _verify_candidates(similarity: SimilarityConfig, batches: Batches) -> Batches:
    def iter_spanning_edges() -> Iterator[tuple[int, int]]:
        for tile in iter_group_batches(batches, ["pool", "tile"]):
            for members in find_clusters(
                similarity.linked(list(similarity.sets(tile["text"])))
            ):
                low, *others = np.sort(tile["node"].to_numpy()[members]).tolist()
                yield from ((high, low) for high in others)

    return _pairs_as_batches(iter_spanning_edges(), ["high", "low"])


def _row_key() -> Column:
    """Return a non-null join key from the text and id. Including the id avoids join skew from duplicate texts."""
    return concat(
        text_digest("text"), concat_ws("", col("doc_id").cast("string")).cast("binary")
    )


def _total_node_weight() -> Column:
    """Sum the node sizes in shingles, including the per-node overhead."""
    return F.sum(col("n_shingles") + NODE_SHINGLES)


def _random_block(blocks: str, seed: int = 0) -> Column:
    return pmod(xxhash64("pool", "node", lit(seed)), col(blocks))


def _map_endpoint_to_root(
    edges: DataFrame, end: str, components: DataFrame
) -> DataFrame:
    """Replace each edge's ``end`` endpoint with the root (minimum node) of its component."""
    joined = skew_join(
        edges, components.toDF(end, "root"), [end], "left", ["high", "low"]
    )
    return joined.withColumn(end, coalesce("root", end)).select("high", "low")


class _ComponentBuilder:
    """Builds connected components from nodes. A *member* is a row of ``pool``, ``node`` and ``n_shingles``."""

    def __init__(self, similarity: SimilarityConfig, steps: StepMaterializer):
        self.similarity, self.steps = similarity, steps

    def components(self, nodes: DataFrame, docs: DataFrame) -> DataFrame:
        """Return an edge from each linked node (``high``) to the minimum node of its component (``low``)."""
        checkpoint = self.steps.materialize
        members = self._with_blocks(self._pools(nodes))
        screened = checkpoint(self._screened(members.where("blocks = 1"), nodes))
        oversized = members.where("blocks > 1")
        texts, metrics = self.steps.measure(
            self._texts(screened, oversized, nodes, docs), any_crowded=F.max("crowded")
        )

        tiles = screened.withColumn("tile", lit(0))
        if not metrics["any_crowded"]:
            return self._joined(self._links(tiles, texts))
        oversized = self._with_blocks(self._thinned(oversized, texts.where("crowded")))
        random_blocks = array_distinct(
            array(_random_block("blocks", 1), _random_block("blocks", 2))
        )
        tiles = tiles.union(oversized.select("pool", "node", explode(random_blocks)))
        components = self._joined(self._links(tiles, texts))
        remaining = checkpoint(
            self._stray_tiles(oversized.where("blocks > 1"), components)
        )
        return (
            components
            if remaining.isEmpty()
            else self._merged(components, self._links(remaining, texts))
        )

    def _pools(self, nodes: DataFrame) -> DataFrame:
        """Assign nodes to pools by prefix filtering, so that every candidate pair shares a pool.

        A candidate pair shares at least a ``floor`` fraction of either sketch's values. Its rarest shared value
        is therefore retained when each node drops its ``min_overlap - 1`` most frequent values.
        """
        checkpoint = self.steps.materialize
        entries = nodes.select("node", "n_shingles", explode("sketch").alias("value"))
        shared_values = checkpoint(entries.groupBy("value").count().where("count > 1"))
        by_frequency = sort_array(collect_list(struct("count", "value")))[
            "value"
        ].alias("values")
        node_values = (
            skew_join(entries, shared_values, ["value"], "inner", ["node"])
            .groupBy("node", "n_shingles")
            .agg(by_frequency)
        )
        min_overlap = ceil(
            least("n_shingles", lit(self.similarity.sketch_size))
            * self.similarity.floor
        )
        prefix = F.slice(
            "values", 1, greatest(size("values") - min_overlap + 1, lit(0)).cast("int")
        )
        postings = checkpoint(
            node_values.select("node", "n_shingles", explode(prefix).alias("value"))
        )
        value_pools = checkpoint(
            postings.groupBy("value")
            .agg(F.min("node").alias("pool"), count("*").alias("n"))
            .where("n > 1")
        )
        return checkpoint(
            skew_join(postings, value_pools, ["value"], "inner", ["node"])
            .select("pool", "node", "n_shingles")
            .distinct()
        )

    def _with_blocks(self, members: DataFrame) -> DataFrame:
        """Add a ``blocks`` column with the number of blocks that each member's pool requires."""
        pools = members.groupBy("pool").agg(
            ceil(_total_node_weight() / BLOCK_SHINGLES).alias("blocks")
        )
        oversized_pools = self.steps.materialize(pools.where("blocks > 1"))
        return skew_join(members, oversized_pools, ["pool"], "left", ["node"]).fillna(
            {"blocks": 1}
        )

    def _screened(self, members: DataFrame, nodes: DataFrame) -> DataFrame:
        """Keep members with a candidate match in their pool. Only their texts need to be fetched."""
        sketched = members.join(nodes.select("node", "sketch"), "node").select(
            "pool", "node", "sketch"
        )
        partitioned = sketched.repartition("pool").sortWithinPartitions("pool")
        return partitioned.mapInArrow(
            partial(_screen_candidates, self.similarity), "pool long, node long"
        )

    @staticmethod
    def _texts(
        screened: DataFrame, crowded: DataFrame, nodes: DataFrame, docs: DataFrame
    ) -> DataFrame:
        """Fetch the ``text`` of each remaining candidate node, flagging those in oversized pools as ``crowded``."""
        flags = screened.selectExpr("node", "false AS crowded").union(
            crowded.selectExpr("node", "true")
        )
        candidates = (
            flags.groupBy("node")
            .agg(F.max("crowded").alias("crowded"))
            .join(nodes, "node")
        )
        fetched = docs.select(_row_key().alias("row_key"), "text").join(
            candidates, "row_key"
        )
        return fetched.select("node", "crowded", "text").dropDuplicates(["node"])

    def _thinned(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Prune members with too many unshared shingles to reach the similarity threshold with any other node.

        This filter has no false negatives. It eliminates pools of short documents that only share a passage.
        """
        shingle_sets = texts.mapInArrow(
            partial(_compute_shingles, self.similarity),
            "node long, shingles array<long>",
        )
        by_shingle = shingle_sets.select(
            "node", explode("shingles").alias("shingle")
        ).groupBy("shingle")
        unshared = by_shingle.agg(
            F.min("node").alias("node"), count("*").alias("n")
        ).where("n = 1")
        unshared_counts = unshared.groupBy("node").count()
        max_distance = 1 - self.similarity.threshold
        is_prunable = (
            col("count") * max_distance.denominator
            > col("n_shingles") * max_distance.numerator
        )
        with_counts = (
            members.select("pool", "node", "n_shingles")
            .join(unshared_counts, "node", "left")
            .fillna({"count": 0})
        )
        return self.steps.materialize(with_counts.where(~is_prunable).drop("count"))

    def _stray_tiles(self, members: DataFrame, components: DataFrame) -> DataFrame:
        """Build tiles that pair each outlier (a member outside its pool's largest component) with all other members."""
        checkpoint = self.steps.materialize
        labelled = members.join(components, members.node == components.high, "left")
        labelled = checkpoint(
            labelled.select(
                "pool", "node", "n_shingles", coalesce("low", "node").alias("component")
            )
        )
        component_weights = labelled.groupBy("pool", "component").agg(
            _total_node_weight().alias("weight")
        )
        pools = component_weights.groupBy("pool").agg(
            F.max(struct("weight", "component"))["component"].alias("main"),
            ceil(F.max("weight") / BLOCK_SHINGLES).alias("main_blocks"),
            ceil((F.sum("weight") - F.max("weight")) / BLOCK_SHINGLES).alias(
                "stray_blocks"
            ),
        )
        pending_members = skew_join(
            labelled,
            checkpoint(pools.where("stray_blocks > 0")),
            ["pool"],
            "inner",
            ["node"],
        )

        is_outlier = col("component") != col("main")
        outlier_blocks = col("stray_blocks")
        total_blocks = outlier_blocks + col("main_blocks")
        block = when(is_outlier, _random_block("stray_blocks")).otherwise(
            outlier_blocks + _random_block("main_blocks")
        )
        other_blocks = array_remove(
            sequence(
                lit(0), when(is_outlier, total_blocks).otherwise(outlier_blocks) - 1
            ),
            block,
        )
        tiles = transform(
            other_blocks,
            lambda other: least(block, other) * total_blocks + greatest(block, other),
        )
        return pending_members.select("pool", "node", explode(tiles).alias("tile"))

    def _links(self, tiles: DataFrame, texts: DataFrame) -> DataFrame:
        partitioned = (
            tiles.join(texts, "node")
            .repartition("pool", "tile")
            .sortWithinPartitions("pool", "tile")
        )
        return partitioned.mapInArrow(
            partial(_verify_candidates, self.similarity), "high long, low long"
        )

    def _joined(self, edges: DataFrame) -> DataFrame:
        return connected_components(self.steps.materialize(edges), self.steps)

    def _merged(self, components: DataFrame, edges: DataFrame) -> DataFrame:
        """Merge new edges into existing components, iterating only over the few edges that connect two components."""
        checkpoint = self.steps.materialize
        root_edges = _map_endpoint_to_root(
            _map_endpoint_to_root(checkpoint(edges), "high", components),
            "low",
            components,
        ).where("high != low")
        cross_edges = checkpoint(
            root_edges.selectExpr(
                "greatest(high, low) AS high", "least(high, low) AS low"
            )
        )
        if cross_edges.isEmpty():
            return components
        roots = connected_components(cross_edges, self.steps)
        return _map_endpoint_to_root(components, "low", roots).union(roots)


def _compute_duplicate_groups(
    docs: DataFrame,
    shingle_words: int,
    threshold: float,
    sketch_size: int,
    false_negative_rate: float,
) -> DataFrame:
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle holds at least one word, and the threshold lies above 0 and not above 1"
        )
    min_estimate = min_similarity_estimate(threshold, sketch_size, false_negative_rate)
    similarity = SimilarityConfig(
        shingle_words,
        Fraction(threshold).limit_denominator(10**6),
        sketch_size,
        min_estimate,
    )
    use_small_batches(docs.sparkSession)
    docs = docs.select(col("doc_id").cast("long"), "text")
    sketched = docs.withColumn("row_key", _row_key()).mapInArrow(
        partial(_compute_sketches, similarity),
        "doc_id long, row_key binary, n_shingles long, sketch array<long>",
    )
    representative = F.min(struct(isnull("doc_id"), "doc_id", "row_key")).alias("first")

    with StepMaterializer(docs.sparkSession) as steps:
        rows = steps.materialize(sketched).withColumn(
            "digest", substring("row_key", 1, 32)
        )
        by_digest = rows.where("n_shingles > 0").groupBy("digest", "n_shingles")
        distinct_texts = by_digest.agg(representative, first("sketch").alias("sketch"))
        nodes = distinct_texts.select(
            "digest", "first.doc_id", "first.row_key", "n_shingles", "sketch"
        )
        nodes = steps.materialize(
            nodes.withColumn("node", monotonically_increasing_id())
        )

        components = _ComponentBuilder(similarity, steps).components(nodes, docs)
        labelled = nodes.join(components, nodes.node == components.high, "left")
        labelled = labelled.select(
            "digest", "doc_id", "row_key", coalesce("low", "node").alias("root")
        )
        labelled = steps.materialize(labelled)
        with_representatives = skew_join(
            labelled,
            labelled.groupBy("root").agg(representative),
            ["root"],
            "inner",
            ["digest"],
        )
        digest_lookup = with_representatives.select("digest", "first")
        grouped = skew_join(
            rows.drop("sketch"), digest_lookup, ["digest"], "left", ["doc_id"]
        ).selectExpr(
            "row_key",
            "doc_id",
            "n_shingles",
            "coalesce(first.doc_id, doc_id) AS component_id",
            "coalesce(first.row_key = row_key, true) AS kept",
        )
        return materialize(grouped)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    sketch_size: int = 96,
    false_negative_rate: float = 1e-9,
) -> DataFrame:
    """Group documents that are transitively connected by a Jaccard similarity of at least ``threshold``.

    Documents are compared as sets of ``shingle_words``-word shingles, with ASCII letters lowercased; a shorter
    text is a single shingle. Returns each row's ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id
    in its group) and ``kept`` (whether it is the group's representative).

    A text that is null or has no words forms a singleton group. Null ids sort last, and a group with only
    null ids has a null ``component_id``. Duplicate rows get identical results. If different texts share a
    group's minimum id, only one is kept. Other columns are ignored.

    :param false_negative_rate: upper bound on the probability that the sketch estimate discards a pair exactly
        at the threshold. Every edge is verified against the full shingle sets.
    """
    return _compute_duplicate_groups(
        docs, shingle_words, threshold, sketch_size, false_negative_rate
    ).drop("row_key")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    sketch_size: int = 96,
    false_negative_rate: float = 1e-9,
) -> DataFrame:
    """Keep one row, with all its columns, per ``near_duplicate_groups`` group. Exact duplicates are also dropped."""
    join_key = unique_column_name(docs, "row_key")
    representative_keys = (
        _compute_duplicate_groups(
            docs, shingle_words, threshold, sketch_size, false_negative_rate
        )
        .where("kept")
        .select("row_key")
        .toDF(join_key)
    )
    return (
        docs.withColumn(join_key, _row_key())
        .dropDuplicates([join_key])
        .join(representative_keys, join_key, "left_semi")
        .drop(join_key)
    )
