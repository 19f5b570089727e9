"""Balance shards by bytes, tokens and rows using vector bin packing.

Identical texts form a group with a demand in each of the three dimensions. In descending size order, each group
is assigned to the shard whose residual capacity has the highest dot product with that demand (Panigrahy et al.,
"Heuristics for Vector Bin Packing", 2011).

To parallelize the heuristic, groups are batched by magnitude (``wave``), and each wave is hashed into bounded
partitions (``lane``) that each fill an equal share of the residual capacity. Only the shard loads are collected
between waves, so smaller groups correct the imbalance left by larger ones.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    create_map,
    floor,
    get,
    greatest,
    lit,
    log,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from roomledger.llm.columns import text_digest, word_count
from roomledger.llm.steps import StepMaterializer
from roomledger.operators.ordering import with_row_number
from roomledger.operators.relational import skew_join, unique_column_name

ROW_OVERHEAD_BYTES = 16
DIMENSIONS = ("size", "tokens", "rows")
# Weight of each dimension in the dot product. Balancing bytes takes priority when dimensions conflict.
DIMENSION_WEIGHTS = (1.0, 0.1, 0.01)
# Maximum size ratio between groups in a wave, so that no group can overflow its lane's share of a shard.
WAVE_RATIO = 64
LANE_GROUPS_PER_SHARD = 256
# Oversized groups are split into pieces of roughly this fraction of a shard.
PIECE_SHARE = 1 / 16
# Groups with at most this many rows are never split because of their row count.
SMALL_GROUP_ROWS = 1024

_ADDED_COLUMNS = ("size", "tokens", "shard", "slot")


def place(demands: np.ndarray, residual: np.ndarray) -> np.ndarray:
    """Greedily assign each demand to a shard. Inputs are normalized to shard capacity; ties go to the lowest shard."""
    residual = residual.copy()
    assignments = np.empty(len(demands), np.int32)
    for index, (demand, weighted_demand) in enumerate(
        zip(demands, demands * DIMENSION_WEIGHTS)
    ):
        assignments[index] = shard = (residual @ weighted_demand).argmax()
        residual[shard] -= demand
    return assignments


def _dimension_sums() -> list[Column]:
    return [F.sum(dimension).alias(dimension) for dimension in DIMENSIONS]


def _split_oversized_groups(
    groups: DataFrame, capacity: Sequence[float]
) -> Column | None:
    """Return a salt expression giving each row's piece within its group, or None if every group fits in a shard.

    There are fewer than two oversized groups per shard, so they are collected into a map literal.
    """
    size, rows = col("size"), col("rows")
    is_oversized = (size - size / rows >= capacity[0]) | (
        rows > max(capacity[2], SMALL_GROUP_ROWS)
    )
    required_pieces = ceil(
        greatest(size / capacity[0], rows / capacity[2]) / PIECE_SHARE
    )
    piece_counts = (
        groups.where(is_oversized).select(F.hex("digest"), required_pieces).collect()
    )
    if not piece_counts:
        return None
    num_pieces = create_map(*(lit(value) for pair in piece_counts for value in pair))[
        F.hex("digest")
    ]
    return pmod(xxhash64("number"), coalesce(num_pieces, lit(1)))


def _assign_wave(
    groups: DataFrame, num_lanes: int, capacity: np.ndarray, residual: np.ndarray
) -> DataFrame:
    def assign_lane(lane):
        lane = lane.sort_by(
            [("size", "descending"), ("digest", "ascending"), ("piece", "ascending")]
        )
        demands = (
            np.column_stack([lane[dimension].to_numpy() for dimension in DIMENSIONS])
            / capacity
        )
        return lane.append_column(
            "shard", pa.array(place(demands, residual / num_lanes))
        )

    bucketed = groups.withColumn(
        "lane", pmod(xxhash64("digest", "piece"), lit(num_lanes))
    )
    return bucketed.groupBy("lane").applyInArrow(
        assign_lane, bucketed.withColumn("shard", lit(0)).schema.toNullable()
    )


def _assign_groups(
    groups: DataFrame, shards: int, capacity: np.ndarray, materializer: StepMaterializer
) -> tuple[DataFrame, np.ndarray]:
    """Return the group-to-shard assignments and the total load of each shard."""
    normalized_demand = sum(
        col(name) * float(capacity[2] / dim_capacity)
        for name, dim_capacity in zip(DIMENSIONS, capacity)
    )
    groups = groups.withColumn("wave", floor(log(float(WAVE_RATIO), normalized_demand)))
    assignments = groups.select("digest", "piece", lit(0).alias("shard")).limit(0)
    loads = np.zeros((shards, len(DIMENSIONS)), np.int64)
    for wave, num_groups in sorted(
        groups.groupBy("wave").count().collect(), reverse=True
    ):
        num_lanes = math.ceil(num_groups / (LANE_GROUPS_PER_SHARD * shards))
        wave_assignments = materializer.materialize(
            _assign_wave(
                groups.where(groups.wave == wave),
                num_lanes,
                capacity,
                1 - loads / capacity,
            )
        )
        for shard, *load in (
            wave_assignments.groupBy("shard").agg(*_dimension_sums()).collect()
        ):
            loads[shard] += load
        assignments = assignments.union(wave_assignments.select(*assignments.columns))
    return assignments, loads


def assign_shards(
    docs: DataFrame,
    shards: int,
    tokens: Column | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a contiguous, zero-based ``slot`` within it, ordered by id.

    Returns ``doc_id``, ``size`` (UTF-8 bytes plus a fixed overhead), ``tokens``, ``shard``, ``slot`` and
    the passthrough columns in ``carry`` that do not collide with those names. Other columns are ignored.

    Identical texts are co-located unless their group exceeds a shard's capacity, in which case it is split
    across shards. Null texts form one group with no text bytes or tokens. Ids may be null or duplicated; every
    row still gets its own slot. Some shards stay empty if there are fewer groups than shards.

    :param tokens: token count per document; defaults to the word count. Null is treated as 0.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    passthrough_names = [
        name for name in carry if name.lower() not in ("doc_id", *_ADDED_COLUMNS)
    ]
    doc_stats = docs.select(
        struct("doc_id", *(f"`{name}`" for name in passthrough_names)).alias("carried"),
        text_digest("text").alias("digest"),
        lit(0).alias("piece"),
        (
            coalesce(octet_length("text"), lit(0)).cast("long") + ROW_OVERHEAD_BYTES
        ).alias("size"),
        coalesce(word_count("text") if tokens is None else tokens, lit(0))
        .cast("long")
        .alias("tokens"),
        lit(1).alias("rows"),
        monotonically_increasing_id().alias("number"),
    )
    with StepMaterializer(docs.sparkSession) as materializer:
        rows = materializer.materialize(doc_stats)
        capacity = (
            np.array([total or 1 for total in rows.agg(*_dimension_sums()).first()])
            / shards
        )
        groups = materializer.materialize(
            rows.groupBy("digest", "piece").agg(*_dimension_sums())
        )
        if (piece := _split_oversized_groups(groups, capacity.tolist())) is not None:
            rows = rows.withColumn("piece", piece)
            groups = materializer.materialize(
                rows.groupBy("digest", "piece").agg(*_dimension_sums())
            )
        assignments, loads = _assign_groups(groups, shards, capacity, materializer)
        sharded = skew_join(rows, assignments, ["digest", "piece"], "inner", ["number"])
        numbered = with_row_number(
            sharded, [col("shard"), col("carried.doc_id"), col("number")], "place"
        )

    shard_offsets = (np.cumsum(loads[:, 2]) - loads[:, 2]).tolist()
    slot = col("place") - 1 - get(lit(shard_offsets), "shard")
    passthrough_cols = [col("carried")[name].alias(name) for name in passthrough_names]
    return numbered.select(
        "carried.doc_id",
        "size",
        "tokens",
        "shard",
        slot.alias("slot"),
        *passthrough_cols,
    )


def write_shards(
    docs: DataFrame, shards: int, path: str, tokens: Column | None = None
) -> None:
    """Write all columns of ``docs`` as Parquet to new ``<path>/shard=<n>`` partitions, sorted by slot.

    The output includes the columns added by ``assign_shards``. Conflicting input columns get a leading underscore.
    """
    conflicting_names = [
        name for name in docs.columns if name.lower() in _ADDED_COLUMNS
    ]
    docs = docs.select(
        "*",
        *(
            docs[name].alias(unique_column_name(docs, name.lower()))
            for name in conflicting_names
        ),
    )
    sharded = assign_shards(docs, shards, tokens, carry=docs.columns)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
