"""Mix sources to target weights by capped water-filling, using only built-in functions.

``measure`` computes document sizes and ``plan_mix`` aggregates them into one plan row per source. The plan is
applied row by row: ``count_copies`` computes each document's copy count and ``sample_mix`` emits the copies.
Sources are only aggregated, so both high source cardinality and heavy skew are supported.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from roomledger.llm.columns import word_count
from roomledger.operators.ordering import with_row_number
from roomledger.operators.relational import skew_join, unique_column_name
from roomledger.runtime.scratch import ScratchSpace, materialize

SAMPLING_HASH_BITS = 62
# Sampling hash bits resolved per pass when searching for the threshold of a fractional epoch.
BITS_PER_PASS = 12


def _source_key() -> Column:
    """Return a non-null join key for the source. Keys sort by code point, with the null source last."""
    return coalesce(concat(lit("+"), col("source").cast("string")), lit("-"))


def _sampling_hash(seed: int) -> Column:
    """Return a hash that orders documents pseudorandomly, based only on the seed, id and text."""
    return shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", "text"), 64 - SAMPLING_HASH_BITS
    )


def measure(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Materialize each row's ``doc_id``, ``source``, ``size`` in words (0 for null) and sampling hash ``draw``."""
    return materialize(
        docs.select(
            "doc_id",
            "source",
            word_count("text").alias("size"),
            _sampling_hash(seed).alias("draw"),
        )
    )


def cyclic_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with null last."""
    ranked = with_row_number(
        sizes.select("source").distinct(), [_source_key()], "place"
    )
    cycle_index = ((col("place") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source",
        get(lit([float(weight) for weight in cycle]), cycle_index).alias("weight"),
    )


def _solve_words_per_weight(sources: DataFrame, budget: float) -> float:
    """Find the words per unit of weight that exhaust the budget, with each source limited to its ``cap``.

    Each iteration caps the sources that exceed their limit and redistributes the excess among the others.
    """
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        exceeds_cap = col("weight") * words_per_weight > col("cap")
        num_capped, capped_words, uncapped_weight = sources.agg(
            count_if(exceeds_cap),
            F.sum(when(exceeds_cap, col("cap"))),
            F.sum(when(~exceeds_cap, col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return words_per_weight
        words_per_weight = max(
            words_per_weight, (budget - (capped_words or 0)) / uncapped_weight
        )
        prev_num_capped = num_capped


def _find_sampling_thresholds(
    sizes: DataFrame, wanted: DataFrame, max_rows: int, scratch: ScratchSpace
) -> DataFrame:
    """Find each source's ``draw_limit``: the hash threshold that samples closest to ``wanted`` words.

    Computes a weighted quantile by radix selection. Each pass sums the sizes by the next bits of the hash
    and keeps the bucket where the running total reaches the target, which avoids fully sorting any source.
    """
    num_passes = math.ceil(math.log2(max(max_rows, 2)) / BITS_PER_PASS)
    shifts = [SAMPLING_HASH_BITS - BITS_PER_PASS * i for i in range(num_passes)]
    prefix_window = Window.partitionBy("key").orderBy("prefix")
    boundary_buckets = wanted.select(
        "key", lit(0).cast("long").alias("prefix"), "wanted"
    )
    for shift, next_shift in zip(shifts, [*shifts[1:], 0]):
        prefixed = sizes.withColumn("prefix", shiftright("draw", shift))
        candidates = skew_join(
            prefixed, boundary_buckets, ["key", "prefix"], "inner", ["draw"]
        )
        buckets = candidates.groupBy(
            "key", shiftright("draw", next_shift).alias("prefix")
        ).agg(F.sum("size").alias("words"), F.max("wanted").alias("wanted"))
        buckets = buckets.withColumn(
            "wanted",
            col("wanted") - (F.sum("words").over(prefix_window) - col("words")),
        )
        boundary_buckets = scratch.materialize(
            buckets.where("wanted > 0 AND wanted <= words")
        )
    return boundary_buckets.selectExpr(
        "key", "prefix + int(2 * wanted >= words) AS draw_limit"
    )


def plan_mix(
    sizes: DataFrame, weights: DataFrame, volume: float = 1.0, max_epochs: float = 1.0
) -> DataFrame:
    """Allocate ``volume`` times the total words to sources by weight, capping each at ``max_epochs`` times its size.

    Returns each ``source`` with its ``source_size``, its ``target`` in words, its number of full ``epochs``,
    and the ``draw_limit`` below which a document gets one extra copy. The sampled word count is within half
    a document of the target, counting rows with the same id and text as a single document.

    Null is treated as a regular source. Sources with no positive weight or no words are not sampled, and
    multiple weights for a source are summed. If every source is capped, the mix is smaller than requested.

    :param sizes: the result of ``measure``.
    :param weights: rows of ``source`` and ``weight``. Null and non-finite weights are ignored.
    """
    if volume < 0 or max_epochs < 0:
        raise ValueError("volume and max_epochs cannot be negative")
    sizes = sizes.withColumn("key", _source_key())
    totals = sizes.groupBy("key", "source").agg(
        F.sum("size").alias("source_size"), count("*").alias("rows")
    )
    finite_weight = when(F.abs("weight") < math.inf, col("weight"))
    weights = weights.groupBy(_source_key().alias("key")).agg(
        F.sum(finite_weight).alias("weight")
    )
    with ScratchSpace(sizes.sparkSession) as scratch:
        sources = scratch.materialize(totals.join(weights, "key", "left")).withColumns(
            {
                "weight": greatest("weight", lit(0.0)),
                "cap": col("source_size") * float(max_epochs),
            }
        )
        total_words, max_rows = sources.agg(F.sum("source_size"), F.max("rows")).first()
        target = least(
            "cap",
            col("weight")
            * _solve_words_per_weight(sources, volume * (total_words or 0)),
        )
        epochs = floor(target / greatest("source_size", lit(1)))
        plan = sources.withColumns(
            {
                "target": target,
                "epochs": epochs,
                "wanted": target - epochs * sources.source_size,
            }
        )
        plan = plan.join(
            _find_sampling_thresholds(sizes, plan, max_rows or 0, scratch),
            "key",
            "left",
        ).fillna({"draw_limit": 0})
        return materialize(
            plan.select("source", "source_size", "target", "epochs", "draw_limit")
        )


def _join_plan(rows: DataFrame, plan: DataFrame, name: str) -> DataFrame:
    join_key = unique_column_name(rows, "source_key")
    entries = plan.select(_source_key().alias(join_key), struct("*").alias(name))
    return skew_join(
        rows.withColumn(join_key, _source_key()),
        entries,
        [join_key],
        "inner",
        ["doc_id"],
    ).drop(join_key)


def _num_copies(plan_entry: Column, sampling_hash: Column) -> Column:
    return plan_entry["epochs"] + (sampling_hash < plan_entry["draw_limit"]).cast(
        "long"
    )


def count_copies(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each measured row with its source's ``source_size`` and ``target``, and its number of ``copies``."""
    copies = _num_copies(col("entry"), col("draw")).alias("copies")
    return _join_plan(sizes, plan, "entry").select(
        "doc_id", "source", "size", "entry.source_size", "entry.target", copies
    )


def sample_mix(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Emit each row of ``docs`` unchanged, once per planned copy. ``seed`` must match the one given to ``measure``."""
    entry_col = unique_column_name(docs, "entry")
    copies = _num_copies(col(entry_col), _sampling_hash(seed)).cast("int")
    return (
        _join_plan(docs, plan, entry_col)
        .withColumn(entry_col, explode(array_repeat(lit(0), copies)))
        .drop(entry_col)
    )
