"""Joins and aggregations that handle skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from roomledger.runtime.scratch import ScratchSpace
from roomledger.runtime.sizes import (
    is_broadcastable,
    estimate_size_bytes,
    fits_one_task,
    get_shuffle_partitions,
)

# Target sample size and minimum sampling fraction for skew detection.
SAMPLE_BYTES = 2**20
MIN_SAMPLE_FRACTION = 0.001
# Maximum number of keys treated as skewed. Adaptive query execution handles any remaining skew.
MAX_FREQUENT_KEYS = 10_000
SALTS_PER_PARTITION = 4
# Prefilter a table by a batch's keys if it is at least this many times the size of the batch.
PREFILTER_SIZE_RATIO = 3


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer prune joins and unions with it."""
    return spark.createDataFrame([], schema).limit(0)


def union(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a helper column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Return the first row per key by ``order_by``. All columns are retained, so select the needed ones first.

    Partial aggregation runs before the shuffle, so each task emits at most one row per key.
    """
    value_columns = [
        column for column in df.columns if column not in (*keys, *order_by)
    ]
    first_row = (F.max if descending else F.min)(struct(*order_by, *value_columns))
    return (
        df.groupBy(*keys).agg(first_row.alias("first_row")).select(*keys, "first_row.*")
    )


def find_skewed_keys(df: DataFrame, key: Column, share: float) -> dict[int, float]:
    """Return the integer keys that make up about ``share`` or more of the non-null rows, mapped to their shares.

    Shares are estimated from a sample. They only affect partitioning, never which rows a result contains.
    """
    keys_df = df.select(key.alias("value")).dropna()
    fraction = max(
        SAMPLE_BYTES / max(estimate_size_bytes(keys_df), SAMPLE_BYTES),
        MIN_SAMPLE_FRACTION,
    )
    counts = keys_df.sample(fraction, seed=0).rollup("value").count()
    top_counts = dict(
        counts.orderBy(desc("count")).take(min(int(1 / share), MAX_FREQUENT_KEYS) + 1)
    )
    total = top_counts.pop(None, 0)
    return {
        key: count / total
        for key, count in sorted(top_counts.items())
        if count >= share * total
    }


def skew_join(
    df: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    how: str,
    salt_columns: Sequence[str],
    sample_source: DataFrame | None = None,
) -> DataFrame:
    """Join ``df``, which may have skewed keys, to a ``table`` with few rows per key.

    Uses a plain join if ``table`` is within the session's broadcast threshold or ``df`` fits in one
    task. Otherwise, hot keys that would overload a shuffle partition are detected first. Only their
    rows are salted in ``df`` and replicated in ``table``.

    :param how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    :param salt_columns: columns that distinguish rows with the same key. The salt hashes these with the input
        partition id, which also spreads exact duplicates. A retried task produces the same salts.
    :param sample_source: a superset of ``df`` to sample for hot keys, if ``df`` is expensive to compute twice.
    """
    source_df = df if sample_source is None else sample_source
    if is_broadcastable(table) or fits_one_task(source_df):
        return df.join(table, list(join_keys), how)

    num_partitions = get_shuffle_partitions(df.sparkSession)
    key_hash = xxhash64(*join_keys)
    hot_hashes = list(find_skewed_keys(source_df, key_hash, share=0.5 / num_partitions))
    if not hot_hashes:
        return df.join(table, list(join_keys), how)

    num_salts = when(
        key_hash.isin(hot_hashes), SALTS_PER_PARTITION * num_partitions
    ).otherwise(1)
    salt_name = unique_column_name(df, "_salt")
    salted_df = df.withColumn(
        salt_name, pmod(F.hash(spark_partition_id(), *salt_columns), num_salts)
    )
    replicated_df = table.withColumn(
        salt_name, explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, salt_name], how).drop(salt_name)


def semi_join(
    table: DataFrame, filter_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``table`` whose join key occurs in ``filter_df``.

    When ``filter_df`` is a small batch, Spark broadcasts its keys, so a large stored table is
    scanned without a shuffle.
    """
    return table.join(
        filter_df.select(*join_keys).distinct(), list(join_keys), "left_semi"
    )


def prefilter_by_batch(
    table: DataFrame, batch: DataFrame, join_key: str, scratch: ScratchSpace
) -> DataFrame:
    """Prefilter ``table`` for joins with ``batch``.

    A table much larger than the batch is scanned once and filtered to the batch's keys, so the
    cost of later joins scales with the batch size. Other tables are returned unchanged.
    """
    if is_broadcastable(table):
        return table
    if estimate_size_bytes(
        table.select(join_key)
    ) < PREFILTER_SIZE_RATIO * estimate_size_bytes(batch.select(join_key)):
        return table
    return scratch.materialize(semi_join(table, batch, [join_key]))
