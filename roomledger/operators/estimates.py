"""Approximate load statistics from mergeable sketches. Each needs one scan and shuffles only the sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    map_from_arrays,
    pmod,
    shiftright,
    when,
    xxhash64,
    zeroifnull,
)

from roomledger.functions.text import normalize_sex
from roomledger.functions.times import from_micros, to_micros
from roomledger.operators.relational import union

# Maximum tasks per scan, because each task builds a sketch and a single task merges them all.
MAX_SKETCHES = 10_000
# 2^15 registers give a standard error of about 0.6%.
HLL_PRECISION = 15
# Gives a rank error below 0.1%.
KLL_SIZE = 4096
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# Five ids per 64-bit word, with five bits per id, give a false positive rate of about 1%.
IDS_PER_WORD = 5
BITS_PER_ID = 5
MIN_WORDS_PER_FILE = 2**14
_HEADER_WORD = -1


def distinct_ids_by_day(student_feed: DataFrame) -> DataFrame:
    """Count rows and estimate distinct students and rooms per day, including ``unknown`` days and an ``all`` total."""
    records = student_feed.selectExpr(
        "date(sent_at) AS day", "student_id", "room_id"
    ).coalesce(MAX_SKETCHES)
    daily = records.groupBy("day").agg(
        count("*").alias("feed_rows"),
        hll_sketch_agg("student_id", HLL_PRECISION).alias("students"),
        hll_sketch_agg("room_id", HLL_PRECISION).alias("rooms"),
    )
    overall = daily.select(
        lit("all").alias("sent_day"),
        zeroifnull(F.sum("feed_rows")).alias("feed_rows"),
        hll_union_agg("students").alias("students"),
        hll_union_agg("rooms").alias("rooms"),
    )
    labelled_daily = daily.withColumn(
        "sent_day", coalesce(col("day").cast("string"), lit("unknown"))
    )
    return union([labelled_daily, overall]).select(
        "sent_day",
        "feed_rows",
        hll_sketch_estimate("students").alias("distinct_students"),
        hll_sketch_estimate("rooms").alias("distinct_rooms"),
    )


def birthday_percentiles(
    students: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate birthday percentiles for the sex groups ``F``, ``M`` and ``other``.

    The KLL sketch stores 64-bit integers, so each result is an actual birthday to the microsecond.
    ``percentile_approx`` uses doubles and would lose precision for dates far from the epoch.
    """
    sex = normalize_sex("sex")
    sex_group = when(sex.isin("F", "M"), sex).otherwise("other")
    sketch = kll_sketch_agg_bigint(to_micros(col("birthday")), KLL_SIZE)
    quantiles = kll_sketch_get_quantile_bigint(
        "sketch", lit([percentile / 100 for percentile in percentiles])
    )
    percentile_values = explode(map_from_arrays(lit(list(percentiles)), quantiles))
    return (
        students.where("birthday IS NOT NULL")
        .coalesce(MAX_SKETCHES)
        .groupBy(sex_group.alias("sex_group"))
        .agg(count("*").alias("students_count"), sketch.alias("sketch"))
        .select(
            "sex_group",
            "students_count",
            percentile_values.alias("percentile", "micros"),
        )
        .select(
            "sex_group",
            "percentile",
            "students_count",
            from_micros(col("micros")).alias("birthday"),
        )
    )


def crowded_rooms(student_feed: DataFrame, share: float = 0.01) -> DataFrame:
    """Find all rooms with at least ``share`` of the non-null room references, and none with under half that share.

    The sketch is sized to keep the frequency error below a tenth of ``share``.
    """
    if not 0 < share <= 1:
        raise ValueError(f"the share must lie above 0 and up to 1, not {share!r}")
    sketch = call_function(
        "approx_top_k", "room_id", lit(int(2 / share)), lit(int(64 / share))
    )
    return (
        student_feed.where("room_id IS NOT NULL")
        .coalesce(MAX_SKETCHES)
        .select(sketch.alias("top"), count("*").alias("total_rows"))
        .select(inline("top").alias("room_id", "estimated_rows"), "total_rows")
        .where(col("estimated_rows") >= 0.75 * share * col("total_rows"))
    )


def _word_index(key: str, num_words: int) -> Column:
    return pmod(xxhash64(key), lit(num_words))


def _bit_mask(key: str) -> Column:
    """Build the 64-bit mask for an id. Each six-bit slice of a second hash selects one bit to set."""
    key_hash = xxhash64(key, lit(1))
    one = lit(1).cast("bigint")
    mask = lit(0)
    for slice_index in range(BITS_PER_ID):
        position = shiftright(key_hash, 6 * slice_index).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(call_function("shiftleft", one, position))
    return mask


def build_id_bloom_filter(students: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter of the stored ids as a table of 64-bit words, using 3.2 bytes per id.

    All bits for an id are in one word, so the filter is built with an aggregation and probed with a join,
    and never has to fit on one machine. An extra header row stores the number of words.
    """
    num_words = students.count() // IDS_PER_WORD + 1
    masks = students.select(
        _word_index("student_id", num_words).alias("word"),
        _bit_mask("student_id").alias("mask"),
    )
    header = students.sparkSession.sql(
        "SELECT ? AS word, ? AS mask", args=[_HEADER_WORD, num_words]
    )
    bloom_filter = (
        union([masks, header]).groupBy("word").agg(bit_or("mask").alias("bits"))
    )
    return bloom_filter.coalesce(num_words // MIN_WORDS_PER_FILE + 1)


def probe_id_bloom_filter(
    student_feed: DataFrame, bloom_filter: DataFrame
) -> DataFrame:
    """Return each incoming id with its record count and ``maybe_stored``, which is false only for new ids."""
    num_words = bloom_filter.where(col("word") == _HEADER_WORD).first().bits
    mask = _bit_mask("student_id")
    return (
        student_feed.where("student_id IS NOT NULL")
        .groupBy("student_id")
        .agg(count_distinct("seq").alias("records"))
        .withColumn("word", _word_index("student_id", num_words))
        .join(bloom_filter, "word", "left")
        .select(
            "student_id",
            "records",
            col("bits").bitwiseAND(mask).eqNullSafe(mask).alias("maybe_stored"),
        )
    )
