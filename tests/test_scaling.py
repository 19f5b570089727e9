"""Tests for the physical plan properties that jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, spark_partition_id

from roomledger.operators.ordering import split_in_order, with_row_number
from roomledger.operators.relational import first_per_key, find_skewed_keys, skew_join
from roomledger.queries import feeds, history, reports
from roomledger.queries.workspace import load_room_measures
from roomledger.runtime.scratch import ScratchSpace, scratch_scope, get_shared_folder
from tests.support import assert_rows_equal, get_final_plan, settings, collect_tuples

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where key 6 and the null key each account for a third of the rows."""
    return spark.range(30_000, numPartitions=8).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 6 WHEN 1 THEN id END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, skewed, without_broadcast, how):
    lookup_df = spark.range(0, 30_000, 2).selectExpr("id AS key", "-id AS value")
    assert_rows_equal(
        skew_join(skewed, lookup_df, ["key"], how, ["id"]),
        skewed.join(lookup_df, "key", how),
    )


def test_salted_join_distributes_hot_keys_across_partitions(
    spark, skewed, without_broadcast
):
    with settings(spark, NO_COALESCE_CONF):
        joined_df = skew_join(
            skewed,
            spark.range(30_000).selectExpr("id AS key", "id AS value"),
            ["key"],
            "left",
            ["id"],
        )
        partition_sizes = collect_tuples(
            joined_df.groupBy(spark_partition_id()).agg(count("*"), F.max("value"))
        )
    assert max(size for _, size, _ in partition_sizes) < 0.2 * 30_000


def test_sampling_detects_skewed_keys_in_large_input(spark):
    df = spark.range(5_000_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 50 = 1 THEN -2 ELSE id END AS key"
    )
    assert find_skewed_keys(df, col("key"), share=0.005) == pytest.approx(
        {-2: 1 / 75, -1: 1 / 3}, rel=0.1
    )
    assert find_skewed_keys(df.where("key IS NULL"), col("key"), share=0.005) == {}


def test_first_per_key_uses_partial_aggregation_before_shuffle(skewed):
    deduplicated_df = first_per_key(skewed, ["key"], ["id"])
    assert re.search(
        r"Exchange.*partial_min", get_final_plan(deduplicated_df), re.DOTALL
    )
    assert_rows_equal(
        deduplicated_df.where("key IS NULL OR key = 6"), [(6, 0), (None, 2)]
    )


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    df = spark.range(5000).selectExpr("id", "if(id % 3 = 0, 0, id % 11) AS score")
    with settings(spark, NO_COALESCE_CONF):
        ranked_rows = collect_tuples(
            with_row_number(df, [desc("score"), asc("id")], "place")
        )
    assert [
        rank for _, _, rank in sorted(ranked_rows, key=lambda row: (-row[1], row[0]))
    ] == list(range(1, 5001))


def test_split_in_order_preserves_all_rows_in_contiguous_ranges(spark):
    splits = [
        sorted(key for (key,) in collect_tuples(split_df))
        for split_df in split_in_order(spark.range(-50, 250), "id", 3)
    ]
    assert len(splits) == 3 and sum(splits, []) == list(range(-50, 250))


@pytest.mark.parametrize(
    ("report", "columns"),
    [
        (reports.rooms_students_count, {"room_id"}),
        (reports.min_avg_age_rooms, {"room_id", "birthday"}),
        (reports.max_age_difference_rooms, {"room_id", "birthday"}),
        (reports.gender_mismatch_rooms, {"room_id", "sex"}),
    ],
)
@pytest.mark.usefixtures("without_broadcast")
def test_report_prunes_columns_and_shuffles_each_table_once(
    spark, sample_dir, report, columns
):
    plan = get_final_plan(report(spark, sample_dir))
    assert (
        set(
            re.findall(
                r"(\w+):", " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan))
            )
        )
        == columns
    )
    assert plan.count("Exchange") == 2


@pytest.mark.parametrize("dropped", [["sex_count"], []])
def test_room_measures_use_hash_aggregation_without_sorting(
    spark, sample_dir, without_broadcast, dropped
):
    for df in (
        reports.gender_mismatch_rooms(spark, sample_dir),
        load_room_measures(spark, sample_dir).drop(*dropped),
    ):
        plan = get_final_plan(df)
        assert (
            "SortAggregate" not in plan
            and "Sort" not in plan[plan.index("HashAggregate") :]
        )


@pytest.mark.parametrize("query", [feeds.feed_record_outcomes, feeds.birthdays_to_utc])
def test_parsing_and_validation_avoid_python_udfs_and_use_equi_joins(
    spark, sample_dir, query
):
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop",
        get_final_plan(query(spark, sample_dir)),
    )


def test_weekly_rankings_apply_window_group_limit_before_each_shuffle(
    spark, sample_dir
):
    plan = get_final_plan(history.age_reports_backfill(spark, sample_dir))
    assert len(re.findall(r"WindowGroupLimit.*Partial", plan)) == 2


def test_scratch_space_writes_to_shared_folder_and_cleans_up_on_exit(spark):
    entries_before = get_shared_folder(spark).names()
    with ScratchSpace(spark) as scratch:
        (file,) = scratch.materialize(spark.range(3).coalesce(1)).inputFiles()
        assert get_shared_folder(spark).uri.removeprefix("file:") in file
    assert get_shared_folder(spark).names() == entries_before


def test_scratch_scope_cleans_up_tables_backing_lazy_results(spark, sample_dir):
    entries_before = get_shared_folder(spark).names()
    with scratch_scope(spark):
        assert history.report_changes_after_load(spark, sample_dir).count()
    assert get_shared_folder(spark).names() == entries_before
