import random
import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql.functions import col, length, lit

from roomledger.llm import sharding
from roomledger.llm.queries import balanced_shards
from roomledger.llm.sharding import assign_shards, place, write_shards
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    make_random_text,
    split,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, read_rows


def group_by_shard(assigned_df):
    shards = defaultdict(list)
    for row in assigned_df.collect():
        shards[row.shard].append(row)
    for rows in shards.values():
        assert sorted(row.slot for row in rows) == list(range(len(rows)))
    return shards


def compute_shard_imbalance(shards, metric_fn):
    loads = [sum(map(metric_fn, rows)) for rows in shards.values()]
    return (max(loads) - min(loads)) / np.mean(loads)


def make_variable_length_texts(count):
    return [
        make_random_text(seed, 1 + int(random.Random(-seed).lognormvariate(3, 1)))
        for seed in range(count)
    ]


def test_place_selects_shard_with_capacity_in_required_dimension():
    residual_capacity = np.array([[0.5, 0.1, 0.5], [0.5, 0.9, 0.5], [0.6, 0.0, 0.5]])
    assert place(
        np.array([[0.1, 0.5, 0.0], [0.1, 0.0, 0.0]]), residual_capacity
    ).tolist() == [1, 2]


def test_balances_all_dimensions_and_colocates_duplicates(
    spark, monkeypatch, without_broadcast
):
    monkeypatch.setattr(sharding, "LANE_GROUPS_PER_SHARD", 100)
    texts = make_variable_length_texts(4000) + make_variable_length_texts(200) * 3
    shards = group_by_shard(
        assign_shards(documents(spark, list(enumerate(texts))), 8, carry=["text"])
    )
    assert sorted(shards) == list(range(8))
    assert compute_shard_imbalance(shards, lambda row: row.size) < 0.01
    assert compute_shard_imbalance(shards, lambda row: row.tokens) < 0.02
    assert compute_shard_imbalance(shards, lambda row: 1) < 0.1
    assert sum(len({row.text for row in rows}) for rows in shards.values()) == len(
        set(texts)
    )


def test_splits_oversized_duplicate_group_across_shards(spark):
    texts = make_variable_length_texts(1000) + [make_random_text("hot", 40)] * 500
    shards = group_by_shard(
        assign_shards(documents(spark, [(7, text) for text in texts]), 8)
    )
    assert compute_shard_imbalance(shards, lambda row: row.size) < 0.03


def test_handles_edge_case_rows(spark):
    assigned_df = assign_shards(
        with_conflicting_columns(documents(spark, make_edge_case_rows())),
        40,
        carry=["digest", "shard"],
    )
    group_by_shard(assigned_df)
    expected = [
        (doc_id, len((text or "").encode()) + 16, len(split(text)), "extra")
        for doc_id, text in make_edge_case_rows()
    ]
    assert_rows_equal(
        assigned_df.select("doc_id", "size", "tokens", "digest"), expected
    )


def test_handles_empty_table(spark):
    assert assign_shards(documents(spark, []), 3).isEmpty()


def test_write_shards_writes_all_documents(spark, tmp_path):
    rows = list(enumerate(make_variable_length_texts(50)))
    write_shards(
        documents(spark, rows), 4, str(tmp_path / "shards"), tokens=length("text")
    )
    assert len(list(tmp_path.glob("shards/shard=*"))) == 4
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "shards")).select("doc_id", "text"), rows
    )


def test_write_shards_renames_conflicting_input_columns(spark, tmp_path):
    docs_df = documents(spark, [(1, "a b")]).withColumns(
        {"Tokens": lit(9), "shard": lit("old"), "_shard": lit(0.5)}
    )
    write_shards(docs_df, 1, str(tmp_path / "shards"), tokens=col("tokens") + 1)
    output_df = spark.read.parquet(str(tmp_path / "shards")).select(
        "tokens", "_tokens", "shard", "_shard", "__shard"
    )
    assert_rows_equal(output_df, [(10, 9, 0, 0.5, "old")])


def test_job_assigns_all_documents_to_shards(spark, sample_dir):
    result_df = balanced_shards(spark, sample_dir)
    assert sorted(group_by_shard(result_df)) == list(range(40))
    expected = [
        (row[0], zlib.crc32(row[1].encode()), "bytes", None)
        for row in read_rows(sample_dir, "documents")
    ]
    assert_rows_equal(
        result_df.select("doc_id", "text_crc32", "law", "grown_shard"), expected
    )
