import numpy as np
import pytest

from roomledger.llm import mtree
from roomledger.llm.queries import nearest_embeddings
from roomledger.llm.queries_sql import NEAREST_EMBEDDINGS
from roomledger.llm.vector_search import build_index, quantize, top_k
from tests.llm.support import (
    assert_matches_sql,
    create_df_from_ddl,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_tuples

COLUMNS = "vec_id long, vector array<long>"


def brute_force(rows, queries, k):
    for query_id, query in queries:
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        )


@pytest.mark.parametrize("width, largest", [(2, 3), (3, 100), (32, 100), (4, 10**9)])
def test_top_k_matches_brute_force_with_ties_and_duplicate_vectors(
    spark, width, largest
):
    vectors = np.random.default_rng(width).integers(-largest, largest, (900, width))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    index = build_index(
        create_df_from_ddl(spark, COLUMNS, rows), tree_rows=300, page_size=4
    )
    neighbors_df = top_k(
        index, create_df_from_ddl(spark, COLUMNS, rows[::20]), k=5, query_rows=16
    )
    assert_rows_equal(neighbors_df, list(brute_force(rows, rows[::20], 5)))


def test_search_prunes_most_comparisons_on_clustered_vectors():
    rng = np.random.default_rng(0)
    vectors = (
        rng.normal(0, 100, (64, 16))[rng.integers(64, size=8000)]
        + rng.normal(0, 3, (8000, 16))
    ).astype(int)
    ids = np.arange(len(vectors))
    search = mtree.BestFirstSearch(
        mtree.build_tree(ids, vectors, 16), ids[:100], vectors[:100], 5
    )
    scores = vectors[:100] @ vectors.T
    np.fill_diagonal(scores, mtree.NO_SCORE)
    assert (
        search.run()[1].tolist()
        == np.argsort(-scores, kind="stable")[:, :5].ravel().tolist()
    )
    assert search.computed < scores.size / 4


def test_ignores_invalid_rows_and_duplicate_ids(spark):
    valid_rows = [(1, [1, 2]), (2, [3]), (3, []), (4, [0, 0, 7]), (5, [1, 1])]
    ignored_rows = [
        (5, [2, 2]),
        (1, [1, 2]),
        (None, [9, 9]),
        (6, None),
        (7, [1, None]),
        (8, [2**40]),
    ]
    vectors_df = with_conflicting_columns(
        create_df_from_ddl(spark, COLUMNS, valid_rows + ignored_rows)
    )
    assert_rows_equal(
        top_k(build_index(vectors_df), vectors_df, k=9),
        list(brute_force(valid_rows, valid_rows, 9)),
    )


def test_top_k_is_empty_without_candidates_or_queries(spark):
    empty_df = create_df_from_ddl(spark, COLUMNS, [])
    single_row_df = create_df_from_ddl(spark, COLUMNS, [(1, [])])
    for vectors_df, queries_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert top_k(build_index(vectors_df), queries_df, k=2).isEmpty()


def test_quantization(spark):
    values = [0.5, -0.001, None, float("nan"), float("-inf"), 1e30]
    embeddings_df = create_df_from_ddl(spark, "embedding array<float>", [(values,)])
    assert collect_tuples(embeddings_df.select(quantize("embedding"))) == [
        ([128, -1, None, None, None, None],)
    ]


def test_job_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        nearest_embeddings(spark, sample_dir), sample_dir, NEAREST_EMBEDDINGS
    )
