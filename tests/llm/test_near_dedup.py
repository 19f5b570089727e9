import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from roomledger.llm import bottom_k, near_dedup
from roomledger.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from roomledger.llm.queries import near_duplicates
from roomledger.llm.queries_sql import NEAR_DUPLICATES
from roomledger.llm.steps import StepMaterializer
from tests.llm.support import (
    assert_matches_sql,
    documents,
    make_edge_case_rows,
    make_random_text,
    create_df_from_ddl,
    split,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal


def shingles(text, width):
    words = [word.encode().lower() for word in split(text)]
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force(rows, width, threshold):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b in combinations(shingle_sets, 2):
        if (
            shingle_sets[a]
            and b not in groups[a]
            and len(shingle_sets[a] & shingle_sets[b])
            >= threshold * len(shingle_sets[a] | shingle_sets[b])
        ):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingle_sets[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    ]


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def make_near_duplicate_rows():
    """Generate variants above and below the threshold, a chain of successive edits, and texts sharing a passage."""
    texts = [
        apply_random_edits(make_random_text("base", 120), seed, seed % 5)
        for seed in range(90)
    ]
    texts += [apply_random_edits(text, text, 1) for text in texts[:30]]
    texts.append(make_random_text("chain", 100))
    for seed in range(25):
        texts.append(apply_random_edits(texts[-1], f"chain {seed}", 1))
    texts += [
        f"{make_random_text('passage', 60)} {make_random_text(seed // 2, seed % 25)}"
        for seed in range(80)
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


def test_groups_match_brute_force(spark):
    rows = make_near_duplicate_rows()
    assert_rows_equal(
        near_duplicate_groups(documents(spark, rows)),
        brute_force(rows, 5, Fraction(4, 5)),
    )


def test_no_edges_are_lost_when_candidates_span_many_blocks(
    spark, monkeypatch, without_broadcast
):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 4 * near_dedup.NODE_SHINGLES)
    rows = make_near_duplicate_rows()
    assert_rows_equal(
        near_duplicate_groups(documents(spark, rows), 3, 0.85),
        brute_force(rows, 3, Fraction(17, 20)),
    )


def test_new_edges_merge_connected_components(spark):
    components = create_df_from_ddl(
        spark, "high long, low long", [(9, 1), (3, 2), (4, 2), (6, 5), (11, 10)]
    )
    edges = create_df_from_ddl(
        spark, "high long, low long", [(4, 3), (9, 4), (9, 3), (7, 6), (6, 0), (11, 10)]
    )
    merged = near_dedup._ComponentBuilder(None, StepMaterializer(spark))._merged(
        components, edges
    )
    assert_rows_equal(
        merged, [(2, 1), (3, 1), (4, 1), (9, 1), (5, 0), (6, 0), (7, 0), (11, 10)]
    )


def test_threshold_is_exact_and_case_folding_is_ascii_only(spark):
    def make_numbered_words(prefix, count):
        return " ".join(f"{prefix}{i}" for i in range(count))

    texts = [
        make_numbered_words("a", 17),
        make_numbered_words("A", 20),
        make_numbered_words("b", 849),
        make_numbered_words("b", 1000),
        "É",
        "é",
    ]
    groups = near_duplicate_groups(documents(spark, list(enumerate(texts))), 1, 0.85)
    assert_rows_equal(
        groups.select("doc_id", "component_id"),
        [(0, 0), (1, 0), (2, 2), (3, 3), (4, 4), (5, 5)],
    )


def test_edge_case_rows(spark):
    rows = [*make_edge_case_rows(), (30, make_random_text(5, 50)), (31, "one TWO")]
    duplicates = {
        (None, make_random_text(5, 50)): (30, False),
        (31, "one TWO"): (5, False),
    }
    expected = [
        (row[0], len(shingles(row[1], 5)), *duplicates.get(row, (row[0], True)))
        for row in rows
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    assert_rows_equal(near_duplicate_groups(docs), expected)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows_equal(
        deduplicated.select("doc_id", "text"), list(set(rows) - set(duplicates))
    )


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


def test_intersection_sizes_across_multiple_chunks(monkeypatch):
    monkeypatch.setattr(bottom_k, "MATRIX_CELLS", 50)
    sets = [
        np.unique(np.random.default_rng(seed).integers(60, size=40))
        for seed in range(9)
    ]
    assert bottom_k.pairwise_intersection_sizes(sets).tolist() == [
        [len(set(a) & set(b)) * (a is not b) for b in sets] for a in sets
    ]


def test_sketch_too_small_to_bound_false_negatives_raises():
    with pytest.raises(ValueError):
        bottom_k.min_similarity_estimate(0.5, 8, 1e-9)


def test_job_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(near_duplicates(spark, sample_dir), sample_dir, NEAR_DUPLICATES)
