import random
import re
from collections import Counter

import pytest

from roomledger.llm.queries import repeated_passages
from roomledger.llm.queries_sql import REPEATED_PASSAGES
from roomledger.llm.substring_dedup import DIFFERENCE_COVERS, remove_repeated_passages
from tests.llm.support import (
    assert_matches_sql,
    documents,
    make_edge_case_rows,
    make_random_text,
    split,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_final_plan, collect_tuples


def brute_force(rows, window):
    tokenized_docs = [split(text) for _, text in rows]
    ngrams_by_doc = [
        [tuple(words[pos : pos + window]) for pos in range(len(words) - window + 1)]
        for words in tokenized_docs
    ]
    ngram_counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for (doc_id, _), words, ngrams in zip(rows, tokenized_docs, ngrams_by_doc):
        removed_positions = {
            pos + offset
            for pos, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(window)
        }
        yield doc_id, tuple(
            word for pos, word in enumerate(words) if pos not in removed_positions
        ), len(words), len(removed_positions)


def assert_matches_brute_force(docs_df, rows, window):
    actual = collect_tuples(
        remove_repeated_passages(docs_df, window).select(
            "doc_id", "text", "n_words", "n_removed"
        )
    )
    assert_rows_equal(
        [(doc_id, tuple(split(text)), *counts) for doc_id, text, *counts in actual],
        list(brute_force(rows, window)),
    )


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_covers_generate_all_residues(period):
    cover = DIFFERENCE_COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_removes_full_window_repeats_at_any_offset_and_keeps_shorter_repeats(spark):
    texts = []
    for length in (34, 35):
        for first_offset in range(21):
            for second_offset in range(21):
                passage = make_random_text(
                    f"{length} {first_offset} {second_offset}", length, 10**9
                )
                for offset in (first_offset, second_offset):
                    texts.append(
                        f"{make_random_text(len(texts), offset, 10**9)} {passage}"
                    )
    rows = list(enumerate(texts))
    assert_matches_brute_force(documents(spark, rows), rows, 35)


@pytest.mark.parametrize("window", [1, 5, 12])
def test_matches_brute_force_on_two_word_vocabulary(spark, window):
    rows = [
        (seed, make_random_text(seed, random.Random(seed).randrange(60), vocabulary=2))
        for seed in range(40)
    ]
    assert_matches_brute_force(documents(spark, rows), rows, window)


def test_handles_edge_case_rows_and_intra_document_repeats(spark):
    rows = [
        *make_edge_case_rows(),
        (30, "la " * 36),
        (31, "lu " * 35),
        (32, f"{make_random_text(9, 40)} between {make_random_text(9, 40)}"),
    ]
    assert_matches_brute_force(
        with_conflicting_columns(documents(spark, rows)), rows, 35
    )


def test_preserves_whitespace_and_extra_columns(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [(1, " keep\nx y z\tthis\n"), (2, "x  y z"), (3, None)])
    )
    deduplicated_df = remove_repeated_passages(docs_df, 3)
    expected = [(1, " keep\nthis\n", "extra"), (2, "", "extra"), (3, None, "extra")]
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text", "lone_anchors"), expected
    )
    assert deduplicated_df.columns == [*docs_df.columns, "n_removed"]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_table_and_null_text(spark, rows):
    assert_matches_brute_force(documents(spark, rows), rows, 35)


def test_job_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        repeated_passages(spark, sample_dir), sample_dir, REPEATED_PASSAGES
    )


def test_reuses_text_shuffle_exchange(spark, sample_dir, without_broadcast):
    assert re.search(
        r"ReusedExchange \[doc_id\S*, text",
        get_final_plan(repeated_passages(spark, sample_dir)),
    )
