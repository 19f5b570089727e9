import pytest
from pyspark.sql.functions import xxhash64

from roomledger.llm.fingerprints import (
    CHAR_TOKEN_PATTERN,
    SyncmerConfig,
    fingerprint_documents,
    likeness,
    matched_positions,
)
from tests.llm.support import (
    assert_no_python_udfs,
    documents,
    make_edge_case_rows,
    make_random_text,
    create_df_from_ddl,
    with_conflicting_columns,
)
from tests.support import collect_tuples


def compare_fingerprints(spark, pairs, compare):
    df = create_df_from_ddl(spark, "a string, b string", pairs)
    return [
        value
        for (value,) in collect_tuples(
            df.select(
                compare(SyncmerConfig().anchors("a"), SyncmerConfig().anchors("b"))
            )
        )
    ]


@pytest.mark.parametrize(
    "syncmers",
    [SyncmerConfig(), SyncmerConfig(3, 2), SyncmerConfig(12, 3, CHAR_TOKEN_PATTERN)],
)
@pytest.mark.parametrize("vocabulary", [2, 5000])
def test_anchors_are_exactly_the_closed_syncmers(spark, syncmers, vocabulary):
    text = make_random_text(0, 300, vocabulary)
    k = syncmers.k
    s = syncmers.s
    tokens = list(text) if syncmers.symbol == CHAR_TOKEN_PATTERN else text.split()
    smers = create_df_from_ddl(
        spark,
        "run array<string>",
        [(tokens[i : i + s],) for i in range(len(tokens) - s + 1)],
    )
    hashes = [value for (value,) in collect_tuples(smers.select(xxhash64("run")))]
    expected_positions = [
        i
        for i in range(len(tokens) - k + 1)
        if min(hashes[i : i + k - s + 1]) in (hashes[i], hashes[i + k - s])
    ]
    anchors = (
        fingerprint_documents(documents(spark, [(1, text)]), syncmers).first().anchors
    )
    assert [anchor.position for anchor in anchors] == expected_positions


def test_shared_nine_word_passages_match_at_correct_offset(spark):
    pairs = [
        (
            f"{make_random_text(-n, n)} {make_random_text(n + 0.5, 9)} a",
            f"{make_random_text(n + 0.25, 3)} {make_random_text(n + 0.5, 9)} b",
        )
        for n in range(60)
    ]
    for offset, matches in enumerate(
        compare_fingerprints(spark, pairs, matched_positions)
    ):
        assert {match["left"] - match["right"] for match in matches} == {offset - 3}


def test_fingerprint_similarity(spark):
    text = f"{make_random_text(1, 500)} {make_random_text(2, 500)}"
    pairs = [
        (text, text),
        (None, ""),
        ("hi", "hi"),
        (text, make_random_text(3, 500)),
        ("", "hi"),
    ]
    pairs.append((text, f"{make_random_text(1, 500)} {make_random_text(3, 500)}"))
    assert compare_fingerprints(spark, pairs, likeness) == [
        1,
        1,
        1,
        0,
        0,
        pytest.approx(1 / 3, abs=0.05),
    ]


def test_edge_case_rows(spark):
    result = fingerprint_documents(
        with_conflicting_columns(documents(spark, make_edge_case_rows())).repartition(2)
    )
    assert_no_python_udfs(result)
    rows = result.collect()
    assert len(rows) == len(make_edge_case_rows()) and {row.fields for row in rows} == {
        "extra"
    }
    assert all(len(row.fingerprint) == 10 * len(row.anchors) for row in rows)
    assert all(bool(row.fingerprint) == bool((row.text or "").strip()) for row in rows)
    assert len({row.fingerprint for row in rows}) == len(
        {(row.text or "").strip() for row in rows}
    )
    assert fingerprint_documents(documents(spark, [])).isEmpty()
