import random
from collections import Counter

import pytest

from roomledger.llm import mixing
from roomledger.llm.queries import source_mix, standard_mix
from tests.llm.support import (
    assert_no_python_udfs,
    make_edge_case_rows,
    make_random_text,
    create_df_from_ddl,
    split,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, read_rows

COLUMNS = "doc_id long, text string, source string"


def brute_force_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    budget, targets = 1.5 * sum(sizes.values()), {}
    while capped_sources := [
        source
        for source in weights
        if budget * weights[source] / sum(weights.values()) > 2 * sizes[source]
    ]:
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            budget -= targets[source]
            del weights[source]
    return targets | {
        source: budget * weight / sum(weights.values())
        for source, weight in weights.items()
    }


def assert_mixing_targets(copy_counts, rows):
    copy_counts = copy_counts.collect()
    assert len(copy_counts) == len(rows)
    for source, target in brute_force_targets(rows).items():
        source_rows = [row for row in copy_counts if row.source == source]
        assert all(row.target == pytest.approx(target) for row in source_rows)
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        assert (
            abs(sum(row.size * row.copies for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert {row.copies for row in source_rows} in ({0}, {1}, {2}, {0, 1}, {1, 2})


def make_skewed_rows():
    rng = random.Random(0)
    sources = rng.choices(
        ["hot", "B", "a", "é", "\U0001f600", "\uffee", "", None],
        [30, 9, 1, 5, 9, 2, 3, 4],
        k=900,
    )
    return [
        (i, make_random_text(i, rng.randrange(30)), source)
        for i, source in enumerate(sources)
    ] + [(900, "", "wordless")]


def test_multi_pass_sampling_meets_targets(spark, monkeypatch, without_broadcast):
    monkeypatch.setattr(mixing, "BITS_PER_PASS", 3)
    sizes = mixing.measure(create_df_from_ddl(spark, COLUMNS, make_skewed_rows()))
    assert_mixing_targets(
        mixing.count_copies(sizes, standard_mix(sizes)), make_skewed_rows()
    )


def test_sample_depends_on_seed_not_partitioning(spark):
    def sample(docs, seed):
        sizes = mixing.measure(docs, seed)
        plan = standard_mix(sizes)
        sampled_counts = Counter(
            row.doc_id for row in mixing.sample_mix(docs, plan, seed).collect()
        )
        assert sampled_counts == Counter(
            {
                row.doc_id: row.copies
                for row in mixing.count_copies(sizes, plan).collect()
            }
        )
        return sampled_counts

    docs = create_df_from_ddl(spark, COLUMNS, make_skewed_rows())
    assert sample(docs, 1) == sample(docs.repartition(5), 1) != sample(docs, 2)


def test_targets_are_zero_for_unweighted_sources_and_capped_at_max_epochs(spark):
    sizes = mixing.measure(
        create_df_from_ddl(
            spark, COLUMNS, [(1, "a b", "x"), (2, "c", "y"), (3, "d", "z")]
        )
    )
    plan = mixing.plan_mix(
        sizes,
        create_df_from_ddl(
            spark, "source string, weight double", [("x", 1.0), ("y", 0.0)]
        ),
        9,
        3,
    )
    assert_rows_equal(
        plan.select("source", "target", "epochs"),
        [("x", 6.0, 3), ("y", 0.0, 0), ("z", 0.0, 0)],
    )


@pytest.mark.parametrize(
    "rows", [[(*row, None) for row in make_edge_case_rows()], []], ids=["odd", "empty"]
)
def test_edge_case_rows(spark, rows):
    docs = with_conflicting_columns(create_df_from_ddl(spark, COLUMNS, rows))
    sizes = mixing.measure(docs)
    plan = standard_mix(sizes)
    assert_mixing_targets(mixing.count_copies(sizes, plan), rows)
    mix = mixing.sample_mix(docs, plan)
    assert mix.columns == docs.columns and mix.subtract(docs).isEmpty()


def test_job_meets_targets(spark, sample_dir):
    result = source_mix(spark, sample_dir)
    assert_mixing_targets(
        result, [(row[0], row[1], row[3]) for row in read_rows(sample_dir, "documents")]
    )
    assert_no_python_udfs(result)


def test_ignores_non_finite_weights(spark):
    weights = {"a": 1.0, "b": float("nan"), "c": float("inf"), "d": None}
    docs = create_df_from_ddl(
        spark,
        "doc_id long, source string, text string",
        [(1, source, "one two") for source in weights],
    )
    weights_df = create_df_from_ddl(
        spark, "source string, weight double", list(weights.items())
    )
    plan = mixing.plan_mix(mixing.measure(docs), weights_df, volume=0.5, max_epochs=4)
    assert {row.source: row.target for row in plan.collect()} == {
        "a": 4,
        "b": 0,
        "c": 0,
        "d": 0,
    }
