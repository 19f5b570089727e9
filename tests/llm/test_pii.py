"""All addresses, numbers and credentials here are synthetic test data."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from roomledger.llm.boosting import fit_calibration, fit_trees, sigmoid
from roomledger.llm.pii import find_personal_data, fit_span_model, redact
from roomledger.llm.pii_examples import generate_synthetic_examples
from roomledger.llm.queries import personal_data
from tests.llm.support import (
    assert_no_python_udfs,
    documents,
    make_edge_case_rows,
    create_df_from_ddl,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, read_rows, collect_tuples


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_luhn_valid(digits):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19
        and is_luhn_valid(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def brute_force(text):
    candidates = (
        (pii_type, match)
        for pii_type, (pattern, _) in FORMATS.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (pii_type, *match.span())
        for pii_type, match in candidates
        if FORMATS[pii_type][1](match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(generate_synthetic_examples(spark))


def test_rule_based_spans_match_brute_force_and_are_always_retained(spark, model):
    fragments = [
        *"a@@..  -+()0159_é\U0001f600\n",
        "255",
        "256",
        "000",
        "1.2.3.4",
        "x@y.z",
        "4111111111111111",
        "+49 30 123456",
    ]
    rng = random.Random(0)
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(40))))
        for doc_id in range(3000)
    ]
    for row in find_personal_data(documents(spark, rows), model).collect():
        assert list(map(tuple, row.certain_spans)) == brute_force(row.text), row.text
        assert set(row.certain_spans) <= set(row.spans) and len(set(row.spans)) == len(
            row.spans
        )


def test_redaction_depends_on_context(spark, model):
    expected_by_text = {
        "\U0001f600 ann@example.com\ufeff, 10.0.0.1.": "\U0001f600 [EMAIL]\ufeff, [IP].",
        "mail jürgen@example.de or ann [at] example [dot] org": "mail [EMAIL] or [EMAIL]",
        "+1 (269) 555-0196 4111111111111111 ok": "[PHONE] [CARD] ok",
        "Please call 212-555-0147 today": "Please call [PHONE] today",
        "She was born on 1984-03-12.": "She was born on [BIRTH_DATE].",
        'token = "9b0b3c6a43eb78aa99cbd7049c572391"': 'token = "[SECRET]"',
        "IBAN DE89 3704 0044 0532 0130 00, SSN 078-05-1120": "IBAN [IBAN], SSN [NATIONAL_ID]",
    }
    non_pii_texts = [
        "Your order 212-555-0147 left",
        "It was published 1984-03-12.",
        "commit 9b0b3c6a43eb78aa99cbd7049c572391",
        "Version 2.0 at 12:30:45, ISBN 9780306406157, see https://example.com/documentation",
    ]
    expected_by_text |= dict(zip(non_pii_texts, non_pii_texts))
    redacted = redact(
        documents(spark, list(enumerate(expected_by_text))).repartition(2), model
    )
    assert_no_python_udfs(redacted)
    assert_rows_equal(redacted, list(enumerate(expected_by_text.values())))


def test_held_out_accuracy(spark, model):
    examples = generate_synthetic_examples(spark, 1500, seed=1).withColumnRenamed(
        "spans", "truth"
    )
    rows = find_personal_data(examples, model).collect()
    assert np.mean([row.truth[0] in row.spans for row in rows if row.truth]) > 0.95
    assert (
        np.mean(
            [bool(row.spans) for row in rows if not row.truth and not row.certain_spans]
        )
        < 0.03
    )


def test_edge_case_rows_and_pathological_regex_inputs(spark, model):
    unchanged = [
        *make_edge_case_rows(),
        (30, "a" * 200_000 + "@"),
        (31, "7" * 200_000),
        (32, "7 " * 100_000),
    ]
    rows = [*unchanged, (33, "a@b" + ".c" * 50_000), (34, "é a@b.c " * 5000)]
    docs = with_conflicting_columns(documents(spark, rows))
    redacted = redact(docs, model)
    assert redacted.columns == docs.columns
    assert_rows_equal(
        redacted.select("doc_id", "text"),
        [*unchanged, (33, "[EMAIL]"), (34, "é [EMAIL] " * 5000)],
    )
    assert find_personal_data(docs.where("text IS NULL"), model).first().spans == []
    assert redact(documents(spark, []), model).isEmpty()


def test_insufficient_training_data_raises(spark):
    with pytest.raises(ValueError):
        fit_span_model(generate_synthetic_examples(spark, 1))


def test_trees_learn_feature_interaction_and_match_spark_expression(spark):
    features = np.random.default_rng(0).random((2000, 3))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    trees = fit_trees(features[:1500], labels[:1500])
    margins = trees.margins(features[1500:])
    assert np.mean((margins > 0) == labels[1500:]) > 0.95
    features_df = create_df_from_ddl(
        spark, "features array<double>", [(row,) for row in features[1500:].tolist()]
    )
    assert [
        margin
        for (margin,) in collect_tuples(
            features_df.select(trees.margin(col("features")))
        )
    ] == pytest.approx(margins)


def test_calibration_recovers_slope_and_intercept():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 4, 20_000)
    labels = rng.random(20_000) < sigmoid(margins / 2 - 1)
    assert fit_calibration(margins, labels) == pytest.approx((0.5, -1), abs=0.06)


def test_job_matches_brute_force(spark, sample_dir):
    expected = []
    for doc_id, text, *_ in read_rows(sample_dir, "documents"):
        spans = brute_force(text)
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                *(sum(span[0] == pii_type for span in spans) for pii_type in FORMATS),
                digest,
            )
        )
    assert_rows_equal(personal_data(spark, sample_dir).drop("spans"), expected)
