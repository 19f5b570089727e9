"""PII detection and redaction using a gradient-boosted classifier over candidate spans.

High-confidence matches are always accepted. In addition, high-recall patterns generate overlapping candidates,
boosted trees score each on its format and context, and a per-kind threshold filters on the calibrated probability.
Detection is a single Spark expression per row: there is no shuffle, and no Python runs on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    create_map,
    exists,
    exp,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from roomledger.llm.boosting import BoostedTrees, fit_calibration, fit_trees, sigmoid
from roomledger.llm.columns import let, null_to_empty, with_struct_fields
from roomledger.llm.pii_patterns import (
    PREFILTER_PATTERN,
    KINDS,
    find_candidate_spans,
    certain_spans,
    extract_features,
)
from roomledger.llm.spans import SPANS_TYPE, encode_utf32, mask_spans, drop_nested_spans

# The labelled texts are hashed into this many folds, one of which is held out for calibration.
HELD_OUT_FOLDS = 4


@dataclass(frozen=True)
class SpanModel:
    """Span classifier: boosted trees, margin calibration (scale and shift) and per-kind probability thresholds."""

    trees: BoostedTrees
    scale: float
    shift: float
    thresholds: dict[str, float]

    def selects(self, utf32: Column, candidate: Column) -> Column:
        log_odds = (
            self.trees.margin(extract_features(utf32, candidate)) * self.scale
            + self.shift
        )
        thresholds = create_map(
            *(lit(value) for entry in self.thresholds.items() for value in entry)
        )
        return 1 / (1 + exp(-log_odds)) >= thresholds[candidate["kind"]]


def _select_threshold(
    probs: np.ndarray, labels: np.ndarray, false_negative_cost: float
) -> float:
    """Return the threshold with the lowest held-out cost, breaking ties by distance to the Bayes-optimal one."""
    bayes_threshold = 1 / (1 + false_negative_cost)
    thresholds = sorted(
        [bayes_threshold, *np.linspace(0.1, 0.9, 17).tolist()],
        key=lambda t: abs(t - bayes_threshold),
    )
    return min(
        thresholds,
        key=lambda t: np.where(probs >= t, ~labels, false_negative_cost * labels).sum(),
    )


def fit_span_model(
    examples: DataFrame, max_candidates: int = 50_000, false_negative_cost: float = 2.0
) -> SpanModel:
    """Train a span classifier on rows of ``text`` and ground-truth ``spans`` (kind, start, end).

    A candidate is labelled positive if a ground-truth span of the same kind covers more than half of it.

    :param max_candidates: maximum number of candidates to sample for fitting. Sampling is hash-based.
    :param false_negative_cost: cost of a missed span relative to a false positive.
    """
    candidates = examples.select(
        "text",
        "spans",
        explode(find_candidate_spans(null_to_empty("text"))).alias("candidate"),
    )
    candidate = col("candidate")

    def covers_candidate(true_span: Column) -> Column:
        overlap = least(true_span["end"], candidate["end"]) - greatest(
            true_span["start"], candidate["start"]
        )
        return (true_span["kind"] == candidate["kind"]) & (
            2 * overlap > candidate["end"] - candidate["start"]
        )

    features_df = candidates.select(
        xxhash64("text", "candidate").alias("draw"),
        extract_features(encode_utf32(col("text")), candidate),
        exists("spans", covers_candidate).eqNullSafe(True),
        candidate["kind"],
        pmod(xxhash64("text"), lit(HELD_OUT_FOLDS)) == 0,
    )
    sample = (
        features_df.toDF("draw", "features", "label", "kind", "held_out")
        .orderBy("draw")
        .take(max_candidates)
    )
    if len({(row.label, row.held_out) for row in sample}) < 4:
        raise ValueError("the examples give too few right and wrong candidates")
    _, features, labels, kinds, held_out = map(np.array, zip(*sample))

    trees = fit_trees(features[~held_out], labels[~held_out])
    margins, labels, kinds = (
        trees.margins(features[held_out]),
        labels[held_out],
        kinds[held_out],
    )
    scale, shift = fit_calibration(margins, labels)
    probs = sigmoid(scale * margins + shift)
    thresholds = {
        kind: _select_threshold(
            probs[kinds == kind], labels[kinds == kind], false_negative_cost
        )
        for kind in KINDS
    }
    return SpanModel(trees, scale, shift, thresholds)


def _deduplicate_spans(spans: Column) -> Column:
    """Return distinct spans sorted by kind, then start. Avoids the quadratic comparisons of ``array_distinct``."""

    def with_sort_key(span: Column) -> Column:
        return struct(
            array_position(lit(list(KINDS)), span["kind"]), span.alias("span")
        )

    def drop_adjacent_duplicates(sorted_spans: Column) -> Column:
        return F.filter(
            sorted_spans, lambda span, i: ~span.eqNullSafe(get(sorted_spans, i - 1))
        )

    return let(
        sort_array(transform(spans, with_sort_key))["span"], drop_adjacent_duplicates
    )


def _detect_spans(text: Column, model: SpanModel) -> Column:
    def build_result(certain: Column, all_spans: Column) -> Column:
        return struct(certain.alias("certain_spans"), all_spans.alias("spans"))

    def add_model_spans(utf32: Column, certain: Column) -> Column:
        selected = F.filter(
            find_candidate_spans(text),
            lambda candidate: model.selects(utf32, candidate),
        )
        return build_result(
            certain,
            _deduplicate_spans(
                concat(certain, drop_nested_spans(concat(certain, selected)))
            ),
        )

    detected = let(
        encode_utf32(text),
        lambda utf32: let(
            certain_spans(text, utf32), lambda certain: add_model_spans(utf32, certain)
        ),
    )
    return when(text.rlike(PREFILTER_PATTERN), detected).otherwise(
        build_result(array().cast(SPANS_TYPE), array().cast(SPANS_TYPE))
    )


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Detect PII in the full ``text`` and add ``certain_spans`` and ``spans``, both sorted by kind, then start.

    ``certain_spans`` holds the high-confidence matches. ``spans`` also includes the selected candidates that are
    not nested in another span. Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points.
    Null or empty text yields no spans. Rows are processed independently, so ids and duplicates do not matter.
    Other columns are preserved unless their names collide with an output column.
    """
    return with_struct_fields(docs, _detect_spans(col("text"), model))


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, e.g. ``[EMAIL]``. Nulls are preserved."""
    text = col("text")
    return docs.withColumn(
        "text",
        let(_detect_spans(text, model)["spans"], lambda spans: mask_spans(text, spans)),
    )
