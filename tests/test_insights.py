"""Tests that approximations stay within their error bounds and models outperform their baselines."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime
from statistics import mean, median

import numpy as np
import pytest

from roomledger.operators import age_model, estimates, identity, segments
from roomledger.operators.reports import room_measures
from roomledger.queries import insights
from roomledger.schema import ROOM, STUDENT
from roomledger.sources.dataset import Dataset
from tests.support import assert_rows_equal, create_df, read_rows, collect_tuples


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    ids_by_day = defaultdict(list, all=[])
    for _, sent_at, student_id, _, _, room_id, _ in read_rows(data_dir, "student_feed"):
        for day in ("all", sent_at.date().isoformat() if sent_at else "unknown"):
            ids_by_day[day].append((student_id, room_id))
    result = collect_tuples(insights.approx_feed_distinct_ids(spark, data_dir))
    assert_rows_equal(
        [row[:2] for row in result],
        [(day, len(rows)) for day, rows in ids_by_day.items()],
    )
    for day, _, *approx_counts in result:
        for col_index, estimate in enumerate(approx_counts):
            assert estimate == pytest.approx(
                len({row[col_index] for row in ids_by_day[day]} - {None}), rel=0.05
            )


def test_approx_percentiles_are_input_values_within_rank_error(spark, data_dir):
    birthdays = defaultdict(list)
    for _, birthday, _, _, sex in read_rows(data_dir, "students"):
        if birthday:
            normalized_sex = (sex or "").rstrip(" ").upper()
            birthdays[
                normalized_sex if normalized_sex in ("F", "M") else "other"
            ].append(birthday)
    result = collect_tuples(insights.approx_birthday_percentiles(spark, data_dir))
    assert_rows_equal(
        [row[:3] for row in result],
        [(g, p, len(birthdays[g])) for g in birthdays for p in estimates.PERCENTILES],
    )
    for group, percentile, size, birthday in result:
        sorted_birthdays = sorted(birthdays[group])
        ranks = range(
            bisect_left(sorted_birthdays, birthday) + 1,
            bisect_right(sorted_birthdays, birthday) + 1,
        )
        assert any(
            abs(rank - percentile * size / 100) <= 0.005 * size + 1 for rank in ranks
        )


def test_approx_percentiles_stay_accurate_beyond_sketch_capacity(spark):
    students_df = spark.range(1, 400_001).selectExpr(
        "'F' AS sex",
        "TIMESTAMP_NTZ'9999-01-01 00:00:00' + make_dt_interval(0, 0, 0, id / 1000000) AS birthday",
    )
    for _, percentile, _, birthday in collect_tuples(
        estimates.birthday_percentiles(students_df)
    ):
        assert birthday.microsecond == pytest.approx(4000 * percentile, abs=2000)


def test_heavy_hitters_include_frequent_rooms_and_exclude_rare_rooms(spark, data_dir):
    counts = Counter(
        row[5] for row in read_rows(data_dir, "student_feed") if row[5] is not None
    )
    result = collect_tuples(insights.approx_crowded_rooms(spark, data_dir))
    assert {row[0] for row in result} >= {
        room_id for room_id, count in counts.items() if count >= 0.01 * counts.total()
    }
    for room_id, estimate, total in result:
        assert total == counts.total() and counts[room_id] >= 0.005 * total
        assert abs(estimate - counts[room_id]) <= 0.005 * total


def test_heavy_hitters_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    room_id = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 201 = 0 THEN -2 ELSE id END AS room_id"
    feed_df = spark.range(1_000_000).selectExpr(room_id)
    ((room_id, estimate, _),) = collect_tuples(estimates.crowded_rooms(feed_df))
    assert room_id == -1 and estimate == pytest.approx(10_000, abs=1000)


def test_bloom_filter_has_no_false_negatives(spark, data_dir):
    stored_ids = {row[0] for row in read_rows(data_dir, "students")}
    record_counts = Counter(
        row[2] for row in set(read_rows(data_dir, "student_feed")) if row[2] is not None
    )
    result = collect_tuples(insights.approx_stored_id_screen(spark, data_dir))
    assert_rows_equal([row[:2] for row in result], list(record_counts.items()))
    flagged_ids = {student_id for student_id, _, maybe_stored in result if maybe_stored}
    assert flagged_ids >= stored_ids & set(record_counts)
    assert (
        len(flagged_ids - stored_ids)
        <= 0.02 * len(set(record_counts) - stored_ids) + 10
    )


def test_bloom_filter_size_and_false_positive_rate_are_bounded(spark, tmp_path):
    ids_df = spark.range(300_000)
    estimates.build_id_bloom_filter(
        ids_df.selectExpr("2 * id AS student_id")
    ).write.parquet(str(tmp_path / "filter"))
    assert (
        sum(file.stat().st_size for file in (tmp_path / "filter").iterdir())
        <= 4 * 300_000
    )
    unseen_df = ids_df.selectExpr("2 * id + 1 AS student_id", "id AS seq")
    probed_df = estimates.probe_id_bloom_filter(
        unseen_df, spark.read.parquet(str(tmp_path / "filter"))
    )
    assert probed_df.where("maybe_stored").count() <= 0.0125 * 300_000


def test_long_chain_and_large_clique_each_form_one_connected_component(spark):
    chain_ids = np.random.default_rng(3).permutation(120).tolist()
    students = [
        (key, datetime(2000, 1, 1), f"link {index + offset}")
        for index, key in enumerate(chain_ids)
        for offset in (0, 1)
    ]
    students += [
        (key, datetime(2000, 1, 1), (" Same", "sAME ")[key % 2])
        for key in range(1000, 4000)
    ]
    students += [
        (5000, datetime(2000, 1, 1, 0, 0, 0, 1), "same"),
        (5001, datetime(2000, 1, 1), "same\t"),
    ]
    groups_df = identity.same_person_groups(create_df(spark, STUDENT.schema, students))
    assert_rows_equal(
        groups_df,
        [(key, 0, 120) for key in chain_ids]
        + [(key, 1000, 3000) for key in range(1000, 4000)],
    )


def test_missing_and_held_out_ages_are_predicted_within_training_range(spark, data_dir):
    ages = {
        key: birthday and 2024 - birthday.year
        for key, birthday, *_ in read_rows(data_dir, "students")
    }
    training_ages = {
        key: age for key, age in ages.items() if age is not None and key % 5
    }
    result = collect_tuples(insights.estimate_missing_ages(spark, data_dir))
    expected = [
        (key, age is not None) for key, age in ages.items() if key not in training_ages
    ]
    assert_rows_equal([row[:2] for row in result], expected)
    assert all(
        min(training_ages.values()) <= estimate <= max(training_ages.values())
        for *_, estimate in result
    )


def test_age_model_outperforms_median_baseline_without_label_leakage(spark, sample_dir):
    examples_df = age_model.build_examples(Dataset(spark, sample_dir).students)
    predictions_df = age_model.predict_held_out(examples_df, age_model.fit(examples_df))
    baseline = median(
        age
        for (age,) in collect_tuples(
            examples_df.where("age IS NOT NULL AND NOT held_out").select("age")
        )
    )
    held_out = collect_tuples(
        predictions_df.where("held_out").select("age", "estimated_age")
    )
    mean_abs_errors = mean(abs(age - estimate) for age, estimate in held_out), mean(
        abs(age - baseline) for age, _ in held_out
    )
    assert mean_abs_errors[0] <= 0.75 * mean_abs_errors[1]
    assert tuple(age_model.evaluate(predictions_df).first()) == pytest.approx(
        (len(held_out), *mean_abs_errors)
    )

    perturbed_df = examples_df.selectExpr(
        "* EXCEPT (age)", "if(held_out, 99, age) AS age"
    )
    assert_rows_equal(
        age_model.predict_held_out(perturbed_df, age_model.fit(perturbed_df)).drop(
            "age"
        ),
        predictions_df.drop("age"),
    )


def test_age_model_predicts_null_without_training_data(spark):
    examples_df = age_model.build_examples(
        create_df(
            spark,
            STUDENT.schema,
            [(5, datetime(2000, 1, 1), "S", 1), (6, None, "S", 1)],
        )
    )
    predictions_df = age_model.predict_held_out(examples_df, age_model.fit(examples_df))
    assert_rows_equal(
        predictions_df.select("student_id", "estimated_age"), [(5, None), (6, None)]
    )


@pytest.mark.parametrize("dataset", ["sample_dir", "odd_dir"])
def test_segments_have_low_inertia_and_match_nearest_centroid(spark, request, dataset):
    _, size, age, gap, segment = np.array(
        collect_tuples(insights.room_segments(spark, request.getfixturevalue(dataset)))
    ).T
    features = np.column_stack([age, gap, np.log(size)])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels, assignments = np.unique(segment, return_inverse=True)
    centroids = [features[segment == label].mean(axis=0) for label in labels]
    distances = np.column_stack(
        [((features - centroid) ** 2).sum(axis=1) for centroid in centroids]
    )
    assert set(labels) <= set(range(5))
    assert (distances.argmin(axis=1) == assignments).mean() >= 0.95
    assert (
        distances[np.arange(len(assignments)), assignments].sum()
        <= 0.6 * (features**2).sum()
    )


@pytest.mark.parametrize("rooms", [0, 1, 3])
def test_segmentation_handles_empty_input_and_identical_rooms(spark, rooms):
    measures = room_measures(
        create_df(spark, ROOM.schema, [(key, None) for key in range(rooms)]),
        create_df(
            spark,
            STUDENT.schema,
            [(key, datetime(2000, 1, 1), "S", key) for key in range(rooms)],
        ),
    )
    assert (
        collect_tuples(segments.segment_rooms(measures).select("segment"))
        == [(0,)] * rooms
    )
