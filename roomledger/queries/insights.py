"""Approximate statistics for sizing a load, plus entity resolution and ML jobs."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roomledger.operators import age_model, estimates, identity, segments
from roomledger.operators.records import feed_records
from roomledger.operators.relational import union
from roomledger.queries.workspace import AS_OF, Workspace, load_room_measures
from roomledger.schema import STUDENT
from roomledger.sources.dataset import Dataset

log = logging.getLogger(__name__)


def approx_feed_distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct student and room counts in the student feed, per day and overall.

    Sizes a load in a single scan without shuffling ids. Row counts are exact; distinct counts have a
    standard error of about 0.6%.
    """
    return estimates.distinct_ids_by_day(Dataset(spark, data_dir).student_feed)


def approx_birthday_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate birthday percentiles by sex to help identify implausible ages.

    Returns seven percentiles each for ``F``, ``M`` and ``other``. Each value is an observed birthday.
    """
    return estimates.birthday_percentiles(Dataset(spark, data_dir).students)


def approx_crowded_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rooms that account for at least 1% of incoming students (heavy hitters).

    These are usually placeholders for unassigned students and skew the reports. Rooms below 0.5% are
    never returned.
    """
    return estimates.crowded_rooms(Dataset(spark, data_dir).student_feed)


def approx_stored_id_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a Bloom filter of the stored ids and probe it with the incoming ids.

    Returns one row per incoming id. ``maybe_stored`` is true for every stored id and for about 1% of new
    ids (false positives), so ids where it is false need no lookup.
    """
    dataset = Dataset(spark, data_dir)
    bloom_filter_df = Workspace(spark, "id_screen").save(
        estimates.build_id_bloom_filter(dataset.students), "stored_ids"
    )
    return estimates.probe_id_bloom_filter(dataset.student_feed, bloom_filter_df)


def same_person_id_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people with multiple ids, who are missed by id deduplication and double-counted in reports.

    Ids that share a name and birthday are linked transitively into connected components. Returns one row
    per id in a group of two or more; each group is identified by its lowest id.
    """
    dataset = Dataset(spark, data_dir)
    return identity.same_person_groups(
        union([dataset.students, feed_records(dataset.student_feed, STUDENT).rows])
    )


def estimate_missing_ages(
    spark: SparkSession, data_dir: str, as_of: date | None = AS_OF
) -> DataFrame:
    """Predict missing and held-out ages from roommates, and save the model and its holdout error.

    Of the students with a birthday, 20% are ``held_out`` of training to evaluate the model against a
    median-age baseline. Stored birthdays are not modified.
    """
    workspace = Workspace(spark, "age_model")
    examples_df = age_model.build_examples(Dataset(spark, data_dir).students, as_of)
    predictions_df = age_model.predict_held_out(
        examples_df, workspace.save(age_model.fit(examples_df), "model")
    )
    log.info(
        "age model: %s",
        workspace.save(age_model.evaluate(predictions_df), "evaluation").first(),
    )
    return predictions_df.select("student_id", "held_out", "estimated_age")


def room_segments(
    spark: SparkSession, data_dir: str, as_of: date | None = AS_OF
) -> DataFrame:
    """Segment rooms by occupancy, mean age and age difference, and save each segment's centroid and size.

    The age reports cover only five rooms; this assigns every room with a known age to one of five segments.
    """
    segmented_df = segments.segment_rooms(
        load_room_measures(spark, data_dir), as_of=as_of
    )
    Workspace(spark, "segments").save(
        segments.describe_segments(segmented_df), "centres"
    )
    return segmented_df
