"""The four reports on the stored tables, plus supporting diagnostic views."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roomledger.operators import profiles, reports
from roomledger.operators.reports import DEFAULT_LIMIT
from roomledger.plans.maintenance import cluster_by_room
from roomledger.queries.workspace import AS_OF, Workspace, load_room_measures
from roomledger.sources.dataset import Dataset


def rooms_students_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the student count for every room.

    Empty rooms have a count of 0. Students with a null or unknown room are excluded from all reports.
    """
    return reports.rooms_students_count(load_room_measures(spark, data_dir))


def min_avg_age_rooms(
    spark: SparkSession,
    data_dir: str,
    limit: int = DEFAULT_LIMIT,
    as_of: date | None = AS_OF,
) -> DataFrame:
    """Return the rooms with the lowest average student age.

    Age is the as-of year minus the birth year, and the mean is truncated toward zero before ranking.
    Occupied rooms with no known birthdays sort first; ties are broken by ascending room id.
    """
    return reports.min_avg_age_rooms(load_room_measures(spark, data_dir), limit, as_of)


def max_age_difference_rooms(
    spark: SparkSession, data_dir: str, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Return the rooms with the largest age difference between their oldest and youngest students.

    The difference is in calendar years. Occupied rooms with no known birthdays sort last; ties are broken
    by ascending room id.
    """
    return reports.max_age_difference_rooms(load_room_measures(spark, data_dir), limit)


def gender_mismatch_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rooms shared by students of different sexes.

    Case and trailing spaces are ignored. Nulls are excluded, but an empty string counts as a distinct value.
    """
    return reports.gender_mismatch_rooms(load_room_measures(spark, data_dir))


def student_ages(
    spark: SparkSession, data_dir: str, as_of: date | None = AS_OF
) -> DataFrame:
    """Return each student's age as calculated for the reports."""
    return profiles.student_ages(Dataset(spark, data_dir).students, as_of)


def room_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each room with its students, including empty rooms."""
    dataset = Dataset(spark, data_dir)
    return profiles.room_roster(dataset.rooms, dataset.students)


def room_profile(
    spark: SparkSession, data_dir: str, as_of: date | None = AS_OF
) -> DataFrame:
    """Return one row per room with the measures used by all four reports."""
    return profiles.room_profile(load_room_measures(spark, data_dir), as_of)


def rank_all_rooms_by_age(
    spark: SparkSession, data_dir: str, as_of: date | None = AS_OF
) -> DataFrame:
    """Rank every occupied room for both age reports, so any limit can be applied downstream."""
    return reports.rank_rooms_by_age(load_room_measures(spark, data_dir), as_of)


def mixed_room_sex_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down mixed rooms by sex to distinguish a single outlier from an actual mixed-sex room.

    Returns one row per mixed room and sex, with the student count and its share of those with a known sex.
    """
    dataset = Dataset(spark, data_dir)
    return profiles.mixed_room_sex_counts(dataset.rooms, dataset.students)


def report_blind_spots(
    spark: SparkSession, data_dir: str, as_of: date | None = AS_OF
) -> DataFrame:
    """Find rooms and students that the reports exclude or rank on missing or invalid data.

    Returns one row per ``finding`` and id. Covers rooms that are empty or have no known age or sex, and
    students with a null or unknown room, a null birthday or a birth year after the as-of year.
    """
    dataset = Dataset(spark, data_dir)
    return profiles.report_blind_spots(dataset.rooms, dataset.students, as_of)


def cluster_tables_by_room(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster a copy of the tables by room and return a per-room summary.

    The summary is read from the rewritten tables and accounts for every student: each unknown room id
    gets a row with ``listed`` set to false, as does the null room id.
    """
    snapshot = cluster_by_room(
        Workspace(spark, "cluster").copy_of(Dataset(spark, data_dir))
    )
    return snapshot.per_room(
        lambda rooms_df, students_df: reports.room_measures(
            rooms_df, students_df, unlisted=True
        )
    ).select(
        "room_id",
        "listed",
        "room_name",
        "students_count",
        "earliest_birthday",
        "latest_birthday",
        "sex_count",
    )
