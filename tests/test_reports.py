"""Tests for the business rules of the four reports, using inputs small enough to verify by hand."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql.functions import expr

from roomledger.operators import reports
from roomledger.operators.ordering import TOP_K_ROWS
from roomledger.schema import ROOM, STUDENT
from tests.support import assert_rows_equal, create_df, collect_tuples

AS_OF = date(2024, 1, 1)


def build_room_measures(spark, room_ids, residents):
    """Build per-room measures from ``residents``, given as ``(room_id, birthday, sex)`` tuples."""
    students = [
        (student_id, birthday, "S", room_id, sex)
        for student_id, (room_id, birthday, sex) in enumerate(residents)
    ]
    rooms_df = create_df(
        spark, ROOM.schema, [(room_id, "Room") for room_id in room_ids]
    )
    return reports.room_measures(rooms_df, create_df(spark, STUDENT.schema, students))


@pytest.fixture(scope="module")
def measures(spark):
    residents = [
        (1, datetime(2003, 12, 31, 23, 59), "M"),
        (1, datetime(2002, 1, 1), "F"),
        (2, datetime(2004, 6, 15), "M"),
        (2, datetime(2002, 6, 15), "m "),
        (4, None, "F"),
        (5, datetime(1990, 3, 1), "F"),
        (5, None, None),
        (5, datetime(2010, 3, 1), "F"),
        (6, datetime(2003, 12, 31, 22), "M"),
        (7, datetime(2025, 5, 5), "M"),
        (7, datetime(2026, 5, 5), ""),
        (None, datetime(2000, 1, 1), "M"),
        (99, datetime(2030, 1, 1), "M"),
        (99, datetime(1900, 1, 1), "F"),
    ]
    return build_room_measures(spark, range(1, 8), residents)


def test_student_count_includes_empty_rooms_and_excludes_unmatched_students(measures):
    assert_rows_equal(
        reports.rooms_students_count(measures),
        [(1, 2), (2, 2), (3, 0), (4, 1), (5, 3), (6, 1), (7, 2)],
    )


def test_avg_age_truncates_toward_zero_before_ranking_with_nulls_first(measures):
    expected = [(4, None, 1), (7, -1, 2), (1, 21, 3), (2, 21, 4), (6, 21, 5)]
    assert collect_tuples(reports.min_avg_age_rooms(measures, as_of=AS_OF)) == expected


def test_age_difference_uses_calendar_years_and_sorts_nulls_last(measures):
    expected = [(5, 20, 1), (2, 2, 2), (1, 1, 3), (7, 1, 4), (6, 0, 5), (4, None, 6)]
    assert collect_tuples(reports.max_age_difference_rooms(measures, 10)) == expected
    assert (
        collect_tuples(reports.max_age_difference_rooms(measures, TOP_K_ROWS + 1))
        == expected
    )
    assert collect_tuples(reports.max_age_difference_rooms(measures, 0)) == []


def test_gender_mismatch_ignores_case_trailing_spaces_and_nulls_but_not_empty_strings(
    measures,
):
    assert_rows_equal(reports.gender_mismatch_rooms(measures), [(1,), (7,)])


def test_as_of_defaults_to_current_date(spark):
    measures = build_room_measures(spark, [1], [(1, datetime(2000, 12, 31), "F")])
    assert (
        reports.min_avg_age_rooms(measures).first().avg_age
        == datetime.now(timezone.utc).year - 2000
    )


@pytest.mark.parametrize("limit", [-1, 2.5, 5.0, "5", None, True])
def test_limit_must_be_non_negative_integer(measures, limit):
    for report in (reports.min_avg_age_rooms, reports.max_age_difference_rooms):
        with pytest.raises(ValueError, match="limit"):
            report(measures, limit)


def test_rejects_unknown_report_name(measures):
    with pytest.raises(ValueError, match="unknown report"):
        reports.report(measures, "Rooms_Students_Count")


@pytest.mark.parametrize("name", reports.REPORTS)
def test_failed_report_raises_instead_of_returning_empty_result(measures, name):
    failing_df = measures.where(expr("assert_true(room_id < 0, 'lost input') IS NULL"))
    with pytest.raises(Exception, match="lost input"):
        reports.report(failing_df, name).collect()


def birthday_for_age(age):
    return datetime(AS_OF.year - age, 6, 1)


def test_counts_students_per_room(spark):
    measures = build_room_measures(
        spark, [1, 2], [(1, None, None)] * 5 + [(2, None, None)] * 3
    )
    assert_rows_equal(reports.rooms_students_count(measures), [(1, 5), (2, 3)])


def test_ranks_rooms_by_avg_age(spark):
    ages = {1: 25, 2: 27, 3: 22, 4: 26, 5: 24}
    measures = build_room_measures(
        spark,
        ages,
        [(room_id, birthday_for_age(age), None) for room_id, age in ages.items()],
    )
    expected = [(3, 22, 1), (5, 24, 2), (1, 25, 3), (4, 26, 4), (2, 27, 5)]
    assert collect_tuples(reports.min_avg_age_rooms(measures, as_of=AS_OF)) == expected


def test_ranks_rooms_by_age_difference(spark):
    age_gaps = {1: 10, 2: 8, 3: 15, 4: 12, 5: 7}
    residents = [
        (room_id, birthday_for_age(age), None)
        for room_id, gap in age_gaps.items()
        for age in (20, 20 + gap)
    ]
    expected = [(3, 15, 1), (4, 12, 2), (1, 10, 3), (2, 8, 4), (5, 7, 5)]
    assert (
        collect_tuples(
            reports.max_age_difference_rooms(
                build_room_measures(spark, age_gaps, residents)
            )
        )
        == expected
    )


def test_gender_mismatch_returns_only_mixed_rooms(spark):
    residents = [
        (room_id, None, sex)
        for room_id in range(1, 6)
        for sex in ("MF" if room_id % 2 else "FF")
    ]
    assert_rows_equal(
        reports.gender_mismatch_rooms(
            build_room_measures(spark, range(1, 6), residents)
        ),
        [(1,), (3,), (5,)],
    )


@pytest.mark.parametrize("limit", [0, 5, 6, 2000])
def test_single_pass_age_reports_match_individual_reports(measures, limit):
    assert_rows_equal(
        reports.age_reports(measures, limit, AS_OF),
        reports.reports(measures, reports.AGE_REPORTS, limit, AS_OF),
    )
