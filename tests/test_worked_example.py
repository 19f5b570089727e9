"""Test the built-in jobs against manually calculated results for a small dataset."""

from datetime import date, datetime

import pytest

from roomledger.operators.reports import (
    GENDER_MISMATCH_REPORT,
    OCCUPANCY_REPORT,
    MAX_AGE_DIFFERENCE_REPORT,
    MIN_AVG_AGE_REPORT,
)
from roomledger.queries import exports, feeds, history, reports
from tests import datasets
from tests.support import assert_rows_equal

MONDAY = datetime(2023, 8, 7)
TUESDAY = datetime(2023, 8, 8, 23, 59)
NEXT_MONDAY = datetime(2023, 8, 14)
NEW_YEARS_EVE = datetime(2003, 12, 31, 23, 59)
MILLENNIUM = datetime(2000, 1, 1)

TABLES = {
    "rooms": [(1, "A"), (2, "B"), (3, "Empty")],
    "students": [
        (10, NEW_YEARS_EVE, "Ann", 1, "F"),
        (11, MILLENNIUM, "Bo", 1, "m"),
        (12, None, "Cy", 1, "M "),
        (13, None, "Di", 2, None),
        (14, datetime(2026, 5, 5), "Ed", None, "M"),
        (15, datetime(1990, 1, 1), "Flo", 9, "F"),
    ],
    "room_feed": [
        (1, MONDAY, 1, "Renamed"),
        (2, MONDAY, 4, "Far too long"),
        (3, MONDAY, 4, "D"),
        (3, MONDAY, 4, "D"),
        (4, MONDAY, 4, "E"),
        (5, MONDAY, None, "F"),
        (6, MONDAY, 5, "Also too long"),
    ],
    "student_feed": [
        (1, MONDAY, 10, "2004-01-01T02:59:00+03:00", None, 2, "F"),
        (2, MONDAY, 13, "soon", "Di", 2, None),
        (3, MONDAY, 20, "2023-02-30", "Gil", 4, "F"),
        (4, TUESDAY, 20, "2010-06-01", "Gil", 4, "F"),
        (4, TUESDAY, 20, "2010-06-01", "Gil", 4, "F"),
        (5, TUESDAY, 20, None, "Gil again", 4, "F"),
        (6, TUESDAY, 21, None, "Hal", 7, "M"),
        (7, TUESDAY, 22, None, "Ida", 5, "F"),
        (8, None, 23, "1994-01-01 00:00:00.1234567Z", "Jo", 2, "M"),
        (9, NEXT_MONDAY, 24, "2004-01-01", "Kim", 2, "F"),
        (10, NEXT_MONDAY, None, None, "Lu", None, "male"),
    ],
}


def make_ranking_rows(week_start, report, *rooms):
    return [
        (week_start.date(), report, *room, rank) for rank, room in enumerate(rooms, 1)
    ]


def make_sequenced_rows(entity, *records):
    return [(entity, seq, *record) for seq, record in enumerate(records, 1)]


EXPECTED = {
    reports.student_ages: [
        (10, 1, 21),
        (11, 1, 24),
        (12, 1, None),
        (13, 2, None),
        (14, None, -2),
        (15, 9, 34),
    ],
    reports.room_roster: [
        (1, "A", 10, "Ann", NEW_YEARS_EVE, "F"),
        (1, "A", 11, "Bo", MILLENNIUM, "m"),
        (1, "A", 12, "Cy", None, "M "),
        (2, "B", 13, "Di", None, None),
        (3, "Empty", None, None, None, None),
    ],
    reports.room_profile: [
        (1, "A", 3, 2, 21, 24, 22, 3, 2, True),
        (2, "B", 1, 0, None, None, None, None, 0, False),
        (3, "Empty", 0, 0, None, None, None, None, 0, False),
    ],
    reports.rank_all_rooms_by_age: [(1, 22, 3, 2, 1), (2, None, None, 1, 2)],
    reports.mixed_room_sex_counts: [(1, "F", 1, 1 / 3), (1, "M", 2, 2 / 3)],
    reports.report_blind_spots: [
        ("empty_room", 3),
        ("room_without_age", 2),
        ("room_without_sex", 2),
        ("student_without_age", 12),
        ("student_without_age", 13),
        ("student_without_room", 14),
        ("negative_age", 14),
        ("student_in_unknown_room", 15),
    ],
    feeds.feed_record_outcomes: [
        *make_sequenced_rows(
            "room",
            (1, "stored"),
            (4, "faulty"),
            (4, "added"),
            (4, "repeat"),
            (None, "faulty"),
            (5, "faulty"),
        ),
        *make_sequenced_rows(
            "student",
            *[
                (10, "stored"),
                (13, "stored"),
                (20, "faulty"),
                (20, "added"),
                (20, "repeat"),
            ],
            *[
                (21, "unknown_room"),
                (22, "unknown_room"),
                (23, "added"),
                (24, "added"),
                (None, "faulty"),
            ],
        ),
    ],
    feeds.feed_violations: [
        ("room", 2, "room_name", 4, "too_long"),
        ("room", 5, "room_id", None, "null_id"),
        ("room", 6, "room_name", 5, "too_long"),
        ("student", 3, "birthday", 20, "unconvertible"),
        ("student", 10, "student_id", None, "null_id"),
        ("student", 10, "sex", None, "too_long"),
    ],
    feeds.first_unseen_students: [
        (20, 3, "2023-02-30", "Gil", 4, "F", 3),
        (21, 6, None, "Hal", 7, "M", 1),
        (22, 7, None, "Ida", 5, "F", 1),
        (23, 8, "1994-01-01 00:00:00.1234567Z", "Jo", 2, "M", 1),
        (24, 9, "2004-01-01", "Kim", 2, "F", 1),
    ],
    feeds.orphan_students: [(21, 6, 7, 1)],
    feeds.birthdays_to_utc: [
        (1, "ok", NEW_YEARS_EVE, 180),
        (4, "ok", datetime(2010, 6, 1), 0),
        (8, "ok", datetime(1994, 1, 1, 0, 0, 0, 123456), 0),
        (9, "ok", datetime(2004, 1, 1), 0),
        *[(seq, "unconvertible", None, None) for seq in (2, 3)],
        *[(seq, "missing", None, None) for seq in (5, 6, 7, 10)],
    ],
    feeds.skipped_record_conflicts: [
        ("room", 1, "room_name", 1, "changed"),
        ("student", 1, "student_name", 10, "cleared"),
        ("student", 1, "room_id", 10, "changed"),
        ("student", 2, "birthday", 13, "filled"),
    ],
    history.report_changes_after_load: [
        (OCCUPANCY_REPORT, 2, "changed", 1, 3),
        (OCCUPANCY_REPORT, 4, "entered", None, 1),
        (MIN_AVG_AGE_REPORT, 2, "changed", None, 25),
        (MIN_AVG_AGE_REPORT, 4, "entered", None, 14),
        (MAX_AGE_DIFFERENCE_REPORT, 2, "changed", None, 10),
        (MAX_AGE_DIFFERENCE_REPORT, 4, "entered", None, 0),
        (GENDER_MISMATCH_REPORT, 2, "entered", None, None),
    ],
    history.occupancy_backfill: [
        (4, date(2023, 8, 8), 1, 1),
        (2, date(2023, 8, 14), 1, 3),
    ],
    history.age_reports_backfill: [
        *make_ranking_rows(MONDAY, MIN_AVG_AGE_REPORT, (4, 14), (1, 22), (2, 30)),
        *make_ranking_rows(MONDAY, MAX_AGE_DIFFERENCE_REPORT, (1, 3), (2, 0), (4, 0)),
        *make_ranking_rows(NEXT_MONDAY, MIN_AVG_AGE_REPORT, (4, 14), (1, 22), (2, 25)),
        *make_ranking_rows(
            NEXT_MONDAY, MAX_AGE_DIFFERENCE_REPORT, (2, 10), (1, 3), (4, 0)
        ),
    ],
    exports.reload_exported_tables: [
        *[("room", room_id, "restored", None) for room_id in (1, 2, 3)],
        *[("student", student_id, "restored", None) for student_id in (10, 11, 13, 14)],
        ("student", 12, "refused", "sex:too_long"),
        ("student", 15, "refused", "room:unknown_room"),
    ],
}


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory):
    return datasets.write(tmp_path_factory.mktemp("worked"), TABLES)


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_returns_expected_rows(spark, worked_dir, job):
    assert_rows_equal(job(spark, worked_dir), EXPECTED[job])
