"""Tests that each predefined query returns the same rows and column types as its reference SQL."""

import pytest

from roomledger.queries import (
    exports,
    exports_sql,
    feeds,
    feeds_sql,
    history,
    history_sql,
    insights,
    insights_sql,
    reports,
    reports_sql,
)
from tests.support import assert_matches_sql

REFERENCE_SQL = {
    reports.rooms_students_count: reports_sql.ROOMS_STUDENTS_COUNT,
    reports.min_avg_age_rooms: reports_sql.MIN_AVG_AGE_ROOMS,
    reports.max_age_difference_rooms: reports_sql.MAX_AGE_DIFFERENCE_ROOMS,
    reports.gender_mismatch_rooms: reports_sql.GENDER_MISMATCH_ROOMS,
    reports.student_ages: reports_sql.STUDENT_AGES,
    reports.room_roster: reports_sql.ROOM_ROSTER,
    reports.room_profile: reports_sql.ROOM_PROFILE,
    reports.rank_all_rooms_by_age: reports_sql.RANK_ALL_ROOMS_BY_AGE,
    reports.mixed_room_sex_counts: reports_sql.MIXED_ROOM_SEX_COUNTS,
    reports.report_blind_spots: reports_sql.REPORT_BLIND_SPOTS,
    reports.cluster_tables_by_room: reports_sql.ROOM_CONTENTS,
    feeds.load_room_feed: feeds_sql.LOADED_ROOMS,
    feeds.load_student_feed: feeds_sql.LOADED_STUDENTS,
    feeds.quarantined_feed_records: feeds_sql.QUARANTINED_FEED_RECORDS,
    feeds.load_feeds_all_or_nothing: feeds_sql.STRICT_LOAD_COUNTS,
    feeds.load_feeds_and_report: feeds_sql.REPORTS_AFTER_LOAD,
    feeds.feed_record_outcomes: feeds_sql.FEED_RECORD_OUTCOMES,
    feeds.first_unseen_students: feeds_sql.FIRST_UNSEEN_STUDENTS,
    feeds.feed_violations: feeds_sql.FEED_VIOLATIONS,
    feeds.orphan_students: feeds_sql.ORPHAN_STUDENTS,
    feeds.birthdays_to_utc: feeds_sql.BIRTHDAYS_IN_UTC,
    feeds.skipped_record_conflicts: feeds_sql.SKIPPED_RECORD_CONFLICTS,
    history.refresh_room_summary: history_sql.ROOM_SUMMARY_AFTER_LOAD,
    history.report_changes_after_load: history_sql.REPORT_CHANGES_AFTER_LOAD,
    history.occupancy_backfill: history_sql.DAILY_OCCUPANCY,
    history.age_reports_backfill: history_sql.WEEKLY_AGE_REPORTS,
    exports.export_reports_json: exports_sql.REPORT_OBJECTS,
    exports.export_reports_xml: exports_sql.REPORT_ELEMENTS,
    exports.export_tables_json: exports_sql.ROOMS_AND_STUDENTS,
    exports.reload_exported_tables: exports_sql.RESTORE_OUTCOMES,
    exports.export_students_xml: exports_sql.STUDENT_ELEMENTS,
    exports.run_report_requests: exports_sql.REPORT_REQUEST_RESULTS,
    insights.same_person_id_groups: insights_sql.SAME_PERSON_ID_GROUPS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, REFERENCE_SQL[query])
