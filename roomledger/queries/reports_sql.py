"""DuckDB reference queries for :mod:`roomledger.queries.reports`."""

SEX_VALUE = "upper(rtrim(sex, ' '))"
AGE = "(2024 - year(birthday))::INT"


def room_profile_sql(rooms: str, students: str) -> str:
    """Build a query that aggregates per-room measures from the given room and student relations."""
    return f"""
    SELECT r.room_id, r.room_name, count(s.student_id) AS students_count, count(birthday) AS known_ages,
           min({AGE}) AS min_age, max({AGE}) AS max_age, trunc(avg({AGE}))::INT AS avg_age,
           max({AGE}) - min({AGE}) AS age_difference,
           count(DISTINCT {SEX_VALUE}) AS sex_count, count(DISTINCT {SEX_VALUE}) > 1 AS mixed
    FROM {rooms} r LEFT JOIN {students} s ON r.room_id = s.room_id
    GROUP BY r.room_id, r.room_name
    """


def age_ranks_sql(rooms: str, students: str) -> str:
    """Build a query that ranks each occupied room for both age reports."""
    return f"""
    SELECT room_id, avg_age, age_difference,
           row_number() OVER (ORDER BY avg_age NULLS FIRST, room_id) AS youngest_place,
           row_number() OVER (ORDER BY age_difference DESC NULLS LAST, room_id) AS widest_place
    FROM ({room_profile_sql(rooms, students)}) WHERE students_count > 0
    """


def unlimited_reports_sql(rooms: str, students: str) -> str:
    """Build a query that unions the four reports, with no row limit on the age reports."""
    profile_sql = room_profile_sql(rooms, students)
    ranks_sql = age_ranks_sql(rooms, students)
    return f"""
    SELECT 'rooms_students_count' AS report, room_id, students_count AS measure, NULL::INT AS place FROM ({profile_sql})
    UNION ALL SELECT 'min_avg_age_rooms', room_id, avg_age, youngest_place::INT FROM ({ranks_sql})
    UNION ALL SELECT 'max_age_difference_rooms', room_id, age_difference, widest_place::INT FROM ({ranks_sql})
    UNION ALL SELECT 'gender_mismatch_rooms', room_id, NULL, NULL FROM ({profile_sql}) WHERE mixed
    """


def all_reports_sql(rooms: str, students: str) -> str:
    """Build a query that unions the four reports, limiting each age report to its top five rooms."""
    return f"SELECT * FROM ({unlimited_reports_sql(rooms, students)}) WHERE place IS NULL OR place <= 5"


ALL_REPORTS = all_reports_sql("rooms", "students")
ROOM_PROFILE = room_profile_sql("rooms", "students")
RANK_ALL_ROOMS_BY_AGE = age_ranks_sql("rooms", "students")
ROOMS_STUDENTS_COUNT = f"SELECT room_id, students_count FROM ({ROOM_PROFILE})"
GENDER_MISMATCH_ROOMS = f"SELECT room_id FROM ({ROOM_PROFILE}) WHERE mixed"
STUDENT_AGES = f"SELECT student_id, room_id, {AGE} AS age FROM students"

MIN_AVG_AGE_ROOMS = f"""
SELECT room_id, avg_age, youngest_place::INT AS place FROM ({RANK_ALL_ROOMS_BY_AGE}) WHERE youngest_place <= 5
"""

MAX_AGE_DIFFERENCE_ROOMS = f"""
SELECT room_id, age_difference, widest_place::INT AS place FROM ({RANK_ALL_ROOMS_BY_AGE}) WHERE widest_place <= 5
"""

ROOM_ROSTER = """
SELECT room_id, room_name, student_id, student_name, birthday, sex FROM rooms LEFT JOIN students USING (room_id)
"""

MIXED_ROOM_SEX_COUNTS = f"""
SELECT room_id, {SEX_VALUE} AS sex_value, count(*) AS students_count,
       count(*) / sum(count(*)) OVER (PARTITION BY room_id) AS share
FROM students
WHERE sex IS NOT NULL AND room_id IN ({GENDER_MISMATCH_ROOMS})
GROUP BY 1, 2
"""

REPORT_BLIND_SPOTS = f"""
WITH profile AS ({ROOM_PROFILE})
SELECT 'empty_room' AS finding, room_id AS entity_id FROM profile WHERE students_count = 0
UNION ALL SELECT 'room_without_age', room_id FROM profile WHERE students_count > 0 AND known_ages = 0
UNION ALL SELECT 'room_without_sex', room_id FROM profile WHERE students_count > 0 AND sex_count = 0
UNION ALL SELECT 'student_without_room', student_id FROM students WHERE room_id IS NULL
UNION ALL SELECT 'student_in_unknown_room', student_id FROM students ANTI JOIN rooms USING (room_id)
          WHERE room_id IS NOT NULL
UNION ALL SELECT 'student_without_age', student_id FROM students WHERE birthday IS NULL
UNION ALL SELECT 'negative_age', student_id FROM students WHERE {AGE} < 0
"""

ROOM_CONTENTS = f"""
SELECT coalesce(r.room_id, s.room_id) AS room_id, r.room_id IS NOT NULL AS listed, room_name,
       count(student_id) AS students_count, min(birthday) AS earliest_birthday, max(birthday) AS latest_birthday,
       count(DISTINCT {SEX_VALUE}) AS sex_count
FROM rooms r FULL JOIN students s ON r.room_id = s.room_id
GROUP BY 1, 2, 3
"""
