"""DuckDB reference queries for :mod:`roomledger.queries.exports`."""

from roomledger.queries.reports_sql import ALL_REPORTS, unlimited_reports_sql

_MEASURE_TAG = """CASE report WHEN 'rooms_students_count' THEN 'StudentsCount' WHEN 'min_avg_age_rooms' THEN 'AvgAge'
                              WHEN 'max_age_difference_rooms' THEN 'AgeDifference' END"""


def union_tables_sql(rooms: str, students: str) -> str:
    """Build a query that unions the given room and student relations."""
    return f"""
    SELECT 'student' AS entity, student_id AS entity_id, student_name AS entity_name, birthday, room_id, sex
    FROM {students}
    UNION ALL SELECT 'room', room_id, room_name, NULL, NULL, NULL FROM {rooms}
    """


ROOMS_AND_STUDENTS = union_tables_sql("rooms", "students")

RESTORE_OUTCOMES = """
SELECT entity, entity_id, if(faults = '', 'restored', 'refused') AS outcome, nullif(faults, '') AS reasons
FROM (
    SELECT 'room' AS entity, room_id AS entity_id, if(length(room_name) > 9, 'name:too_long', '') AS faults FROM rooms
    UNION ALL
    SELECT 'student', student_id, concat_ws(',',
        if(length(student_name) > 50, 'name:too_long', NULL), if(length(sex) > 1, 'sex:too_long', NULL),
        if(s.room_id IS NOT NULL AND (r.room_id IS NULL OR length(room_name) > 9), 'room:unknown_room', NULL))
    FROM students s LEFT JOIN rooms r ON r.room_id = s.room_id
)
"""

REPORT_OBJECTS = f"""
SELECT report, room_id,
       concat('{{"RoomID":', room_id, ',"' || {_MEASURE_TAG} || '":' || coalesce(measure::VARCHAR, 'null'), '}}')
           AS record,
       place
FROM ({ALL_REPORTS})
"""

REPORT_ELEMENTS = f"""
SELECT report, room_id, 'RoomID' AS tag, room_id::VARCHAR AS content FROM ({ALL_REPORTS})
UNION ALL
SELECT report, room_id, {_MEASURE_TAG} AS tag, coalesce(measure::VARCHAR, 'None') FROM ({ALL_REPORTS})
WHERE tag IS NOT NULL
"""

STUDENT_ELEMENTS = r"""
SELECT student_id,
       NOT regexp_matches(concat(student_name, sex), '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]') AS exported,
       if(exported, coalesce(replace(strftime(birthday, '%Y-%m-%d %H:%M:%S.%f'), '.000000', ''), 'None'), NULL)
           AS birthday_text,
       if(exported, coalesce(student_name, 'None'), NULL) AS name_text,
       if(exported, coalesce(room_id::VARCHAR, 'None'), NULL) AS room_text,
       if(exported, coalesce(sex, 'None'), NULL) AS sex_text
FROM students
"""

REPORT_REQUEST_RESULTS = f"""
SELECT request_id, if(accepted, 'done', 'refused') AS status, room_id, measure, place
FROM (
    SELECT request_id, report, try_cast(coalesce(row_limit, '5') AS BIGINT) AS rooms_wanted,
           report IN ('rooms_students_count', 'min_avg_age_rooms', 'max_age_difference_rooms', 'gender_mismatch_rooms')
           AND lower(out_format) IN ('json', 'xml')
           AND regexp_full_match(coalesce(row_limit, '5'), '[0-9]{{1,9}}') AS accepted
    FROM report_requests
) request
LEFT JOIN ({unlimited_reports_sql("rooms", "students")}) answer
    ON accepted AND answer.report = request.report AND (place IS NULL OR place <= rooms_wanted)
"""
