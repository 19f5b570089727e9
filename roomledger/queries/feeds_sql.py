"""DuckDB reference queries for :mod:`roomledger.queries.feeds`."""

from roomledger.queries.reports_sql import all_reports_sql

# CTEs for each stage of a bulk load, shared by the queries below.
WITH_BULK_LOAD = r"""
WITH birthday_parts AS (
    SELECT *, regexp_extract(
        birthday, '^(\d{4}-\d\d-\d\d)(?:[T ](\d\d):(\d\d):(\d\d)(?:\.(\d{1,7}))?(?:Z|([+-])(\d\d):(\d\d))?)?$',
        ['day', 'h', 'm', 's', 'fraction', 'sign', 'zone_h', 'zone_m']) AS p
    FROM (SELECT DISTINCT * FROM student_feed)
), birthday_numbers AS (
    SELECT * EXCLUDE (p), try_cast(p.day AS DATE) AS day,
           ('0' || p.h)::BIGINT AS h, ('0' || p.m)::BIGINT AS m, ('0' || p.s)::BIGINT AS s,
           rpad(p.fraction, 6, '0')::BIGINT AS micros, ('0' || p.zone_m)::INT AS zone_m,
           if(p.sign = '-', -1, 1) * (('0' || p.zone_h)::INT * 60 + ('0' || p.zone_m)::INT) AS zone
    FROM birthday_parts
), birthday_moments AS (
    SELECT *, day + to_microseconds(((h * 60 + m - zone) * 60 + s) * 1000000 + micros) AS moment FROM birthday_numbers
), student_records AS (
    SELECT seq, sent_at, student_id, student_name, room_id, sex, birthday AS birthday_text, zone,
           if(h < 24 AND m < 60 AND s < 60 AND zone_m < 60 AND abs(zone) <= 840 AND year(day) > 0
              AND year(moment) BETWEEN 1 AND 9999, moment, NULL) AS born,
           birthday IS NOT NULL AND born IS NULL AS bad_birthday,
           coalesce(length(student_name) > 50, false) AS long_name, coalesce(length(sex) > 1, false) AS long_sex,
           student_id IS NULL OR bad_birthday OR long_name OR long_sex AS faulty
    FROM birthday_moments
), room_records AS (
    SELECT DISTINCT *, coalesce(length(room_name) > 9, false) AS long_name, room_id IS NULL OR long_name AS faulty
    FROM room_feed
), added_rooms AS (
    SELECT * FROM room_records ANTI JOIN rooms USING (room_id) WHERE NOT faulty
    QUALIFY row_number() OVER (PARTITION BY room_id ORDER BY seq) = 1
), loaded_rooms AS (
    SELECT room_id, room_name, NULL::BIGINT AS source_seq FROM rooms
    UNION ALL SELECT room_id, room_name, seq FROM added_rooms
), added_students AS (
    SELECT * FROM student_records ANTI JOIN students USING (student_id)
    WHERE NOT faulty AND (room_id IS NULL OR room_id IN (SELECT room_id FROM loaded_rooms))
    QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY seq) = 1
), loaded_students AS (
    SELECT student_id, birthday, student_name, room_id, sex, NULL::BIGINT AS source_seq, NULL::TIMESTAMP AS sent_at
    FROM students
    UNION ALL SELECT student_id, born, student_name, room_id, sex, seq, sent_at FROM added_students
), room_candidates AS (
    SELECT * FROM room_records ANTI JOIN rooms USING (room_id)
    QUALIFY room_id IS NULL OR row_number() OVER (PARTITION BY room_id ORDER BY seq) = 1
), student_candidates AS (
    SELECT *, s.room_id IS NOT NULL AND NOT EXISTS (FROM rooms r WHERE r.room_id = s.room_id)
              AND NOT EXISTS (FROM room_feed r WHERE r.room_id = s.room_id) AS orphan
    FROM student_records s ANTI JOIN students USING (student_id)
    QUALIFY student_id IS NULL OR row_number() OVER (PARTITION BY student_id ORDER BY seq) = 1
), outcomes AS (
    SELECT 'room' AS entity, r.seq, r.room_id AS entity_id,
           CASE WHEN r.room_id IN (SELECT room_id FROM rooms) THEN 'stored' WHEN a.seq = r.seq THEN 'added'
                WHEN a.seq < r.seq THEN 'repeat' ELSE 'faulty' END AS outcome
    FROM room_records r LEFT JOIN added_rooms a ON a.room_id = r.room_id
    UNION ALL
    SELECT 'student', r.seq, r.student_id,
           CASE WHEN r.student_id IN (SELECT student_id FROM students) THEN 'stored' WHEN a.seq = r.seq THEN 'added'
                WHEN a.seq < r.seq THEN 'repeat' WHEN r.faulty THEN 'faulty' ELSE 'unknown_room' END
    FROM student_records r LEFT JOIN added_students a ON a.student_id = r.student_id
)
"""

LOADED_ROOMS = f"{WITH_BULK_LOAD} SELECT * FROM loaded_rooms"
LOADED_STUDENTS = f"{WITH_BULK_LOAD} SELECT * EXCLUDE (sent_at) FROM loaded_students"
REPORTS_AFTER_LOAD = (
    f"{WITH_BULK_LOAD} {all_reports_sql('loaded_rooms', 'loaded_students')}"
)
FEED_RECORD_OUTCOMES = f"{WITH_BULK_LOAD} SELECT * FROM outcomes"

QUARANTINED_FEED_RECORDS = f"""{WITH_BULK_LOAD}
SELECT entity, seq, entity_id, reasons
FROM outcomes JOIN (
    SELECT 'room' AS entity, seq, concat_ws(',',
        if(room_id IS NULL, 'room_id:null_id', NULL), if(long_name, 'room_name:too_long', NULL)) AS reasons
    FROM room_records
    UNION ALL
    SELECT 'student', seq, concat_ws(',',
        if(student_id IS NULL, 'student_id:null_id', NULL), if(bad_birthday, 'birthday:unconvertible', NULL),
        if(long_name, 'student_name:too_long', NULL), if(long_sex, 'sex:too_long', NULL),
        if(room_id IS NOT NULL AND room_id NOT IN (SELECT room_id FROM loaded_rooms), 'room_id:unknown_room', NULL))
    FROM student_records
) USING (entity, seq)
WHERE outcome IN ('faulty', 'unknown_room')
"""

STRICT_LOAD_COUNTS = f"""{WITH_BULK_LOAD}
SELECT entity, stored_before, received - candidates AS skipped, candidates, bad, sum(bad) OVER () = 0 AS committed,
       stored_before + if(sum(bad) OVER () = 0, candidates, 0) AS stored_after
FROM (
    SELECT 'room' AS entity, (SELECT count(*) FROM rooms) AS stored_before,
           (SELECT count(*) FROM room_records) AS received, count(*) AS candidates, count(*) FILTER (faulty) AS bad
    FROM room_candidates
    UNION ALL
    SELECT 'student', (SELECT count(*) FROM students), (SELECT count(*) FROM student_records),
           count(*), count(*) FILTER (faulty OR orphan)
    FROM student_candidates
)
"""

FEED_VIOLATIONS = f"""{WITH_BULK_LOAD}
SELECT 'room' AS entity, seq, 'room_id' AS field, room_id AS entity_id, 'null_id' AS fault
FROM room_candidates WHERE room_id IS NULL
UNION ALL SELECT 'room', seq, 'room_name', room_id, 'too_long' FROM room_candidates WHERE long_name
UNION ALL SELECT 'student', seq, 'student_id', student_id, 'null_id' FROM student_candidates WHERE student_id IS NULL
UNION ALL SELECT 'student', seq, 'birthday', student_id, 'unconvertible' FROM student_candidates WHERE bad_birthday
UNION ALL SELECT 'student', seq, 'student_name', student_id, 'too_long' FROM student_candidates WHERE long_name
UNION ALL SELECT 'student', seq, 'sex', student_id, 'too_long' FROM student_candidates WHERE long_sex
"""

ORPHAN_STUDENTS = f"""{WITH_BULK_LOAD}
SELECT student_id, seq, room_id, count(*) OVER (PARTITION BY room_id) AS orphans_in_room
FROM student_candidates WHERE orphan AND student_id IS NOT NULL
"""

BIRTHDAYS_IN_UTC = f"""{WITH_BULK_LOAD}
SELECT seq,
       CASE WHEN birthday_text IS NULL THEN 'missing' WHEN bad_birthday THEN 'unconvertible' ELSE 'ok' END AS status,
       born AS birthday_utc, if(born IS NULL, NULL, zone) AS offset_minutes
FROM student_records
"""

FIRST_UNSEEN_STUDENTS = """
SELECT student_id, seq, birthday, student_name, room_id, sex, count(*) OVER (PARTITION BY student_id) AS records
FROM (SELECT DISTINCT * FROM student_feed) ANTI JOIN students USING (student_id)
WHERE student_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY seq) = 1
"""

SKIPPED_RECORD_CONFLICTS = f"""{WITH_BULK_LOAD}
SELECT entity, seq, field, entity_id,
       CASE WHEN held IS NULL THEN 'filled' WHEN sent IS NULL THEN 'cleared' ELSE 'changed' END AS change
FROM (
    SELECT 'room' AS entity, seq, room_id AS entity_id, 'room_name' AS field, s.room_name AS held, r.room_name AS sent
    FROM room_records r JOIN rooms s USING (room_id)
    UNION ALL
    SELECT 'student', seq, student_id, unnest(['birthday', 'student_name', 'room_id', 'sex']),
           unnest([s.birthday::VARCHAR, s.student_name, s.room_id::VARCHAR, s.sex]),
           unnest([if(bad_birthday, 'no moment', born::VARCHAR), r.student_name, r.room_id::VARCHAR, r.sex])
    FROM student_records r JOIN students s USING (student_id)
)
WHERE held IS DISTINCT FROM sent
"""
