"""DuckDB reference queries for the jobs in :mod:`roomledger.queries.insights` that have exact results."""

from roomledger.queries.feeds_sql import WITH_BULK_LOAD

SAME_PERSON_ID_GROUPS = f"""
WITH RECURSIVE people AS (
    SELECT DISTINCT student_id, lower(trim(student_name, ' ')) AS name, birthday
    FROM ({WITH_BULK_LOAD} SELECT student_id, student_name, birthday FROM students
          UNION ALL SELECT student_id, student_name, born FROM student_records)
    WHERE student_id IS NOT NULL AND birthday IS NOT NULL AND name != ''
), links AS (
    SELECT DISTINCT a.student_id, b.student_id AS other
    FROM people a JOIN people b USING (name, birthday) WHERE a.student_id != b.student_id
), reachable AS (
    SELECT * FROM links
    UNION SELECT r.student_id, l.other FROM reachable r JOIN links l ON l.student_id = r.other
)
SELECT student_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY student_id
"""
