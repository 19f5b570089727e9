"""DuckDB reference queries for :mod:`roomledger.queries.history`."""

from roomledger.queries.feeds_sql import REPORTS_AFTER_LOAD, WITH_BULK_LOAD
from roomledger.queries.reports_sql import AGE, ALL_REPORTS, room_profile_sql

ROOM_SUMMARY_AFTER_LOAD = f"""{WITH_BULK_LOAD}
SELECT room_id, students_count, avg_age, age_difference, sex_count,
       CASE WHEN room_id IN (SELECT room_id FROM added_rooms) THEN 'inserted'
            WHEN room_id IN (SELECT room_id FROM added_students) THEN 'updated' ELSE 'unchanged' END AS change
FROM ({room_profile_sql("loaded_rooms", "loaded_students")})
"""

REPORT_CHANGES_AFTER_LOAD = f"""
SELECT report, room_id,
       CASE WHEN earlier.report IS NULL THEN 'entered' WHEN later.report IS NULL THEN 'left'
            ELSE 'changed' END AS change,
       earlier.measure AS old_measure, later.measure AS new_measure
FROM ({ALL_REPORTS}) earlier FULL JOIN ({REPORTS_AFTER_LOAD}) later USING (report, room_id)
WHERE earlier.report IS NULL OR later.report IS NULL OR earlier.measure IS DISTINCT FROM later.measure
"""

DAILY_OCCUPANCY = f"""{WITH_BULK_LOAD}
SELECT *, (SELECT count(*) FROM loaded_students s
           WHERE s.room_id = gain.room_id AND (s.sent_at IS NULL OR s.sent_at::DATE <= gain.sent_day)) AS students_count
FROM (
    SELECT room_id, sent_at::DATE AS sent_day, count(*) AS students_added
    FROM added_students WHERE room_id IS NOT NULL AND sent_at IS NOT NULL GROUP BY ALL
) gain
"""

WEEKLY_AGE_REPORTS = f"""{WITH_BULK_LOAD}, weekly AS (
    SELECT week_start, room_id, trunc(avg({AGE}))::BIGINT AS avg_age, max({AGE}) - min({AGE}) AS age_difference
    FROM (SELECT DISTINCT date_trunc('week', sent_at)::DATE AS week_start FROM added_students WHERE sent_at IS NOT NULL)
    JOIN loaded_students ON sent_at IS NULL OR sent_at::DATE < week_start + 7
    WHERE room_id IN (SELECT room_id FROM loaded_rooms)
    GROUP BY ALL
)
SELECT week_start, 'min_avg_age_rooms' AS report, room_id, avg_age AS measure,
       row_number() OVER (PARTITION BY week_start ORDER BY avg_age NULLS FIRST, room_id)::INT AS place
FROM weekly QUALIFY place <= 5
UNION ALL
SELECT week_start, 'max_age_difference_rooms', room_id, age_difference,
       row_number() OVER (PARTITION BY week_start ORDER BY age_difference DESC NULLS LAST, room_id)::INT AS place
FROM weekly QUALIFY place <= 5
"""
