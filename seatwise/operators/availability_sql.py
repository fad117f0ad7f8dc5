"""Reference SQL (DuckDB dialect) for ``availability.py``, at the default dates.

Written as brute-force correlated subqueries: easy to read, slow to run.
"""

ROOM_CONFLICTS = """
SELECT a.course_id, a.launch_date, a.sid, a.rid,
       CAST((SELECT count(*) FROM sessions b
             WHERE b.rid = a.rid AND b.date = a.date
               AND NOT (b.course_id = a.course_id AND b.launch_date = a.launch_date AND b.sid = a.sid)
               AND b.start_time < a.end_time AND b.end_time > a.start_time) AS BIGINT) AS overlaps
FROM sessions a
"""

_ROOM_HOURS = """
WITH d AS (SELECT CAST(x AS DATE) AS day
           FROM range(DATE '2021-06-15', DATE '2021-06-29', INTERVAL 1 DAY) t(x)),
h AS (SELECT unnest([9, 10, 11, 14, 15, 16, 17]) AS h)
SELECT r.rid, r.seating_capacity, d.day,
       coalesce((SELECT list(h.h ORDER BY h.h) FROM h
                 WHERE NOT EXISTS (SELECT 1 FROM sessions s
                                   WHERE s.rid = r.rid AND s.date = d.day
                                     AND s.start_time < h.h + 1 AND s.end_time > h.h)),
                CAST([] AS INTEGER[])) AS available_hours
FROM rooms r, d
"""

GET_AVAILABLE_ROOMS = _ROOM_HOURS + " WHERE isodow(d.day) <= 5"

AVAILABLE_ROOMS_ALL_DAYS = _ROOM_HOURS
