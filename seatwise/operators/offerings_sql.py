"""Reference SQL (DuckDB dialect) for ``offerings.py``, at the default dates."""

from seatwise.operators.ledger_sql import LEDGER_CTES

OFFERING_ROLLUP = """
SELECT s.course_id, s.launch_date, min(s.date) AS start_date, max(s.date) AS end_date,
       CAST(sum(coalesce(r.seating_capacity, 0)) AS BIGINT) AS seating_capacity
FROM sessions s LEFT JOIN rooms r ON r.rid = s.rid
GROUP BY s.course_id, s.launch_date
"""

REFRESH_OFFERING_ROLLUP = f"""
WITH r AS ({OFFERING_ROLLUP})
SELECT o.course_id, o.launch_date,
       CASE WHEN r.course_id IS NOT NULL THEN r.start_date ELSE o.start_date END AS start_date,
       CASE WHEN r.course_id IS NOT NULL THEN r.end_date ELSE o.end_date END AS end_date,
       o.registration_deadline, o.target_number_registrations,
       CASE WHEN r.course_id IS NOT NULL THEN CAST(r.seating_capacity AS INTEGER)
            ELSE o.seating_capacity END AS seating_capacity,
       o.fees, o.eid,
       coalesce(r.course_id IS NOT NULL
                AND (o.start_date IS DISTINCT FROM r.start_date
                     OR o.end_date IS DISTINCT FROM r.end_date
                     OR o.seating_capacity IS DISTINCT FROM CAST(r.seating_capacity AS INTEGER)),
                false) AS changed
FROM offerings o LEFT JOIN r ON r.course_id = o.course_id AND r.launch_date = o.launch_date
"""

ENROLMENT_CTES = f"""{LEDGER_CTES},
en AS (SELECT course_id, launch_date, sum(students) AS enrolled FROM occupancy GROUP BY ALL),
avail AS (
  SELECT o.course_id, o.launch_date, c.title AS course_title, c.course_area, o.start_date,
         o.end_date, o.registration_deadline, o.fees AS course_fees,
         CAST(o.seating_capacity - coalesce(en.enrolled, 0) AS BIGINT) AS num_remaining_seats
  FROM offerings o
  LEFT JOIN en ON en.course_id = o.course_id AND en.launch_date = o.launch_date
  LEFT JOIN courses c ON c.course_id = o.course_id
  WHERE o.registration_deadline >= DATE '2021-06-15'
    AND coalesce(en.enrolled, 0) < o.seating_capacity)
"""

GET_AVAILABLE_COURSE_OFFERINGS = f"WITH {ENROLMENT_CTES} SELECT * FROM avail"

OFFERINGS_LAUNCHED_ONLY = f"""
WITH {ENROLMENT_CTES} SELECT * FROM avail WHERE launch_date <= DATE '2021-06-15'
"""

GET_AVAILABLE_COURSE_SESSIONS = f"""
WITH {LEDGER_CTES},
tot AS (SELECT course_id, launch_date, sid, sum(delta) AS st FROM ledger GROUP BY ALL)
SELECT s.course_id, s.launch_date, s.sid, s.date AS session_date, s.start_time,
       e.name AS instructor_name,
       CAST(r.seating_capacity - coalesce(tot.st, 0) AS BIGINT) AS num_remaining_seats
FROM sessions s
JOIN rooms r ON r.rid = s.rid
LEFT JOIN tot ON tot.course_id = s.course_id AND tot.launch_date = s.launch_date AND tot.sid = s.sid
LEFT JOIN employees e ON e.eid = s.eid
WHERE EXISTS (SELECT 1 FROM offerings o
              WHERE o.course_id = s.course_id AND o.launch_date = s.launch_date
                AND o.registration_deadline >= DATE '2021-06-15')
  AND coalesce(tot.st, 0) < r.seating_capacity
"""

COURSE_SESSIONS_BY_COURSE = f"""
WITH {ENROLMENT_CTES},
lo AS (SELECT DISTINCT course_id, launch_date, num_remaining_seats FROM avail
       WHERE launch_date <= DATE '2021-06-15')
SELECT s.course_id, s.launch_date, s.sid, s.date AS session_date, s.start_time,
       e.name AS instructor_name, lo.num_remaining_seats
FROM sessions s
JOIN lo ON lo.course_id = s.course_id AND lo.launch_date = s.launch_date
LEFT JOIN employees e ON e.eid = s.eid
"""

SESSION_ONCE = """
s1 AS (SELECT DISTINCT ON (course_id, launch_date, sid) course_id, launch_date, sid,
              date AS session_date, start_time, eid
       FROM sessions)
"""

GET_MY_REGISTRATIONS = f"""
WITH {LEDGER_CTES}, {SESSION_ONCE},
held AS (SELECT cust_id, course_id, launch_date, sid FROM ledger GROUP BY ALL HAVING sum(delta) = 1),
o1 AS (SELECT DISTINCT ON (course_id, launch_date) course_id, launch_date, fees FROM offerings)
SELECT h.cust_id, h.course_id, h.launch_date, h.sid, c.title AS course_title, o1.fees,
       s1.session_date, s1.start_time, c.duration, e.name AS instructor_name
FROM held h
JOIN s1 ON s1.course_id = h.course_id AND s1.launch_date = h.launch_date AND s1.sid = h.sid
LEFT JOIN courses c ON c.course_id = h.course_id
LEFT JOIN o1 ON o1.course_id = h.course_id AND o1.launch_date = h.launch_date
LEFT JOIN employees e ON e.eid = s1.eid
WHERE s1.session_date > DATE '2021-06-15'
   OR (s1.session_date = DATE '2021-06-15' AND s1.start_time + c.duration > 12)
"""

MY_OFFERING_SESSIONS = f"""
WITH {LEDGER_CTES}, {SESSION_ONCE},
held AS (SELECT cust_id, course_id, launch_date FROM ledger GROUP BY ALL HAVING sum(delta) > 0)
SELECT h.cust_id, s1.course_id, s1.launch_date, s1.sid, s1.session_date, s1.start_time
FROM held h JOIN s1 ON s1.course_id = h.course_id AND s1.launch_date = h.launch_date
WHERE s1.session_date > DATE '2021-06-15'
   OR (s1.session_date = DATE '2021-06-15' AND s1.start_time > 12)
"""

POPULAR_COURSES = f"""
WITH {LEDGER_CTES},
en AS (SELECT course_id, launch_date, sum(students) AS enrolled FROM occupancy GROUP BY ALL),
o AS (SELECT o.course_id, o.launch_date, o.start_date,
             CAST(coalesce(en.enrolled, 0) AS BIGINT) AS net
      FROM offerings o LEFT JOIN en ON en.course_id = o.course_id AND en.launch_date = o.launch_date),
allc AS (SELECT course_id, count(*) AS n FROM o GROUP BY 1),
ty AS (SELECT *, lag(net) OVER (PARTITION BY course_id ORDER BY launch_date) AS prev
       FROM o WHERE year(start_date) = 2021),
tr AS (SELECT course_id, bool_and(prev IS NULL OR net > prev) AS rising,
              count(*) AS num_offerings, arg_max(net, launch_date) AS latest
       FROM ty GROUP BY 1)
SELECT tr.course_id, c.title AS course_title, c.course_area,
       CAST(tr.num_offerings AS BIGINT) AS num_offerings,
       CAST(tr.latest AS BIGINT) AS num_latest_registrations
FROM tr JOIN allc ON allc.course_id = tr.course_id
JOIN courses c ON c.course_id = tr.course_id
WHERE tr.rising AND allc.n >= 3
"""

PROMOTE_COURSES = f"""
WITH {LEDGER_CTES},
holders AS (SELECT DISTINCT cc.cust_id FROM credit_cards cc
            JOIN customers cu ON cu.cust_id = cc.cust_id),
bk AS (SELECT DISTINCT cust_id, course_id, date FROM ledger
       WHERE kind IN ('register', 'redeem') AND date <= DATE '2021-06-15'),
inactive AS (SELECT cust_id FROM holders
             WHERE cust_id NOT IN (SELECT cust_id FROM bk WHERE date >= DATE '2020-12-15')),
ranked AS (SELECT *, rank() OVER (PARTITION BY cust_id ORDER BY date DESC) AS r FROM bk),
areas AS (
  SELECT rk.cust_id, c.course_area FROM ranked rk JOIN courses c ON c.course_id = rk.course_id
  WHERE rk.r <= 3 AND rk.cust_id IN (SELECT cust_id FROM inactive)
  UNION
  SELECT i.cust_id, a.name FROM inactive i CROSS JOIN course_areas a
  WHERE i.cust_id NOT IN (SELECT cust_id FROM bk))
SELECT DISTINCT a.cust_id, cu.name, a.course_area, o.course_id, c.title, o.launch_date,
       o.registration_deadline, o.fees
FROM areas a
JOIN courses c ON c.course_area = a.course_area
JOIN offerings o ON o.course_id = c.course_id AND o.registration_deadline >= DATE '2021-06-15'
JOIN customers cu ON cu.cust_id = a.cust_id
"""
