"""Reference SQL (DuckDB dialect) for ``outlook.py``, at the default date (2021-06-15)."""

from seatwise.operators.ledger_sql import LEDGER_CTES
from seatwise.operators.offerings_sql import OFFERING_ROLLUP
from seatwise.operators.staff_sql import INSTRUCTOR_MONTH_HOURS

OFFERING_FILL_RATE = f"""
WITH {LEDGER_CTES},
en AS (SELECT course_id, launch_date, sum(students) AS enrolled FROM occupancy GROUP BY ALL),
ro AS ({OFFERING_ROLLUP}),
o AS (SELECT DISTINCT course_id, launch_date, registration_deadline,
                      target_number_registrations, seating_capacity
      FROM offerings)
SELECT o.course_id, o.launch_date, o.registration_deadline,
       o.registration_deadline >= DATE '2021-06-15' AS is_open,
       o.target_number_registrations, o.seating_capacity AS stored_capacity,
       ro.seating_capacity AS session_capacity,
       CAST(coalesce(en.enrolled, 0) AS BIGINT) AS enrolled,
       CAST(o.seating_capacity - coalesce(en.enrolled, 0) AS BIGINT) AS seats_left,
       CASE WHEN o.seating_capacity > 0
            THEN CAST(coalesce(en.enrolled, 0) AS DOUBLE) / o.seating_capacity END AS fill_rate,
       coalesce(en.enrolled, 0) < o.target_number_registrations AS below_target
FROM o
LEFT JOIN en ON en.course_id = o.course_id AND en.launch_date = o.launch_date
LEFT JOIN ro ON ro.course_id = o.course_id AND ro.launch_date = o.launch_date
"""

REFUND_LIABILITY = f"""
WITH {LEDGER_CTES},
sd AS (SELECT DISTINCT course_id, launch_date, sid, date AS session_date FROM sessions),
fe AS (SELECT DISTINCT course_id, launch_date, fees FROM offerings),
f AS (
  SELECT l.course_id, l.launch_date, l.kind, sd.session_date, fe.fees
  FROM live_x l
  JOIN sd ON sd.course_id = l.course_id AND sd.launch_date = l.launch_date AND sd.sid = l.sid
  LEFT JOIN fe ON fe.course_id = l.course_id AND fe.launch_date = l.launch_date
  WHERE sd.session_date > DATE '2021-06-15')
SELECT course_id, launch_date,
       CAST(count(*) FILTER (WHERE kind = 'register') AS BIGINT) AS card_bookings,
       CAST(count(*) FILTER (WHERE kind = 'redeem') AS BIGINT) AS package_bookings,
       CAST(count(*) FILTER (WHERE kind = 'register' AND session_date >= DATE '2021-06-22')
            AS BIGINT) AS refundable_bookings,
       CAST(coalesce(sum(CASE WHEN kind = 'register' AND session_date >= DATE '2021-06-22'
                              THEN round(fees * 0.9, 2) END), 0) AS DECIMAL(20,2))
         AS refund_liability,
       CAST(count(*) FILTER (WHERE kind = 'redeem' AND session_date >= DATE '2021-06-22')
            AS BIGINT) AS returnable_credits
FROM f GROUP BY course_id, launch_date
"""

# Seven teaching hours a day: 9-12 and 14-18.
INSTRUCTOR_UTILISATION = f"""
WITH h AS ({INSTRUCTOR_MONTH_HOURS}),
x AS (
  SELECT h.eid, e.name, e.salary_type, h.month, h.hours,
         greatest(h.month, e.join_date) AS first_day,
         least(last_day(h.month), coalesce(e.depart_date, last_day(h.month))) AS last_day_in
  FROM h JOIN employees e ON e.eid = h.eid AND e.category = 'instructor'),
y AS (
  SELECT x.*,
         CAST(7 * (SELECT count(*) FROM generate_series(x.first_day, x.last_day_in, INTERVAL 1 DAY) g(d)
                   WHERE isodow(g.d) <= 5) AS INTEGER) AS available_hours
  FROM x)
SELECT eid, name, salary_type, month, hours, available_hours,
       CASE WHEN available_hours > 0 THEN CAST(hours AS DOUBLE) / available_hours END AS utilisation
FROM y
"""

ROOM_UTILISATION = f"""
WITH {LEDGER_CTES},
u AS (
  SELECT s.rid, r.location, CAST(date_trunc('month', s.date) AS DATE) AS month,
         CAST(count(*) AS BIGINT) AS sessions,
         CAST(sum(s.end_time - s.start_time) AS DECIMAL(10,2)) AS session_hours,
         CAST(sum(r.seating_capacity) AS BIGINT) AS seats_offered,
         CAST(sum(coalesce(o.students, 0)) AS BIGINT) AS seats_filled
  FROM sessions s
  LEFT JOIN occupancy o ON o.course_id = s.course_id AND o.launch_date = s.launch_date
                       AND o.sid = s.sid
  JOIN rooms r ON r.rid = s.rid
  GROUP BY ALL),
v AS (
  SELECT u.*,
         CAST(7 * (SELECT count(*) FROM generate_series(u.month, last_day(u.month), INTERVAL 1 DAY) g(d)
                   WHERE isodow(g.d) <= 5) AS INTEGER) AS available_hours
  FROM u)
SELECT rid, location, month, sessions, session_hours, available_hours,
       CAST(session_hours AS DOUBLE) / available_hours AS hour_utilisation,
       seats_offered, seats_filled,
       CASE WHEN seats_offered > 0 THEN CAST(seats_filled AS DOUBLE) / seats_offered END
         AS seat_fill_rate
FROM v
"""
