"""Reference SQL (DuckDB dialect) for the matching of cancellations to bookings."""

from seatwise.operators.ledger_sql import LEDGER_CTES

MATCH_CANCELLATIONS = f"""
WITH {LEDGER_CTES.strip().rstrip(',')},
booked AS (
  SELECT *, row_number() OVER (PARTITION BY cust_id, course_id, launch_date, sid, kind
                               ORDER BY date, recorded_at, card_number, package_id NULLS FIRST, buy_date NULLS FIRST) AS nth
  FROM ledger_x WHERE kind <> 'cancel'
),
ended AS (
  SELECT *, row_number() OVER (PARTITION BY cust_id, course_id, launch_date, sid, paid_by
                               ORDER BY date, recorded_at, refund_amt) AS nth
  FROM (SELECT *, CASE WHEN coalesce(package_credit, 0) = 0 THEN 'register' WHEN package_credit = 1 THEN 'redeem' END AS paid_by
        FROM ledger_x WHERE kind = 'cancel')
)
SELECT e.cust_id, e.course_id, e.launch_date, e.sid, e.paid_by AS kind, e.date AS cancelled_on, e.recorded_at,
       b.date AS booked_on, b.card_number, b.package_id, b.buy_date,
       date_diff('day', b.date, e.date) AS days_stood, date_diff('day', e.date, s.date) AS days_before
FROM ended e
LEFT JOIN booked b ON b.cust_id = e.cust_id AND b.course_id = e.course_id AND b.launch_date = e.launch_date
  AND b.sid = e.sid AND b.kind = e.paid_by AND b.nth = e.nth
LEFT JOIN (SELECT DISTINCT ON (course_id, launch_date, sid) * FROM sessions) s
  ON s.course_id = e.course_id AND s.launch_date = e.launch_date AND s.sid = e.sid
"""
