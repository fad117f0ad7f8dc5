"""Reference SQL (DuckDB dialect) for the ledger family, over the raw tables.

Each constant states, as plain SQL, what the matching Spark operator in
``ledger.py`` returns; tests run both and compare the rows.
"""

# Common table expressions: the ledger with arrival time and raw
# package_credit (ledger_x), and the published ledger columns (ledger).
LEDGER_CTES = """
ledger_x AS (
  SELECT o.cust_id, r.card_number, r.course_id, r.launch_date, r.sid, r.date,
         CASE WHEN r.payment_method = 0 THEN 'register' ELSE 'redeem' END AS kind,
         1 AS delta,
         CASE WHEN r.payment_method = 1 THEN r.package_id END AS package_id,
         CASE WHEN r.payment_method = 1 THEN r.buy_date END AS buy_date,
         CAST(NULL AS DECIMAL(10,2)) AS refund_amt,
         CAST(NULL AS INTEGER) AS package_credit, r.recorded_at
  FROM (SELECT DISTINCT * FROM registrations) r
  JOIN credit_cards o ON o.number = r.card_number AND o.cust_id IS NOT NULL
  WHERE r.payment_method IN (0, 1)
  UNION ALL
  SELECT cust_id, NULL, course_id, launch_date, sid, date, 'cancel', -1, NULL, NULL,
         CAST(COALESCE(refund_amt, 0) AS DECIMAL(10,2)), package_credit, recorded_at
  FROM (SELECT DISTINCT * FROM cancels) c
),
ledger AS (
  SELECT cust_id, card_number, course_id, launch_date, sid, date, kind, delta,
         package_id, buy_date, refund_amt
  FROM ledger_x
),
occupancy AS (
  SELECT s.course_id, s.launch_date, s.sid, CAST(COALESCE(l.students, 0) AS BIGINT) AS students
  FROM sessions s
  LEFT JOIN (SELECT course_id, launch_date, sid, sum(delta) AS students
             FROM ledger GROUP BY ALL) l
    USING (course_id, launch_date, sid)
),
live_x AS (
  SELECT b.*
  FROM (SELECT *,
               row_number() OVER w AS newest,
               count(*) OVER (PARTITION BY cust_id, course_id, launch_date, sid, kind) AS booked
        FROM ledger_x WHERE kind IN ('register', 'redeem')
        WINDOW w AS (PARTITION BY cust_id, course_id, launch_date, sid, kind
                     ORDER BY date DESC, recorded_at DESC, package_id DESC NULLS LAST,
                              buy_date DESC NULLS LAST, card_number DESC)) b
  LEFT JOIN (SELECT cust_id, course_id, launch_date, sid,
                    CASE WHEN COALESCE(package_credit, 0) = 0 THEN 'register'
                         WHEN package_credit = 1 THEN 'redeem' END AS kind,
                    count(*) AS cancelled
             FROM ledger_x WHERE kind = 'cancel' GROUP BY ALL) c
    USING (cust_id, course_id, launch_date, sid, kind)
  WHERE b.newest <= b.booked - COALESCE(c.cancelled, 0)
)
"""

BOOKING_LEDGER = f"WITH {LEDGER_CTES} SELECT * FROM ledger"

SESSION_OCCUPANCY = f"WITH {LEDGER_CTES} SELECT * FROM occupancy"

CUSTOMER_NET_BOOKINGS = f"""
WITH {LEDGER_CTES}
SELECT cust_id, course_id, launch_date, CAST(sum(delta) AS BIGINT) AS net
FROM ledger GROUP BY ALL
"""

LIVE_BOOKINGS = f"""
WITH {LEDGER_CTES}
SELECT cust_id, course_id, launch_date, sid, date, kind, package_id, buy_date FROM live_x
"""
