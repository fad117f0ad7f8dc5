"""Reference SQL (DuckDB dialect) for ``fees.py``, at the default dates.

Money is rounded with integer cents so that no floating point is involved.
"""

import datetime as dt

from seatwise.functions.calendar import add_months
from seatwise.operators.ledger_sql import LEDGER_CTES

FEE_CTES = f"""{LEDGER_CTES},
card AS (SELECT course_id, launch_date,
                count(*) FILTER (WHERE kind = 'register') AS nb,
                sum(refund_amt) FILTER (WHERE kind = 'cancel') AS refunds
         FROM ledger GROUP BY ALL),
red AS (SELECT l.course_id, l.launch_date,
               sum(CASE WHEN cp.num_free_registrations > 0
                        THEN (CAST(cp.price * 100 AS BIGINT) + 50 * cp.num_free_registrations)
                             // (100 * cp.num_free_registrations)
                        ELSE 0 END) AS val
        FROM live_x l LEFT JOIN course_packages cp ON cp.package_id = l.package_id
        WHERE l.kind = 'redeem' GROUP BY ALL),
nf AS (SELECT o.course_id, o.launch_date, o.end_date,
              CAST(o.fees * coalesce(card.nb, 0) - coalesce(card.refunds, 0) + coalesce(red.val, 0)
                   AS DECIMAL(20,2)) AS net_fees
       FROM offerings o
       LEFT JOIN card ON card.course_id = o.course_id AND card.launch_date = o.launch_date
       LEFT JOIN red ON red.course_id = o.course_id AND red.launch_date = o.launch_date),
cand AS (SELECT a.eid, nf.course_id, nf.launch_date, c.title, nf.net_fees
         FROM nf JOIN courses c ON c.course_id = nf.course_id
         JOIN course_areas a ON a.name = c.course_area
         WHERE year(nf.end_date) = 2021),
top AS (SELECT eid, course_id, launch_date, title, net_fees
        FROM (SELECT *, max(net_fees) OVER (PARTITION BY eid) AS best FROM cand)
        WHERE net_fees = best)
"""

OFFERING_NET_FEES = f"WITH {FEE_CTES} SELECT course_id, launch_date, net_fees FROM nf"

MANAGER_TOTAL_FEES = f"""
WITH {FEE_CTES}
SELECT m.eid, CAST(coalesce(sum(cand.net_fees), 0) AS DECIMAL(20,2)) AS total
FROM (SELECT DISTINCT eid FROM course_areas) m LEFT JOIN cand ON cand.eid = m.eid
GROUP BY m.eid
"""

MANAGER_TOP_OFFERINGS = f"WITH {FEE_CTES} SELECT * FROM top"

VIEW_MANAGER_REPORT = f"""
WITH {FEE_CTES}
SELECT e.eid, e.name AS m_name,
       CAST((SELECT count(*) FROM course_areas a WHERE a.eid = e.eid) AS BIGINT) AS num_course_areas,
       CAST((SELECT count(*) FROM offerings o JOIN courses c ON c.course_id = o.course_id
             JOIN course_areas a ON a.name = c.course_area
             WHERE a.eid = e.eid AND year(o.end_date) = 2021) AS BIGINT) AS num_course_offering,
       CAST(coalesce((SELECT sum(net_fees) FROM cand WHERE cand.eid = e.eid), 0) AS DECIMAL(20,2))
         AS total_registration_fee,
       coalesce((SELECT list(title ORDER BY title) FROM top WHERE top.eid = e.eid),
                CAST([] AS VARCHAR[])) AS course_title
FROM employees e WHERE e.category = 'manager'
"""


def summary_sql(as_of: dt.date, n: int) -> str:
    """The monthly summary for the n months up to the month of ``as_of``."""
    first = add_months(as_of.replace(day=1), 1 - n)
    after = add_months(as_of.replace(day=1), 1)
    return f"""
WITH {LEDGER_CTES},
months AS (SELECT CAST(m AS DATE) AS ms
           FROM range(DATE '{first}', DATE '{after}', INTERVAL 1 MONTH) t(m)),
pay AS (
  SELECT m.ms, e.salary_type, e.salary, day(last_day(m.ms)) AS dim,
         CAST(least(coalesce(e.depart_date, last_day(m.ms)), last_day(m.ms))
              - greatest(e.join_date, m.ms) + 1 AS INTEGER) AS days,
         CAST(coalesce((SELECT sum(s.end_time - s.start_time) FROM sessions s
                        WHERE s.eid = e.eid AND s.date BETWEEN m.ms AND last_day(m.ms)), 0)
              AS DECIMAL(8,2)) AS hrs
  FROM employees e CROSS JOIN months m
  WHERE e.join_date <= last_day(m.ms) AND (e.depart_date IS NULL OR e.depart_date >= m.ms)),
sal AS (SELECT ms, sum(CASE WHEN salary_type = 'monthly'
                            THEN CAST((CAST(salary * 100 AS BIGINT) * days) // dim AS DECIMAL(18,0)) * 0.01
                            WHEN salary_type = 'hourly'
                            THEN floor(salary * hrs * 100) * 0.01 END) AS s
        FROM pay GROUP BY ms),
f AS (SELECT CAST(date_trunc('month', l.date) AS DATE) AS ms,
             sum(CASE WHEN l.kind = 'register' THEN coalesce(o.fees, 0) ELSE 0 END) AS paid,
             sum(CASE WHEN l.kind = 'cancel' AND coalesce(l.package_credit, 0) = 0
                      THEN l.refund_amt ELSE 0 END) AS refunded,
             sum(CASE WHEN l.kind = 'redeem' THEN 1
                      WHEN l.kind = 'cancel' AND l.package_credit = 1 THEN -1 ELSE 0 END) AS redeemed
      FROM ledger_x l
      LEFT JOIN (SELECT DISTINCT ON (course_id, launch_date) course_id, launch_date, fees
                 FROM offerings) o
        ON l.kind = 'register' AND o.course_id = l.course_id AND o.launch_date = l.launch_date
      WHERE l.date BETWEEN DATE '{first}' AND DATE '{as_of}' GROUP BY 1),
b AS (SELECT CAST(date_trunc('month', date) AS DATE) AS ms, count(*) AS sold FROM buys
      WHERE date BETWEEN DATE '{first}' AND DATE '{as_of}' GROUP BY 1)
SELECT CAST(month(m.ms) AS INTEGER) AS month, CAST(year(m.ms) AS INTEGER) AS year,
       CAST(coalesce(sal.s, 0) AS DECIMAL(20,2)) AS total_salaries,
       CAST(coalesce(b.sold, 0) AS BIGINT) AS total_sold_packages,
       CAST(coalesce(f.paid, 0) AS DECIMAL(20,2)) AS total_paid_fees,
       CAST(coalesce(f.refunded, 0) AS DECIMAL(20,2)) AS total_refunded_fees,
       CAST(coalesce(f.redeemed, 0) AS BIGINT) AS total_redemptions
FROM months m
LEFT JOIN sal ON sal.ms = m.ms LEFT JOIN f ON f.ms = m.ms LEFT JOIN b ON b.ms = m.ms
"""


VIEW_SUMMARY_REPORT = summary_sql(dt.date(2021, 6, 15), 12)
