"""DuckDB SQL stating what the retention report returns."""

from seatwise.operators.ledger_sql import LEDGER_CTES

CUSTOMER_RETENTION = f"""
WITH {LEDGER_CTES},
fe AS (SELECT DISTINCT ON (course_id, launch_date) course_id, launch_date, fees FROM offerings),
ev AS (SELECT l.cust_id, CAST(date_trunc('month', l.date) AS DATE) AS m, l.kind,
              CASE WHEN l.kind = 'register' THEN coalesce(fe.fees, 0)
                   WHEN l.kind = 'cancel' THEN -l.refund_amt ELSE 0 END AS amount
       FROM ledger l LEFT JOIN fe ON fe.course_id = l.course_id AND fe.launch_date = l.launch_date
       WHERE l.date <= DATE '2021-06-30'),
co AS (SELECT cust_id, min(m) AS cohort FROM ev WHERE kind <> 'cancel' GROUP BY cust_id),
sz AS (SELECT cohort, count(*) AS customers FROM co GROUP BY cohort),
sp AS (SELECT cohort, customers,
              CAST(unnest(range(0, datediff('month', cohort, DATE '2021-06-01') + 1)) AS INTEGER) AS months_since
       FROM sz),
ac AS (SELECT co.cohort, datediff('month', co.cohort, ev.m) AS k,
              count(DISTINCT CASE WHEN kind <> 'cancel' THEN ev.cust_id END) AS active, sum(amount) AS net
       FROM ev JOIN co ON co.cust_id = ev.cust_id WHERE ev.m >= co.cohort GROUP BY ALL)
SELECT sp.cohort, sp.months_since, sp.customers, coalesce(ac.active, 0) AS active,
       CAST(coalesce(ac.net, 0) AS DECIMAL(20,2)) AS net_fees
FROM sp LEFT JOIN ac ON ac.cohort = sp.cohort AND ac.k = sp.months_since
"""
