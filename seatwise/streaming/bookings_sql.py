"""Reference SQL (DuckDB dialect) for the final results of the streaming jobs."""

from seatwise.operators import audits_sql
from seatwise.operators.ledger_sql import LEDGER_CTES

SESSION_OCCUPANCY_STREAM = f"""
WITH {LEDGER_CTES}
SELECT course_id, launch_date, sid, CAST(sum(delta) AS BIGINT) AS students FROM ledger GROUP BY ALL
"""

MONTHLY_FEES_STREAM = f"""
WITH {LEDGER_CTES},
o AS (SELECT DISTINCT ON (course_id, launch_date) course_id, launch_date, fees FROM offerings)
SELECT CAST(year(l.date) AS INTEGER) AS year, CAST(month(l.date) AS INTEGER) AS month,
       CAST(coalesce(sum(CASE WHEN l.kind = 'register' THEN o.fees END), 0) AS DECIMAL(20,2)) AS paid_fees,
       CAST(coalesce(sum(CASE WHEN l.kind = 'cancel' AND coalesce(l.package_credit, 0) = 0
                              THEN l.refund_amt END), 0) AS DECIMAL(20,2)) AS refunded_fees,
       CAST(sum(CASE WHEN l.kind = 'redeem' THEN 1
                     WHEN l.kind = 'cancel' AND l.package_credit = 1 THEN -1 ELSE 0 END) AS BIGINT)
         AS redemptions
FROM ledger_x l LEFT JOIN o ON o.course_id = l.course_id AND o.launch_date = l.launch_date
GROUP BY ALL
"""

_CANCEL_RULES = f"""
SELECT rule FROM ({audits_sql.AUDIT_CANCELLATIONS}) WHERE rule <> 'nothing to cancel'
"""

_BOOKING_RULES = f"""
SELECT rule FROM ({audits_sql.AUDIT_REGISTRATIONS})
UNION ALL
SELECT rule FROM ({audits_sql.AUDIT_REDEMPTIONS}) WHERE rule <> 'no credit left'
"""

BOOKING_VALIDATION_STREAM = f"""
WITH spine AS (SELECT * FROM (VALUES
    ('registrations', 'card not owned'), ('registrations', 'card expired'),
    ('registrations', 'unknown session'), ('registrations', 'after deadline'),
    ('registrations', 'unknown purchase'),
    ('cancels', 'unknown customer'), ('cancels', 'unknown session'), ('cancels', 'after session')
  ) t(stream, rule)),
found AS (SELECT 'registrations' AS stream, rule, count(*) AS n FROM ({_BOOKING_RULES}) GROUP BY ALL
          UNION ALL
          SELECT 'cancels', rule, count(*) FROM ({_CANCEL_RULES}) GROUP BY ALL)
SELECT spine.stream, spine.rule, CAST(coalesce(found.n, 0) AS BIGINT) AS violations
FROM spine LEFT JOIN found ON found.stream = spine.stream AND found.rule = spine.rule
"""
