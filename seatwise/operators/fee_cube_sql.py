"""Reference SQL (DuckDB dialect) for the fee cube: each level is summed on its own."""

from seatwise.operators.ledger_sql import LEDGER_CTES

_LEVELS = [("area", "eid", "area"), ("manager", "eid", "NULL"), ("company", "NULL", "NULL")]
_SUMS = ", ".join(f"CAST(sum({c}) AS DECIMAL(20,2)) AS {c}" for c in ("card_fees", "refunds", "redemption_value"))

FEE_CUBE = f"""
WITH {LEDGER_CTES},
amounts AS (
  SELECT l.course_id, date_trunc('month', l.date) AS month, CASE WHEN l.kind = 'register' THEN o.fees ELSE 0 END AS card_fees,
         CASE WHEN l.kind = 'cancel' THEN l.refund_amt ELSE 0 END AS refunds, 0 AS redemption_value
  FROM ledger l JOIN offerings o ON o.course_id = l.course_id AND o.launch_date = l.launch_date WHERE l.kind <> 'redeem'
  UNION ALL
  SELECT l.course_id, date_trunc('month', l.date), 0, 0,
         CASE WHEN p.num_free_registrations > 0 THEN (CAST(p.price * 100 AS BIGINT) + 50 * p.num_free_registrations)
                                                     // (100 * p.num_free_registrations) ELSE 0 END
  FROM live_x l JOIN offerings o ON o.course_id = l.course_id AND o.launch_date = l.launch_date
  LEFT JOIN course_packages p ON p.package_id = l.package_id WHERE l.kind = 'redeem'
),
placed AS (
  SELECT m.*, a.eid, a.name AS area FROM amounts m
  LEFT JOIN courses c ON c.course_id = m.course_id LEFT JOIN course_areas a ON a.name = c.course_area
),
cube AS (
  {" UNION ALL ".join(f"SELECT '{level}' AS level, {eid} AS eid, {area} AS area, {month} AS month, {_SUMS} FROM placed GROUP BY ALL"
                      for level, eid, area in _LEVELS for month in ("month", "NULL"))}
)
SELECT level, eid, area, CAST(month AS DATE) AS month, card_fees, refunds, redemption_value,
       CAST(card_fees - refunds + redemption_value AS DECIMAL(20,2)) AS net_fees
FROM cube WHERE card_fees IS NOT NULL
"""
