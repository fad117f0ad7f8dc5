"""DuckDB SQL stating what the monthly money figures return, at the default date."""

from seatwise.operators.ledger_sql import LEDGER_CTES
from seatwise.operators.packages_sql import BALANCE_CTES

PACKAGE_REVENUE = f"""
WITH {BALANCE_CTES},
bb AS (SELECT package_id, card_number, date AS buy_date FROM b WHERE date <= DATE '2021-06-30'),
moves AS (
  SELECT package_id, buy_date AS date, 1 AS bought, 0 AS used, 0 AS back FROM bb
  UNION ALL
  SELECT bb.package_id, r.date, 0, 1, 0 FROM (SELECT DISTINCT * FROM registrations) r
  JOIN bb ON bb.package_id = r.package_id AND bb.card_number = r.card_number AND bb.buy_date = r.buy_date
  WHERE r.payment_method = 1 AND r.date <= DATE '2021-06-30'
  UNION ALL
  SELECT bb.package_id, m.cancel_date, 0, 0, 1 FROM matched m
  JOIN bb ON bb.package_id = m.package_id AND bb.card_number = m.card_number AND bb.buy_date = m.buy_date
  WHERE m.rn = 1 AND m.cancel_date <= DATE '2021-06-30'),
mm AS (SELECT package_id, CAST(date_trunc('month', date) AS DATE) AS month, sum(bought) AS bought,
              sum(used) AS redeemed, sum(back) AS returned FROM moves GROUP BY ALL),
sp AS (SELECT package_id, CAST(unnest(generate_series(min(month), DATE '2021-06-01', INTERVAL 1 MONTH)) AS DATE) AS month
       FROM mm GROUP BY package_id),
j AS (SELECT sp.package_id, sp.month, cp.price, cp.num_free_registrations AS n,
             coalesce(mm.bought, 0) * cp.num_free_registrations AS sold,
             coalesce(mm.redeemed, 0) AS redeemed, coalesce(mm.returned, 0) AS returned
      FROM sp JOIN course_packages cp ON cp.package_id = sp.package_id
      LEFT JOIN mm ON mm.package_id = sp.package_id AND mm.month = sp.month),
c AS (SELECT *, sum(sold - redeemed + returned) OVER (PARTITION BY package_id ORDER BY month) AS closing FROM j)
SELECT package_id, month, closing - sold + redeemed - returned AS opening, sold, redeemed, returned, closing,
       CASE WHEN n > 0 THEN round(CAST((redeemed - returned) * price AS DOUBLE) / n + sign(redeemed - returned) * 1e-7, 2)
            ELSE 0 END AS earned_value,
       CASE WHEN n > 0 THEN round(CAST(closing * price AS DOUBLE) / n + sign(closing) * 1e-7, 2) ELSE 0 END AS owed_value
FROM c
"""

FEE_RESTATEMENT = f"""
WITH {LEDGER_CTES},
o AS (SELECT DISTINCT ON (course_id, launch_date) course_id, launch_date, fees FROM offerings),
ev AS (SELECT CAST(date_trunc('month', l.date) AS DATE) AS month, CAST(date_trunc('month', l.recorded_at) AS DATE) AS seen,
              CASE WHEN l.kind = 'register' THEN coalesce(o.fees, 0) ELSE 0 END AS paid,
              CASE WHEN l.kind = 'cancel' AND coalesce(l.package_credit, 0) = 0 THEN l.refund_amt ELSE 0 END AS refunded
       FROM ledger_x l LEFT JOIN o ON o.course_id = l.course_id AND o.launch_date = l.launch_date),
s AS (SELECT month, seen, sum(paid) AS paid, sum(refunded) AS refunded FROM ev GROUP BY ALL),
sp AS (SELECT month, CAST(unnest(generate_series(month, greatest(month, (SELECT max(seen) FROM s)), INTERVAL 1 MONTH)) AS DATE)
              AS known_month FROM (SELECT DISTINCT month FROM s)),
r AS (SELECT sp.month, sp.known_month, coalesce(sum(s.paid), 0) AS paid_fees, coalesce(sum(s.refunded), 0) AS refunded_fees
      FROM sp LEFT JOIN s ON s.month = sp.month AND s.seen <= sp.known_month GROUP BY ALL)
SELECT r.month, r.known_month, r.paid_fees, r.refunded_fees,
       (r.paid_fees - r.refunded_fees) - (f.paid_fees - f.refunded_fees) AS late_change
FROM r JOIN r f ON f.month = r.month AND f.known_month = r.month
"""
