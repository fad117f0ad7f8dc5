"""Reference SQL (DuckDB dialect) for ``packages.py``, at the default dates."""

from seatwise.operators.ledger_sql import LEDGER_CTES

GET_AVAILABLE_COURSE_PACKAGES = """
SELECT package_id, name, num_free_registrations, sale_end_date, price
FROM course_packages
WHERE sale_start_date <= DATE '2021-06-15' AND DATE '2021-06-15' <= sale_end_date
"""

# Latest purchase per customer and its status, as CTEs after the ledger's.
STATUS_CTES = f"""{LEDGER_CTES},
owners AS (SELECT number AS card_number, cust_id FROM credit_cards WHERE cust_id IS NOT NULL),
p AS (SELECT o.cust_id, b.package_id, b.card_number, b.date AS buy_date,
             b.num_remaining_redemptions
      FROM (SELECT DISTINCT * FROM buys) b JOIN owners o ON o.card_number = b.card_number
      WHERE b.date <= DATE '2021-06-15'),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cust_id
                                 ORDER BY buy_date DESC, package_id DESC, card_number DESC) AS rn
                          FROM p) WHERE rn = 1),
sd AS (SELECT DISTINCT course_id, launch_date, sid, date AS session_date FROM sessions),
rs AS (SELECT l.package_id, l.card_number, l.buy_date, max(sd.session_date) AS last_session
       FROM live_x l JOIN sd USING (course_id, launch_date, sid)
       WHERE l.kind = 'redeem' GROUP BY ALL),
st AS (SELECT latest.*,
              CASE WHEN num_remaining_redemptions > 0 THEN 'active'
                   WHEN rs.last_session >= DATE '2021-06-15' + 7 THEN 'partially active'
                   ELSE 'inactive' END AS status
       FROM latest LEFT JOIN rs USING (package_id, card_number, buy_date))
"""

PACKAGE_STATUS = f"""
WITH {STATUS_CTES}
SELECT cust_id, package_id, card_number, buy_date, status FROM st
"""

GET_MY_COURSE_PACKAGE = f"""
WITH {STATUS_CTES},
items AS (
  SELECT l.package_id, l.card_number, l.buy_date,
         list(struct_pack(course_name := c.title, session_date := s.date,
                          session_start_hour := s.start_time)
              ORDER BY s.date, s.start_time, c.title) AS redeemed_sessions
  FROM live_x l
  JOIN (SELECT DISTINCT ON (course_id, launch_date, sid) course_id, launch_date, sid, date, start_time
        FROM sessions) s USING (course_id, launch_date, sid)
  LEFT JOIN courses c ON c.course_id = l.course_id
  WHERE l.kind = 'redeem' GROUP BY ALL)
SELECT st.cust_id, cp.name, st.buy_date AS purchase_date, cp.price, cp.num_free_registrations,
       st.num_remaining_redemptions, items.redeemed_sessions
FROM st
LEFT JOIN items USING (package_id, card_number, buy_date)
LEFT JOIN course_packages cp USING (package_id)
WHERE st.status IN ('active', 'partially active')
"""

# Balances derived from facts; a credited cancellation goes to the
# customer's latest purchase on or before it (brute force over all pairs).
BALANCE_CTES = """
b AS (SELECT DISTINCT * FROM buys),
owners AS (SELECT number AS card_number, cust_id FROM credit_cards WHERE cust_id IS NOT NULL),
p AS (SELECT o.cust_id, b.package_id, b.card_number, b.date AS buy_date
      FROM b JOIN owners o USING (card_number)),
sd AS (SELECT DISTINCT course_id, launch_date, sid, date AS session_date FROM sessions),
early AS (SELECT row_number() OVER () AS cid, c.cust_id, c.date
          FROM (SELECT DISTINCT * FROM cancels) c JOIN sd USING (course_id, launch_date, sid)
          WHERE c.package_credit = 1 AND sd.session_date >= c.date + 7),
matched AS (SELECT e.cid, e.date AS cancel_date, p.package_id, p.card_number, p.buy_date,
                   row_number() OVER (PARTITION BY e.cid ORDER BY p.buy_date DESC,
                                      p.package_id DESC, p.card_number DESC) AS rn
            FROM early e JOIN p ON p.cust_id = e.cust_id AND p.buy_date <= e.date),
returned AS (SELECT package_id, card_number, buy_date, count(*) AS n
             FROM matched WHERE rn = 1 GROUP BY ALL),
redeemed AS (SELECT package_id, card_number, buy_date, count(*) AS n
             FROM (SELECT DISTINCT * FROM registrations) WHERE payment_method = 1 GROUP BY ALL),
balance AS (
  SELECT b.package_id, b.card_number, b.date AS buy_date,
         CAST(coalesce(cp.num_free_registrations, 0) - coalesce(rd.n, 0) + coalesce(rt.n, 0)
              AS BIGINT) AS remaining,
         b.num_remaining_redemptions AS stored
  FROM b
  LEFT JOIN course_packages cp ON cp.package_id = b.package_id
  LEFT JOIN redeemed rd ON rd.package_id = b.package_id AND rd.card_number = b.card_number
                        AND rd.buy_date = b.date
  LEFT JOIN returned rt ON rt.package_id = b.package_id AND rt.card_number = b.card_number
                        AND rt.buy_date = b.date)
"""

PACKAGE_BALANCE = f"WITH {BALANCE_CTES} SELECT * FROM balance"

RECONCILE_PACKAGE_BALANCE = f"""
WITH {BALANCE_CTES}
SELECT package_id, card_number, buy_date, stored AS old_balance,
       CAST(greatest(remaining, 0) AS INTEGER) AS new_balance
FROM balance WHERE stored IS NULL OR stored <> greatest(remaining, 0)
"""

TOP_PACKAGES = """
WITH sold AS (SELECT package_id, count(*) AS n FROM buys GROUP BY 1),
c AS (SELECT cp.*, CAST(coalesce(sold.n, 0) AS BIGINT) AS num_sold
      FROM course_packages cp LEFT JOIN sold USING (package_id)
      WHERE year(sale_start_date) = 2021)
SELECT package_id, num_free_registrations, price, sale_start_date, sale_end_date, num_sold
FROM (SELECT *, rank() OVER (ORDER BY num_sold DESC) AS r FROM c) WHERE r <= 5
"""

TOP_PACKAGES_CUMULATIVE = """
WITH sold AS (SELECT package_id, CAST(count(*) AS BIGINT) AS num_sold
              FROM buys WHERE year(date) = 2021 GROUP BY 1),
c AS (SELECT cp.package_id, num_free_registrations, price, sale_start_date, sale_end_date, num_sold
      FROM course_packages cp JOIN sold USING (package_id)),
o AS (SELECT *, coalesce(sum(num_sold) OVER (ORDER BY num_sold DESC, price DESC, package_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
      FROM c)
SELECT package_id, num_free_registrations, price, sale_start_date, sale_end_date, num_sold
FROM o WHERE before < 5
"""
