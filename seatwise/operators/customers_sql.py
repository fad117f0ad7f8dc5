"""DuckDB SQL stating which customers are merged, and which are forgotten."""

from seatwise.operators.customers import WHITE_SPACE


def _same(column: str) -> str:
    return f"replace(upper(trim({column}, '{WHITE_SPACE}')), 'ß', 'SS')"


MERGE_DUPLICATE_CUSTOMERS = f"""
WITH p AS (SELECT cust_id, {_same('name')} AS n, {_same('email')} AS e, {_same('address')} AS a FROM customers),
k AS (SELECT cust_id, min(cust_id) OVER (PARTITION BY n, e, a) AS kept_cust_id FROM p WHERE e <> '')
SELECT cust_id, kept_cust_id,
       (SELECT count(*) FROM credit_cards c WHERE c.cust_id = k.cust_id) AS cards_moved,
       (SELECT count(*) FROM cancels c WHERE c.cust_id = k.cust_id) AS cancels_moved
FROM k WHERE cust_id <> kept_cust_id
"""

FORGET_CUSTOMERS = """
WITH own AS (SELECT cust_id, number, from_date FROM credit_cards),
seen AS (SELECT cust_id, date FROM cancels
         UNION ALL SELECT cust_id, from_date FROM own
         UNION ALL SELECT cust_id, r.date FROM registrations r JOIN own ON number = card_number
         UNION ALL SELECT cust_id, b.date FROM buys b JOIN own ON number = card_number)
SELECT cust_id,
       (SELECT count(*) FROM own WHERE own.cust_id = c.cust_id) AS cards,
       (SELECT count(*) FROM registrations JOIN own ON number = card_number WHERE own.cust_id = c.cust_id) AS bookings,
       (SELECT count(*) FROM buys JOIN own ON number = card_number WHERE own.cust_id = c.cust_id) AS purchases
FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM seen WHERE seen.cust_id = c.cust_id AND seen.date >= DATE '2019-06-15')
"""
