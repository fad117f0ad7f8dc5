"""Reference SQL (DuckDB dialect) for ``cards.py``, at the default dates."""

CUSTOMER_CARDS = """
SELECT cc.cust_id, cc.number AS card_number
FROM credit_cards cc
WHERE cc.cust_id IS NOT NULL AND cc.cust_id IN (SELECT cust_id FROM customers)
"""

CURRENT_CARD = """
SELECT cust_id, number AS card_number
FROM (SELECT *, row_number() OVER (PARTITION BY cust_id
                                   ORDER BY from_date DESC, number DESC) AS rn
      FROM credit_cards
      WHERE cust_id IS NOT NULL AND expiry_date >= DATE '2021-06-15')
WHERE rn = 1
"""
