"""DuckDB SQL stating which courses are recommended, at the default date."""

from seatwise.operators.ledger_sql import LEDGER_CTES
from seatwise.operators.offerings_sql import GET_AVAILABLE_COURSE_OFFERINGS

RECOMMEND_COURSES = f"""
WITH {LEDGER_CTES},
tk AS (SELECT DISTINCT cust_id, course_id FROM ledger WHERE kind <> 'cancel' AND date <= DATE '2021-06-15'),
cand AS (SELECT DISTINCT course_id FROM ({GET_AVAILABLE_COURSE_OFFERINGS})),
n AS (SELECT course_id, count(*) AS n FROM tk GROUP BY 1),
pairs AS (SELECT a.course_id, b.course_id AS other, count(*) AS both_n
          FROM tk a JOIN tk b ON a.cust_id = b.cust_id AND a.course_id <> b.course_id
          WHERE b.course_id IN (SELECT course_id FROM cand) GROUP BY ALL),
sim AS (SELECT p.course_id, p.other, (1000000 * both_n) // (x.n + y.n - both_n) AS s
        FROM pairs p JOIN n x ON x.course_id = p.course_id JOIN n y ON y.course_id = p.other),
nb AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY course_id ORDER BY s DESC, other) AS r
                      FROM sim WHERE s > 0) WHERE r <= 20),
sc AS (SELECT tk.cust_id, nb.other AS course_id, sum(nb.s) AS score FROM tk JOIN nb ON nb.course_id = tk.course_id
       WHERE NOT EXISTS (SELECT 1 FROM tk h WHERE h.cust_id = tk.cust_id AND h.course_id = nb.other) GROUP BY ALL)
SELECT cust_id, place, course_id, score
FROM (SELECT *, row_number() OVER (PARTITION BY cust_id ORDER BY score DESC, course_id) AS place FROM sc) WHERE place <= 5
"""
