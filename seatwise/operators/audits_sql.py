"""Reference SQL (DuckDB dialect) for ``audits.py``, at the default dates.

Written as direct, row-by-row statements of each rule.
"""

from seatwise.operators.ledger_sql import LEDGER_CTES

AUDIT_EMPLOYEE_PAY_ROLE = """
SELECT rule, eid, CAST(NULL AS VARCHAR) AS detail FROM (
  SELECT 'pay type' AS rule, eid FROM employees
  WHERE salary_type IS NULL OR salary_type NOT IN ('monthly', 'hourly')
  UNION ALL
  SELECT 'category', eid FROM employees
  WHERE category IS NULL OR category NOT IN ('manager', 'administrator', 'instructor')
  UNION ALL
  SELECT 'part-timer not instructor', eid FROM employees
  WHERE salary_type = 'hourly' AND (category IS NULL OR category <> 'instructor'))
"""

AUDIT_CUSTOMER_HAS_CARD = """
SELECT cust_id FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM credit_cards cc WHERE cc.cust_id = c.cust_id)
"""

AUDIT_CARD_HAS_OWNER = """
SELECT number AS card_number, cust_id FROM credit_cards cc
WHERE cust_id IS NULL OR NOT EXISTS (SELECT 1 FROM customers c WHERE c.cust_id = cc.cust_id)
"""

AUDIT_CARD_EXPIRY = """
SELECT number AS card_number, from_date, expiry_date FROM credit_cards
WHERE from_date >= expiry_date
"""

AUDIT_INSTRUCTOR_HAS_AREA = """
SELECT eid FROM employees
WHERE category = 'instructor'
  AND (course_areas IS NULL OR len(list_filter(course_areas, lambda x: x IS NOT NULL)) = 0)
"""

AUDIT_OFFERING_HAS_SESSION = """
SELECT course_id, launch_date FROM offerings o
WHERE NOT EXISTS (SELECT 1 FROM sessions s
                  WHERE s.course_id = o.course_id AND s.launch_date = o.launch_date)
"""

AUDIT_AREA_MANAGER_ACTIVE = """
SELECT a.name AS area, a.eid,
       CASE WHEN NOT EXISTS (SELECT 1 FROM employees e WHERE e.eid = a.eid)
            THEN 'unknown manager' ELSE 'departed manager' END AS reason
FROM course_areas a
WHERE NOT EXISTS (SELECT 1 FROM employees e WHERE e.eid = a.eid)
   OR EXISTS (SELECT 1 FROM employees e WHERE e.eid = a.eid AND e.depart_date <= DATE '2021-06-15')
"""

_SESSION_EXISTS = """EXISTS (SELECT 1 FROM sessions s WHERE s.course_id = x.course_id
                    AND s.launch_date = x.launch_date AND s.sid = x.sid)"""
_DEADLINE = """(SELECT max(o.registration_deadline) FROM offerings o
                WHERE o.course_id = x.course_id AND o.launch_date = x.launch_date)"""
_BOOKING_OUT = "rule, card_number, course_id, launch_date, sid, date, recorded_at"

AUDIT_REGISTRATIONS = f"""
WITH x AS (SELECT DISTINCT * FROM registrations WHERE payment_method = 0),
j AS (SELECT x.*, cc.number AS cnum, cc.cust_id, cc.from_date, cc.expiry_date,
             {_SESSION_EXISTS} AS has_session, {_DEADLINE} AS deadline
      FROM x LEFT JOIN credit_cards cc ON cc.number = x.card_number)
SELECT {_BOOKING_OUT} FROM (
  SELECT 'card not owned' AS rule, * FROM j
  WHERE cnum IS NULL OR cust_id IS NULL OR from_date > date
  UNION ALL SELECT 'card expired', * FROM j WHERE expiry_date < date
  UNION ALL SELECT 'unknown session', * FROM j WHERE NOT has_session
  UNION ALL SELECT 'after deadline', * FROM j WHERE date > deadline)
"""

AUDIT_REDEMPTIONS = f"""
WITH r AS (SELECT DISTINCT * FROM registrations WHERE payment_method = 1),
x AS (SELECT r.*, row_number() OVER (PARTITION BY package_id, card_number, buy_date
                                     ORDER BY date, recorded_at, course_id, launch_date, sid) AS nth
      FROM r),
j AS (SELECT x.*,
             EXISTS (SELECT 1 FROM buys b WHERE b.package_id = x.package_id
                     AND b.card_number = x.card_number AND b.date = x.buy_date) AS has_buy,
             {_SESSION_EXISTS} AS has_session, {_DEADLINE} AS deadline,
             (SELECT max(cp.num_free_registrations) FROM course_packages cp
              WHERE cp.package_id = x.package_id) AS credits
      FROM x)
SELECT {_BOOKING_OUT} FROM (
  SELECT 'unknown purchase' AS rule, * FROM j WHERE NOT has_buy
  UNION ALL SELECT 'unknown session', * FROM j WHERE NOT has_session
  UNION ALL SELECT 'after deadline', * FROM j WHERE date > deadline
  UNION ALL SELECT 'no credit left', * FROM j WHERE nth > credits)
"""

AUDIT_CANCELLATIONS = f"""
WITH {LEDGER_CTES},
x AS (SELECT DISTINCT * FROM cancels),
j AS (SELECT x.*,
             EXISTS (SELECT 1 FROM customers cu WHERE cu.cust_id = x.cust_id) AS has_cust,
             {_SESSION_EXISTS} AS has_session,
             (SELECT min(s.date) FROM sessions s WHERE s.course_id = x.course_id
              AND s.launch_date = x.launch_date AND s.sid = x.sid) AS sdate,
             (SELECT count(*) FROM ledger l WHERE l.kind <> 'cancel' AND l.cust_id = x.cust_id
              AND l.course_id = x.course_id AND l.launch_date = x.launch_date AND l.sid = x.sid
              AND l.date <= x.date) AS nb,
             (SELECT count(*) FROM x c2 WHERE c2.cust_id = x.cust_id AND c2.course_id = x.course_id
              AND c2.launch_date = x.launch_date AND c2.sid = x.sid AND c2.date <= x.date) AS nc
      FROM x)
SELECT rule, cust_id, course_id, launch_date, sid, date, recorded_at FROM (
  SELECT 'unknown customer' AS rule, * FROM j WHERE NOT has_cust
  UNION ALL SELECT 'unknown session', * FROM j WHERE NOT has_session
  UNION ALL SELECT 'after session', * FROM j WHERE date > sdate
  UNION ALL SELECT 'nothing to cancel', * FROM j WHERE nb < nc)
"""

_BEFORE = """(a.course_id < b.course_id OR (a.course_id = b.course_id AND
              (a.launch_date < b.launch_date OR (a.launch_date = b.launch_date AND a.sid < b.sid))))"""

AUDIT_ROOM_OVERLAP = f"""
WITH s AS (SELECT DISTINCT * FROM sessions)
SELECT DISTINCT a.rid, a.date, a.course_id AS a_course_id, a.launch_date AS a_launch_date,
       a.sid AS a_sid, b.course_id AS b_course_id, b.launch_date AS b_launch_date, b.sid AS b_sid
FROM s a JOIN s b ON a.rid = b.rid AND a.date = b.date AND {_BEFORE}
WHERE a.start_time < b.end_time AND b.start_time < a.end_time
"""

AUDIT_OFFERING_OVERLAP = """
WITH s AS (SELECT DISTINCT * FROM sessions)
SELECT DISTINCT a.course_id, a.launch_date, a.date, a.sid AS a_sid, b.sid AS b_sid
FROM s a JOIN s b ON a.course_id = b.course_id AND a.launch_date = b.launch_date
                 AND a.date = b.date AND a.sid < b.sid
WHERE a.start_time < b.end_time AND b.start_time < a.end_time
"""

AUDIT_SESSION_CALENDAR = """
SELECT DISTINCT * FROM (
  SELECT 'unknown room' AS rule, course_id, launch_date, sid FROM sessions s
  WHERE NOT EXISTS (SELECT 1 FROM rooms r WHERE r.rid = s.rid)
  UNION ALL
  SELECT 'not a teaching day', course_id, launch_date, sid FROM sessions WHERE isodow(date) >= 6
  UNION ALL
  SELECT 'outside teaching block', course_id, launch_date, sid FROM sessions
  WHERE NOT (start_time < end_time AND ((start_time >= 9 AND end_time <= 12)
                                        OR (start_time >= 14 AND end_time <= 18))))
"""

AUDIT_SESSION_INSTRUCTOR = """
WITH s AS (SELECT DISTINCT * FROM sessions),
mh AS (SELECT eid, date_trunc('month', date) AS m, sum(end_time - start_time) AS hours
       FROM sessions GROUP BY ALL),
j AS (SELECT s.*, e.eid AS e_eid, e.category, e.course_areas, e.depart_date, e.salary_type,
             c.course_area, mh.hours
      FROM s LEFT JOIN employees e ON e.eid = s.eid
      LEFT JOIN courses c ON c.course_id = s.course_id
      LEFT JOIN mh ON mh.eid = s.eid AND mh.m = date_trunc('month', s.date))
SELECT DISTINCT * FROM (
  SELECT 'not specialist' AS rule, course_id, launch_date, sid, eid FROM j
  WHERE NOT coalesce(e_eid IS NOT NULL AND category = 'instructor'
                     AND list_contains(course_areas, course_area), false)
  UNION ALL
  SELECT 'departed', course_id, launch_date, sid, eid FROM j WHERE depart_date < date
  UNION ALL
  SELECT 'no break', course_id, launch_date, sid, eid FROM j
  WHERE EXISTS (SELECT 1 FROM s o WHERE o.eid = j.eid AND o.date = j.date
                AND NOT (o.course_id = j.course_id AND o.launch_date = j.launch_date AND o.sid = j.sid)
                AND o.start_time < j.end_time + 1 AND o.end_time > j.start_time - 1)
  UNION ALL
  SELECT 'over monthly cap', course_id, launch_date, sid, eid FROM j
  WHERE salary_type = 'hourly' AND hours > 30)
"""

AUDIT_DUPLICATE_ENROLMENT = f"""
WITH {LEDGER_CTES},
d AS (SELECT cust_id, course_id, date, sum(delta) AS dd FROM ledger GROUP BY ALL),
r AS (SELECT *, sum(dd) OVER (PARTITION BY cust_id, course_id ORDER BY date
                              ROWS UNBOUNDED PRECEDING) AS net FROM d)
SELECT cust_id, course_id, min(date) FILTER (WHERE net > 1) AS first_date,
       CAST(max(net) AS BIGINT) AS max_net
FROM r GROUP BY cust_id, course_id
HAVING min(date) FILTER (WHERE net > 1) IS NOT NULL
"""

AUDIT_OVERBOOKING = f"""
WITH {LEDGER_CTES},
d AS (SELECT course_id, launch_date, sid, date, sum(delta) AS dd FROM ledger GROUP BY ALL),
r AS (SELECT *, sum(dd) OVER (PARTITION BY course_id, launch_date, sid ORDER BY date
                              ROWS UNBOUNDED PRECEDING) AS net FROM d),
sr AS (SELECT DISTINCT ON (course_id, launch_date, sid) course_id, launch_date, sid, rid
       FROM sessions),
j AS (SELECT r.*, rm.seating_capacity AS capacity FROM r
      JOIN sr USING (course_id, launch_date, sid) JOIN rooms rm ON rm.rid = sr.rid)
SELECT course_id, launch_date, sid, min(date) FILTER (WHERE net > capacity) AS first_date,
       CAST(max(net) AS BIGINT) AS max_students, capacity
FROM j GROUP BY course_id, launch_date, sid, capacity
HAVING min(date) FILTER (WHERE net > capacity) IS NOT NULL
"""

AUDIT_PURCHASES = """
WITH b AS (SELECT DISTINCT * FROM buys),
owners AS (SELECT number AS card_number, cust_id FROM credit_cards WHERE cust_id IS NOT NULL),
p AS (SELECT o.cust_id, b.package_id, b.card_number, b.date AS buy_date, b.num_remaining_redemptions
      FROM b JOIN owners o USING (card_number)),
sd AS (SELECT DISTINCT course_id, launch_date, sid, date AS session_date FROM sessions),
ru AS (SELECT r.package_id, r.card_number, r.buy_date, max(sd.session_date) AS last_session
       FROM (SELECT DISTINCT * FROM registrations) r JOIN sd USING (course_id, launch_date, sid)
       WHERE r.payment_method = 1 GROUP BY ALL),
prev AS (SELECT cur.package_id, cur.card_number, cur.buy_date, pr.package_id AS pp,
                pr.card_number AS pc, pr.buy_date AS pd, pr.num_remaining_redemptions AS pn,
                row_number() OVER (PARTITION BY cur.package_id, cur.card_number, cur.buy_date
                                   ORDER BY pr.buy_date DESC, pr.package_id DESC,
                                            pr.card_number DESC) AS rn
         FROM p cur JOIN p pr ON pr.cust_id = cur.cust_id AND pr.buy_date < cur.buy_date),
inuse AS (SELECT prev.package_id, prev.card_number, prev.buy_date FROM prev
          LEFT JOIN ru ON ru.package_id = prev.pp AND ru.card_number = prev.pc AND ru.buy_date = prev.pd
          WHERE rn = 1 AND (pn > 0 OR ru.last_session >= prev.buy_date + 7)),
j AS (SELECT b.package_id, b.card_number, b.date AS buy_date, cc.number AS cnum, cc.cust_id,
             cc.from_date, cc.expiry_date, cp.package_id AS ppk, cp.sale_start_date, cp.sale_end_date
      FROM b LEFT JOIN credit_cards cc ON cc.number = b.card_number
      LEFT JOIN course_packages cp ON cp.package_id = b.package_id)
SELECT rule, package_id, card_number, buy_date FROM (
  SELECT 'card not owned' AS rule, package_id, card_number, buy_date FROM j
  WHERE cnum IS NULL OR cust_id IS NULL OR from_date > buy_date
  UNION ALL SELECT 'card expired', package_id, card_number, buy_date FROM j
  WHERE expiry_date < buy_date
  UNION ALL SELECT 'unknown package', package_id, card_number, buy_date FROM j WHERE ppk IS NULL
  UNION ALL SELECT 'not on sale', package_id, card_number, buy_date FROM j
  WHERE buy_date < sale_start_date OR buy_date > sale_end_date
  UNION ALL SELECT 'previous package in use', package_id, card_number, buy_date FROM inuse)
"""


def _text(alias: str, cols: list[str]) -> str:
    return "concat_ws('|', " + ", ".join(
        f"coalesce(CAST({alias}.{c} AS VARCHAR), '')" for c in cols) + ")"


def _duplicates(table: str, cols: list[str]) -> str:
    keys = ", ".join(cols)
    return (f"SELECT '{table}' AS table_name, 'duplicate key' AS rule, {_text('t', cols)} AS key_text, "
            f"count(*) AS occurrences FROM {table} t GROUP BY {keys} HAVING count(*) > 1")


def _unresolved(child: str, ccols: list[str], parent: str, pcols: list[str], where: str = "") -> str:
    match = " AND ".join(f"p.{pc} = t.{cc}" for cc, pc in zip(ccols, pcols))
    keys = ", ".join(f"t.{c}" for c in ccols)
    extra = f" AND {where}" if where else ""
    return (f"SELECT '{child}' AS table_name, 'unresolved {child}.{parent}' AS rule, "
            f"{_text('t', ccols)} AS key_text, count(*) AS occurrences FROM {child} t "
            f"WHERE NOT EXISTS (SELECT 1 FROM {parent} p WHERE {match}){extra} GROUP BY {keys}")


AUDIT_KEYS = "\nUNION ALL\n".join([
    _duplicates("employees", ["eid"]),
    _duplicates("course_areas", ["name"]),
    _duplicates("courses", ["course_id"]),
    _duplicates("rooms", ["rid"]),
    _duplicates("offerings", ["course_id", "launch_date"]),
    _duplicates("sessions", ["course_id", "launch_date", "sid"]),
    _duplicates("customers", ["cust_id"]),
    _duplicates("credit_cards", ["number"]),
    _duplicates("course_packages", ["package_id"]),
    _duplicates("buys", ["package_id", "card_number", "date"]),
    _unresolved("offerings", ["course_id"], "courses", ["course_id"]),
    _unresolved("offerings", ["eid"], "employees", ["eid"]),
    _unresolved("sessions", ["course_id", "launch_date"], "offerings", ["course_id", "launch_date"]),
    _unresolved("sessions", ["eid"], "employees", ["eid"]),
    _unresolved("sessions", ["rid"], "rooms", ["rid"]),
    _unresolved("courses", ["course_area"], "course_areas", ["name"]),
    _unresolved("course_areas", ["eid"], "employees", ["eid"]),
    _unresolved("credit_cards", ["cust_id"], "customers", ["cust_id"], "t.cust_id IS NOT NULL"),
    _unresolved("buys", ["package_id"], "course_packages", ["package_id"]),
    _unresolved("buys", ["card_number"], "credit_cards", ["number"]),
    _unresolved("registrations", ["card_number"], "credit_cards", ["number"]),
    _unresolved("registrations", ["course_id", "launch_date", "sid"], "sessions",
                ["course_id", "launch_date", "sid"]),
    _unresolved("registrations", ["package_id", "card_number", "buy_date"], "buys",
                ["package_id", "card_number", "date"], "t.payment_method = 1"),
    _unresolved("cancels", ["cust_id"], "customers", ["cust_id"]),
    _unresolved("cancels", ["course_id", "launch_date", "sid"], "sessions",
                ["course_id", "launch_date", "sid"]),
])
