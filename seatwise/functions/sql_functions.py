"""The lookup routines as SQL functions for ad-hoc queries.

``register_sql_functions`` publishes the tables and the derived tables
(ledger, occupancy, net bookings, customer cards) as temporary views and
defines SQL functions over them:

* ``session_students(course_id, launch_date, sid)`` - net enrolment of a session
* ``customer_net(cust_id, course_id, launch_date)`` - a customer's net bookings in an offering
* ``customer_cards_of(cust_id)`` - table of the customer's card numbers
* ``free_rooms(day, start_time, duration)`` - table of rooms free for the slot

Scalar functions are correlated subqueries and table functions can be used
under ``LATERAL``; Catalyst rewrites both into joins against the views, so a
query calling them for every session or customer is one set-based plan, not
a lookup per row.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from seatwise.operators import cards, ledger
from seatwise.sources.tables import Tables

VIEWS = {
    "sw_sessions": lambda t: t.sessions,
    "sw_rooms": lambda t: t.rooms,
    "sw_occupancy": lambda t: ledger.booking_ledger(t).groupBy("course_id", "launch_date", "sid")
    .sum("delta").withColumnRenamed("sum(delta)", "students"),
    "sw_net_bookings": ledger.customer_net_bookings,
    "sw_customer_cards": cards.customer_cards,
}

FUNCTIONS = [
    """CREATE OR REPLACE TEMPORARY FUNCTION session_students(c BIGINT, l DATE, s INT)
       RETURNS BIGINT
       RETURN coalesce((SELECT max(o.students) FROM sw_occupancy o
                        WHERE o.course_id = c AND o.launch_date = l AND o.sid = s), 0)""",
    """CREATE OR REPLACE TEMPORARY FUNCTION customer_net(cust BIGINT, c BIGINT, l DATE)
       RETURNS BIGINT
       RETURN coalesce((SELECT max(n.net) FROM sw_net_bookings n
                        WHERE n.cust_id = cust AND n.course_id = c AND n.launch_date = l), 0)""",
    """CREATE OR REPLACE TEMPORARY FUNCTION customer_cards_of(cust BIGINT)
       RETURNS TABLE (card_number STRING)
       RETURN SELECT card_number FROM sw_customer_cards WHERE cust_id = cust""",
    """CREATE OR REPLACE TEMPORARY FUNCTION free_rooms(day DATE, start DECIMAL(4,2), duration DECIMAL(4,2))
       RETURNS TABLE (rid BIGINT)
       RETURN SELECT r.rid FROM sw_rooms r
              LEFT ANTI JOIN (SELECT s.rid FROM sw_sessions s
                              WHERE s.date = free_rooms.day
                                AND s.start_time < free_rooms.start + free_rooms.duration
                                AND s.end_time > free_rooms.start) b
              ON b.rid = r.rid""",
]


def register_sql_functions(spark: SparkSession, t: Tables) -> list[str]:
    """Create the views and functions in this session; returns the function names."""
    for name, build in VIEWS.items():
        build(t).createOrReplaceTempView(name)
    for ddl in FUNCTIONS:
        spark.sql(ddl)
    return ["session_students", "customer_net", "customer_cards_of", "free_rooms"]


# An ad-hoc report written with the functions: seats left in every session.
SEATS_LEFT_SQL = """
SELECT s.course_id, s.launch_date, s.sid, r.seating_capacity,
       session_students(s.course_id, s.launch_date, s.sid) AS students,
       r.seating_capacity - session_students(s.course_id, s.launch_date, s.sid) AS seats_left
FROM sw_sessions s JOIN sw_rooms r ON r.rid = s.rid
"""
