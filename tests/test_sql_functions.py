import datetime as dt
from decimal import Decimal

from support import data_dir
from seatwise import Tables
from seatwise.functions.sql_functions import SEATS_LEFT_SQL, register_sql_functions
from seatwise.operators import availability, cards, ledger


def test_functions_agree_with_the_jobs(spark):
    t = Tables.at(spark, data_dir("odd"))
    register_sql_functions(spark, t)
    got = {(r.course_id, r.launch_date, r.sid): r.students for r in spark.sql(SEATS_LEFT_SQL).collect()}
    want = {(r.course_id, r.launch_date, r.sid): r.students
            for r in ledger.session_occupancy(t).collect()}
    assert got and got == {k: want[k] for k in got}

    one = cards.customer_cards(t).limit(1).collect()[0]
    mine = {r.card_number for r in spark.sql(f"SELECT * FROM customer_cards_of({one.cust_id})").collect()}
    assert one.card_number in mine

    net = ledger.customer_net_bookings(t).limit(1).collect()[0]
    got_net = spark.sql(f"SELECT customer_net({net.cust_id}, {net.course_id}, "
                        f"DATE '{net.launch_date}') AS n").collect()[0].n
    assert got_net == net.net


def test_free_rooms_matches_finder(spark):
    t = Tables.at(spark, data_dir("sf0.001"))
    register_sql_functions(spark, t)
    day = spark.read.parquet(f"{data_dir('sf0.001')}/sessions.parquet").where("weekday(date) < 5") \
        .orderBy("date").first().date
    sql = f"SELECT rid FROM free_rooms(DATE '{day}', 10.00, 1.00)"
    got = sorted(r.rid for r in spark.sql(sql).collect())
    want = sorted(r.rid for r in availability.find_rooms(t, [(day, 10, 1)]).collect())
    assert got == want
