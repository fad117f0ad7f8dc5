import pytest

from support import assert_same, data_dir, plan_without_broadcasts
from seatwise import Tables
from seatwise.operators import ledger, ledger_sql

SETS = ["sf0.001", "odd"]


@pytest.mark.parametrize("which", SETS)
@pytest.mark.parametrize("op,sql", [
    (ledger.booking_ledger, ledger_sql.BOOKING_LEDGER),
    (ledger.session_occupancy, ledger_sql.SESSION_OCCUPANCY),
    (ledger.customer_net_bookings, ledger_sql.CUSTOMER_NET_BOOKINGS),
    (ledger.live_bookings, ledger_sql.LIVE_BOOKINGS),
])
def test_matches_reference_sql(spark, which, op, sql):
    path = data_dir(which)
    assert_same(op(Tables.at(spark, path)), path, sql)


def test_live_bookings_small(spark):
    from pyspark.sql import types as T
    import datetime as dt
    d = dt.date
    ts = dt.datetime
    cards = spark.createDataFrame(
        [("c1", 1, d(2020, 1, 1), d(2030, 1, 1))],
        "number string, cust_id bigint, from_date date, expiry_date date")
    regs = spark.createDataFrame([
        # two card bookings and one package booking of one session
        ("c1", 5, d(2021, 1, 1), 1, d(2021, 1, 2), 0, None, None, ts(2021, 1, 2, 9)),
        ("c1", 5, d(2021, 1, 1), 1, d(2021, 1, 3), 0, None, None, ts(2021, 1, 3, 9)),
        ("c1", 5, d(2021, 1, 1), 1, d(2021, 1, 3), 0, None, None, ts(2021, 1, 3, 9)),  # exact repeat
        ("c1", 5, d(2021, 1, 1), 1, d(2021, 1, 4), 1, 7, d(2020, 12, 1), ts(2021, 1, 4, 9)),
        ("zz", 5, d(2021, 1, 1), 1, d(2021, 1, 4), 0, None, None, ts(2021, 1, 4, 9)),  # unknown card
    ], T._parse_datatype_string(
        "card_number string, course_id bigint, launch_date date, sid int, date date, "
        "payment_method int, package_id bigint, buy_date date, recorded_at timestamp"))
    cancels = spark.createDataFrame([
        (1, 5, d(2021, 1, 1), 1, d(2021, 1, 5), None, None, ts(2021, 1, 5, 9)),
    ], "cust_id bigint, course_id bigint, launch_date date, sid int, date date, "
       "refund_amt decimal(10,2), package_credit int, recorded_at timestamp")
    t = Tables.of(spark, {"credit_cards": cards, "registrations": regs, "cancels": cancels})
    rows = sorted((r.date, r.kind) for r in ledger.live_bookings(t).collect())
    # the null package_credit cancel removes the older card booking
    assert rows == [(d(2021, 1, 3), "register"), (d(2021, 1, 4), "redeem")]
    assert ledger.booking_ledger(t).count() == 4


def test_standing_bookings_are_dealt_out_once_more(spark):
    """Counting cancellations and ranking bookings share a shuffle, also with what is asked per customer and offering."""
    plan = plan_without_broadcasts(spark, lambda: ledger.live_bookings_detail(Tables.at(spark, data_dir("sf0.001")))
                                   .groupBy("cust_id", *ledger.OFFERING_KEY).count())
    # three for the ledger, one for everything after it
    assert plan.count("Exchange hashpartitioning") == 4


def test_bookings_are_dealt_out_once(spark):
    """Dropping repeats and finding the owner share a shuffle when there are too many cards to send to every task."""
    limits = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in limits}
    try:
        for name, value in limits.items():
            spark.conf.set(name, value)
        plan = ledger.booking_ledger(Tables.at(spark, data_dir("sf0.001")))._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    # one shuffle each for bookings, cards and cancellations
    assert plan.count("Exchange hashpartitioning") == 3


def test_ledger_of_some_offerings(spark):
    """Bookings of other offerings are left out, those of the given ones are all there, and the tables stay whole."""
    t = Tables.at(spark, data_dir("odd"))
    some = t.offerings.where("course_id % 3 = 0")
    want = sorted(map(str, ledger.booking_ledger(t).join(some.select(*ledger.OFFERING_KEY).distinct(), ledger.OFFERING_KEY, "left_semi")
                      .select(*ledger.LEDGER_COLUMNS).collect()))
    for tables in (t, ledger.with_written_ledger(t)):
        part = ledger.with_ledger_of(tables, some)
        assert sorted(map(str, ledger.booking_ledger(part).select(*ledger.LEDGER_COLUMNS).collect())) == want
        assert part.registrations.count() == t.registrations.count()
    assert 0 < len(want) < ledger.booking_ledger(t).count()
