"""Cancellations matched to bookings: against SQL, against the standing bookings, and on hand-built rows."""

import datetime as dt
from collections import Counter

import pytest

from support import assert_same, data_dir
from seatwise import Tables
from seatwise.operators import cancellations, cancellations_sql, ledger


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql_and_standing_bookings(spark, which):
    t = Tables.at(spark, data_dir(which))
    matched = cancellations.match_cancellations(t)
    assert_same(matched, data_dir(which), cancellations_sql.MATCH_CANCELLATIONS)
    columns = ["cust_id", *ledger.SESSION_KEY, "date", "kind", "package_id", "buy_date"]
    booked = ledger.booking_ledger(t).where("kind <> 'cancel'").select(*columns)
    ended = matched.where("booked_on is not null").withColumnRenamed("booked_on", "date").select(*columns)
    left = Counter(map(tuple, booked.collect())) - Counter(map(tuple, ended.collect()))
    assert left == Counter(map(tuple, ledger.live_bookings(t).select(*columns).collect()))


def test_first_cancellation_ends_first_booking(spark):
    base = Tables.at(spark, data_dir("sf0.001"))
    card = base.credit_cards.where("cust_id is not null").first()
    day = lambda n: dt.date(2021, 3, n)
    at = lambda n: dt.datetime(2021, 3, n, 9)
    regs = [(card.number, 7, day(1), 1, day(n), paid, None, None, at(n)) for n, paid in ((2, 0), (5, 0), (4, 1))]
    cancels = [(card.cust_id, 7, day(1), 1, day(n), None, credit, at(n)) for n, credit in ((3, None), (6, 0), (7, 0), (8, 1), (9, 5))]
    t = (base.with_table("registrations", spark.createDataFrame(regs, base.registrations.schema))
         .with_table("cancels", spark.createDataFrame(cancels, base.cancels.schema))
         .with_table("sessions", spark.createDataFrame([(7, day(1), 1, day(10), None, None, 1, 1)], base.sessions.schema)))
    rows = {r.cancelled_on.day: (r.kind, r.booked_on and r.booked_on.day, r.days_stood, r.days_before)
            for r in cancellations.match_cancellations(t).collect()}
    assert rows == {3: ("register", 2, 1, 7), 6: ("register", 5, 1, 4), 7: ("register", None, None, 3),
                    8: ("redeem", 4, 4, 2), 9: (None, None, None, 1)}
