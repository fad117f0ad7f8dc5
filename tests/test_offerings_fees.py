import datetime as dt
from decimal import Decimal

import pytest
from seatwise import Tables
from seatwise.operators import offerings, outlook

SETS = ["sf0.001", "odd"]


# The smallest set has no course with rising enrolment; use the next size up.
LARGER = {"popular_courses": "sf0.01"}


def test_refund_liability_notice_boundary(spark):
    """Made-up bookings around the one-week notice on 2021-06-15: a card and a
    package booking seven days ahead, a card booking six days ahead, a card
    booking that was cancelled, and one of a session already held."""
    d = dt.date
    ts = dt.datetime
    sessions = [(1, d(2021, 6, 1), 1, d(2021, 6, 22)), (1, d(2021, 6, 1), 2, d(2021, 6, 21)),
                (1, d(2021, 6, 1), 3, d(2021, 6, 10))]
    t = Tables.of(spark, {
        "offerings": spark.createDataFrame(
            [(1, d(2021, 6, 1), d(2021, 6, 10), d(2021, 6, 22), d(2021, 6, 30), 5, 20,
              Decimal("50.00"), 9)],
            "course_id bigint, launch_date date, start_date date, end_date date, "
            "registration_deadline date, target_number_registrations int, seating_capacity int, "
            "fees decimal(10,2), eid bigint"),
        "sessions": spark.createDataFrame(
            [(c, l, s, day, Decimal("9"), Decimal("10"), 7, 1) for c, l, s, day in sessions],
            "course_id bigint, launch_date date, sid int, date date, start_time decimal(4,2), "
            "end_time decimal(4,2), eid bigint, rid bigint"),
        "credit_cards": spark.createDataFrame(
            [(n, i, d(2020, 1, 1), d(2030, 1, 1)) for i, n in enumerate("abcde", 1)],
            "number string, cust_id bigint, from_date date, expiry_date date"),
        "registrations": spark.createDataFrame([
            ("a", 1, d(2021, 6, 1), 1, d(2021, 6, 2), 0, None, None, ts(2021, 6, 2)),
            ("b", 1, d(2021, 6, 1), 1, d(2021, 6, 2), 1, 4, d(2021, 1, 1), ts(2021, 6, 2)),
            ("c", 1, d(2021, 6, 1), 2, d(2021, 6, 2), 0, None, None, ts(2021, 6, 2)),
            ("d", 1, d(2021, 6, 1), 1, d(2021, 6, 2), 0, None, None, ts(2021, 6, 2)),
            ("e", 1, d(2021, 6, 1), 3, d(2021, 6, 2), 0, None, None, ts(2021, 6, 2)),
        ], "card_number string, course_id bigint, launch_date date, sid int, date date, "
           "payment_method int, package_id bigint, buy_date date, recorded_at timestamp"),
        "cancels": spark.createDataFrame(
            [(4, 1, d(2021, 6, 1), 1, d(2021, 6, 3), Decimal("45.00"), 0, ts(2021, 6, 3))],
            "cust_id bigint, course_id bigint, launch_date date, sid int, date date, "
            "refund_amt decimal(10,2), package_credit int, recorded_at timestamp"),
    })
    row = outlook.refund_liability(t, d(2021, 6, 15)).collect()[0]
    assert (row.card_bookings, row.package_bookings) == (2, 1)
    assert row.refundable_bookings == 1 and row.returnable_credits == 1
    assert row.refund_liability == Decimal("45.00")
