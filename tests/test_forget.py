"""Personal data of inactive customers goes; every booking, purchase and fee stays."""

import datetime as dt
import tempfile

import pytest

from support import data_dir
from seatwise import Tables
from seatwise.operators.customers_sql import FORGET_CUSTOMERS
from seatwise.plans import jobs


def test_last_day_of_each_kind(spark):
    # people and cards made up for the test; the period starts on 2019-06-15
    before, first = dt.date(2019, 6, 14), dt.date(2019, 6, 15)
    empty = Tables.at(spark, data_dir("sf0.001"))
    frame = lambda name, rows: spark.createDataFrame(rows, empty.raw(name).schema)
    book = lambda card, day: (card, 1, before, 1, day, 0, None, None, dt.datetime(2019, 1, 1))
    cancel = lambda who, day: (who, 1, before, 1, day, None, None, dt.datetime(2019, 1, 1))
    t = Tables.of(spark, {
        "customers": frame("customers", [(i, f"P{i}", None, None, "Main 1") for i in range(1, 8)]),
        "credit_cards": frame("credit_cards", [(f"c{i}", i, first if i == 2 else before, first) for i in range(1, 7)] + [("c8", None, first, first)]),
        "registrations": frame("registrations", [book("c1", before), book("c1", before), book("c3", before), book("c3", first), book("c8", first)]),
        "buys": frame("buys", [(1, "c1", before, 3), (1, "c4", first, 3)]),
        "cancels": frame("cancels", [cancel(5, first), cancel(6, before)])})
    got = jobs.forget_customers(t, tempfile.mkdtemp(prefix="seatwise-forget-")).collect()
    assert {tuple(r) for r in got} == {(1, 1, 2, 1), (6, 1, 0, 0), (7, 0, 0, 0)}
