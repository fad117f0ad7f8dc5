"""Removing the personal data of customers who have long been inactive, without losing a booking or a fee."""

from __future__ import annotations

import hmac
import secrets
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.functions.calendar import add_months, as_date
from seatwise.functions.policy import DEFAULT_AS_OF
from seatwise.sources.sinks import keyed_update
from seatwise.sources.tables import Tables

INACTIVE_MONTHS = 24


def inactive_customers(t: Tables, as_of=DEFAULT_AS_OF, months: int = INACTIVE_MONTHS) -> DataFrame:
    """Customers of whom nothing is dated in the ``months`` before ``as_of`` or later.

    What counts is cancellations, the day a card was taken over, and bookings
    and purchases with it. Columns: ``cust_id``, ``cards``, and ``bookings``
    and ``purchases`` on these cards, repeated rows included.
    """
    used = [rows.groupBy(F.col("card_number").alias("number")).agg(F.count("*").alias(name), F.max("date").alias(f"last_{name}"))
            for rows, name in ((t.registrations, "bookings"), (t.buys, "purchases"))]
    cards = (t.credit_cards.join(used[0], "number", "left").join(used[1], "number", "left").groupBy("cust_id")
             .agg(F.count("*").alias("cards"), F.sum("bookings").alias("bookings"), F.sum("purchases").alias("purchases"),
                  F.max(F.greatest("from_date", "last_bookings", "last_purchases")).alias("last_card")))
    cancels = t.cancels.groupBy("cust_id").agg(F.max("date").alias("last_cancel"))
    since = F.lit(add_months(as_date(as_of), -months))
    seen = F.coalesce(F.greatest("last_card", "last_cancel") >= since, F.lit(False))
    return (t.customers.select("cust_id").distinct().join(cards, "cust_id", "left").join(cancels, "cust_id", "left")
            .where(~seen).select("cust_id", "cards", "bookings", "purchases").na.fill(0))


def secret_codes() -> Callable[[str], Column]:
    """A function that turns a column into codes: equal values get equal codes, which nobody can work out again.

    The key is drawn anew for every call and kept nowhere. It travels inside
    the Python function, because a literal would show up in plans and event
    logs. A task that runs again gives the same codes. They have 128 bits, so
    no two values share one and none is a number in use.
    """
    key = secrets.token_bytes(32)

    @F.pandas_udf("string")
    def code(values: pd.Series) -> pd.Series:
        return values.map(lambda v: hmac.digest(key, str(v).encode(), "sha256").hex()[:32])

    return code


def without_person(customers: DataFrame, forgotten: DataFrame, code: Callable[[str], Column]) -> DataFrame:
    """``customers`` without contact data of the forgotten ones.

    Each has a code of their own as name and address, so a later search for
    customers entered twice does not take them all for one person.
    """
    blank = (forgotten.select("cust_id", code("cust_id").alias("name"))
             .select("cust_id", "name", F.col("name").alias("address"), *[F.lit(None).cast("string").alias(c) for c in ("email", "phone")]))
    return keyed_update(customers, blank, ["cust_id"], ["name", "email", "phone", "address"])


def new_card_numbers(cards: DataFrame, forgotten: DataFrame, code: Callable[[str], Column]) -> DataFrame:
    """``number`` and ``new_number`` of every card of the forgotten customers."""
    return (cards.join(forgotten, "cust_id", "left_semi").select("number").distinct()
            .withColumn("new_number", code("number")))


def with_new_numbers(table: DataFrame, numbers: DataFrame, column: str) -> DataFrame:
    """``table`` with the card numbers in ``column`` replaced where ``numbers`` has a new one."""
    return (table.join(numbers.withColumnRenamed("number", column), column, "left")
            .withColumn(column, F.coalesce("new_number", column)).select(*table.columns))
