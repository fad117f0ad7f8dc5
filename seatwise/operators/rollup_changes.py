"""Stored totals brought up to date from what changed between two versions of the tables.

A nightly rebuild reads everything to find that little has changed. Here the
two versions are compared once, the changed rows name the totals they touch,
and only these are computed again, by the same operators that build them all.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.functions.policy import PAY_BY_PACKAGE
from seatwise.operators.ledger import OFFERING_KEY, PURCHASE_KEY, SESSION_KEY, session_occupancy
from seatwise.operators.offerings import offering_rollup
from seatwise.operators.packages import package_balance
from seatwise.session import cut_lineage
from seatwise.sources.tables import Tables

KEYS = {"session_occupancy": SESSION_KEY, "offering_rollup": OFFERING_KEY, "package_balance": PURCHASE_KEY}


class Refresh(NamedTuple):
    """The ``keys`` a change touches, and the ``rows`` computed for them."""

    keys: DataFrame
    rows: DataFrame


# Tables that grow by the day; what is older than the last update seldom changes.
DAYS = {"registrations": "date", "cancels": "date", "buys": "date", "credit_cards": "from_date"}


def _changed_days(both: DataFrame, columns: list[str], day: str) -> DataFrame:
    """The days on which the two versions differ in number of rows or in one of two checksums."""
    # Hashing passes over nulls, so which columns are null is hashed too.
    text = [*columns, *[F.col(c).isNull() for c in columns]]
    sums = [F.sum(F.xxhash64(F.lit(seed), *text).cast("decimal(20,0)") * F.col("_more")).alias(f"_sum{seed}") for seed in (1, 2)]
    return (both.groupBy(F.col(day).alias("_day")).agg(F.sum("_more").alias("_rows"), *sums)
            .where("_rows <> 0 or _sum1 <> 0 or _sum2 <> 0").select("_day"))


def changed_rows(old: DataFrame, new: DataFrame, day: str | None = None) -> DataFrame:
    """Rows that one version has more often than the other, once each.

    With the date column ``day``, only the rows of days that differ are dealt out and compared.
    """
    both = old.select(*new.columns).withColumn("_more", F.lit(-1)).unionByName(new.withColumn("_more", F.lit(1)))
    if day:
        days = F.broadcast(_changed_days(both, new.columns, day))  # one row a day
        both = both.join(days, F.col(day).eqNullSafe(F.col("_day")), "left_semi")
    return both.groupBy(*new.columns).agg(F.sum("_more").alias("_more")).where("_more <> 0").drop("_more")


def _union(*keys: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, keys).distinct()


def _only(t: Tables, keys: DataFrame, *names: str) -> Tables:
    """The tables with just those rows of ``names`` that match the keys."""
    for name in names:
        t = t.with_table(name, t.raw(name).join(keys, keys.columns, "left_semi"))
    return t


def touched_totals(old: Tables, new: Tables) -> dict[str, Refresh]:
    """For each total in ``KEYS``, what has to be computed again and its new rows."""
    changed = {name: cut_lineage(changed_rows(old.raw(name), new.raw(name), DAYS.get(name)), f"changed_{name}")
               for name in ("registrations", "cancels", "sessions", "credit_cards", "rooms", "buys", "course_packages")}
    cards = changed["credit_cards"].select(F.col("number").alias("card_number")).distinct()
    bookings = _union(changed["registrations"], new.registrations.join(cards, "card_number", "left_semi"),
                      old.registrations.join(cards, "card_number", "left_semi"))

    sessions = cut_lineage(_union(*[df.select(*SESSION_KEY) for df in (bookings, changed["cancels"], changed["sessions"])]), "touched")
    occupancy = session_occupancy(_only(new, sessions, "sessions", "registrations", "cancels"))

    resized = new.sessions.join(changed["rooms"].select("rid").distinct(), "rid", "left_semi")
    offerings = cut_lineage(_union(changed["sessions"].select(*OFFERING_KEY), resized.select(*OFFERING_KEY)), "touched")
    rollup = offering_rollup(_only(new, offerings, "sessions"))

    # A returned credit goes to the customer's latest purchase by any card, so all cards of a customer go together.
    owners = _union(*[t.credit_cards.select(F.col("number").alias("card_number"), "cust_id") for t in (old, new)])
    repriced = new.buys.join(changed["course_packages"].select("package_id").distinct(), "package_id", "left_semi")
    used = _union(cards, changed["buys"].select("card_number"), repriced.select("card_number"),
                  changed["registrations"].where(F.col("payment_method") == PAY_BY_PACKAGE).select("card_number"))
    moved = _union(*[t.cancels.join(changed["sessions"].select(*SESSION_KEY), SESSION_KEY, "left_semi") for t in (old, new)])
    customers = cut_lineage(_union(
        owners.join(used, "card_number", "left_semi").select("cust_id"),
        *[df.where("package_credit = 1").select("cust_id") for df in (changed["cancels"], moved)]).where("cust_id is not null"), "touched")
    wallets = cut_lineage(_union(used, owners.join(customers, "cust_id", "left_semi").select("card_number")), "touched")
    part = _only(_only(new, wallets, "buys", "registrations"), customers, "cancels", "credit_cards")
    return {"session_occupancy": Refresh(sessions, occupancy), "offering_rollup": Refresh(offerings, rollup),
            "package_balance": Refresh(wallets, package_balance(part))}


def updated_total(stored: DataFrame, refresh: Refresh) -> DataFrame:
    """The stored total with the touched keys replaced, and those that are gone left out."""
    untouched = stored.join(refresh.keys, refresh.keys.columns, "left_anti")
    return untouched.select(*stored.columns).unionByName(refresh.rows.select(*stored.columns))


def _text(columns: list[str], dtypes: dict[str, str]) -> Column:
    shown = [F.date_format(c, "yyyy-MM-dd") if dtypes[c] == "date" else F.col(c).cast("string") for c in columns]
    return F.concat_ws("|", *[F.coalesce(c, F.lit("")) for c in shown])


def total_changes(name: str, stored: DataFrame, refresh: Refresh) -> DataFrame:
    """The rows of a total that were added, dropped or changed: ``total``, ``key_text``, ``old_values``, ``new_values``."""
    key, dtypes = KEYS[name], dict(stored.dtypes)
    values = [c for c in stored.columns if c not in key]

    def shown(df: DataFrame, column: str) -> DataFrame:
        return df.select(_text(key, dtypes).alias("key_text"), _text(values, dtypes).alias(column))

    before = shown(stored.join(refresh.keys, refresh.keys.columns, "left_semi"), "old_values")
    return (before.join(shown(refresh.rows, "new_values"), "key_text", "full_outer")
            .where(~F.col("old_values").eqNullSafe(F.col("new_values")))
            .select(F.lit(name).alias("total"), "key_text", "old_values", "new_values"))
