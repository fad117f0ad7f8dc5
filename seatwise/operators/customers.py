"""Find people who were entered as customers more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.sources.tables import Tables

# Every character with the Unicode property White_Space.
WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0         "
               "       　")
PERSON = ["name", "email", "address"]


def spelled_alike(text: str) -> Column:
    return F.upper(F.btrim(F.col(text), F.lit(WHITE_SPACE)))


def duplicate_customers(t: Tables) -> DataFrame:
    """``cust_id`` and ``kept_cust_id`` of every customers row to give up.

    Two rows are one person when name, email and address are equal apart from
    case and blanks around them; the smallest id is kept. Rows without an
    email, or with a null name or address, match nobody.
    """
    rows = (t.customers.select("cust_id", *[spelled_alike(c).alias(c) for c in PERSON])
            .where("email <> '' and name is not null and address is not null"))
    kept = (rows.groupBy(*PERSON).agg(F.min("cust_id").alias("kept_cust_id"), F.count(F.lit(1)).alias("n"))
            .where("n > 1").drop("n"))
    return rows.join(kept, PERSON).where("cust_id <> kept_cust_id").select("cust_id", "kept_cust_id")


def merge_counts(t: Tables, given_up: DataFrame) -> DataFrame:
    """The ids given up, with the cards and cancellations that carried them."""
    moved = [df.groupBy("cust_id").agg(F.count(F.lit(1)).alias(name))
             for df, name in ((t.credit_cards, "cards_moved"), (t.cancels, "cancels_moved"))]
    return (given_up.join(moved[0], "cust_id", "left").join(moved[1], "cust_id", "left")
            .na.fill(0, ["cards_moved", "cancels_moved"]))


def with_kept_ids(table: DataFrame, given_up: DataFrame) -> DataFrame:
    """``table`` with every given-up customer id replaced by the kept one."""
    return (table.join(given_up, "cust_id", "left")
            .withColumn("cust_id", F.coalesce("kept_cust_id", "cust_id")).select(*table.columns))
