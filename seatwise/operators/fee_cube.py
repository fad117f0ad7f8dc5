"""Card fees, refunds and redemption value by manager, area and month, with every subtotal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.operators.fees import MONEY, redemptions
from seatwise.operators.ledger import OFFERING_KEY, ledger_events
from seatwise.sources.tables import Tables

AMOUNTS = ["card_fees", "refunds", "redemption_value"]


def monthly_amounts(t: Tables) -> DataFrame:
    """The three amounts of every offering and month in which it has any."""
    month = F.trunc("date", "month").alias("month")
    none = F.lit(None).cast(MONEY)
    booked = ledger_events(t).where("kind in ('register', 'cancel')").groupBy(*OFFERING_KEY, month).agg(
        F.count(F.when(F.col("kind") == "register", 1)).alias("bookings"), F.sum("refund_amt").cast(MONEY).alias("refunds"))
    redeemed = redemptions(t).groupBy(*OFFERING_KEY, month).agg(F.sum("value").cast(MONEY).alias("redemption_value"))
    both = booked.withColumn("redemption_value", none).unionByName(
        redeemed.withColumn("bookings", F.lit(0).cast("bigint")).withColumn("refunds", none))
    fees = t.offerings.select(*OFFERING_KEY, "fees")
    return both.join(fees, OFFERING_KEY).select(
        "course_id", "month", (F.col("bookings") * F.col("fees")).cast(MONEY).alias("card_fees"),
        F.coalesce("refunds", F.lit(0)).cast(MONEY).alias("refunds"), F.coalesce("redemption_value", F.lit(0)).cast(MONEY).alias("redemption_value"))


def fee_cube(t: Tables) -> DataFrame:
    """The amounts per area, per manager and for the company, each by month and over all months.

    Every level adds up to the next, and the months to the row without one.
    Courses in an area that nobody manages, or in none, stand under a null
    manager and area. Amounts are summed per offering and month before they
    are given to areas, so the subtotals are built from few rows.
    """
    areas = t.course_areas.select(F.col("name").alias("area"), "eid")
    placed = (monthly_amounts(t).join(t.courses.select("course_id", "course_area"), "course_id", "left")
              .join(areas, F.col("course_area") == F.col("area"), "left"))
    levels = [["eid", "area"], ["eid"], []]
    level = F.when(F.grouping("area") == 0, "area").when(F.grouping("eid") == 0, "manager").otherwise("company").alias("level")
    cube = placed.groupingSets([[*keys, *month] for keys in levels for month in (["month"], [])], "eid", "area", "month").agg(
        level, F.count("*").alias("rows"), *[F.sum(c).cast(MONEY).alias(c) for c in AMOUNTS])
    net = F.col("card_fees") - F.col("refunds") + F.col("redemption_value")
    return cube.where("rows > 0").select("level", "eid", "area", "month", *AMOUNTS, net.cast(MONEY).alias("net_fees"))
