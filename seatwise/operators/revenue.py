"""Monthly money figures for the books: package credits owed and restated fees."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatwise.functions.calendar import as_date, month_start
from seatwise.functions.policy import DEFAULT_PAY_DATE, PAY_BY_PACKAGE
from seatwise.operators.ledger import OFFERING_KEY, PURCHASE_KEY, ledger_events
from seatwise.operators.packages import credited_cancels
from seatwise.sources.tables import Tables

MONEY = "decimal(20,2)"


def _share_of_price(credits: str) -> Column:
    """``credits`` times the price of one credit, rounded once to cents, halves away from zero.

    Counted in whole cents, because a decimal quotient is itself rounded and
    rounding it again could tip a value just below a half.
    """
    cents = f"abs({credits}) * cast(price * 100 as bigint)"
    rounded = F.expr(f"sign({credits}) * ((2 * {cents} + num_free_registrations)"
                     f" div (2 * num_free_registrations))")
    return F.when(F.col("num_free_registrations") > 0, rounded.cast("decimal(18,0)") / 100).otherwise(0).cast(MONEY)


def package_revenue(t: Tables, as_of=DEFAULT_PAY_DATE) -> DataFrame:
    """Per package and month: credits sold, used and returned, what was earned and what is owed.

    A package has a row for every month from its first movement on. Credits
    used or returned count where their purchase is on record. Facts are
    summed per package and month before anything is carried forward.
    """
    d = as_date(as_of)
    known = F.col("date") <= F.lit(d)
    buys = (t.distinct("buys").where(known)
            .select("package_id", "card_number", F.col("date").alias("buy_date")))
    used = (t.distinct("registrations").where(known & (F.col("payment_method") == PAY_BY_PACKAGE))
            .select(*PURCHASE_KEY, "date", F.lit(1).alias("redeemed"), F.lit(0).alias("returned")))
    back = (credited_cancels(t).where(known)
            .select(*PURCHASE_KEY, "date", F.lit(0).alias("redeemed"), F.lit(1).alias("returned")))
    moves = (used.unionByName(back).groupBy(*PURCHASE_KEY, F.trunc("date", "month").alias("month"))
             .agg(F.sum("redeemed").alias("redeemed"), F.sum("returned").alias("returned"))
             .join(buys, PURCHASE_KEY)
             .select("package_id", "month", F.lit(0).alias("purchases"), "redeemed", "returned"))
    sales = buys.select("package_id", F.trunc("buy_date", "month").alias("month"), F.lit(1).alias("purchases"),
                        F.lit(0).alias("redeemed"), F.lit(0).alias("returned"))
    monthly = (sales.unionByName(moves).groupBy("package_id", "month")
               .agg(*[F.sum(c).alias(c) for c in ("purchases", "redeemed", "returned")]))
    months = (monthly.groupBy("package_id").agg(F.min("month").alias("first"))
              .select("package_id", F.explode(F.sequence(
                  "first", F.lit(month_start(d)), F.expr("interval 1 month"))).alias("month")))
    credits = t.course_packages.select("package_id", "num_free_registrations", "price")
    so_far = Window.partitionBy("package_id").orderBy("month")
    return (months.join(monthly, ["package_id", "month"], "left").na.fill(0)
            .join(credits, "package_id")
            .withColumn("sold", F.coalesce("num_free_registrations", F.lit(0)) * F.col("purchases"))
            .withColumn("used", F.col("redeemed") - F.col("returned"))
            .withColumn("closing", F.sum(F.col("sold") - F.col("used")).over(so_far))
            .select("package_id", "month", (F.col("closing") - F.col("sold") + F.col("used")).alias("opening"),
                    "sold", "redeemed", "returned", "closing",
                    _share_of_price("used").alias("earned_value"),
                    _share_of_price("closing").alias("owed_value")))


def fee_restatement(t: Tables) -> DataFrame:
    """Card fees and refunds of every month as they were known at each later month's end.

    ``late_change`` is how far the net figure has moved since the month's own
    end. Bookings and cancellations are summed per month and month of arrival
    first; what follows handles one row per pair of months.
    """
    # whole days of the stored value, so the session's time zone cannot move a row to another month
    arrived = F.date_from_unix_date(F.floor(F.unix_micros("recorded_at") / 86_400_000_000).cast("int"))
    fees = t.offerings.select(*OFFERING_KEY, "fees").dropDuplicates(OFFERING_KEY)
    refund = F.when((F.col("kind") == "cancel") & (F.coalesce("package_credit", F.lit(0)) == 0), F.col("refund_amt"))
    known = (ledger_events(t)
             .groupBy(*OFFERING_KEY, F.trunc("date", "month").alias("month"),
                      F.trunc(arrived, "month").alias("known_month"))
             .agg(F.count(F.when(F.col("kind") == "register", 1)).alias("bookings"), F.sum(refund).alias("refunded"))
             .join(fees, OFFERING_KEY, "left")
             .groupBy("month", "known_month")
             .agg(F.sum(F.col("bookings") * F.col("fees")).alias("paid"), F.sum("refunded").alias("refunded")))
    last = known.agg(F.max("known_month").alias("last"))  # one row
    spine = (known.select("month").distinct().crossJoin(F.broadcast(last))
             .select("month", F.explode(F.sequence(
                 "month", F.greatest("month", "last"), F.expr("interval 1 month"))).alias("known_month")))
    by_pair = (known.groupBy("month", F.greatest("month", "known_month").alias("known_month"))
               .agg(F.sum("paid").alias("paid"), F.sum("refunded").alias("refunded")))
    so_far = Window.partitionBy("month").orderBy("known_month")
    total = {name: F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast(MONEY)
             for name, c in (("paid_fees", "paid"), ("refunded_fees", "refunded"))}
    net = F.col("paid_fees") - F.col("refunded_fees")
    return (spine.join(by_pair, ["month", "known_month"], "left")
            .select("month", "known_month", *[c.alias(name) for name, c in total.items()])
            .withColumn("late_change", (net - F.first(net).over(so_far)).cast(MONEY)))
