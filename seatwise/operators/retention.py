"""Whether customers come back, by the month of their first booking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.functions.calendar import as_date, month_start
from seatwise.functions.policy import DEFAULT_PAY_DATE
from seatwise.operators.ledger import OFFERING_KEY, booking_ledger
from seatwise.sources.tables import Tables


def customer_retention(t: Tables, as_of=DEFAULT_PAY_DATE) -> DataFrame:
    """Per starting month and months since: customers, how many booked again, and net fees.

    A customer starts in the month of their first booking, cancelled or not.
    Net fees are the fees of card bookings less refunds, each in the month of
    its own date. Months without any activity have a row too. Everything comes
    from one sum per customer and month, so the ledger is shuffled once.
    """
    d = as_date(as_of)
    fees = t.offerings.select(*OFFERING_KEY, "fees").dropDuplicates(OFFERING_KEY)
    booked = F.col("kind") != "cancel"
    amount = (F.when(F.col("kind") == "register", F.coalesce("fees", F.lit(0)))
              .when(F.col("kind") == "cancel", -F.col("refund_amt")).otherwise(0))
    months = (booking_ledger(t).where(F.col("date") <= F.lit(d)).join(fees, OFFERING_KEY, "left")
              .groupBy("cust_id", F.trunc("date", "month").alias("month"))
              .agg(F.count(F.when(booked, 1)).alias("bookings"), F.sum(amount).alias("paid")))
    starts = months.where("bookings > 0").groupBy("cust_id").agg(F.min("month").alias("cohort"))
    since = F.months_between("month", "cohort").cast("int")
    active = (months.join(starts, "cust_id").where("month >= cohort")
              .groupBy("cohort", since.alias("months_since"))
              .agg(F.count(F.when(F.col("bookings") > 0, 1)).alias("active"), F.sum("paid").alias("paid")))
    span = F.months_between(F.lit(month_start(d)), "cohort").cast("int")
    spine = (starts.groupBy("cohort").agg(F.count(F.lit(1)).alias("customers"))
             .select("cohort", "customers", F.explode(F.sequence(F.lit(0), span)).alias("months_since")))
    return spine.join(active, ["cohort", "months_since"], "left").select(
        "cohort", "months_since", "customers", F.coalesce("active", F.lit(0)).cast("bigint").alias("active"),
        F.coalesce("paid", F.lit(0)).cast("decimal(20,2)").alias("net_fees"))
