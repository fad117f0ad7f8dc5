"""Which booking each cancellation ended. Cancellations name a session, never the booking."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwise.operators.ledger import SESSION_KEY, ledger_events
from seatwise.sources.tables import Tables


def match_cancellations(t: Tables) -> DataFrame:
    """One row per distinct cancellation with the booking it ended, if any was left.

    Of one customer, session and way of paying, the first cancellation ends
    the first booking, the second the second, and so on; both are numbered
    and joined on their number. What no cancellation ends is what
    ``live_bookings`` returns.
    """
    group = ["cust_id", *SESSION_KEY, "kind"]
    events = ledger_events(t)
    first_booked = Window.partitionBy(*group).orderBy("date", "recorded_at", "card_number", "package_id", "buy_date")
    first_cancelled = Window.partitionBy(*group).orderBy("date", "recorded_at", "refund_amt")
    booked = events.where("kind <> 'cancel'").select(
        *group, F.row_number().over(first_booked).alias("nth"), F.col("date").alias("booked_on"), "card_number", "package_id", "buy_date")
    paid_by = F.when(F.coalesce("package_credit", F.lit(0)) == 0, "register").when(F.col("package_credit") == 1, "redeem")
    ended = events.where("kind = 'cancel'").withColumn("kind", paid_by).select(
        *group, F.row_number().over(first_cancelled).alias("nth"), F.col("date").alias("cancelled_on"), "recorded_at")
    held = t.sessions.select(*SESSION_KEY, F.col("date").alias("held_on")).dropDuplicates(SESSION_KEY)
    return (ended.join(booked, [*group, "nth"], "left").join(held, SESSION_KEY, "left")
            .select(*group, "cancelled_on", "recorded_at", "booked_on", "card_number", "package_id", "buy_date",
                    F.datediff("cancelled_on", "booked_on").alias("days_stood"), F.datediff("held_on", "cancelled_on").alias("days_before")))
