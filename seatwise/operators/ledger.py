"""The booking ledger and the enrolment figures derived from it.

Enrolment is never stored: it is bookings (card registrations and package
redemptions) minus cancellations. The ledger puts both into one signed
event table so that every enrolment figure is a single grouped sum, which
Spark computes with a map-side partial aggregate before the shuffle; a hot
session or course only costs one partial row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwise.functions.policy import PAY_BY_CARD, PAY_BY_PACKAGE
from seatwise.session import cut_lineage
from seatwise.sources.tables import Tables

SESSION_KEY = ["course_id", "launch_date", "sid"]
OFFERING_KEY = ["course_id", "launch_date"]
PURCHASE_KEY = ["package_id", "card_number", "buy_date"]

LEDGER_COLUMNS = ["cust_id", "card_number", "course_id", "launch_date", "sid", "date",
                  "kind", "delta", "package_id", "buy_date", "refund_amt"]


def ledger_events(t: Tables) -> DataFrame:
    """The ledger with two extra columns used downstream.

    ``recorded_at`` orders same-day events and ``package_credit`` (raw, may
    be null) tells card cancellations from package cancellations. A batch
    that has written the events once hands them in through ``Tables``.
    """
    given = t.derived("ledger_events")
    if given is not None:
        return given
    return ledger_rows(t.distinct("registrations", by="card_number"), t.distinct("cancels"), t.credit_cards)


def with_written_ledger(t: Tables) -> Tables:
    """The tables with their ledger written once, for jobs that read it several times."""
    if t.derived("ledger_events") is not None:
        return t
    return t.with_derived("ledger_events", cut_lineage(ledger_events(t), "ledger"))


def with_ledger_of(t: Tables, offerings: DataFrame) -> Tables:
    """The tables with the ledger of just the given ``offerings``, written once.

    For jobs that ask about a part of the offerings: the bookings of all others
    are left out where they are read, before any of them moves between machines.
    """
    # written first, so that the size is known when Spark chooses how to join
    wanted = cut_lineage(offerings.select(*OFFERING_KEY).distinct(), "offerings")
    events = t.derived("ledger_events")
    if events is not None:
        return t.with_derived("ledger_events", events.join(wanted, OFFERING_KEY, "left_semi"))
    part = t
    for name in ("registrations", "cancels"):
        part = part.with_table(name, t.raw(name).join(wanted, OFFERING_KEY, "left_semi"))
    return t.with_derived("ledger_events", cut_lineage(ledger_events(part), "ledger"))


def ledger_rows(registrations: DataFrame, cancels: DataFrame, credit_cards: DataFrame) -> DataFrame:
    """Map bookings and cancellations to signed ledger rows.

    Works on batch and streaming DataFrames alike; callers remove exact
    repeats first. Bookings keep only known cards with an owner.
    """
    owners = (credit_cards.where(F.col("cust_id").isNotNull())
              .select(F.col("number").alias("card_number"), "cust_id"))
    bookings = (registrations
                .where(F.col("payment_method").isin(PAY_BY_CARD, PAY_BY_PACKAGE))
                .join(owners, "card_number")
                .select(
                    "cust_id", "card_number", *SESSION_KEY, "date",
                    F.when(F.col("payment_method") == PAY_BY_CARD, F.lit("register"))
                     .otherwise(F.lit("redeem")).alias("kind"),
                    F.lit(1).alias("delta"),
                    F.when(F.col("payment_method") == PAY_BY_PACKAGE, F.col("package_id"))
                     .alias("package_id"),
                    F.when(F.col("payment_method") == PAY_BY_PACKAGE, F.col("buy_date"))
                     .alias("buy_date"),
                    F.lit(None).cast("decimal(10,2)").alias("refund_amt"),
                    F.lit(None).cast("int").alias("package_credit"),
                    "recorded_at"))
    cancelled = cancels.select(
        "cust_id", F.lit(None).cast("string").alias("card_number"),
        *SESSION_KEY, "date", F.lit("cancel").alias("kind"),
        F.lit(-1).alias("delta"),
        F.lit(None).cast("bigint").alias("package_id"),
        F.lit(None).cast("date").alias("buy_date"),
        F.coalesce(F.col("refund_amt"), F.lit(0).cast("decimal(10,2)"))
         .cast("decimal(10,2)").alias("refund_amt"),
        "package_credit", "recorded_at")
    return bookings.unionByName(cancelled)


def booking_ledger(t: Tables) -> DataFrame:
    """+1 per booking on a known, owned card; -1 per cancellation."""
    return ledger_events(t).select(*LEDGER_COLUMNS)


def session_occupancy(t: Tables, ledger: DataFrame | None = None) -> DataFrame:
    """Net enrolment of every sessions row (0 when nobody booked), from ``ledger`` if its rows are at hand."""
    totals = ((booking_ledger(t) if ledger is None else ledger).groupBy(*SESSION_KEY)
              .agg(F.sum("delta").alias("students")))
    return (t.sessions.select(*SESSION_KEY)
            .join(totals, SESSION_KEY, "left")
            .select(*SESSION_KEY, F.coalesce("students", F.lit(0)).cast("bigint").alias("students")))


def offering_enrolment(t: Tables) -> DataFrame:
    """Net enrolment per offering key: occupancy summed over its sessions rows."""
    return (session_occupancy(t).groupBy(*OFFERING_KEY)
            .agg(F.sum("students").cast("bigint").alias("enrolled")))


def customer_net_bookings(t: Tables) -> DataFrame:
    """Net bookings of each customer in each offering, across its sessions."""
    return (booking_ledger(t).groupBy("cust_id", *OFFERING_KEY)
            .agg(F.sum("delta").cast("bigint").alias("net")))


def live_bookings_detail(t: Tables, session_columns: Sequence[str] = ()) -> DataFrame:
    """Standing bookings with the card and arrival time kept.

    Per customer, session and payment kind, the latest ``bookings - cancels``
    bookings stand (by date, then arrival). Card cancellations are those with
    package_credit 0 or null, package cancellations those with 1.
    ``session_columns`` of the booked session are added. The rows are dealt out
    by customer and offering, so grouping or joining on these needs no shuffle.
    """
    ended = F.col("kind") == "cancel"
    credit = F.coalesce("package_credit", F.lit(0))
    paid = F.when(~ended, F.col("kind")).when(credit == 0, F.lit("register")).when(credit == 1, F.lit("redeem"))
    group = ["cust_id", *SESSION_KEY, "kind"]
    events = (ledger_events(t).withColumn("_cancel", ended.cast("int")).withColumn("kind", paid)
              .where(F.col("kind").isNotNull())
              .select(*group, "date", "package_id", "buy_date", "card_number", "recorded_at", "_cancel"))
    if session_columns:
        sessions = t.sessions.select(*SESSION_KEY, *[F.col(c).alias(f"session_{c}") for c in session_columns])
        events = events.join(sessions.dropDuplicates(SESSION_KEY), SESSION_KEY, "left")
    newest_first = Window.partitionBy(*group).orderBy(
        "_cancel", F.col("date").desc(), F.col("recorded_at").desc(),
        F.col("package_id").desc_nulls_last(), F.col("buy_date").desc_nulls_last(),
        F.col("card_number").desc())
    everything = Window.partitionBy(*group)
    # a cancellation without its customer or session ends no booking
    known = F.lit(True)
    for c in group:
        known = known & F.col(c).isNotNull()
    return (events.repartition("cust_id", *OFFERING_KEY)
            .withColumn("_newest", F.row_number().over(newest_first))
            .withColumn("_standing", F.sum(F.when(F.col("_cancel") == 0, 1).when(known, -1).otherwise(0)).over(everything))
            .where((F.col("_cancel") == 0) & (F.col("_newest") <= F.col("_standing")))
            .select("cust_id", *SESSION_KEY, "date", "kind", "package_id", "buy_date",
                    "card_number", "recorded_at", *[f"session_{c}" for c in session_columns]))


def live_bookings(t: Tables) -> DataFrame:
    """Bookings still standing after cancellations, one row per booking."""
    return live_bookings_detail(t).select(
        "cust_id", *SESSION_KEY, "date", "kind", "package_id", "buy_date")
