"""A dated history of the rooms that sessions were in, and overbooking judged by the room in force on each day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.functions.calendar import as_date
from seatwise.operators.audits import end_of_day_totals
from seatwise.operators.ledger import SESSION_KEY, booking_ledger
from seatwise.sources.tables import Tables


def extend_history(history: DataFrame | None, sessions: DataFrame, since) -> DataFrame:
    """The room history with the version of ``sessions`` that holds from the date ``since`` on.

    One row per session and unbroken time in one room: ``valid_from`` and
    ``valid_to``, its last day, null while it still holds. Rows of the given
    history only change by getting a ``valid_to``: when the session has
    another room or is gone.
    """
    since = as_date(since)
    now = sessions.select(*SESSION_KEY, "rid").dropDuplicates(SESSION_KEY)
    began = now.withColumn("valid_from", F.lit(since)).withColumn("valid_to", F.lit(None).cast("date"))
    if history is None:
        return began
    closed = F.when(F.col("valid_to").isNull() & ~(F.col("held") & F.col("rid").eqNullSafe(F.col("new_rid"))),
                    F.lit(since - dt.timedelta(days=1))).otherwise(F.col("valid_to"))
    kept = (history.join(now.select(*SESSION_KEY, F.col("rid").alias("new_rid"), F.lit(True).alias("held")), SESSION_KEY, "left")
            .withColumn("held", F.coalesce("held", F.lit(False))).withColumn("valid_to", closed).select(*began.columns))
    open_rows = history.where("valid_to is null").select(*[F.col(c).alias(f"_{c}") for c in (*SESSION_KEY, "rid")])
    same = [began[c].eqNullSafe(open_rows[f"_{c}"]) for c in (*SESSION_KEY, "rid")]
    return kept.unionByName(began.join(open_rows, same, "left_anti"))


def overbooking_by_history(t: Tables, history: DataFrame) -> DataFrame:
    """Each period of a room history with the most students of any of its days, and whether the room held them.

    The first version is taken to hold before its date too. Enrolment is
    summed to one total for each session and day before it meets the periods.
    """
    first = history.agg(F.min("valid_from").alias("first"))
    totals = end_of_day_totals(booking_ledger(t), SESSION_KEY).select(*SESSION_KEY, "date", "net")
    from_start = F.col("valid_from") == F.col("first")
    before = F.max_by("net", F.when((F.col("date") <= F.col("valid_from")) & ~from_start, F.col("date")))
    within = F.max(F.when((from_start | (F.col("date") > F.col("valid_from")))
                          & (F.col("valid_to").isNull() | (F.col("date") <= F.col("valid_to"))), F.col("net")))
    period = [*SESSION_KEY, "valid_from", "valid_to", "rid"]
    # one row, the date of the first version
    most = (history.crossJoin(F.broadcast(first)).join(totals, SESSION_KEY, "left")
            .groupBy(*period).agg(F.greatest(F.coalesce(before, F.lit(0)), within).alias("most")))
    return (most.join(t.rooms.select("rid", F.col("seating_capacity").alias("capacity")), "rid", "left")
            .select(*SESSION_KEY, "valid_from", "valid_to", "rid", F.coalesce("most", F.lit(0)).cast("bigint").alias("most_students"),
                    "capacity", F.coalesce(F.col("most") > F.col("capacity"), F.lit(False)).alias("overbooked")))
