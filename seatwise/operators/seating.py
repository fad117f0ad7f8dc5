"""Seats for everyone again when rooms may only be partly filled: a stable allocation.

Customers apply to the session they like best among those that may still take
them. A session with too many applicants keeps those it prefers, and whoever it
turned away applies elsewhere. As a session only becomes harder to enter, all
that has to be remembered between rounds is the last applicant each full one kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwise.functions.calendar import as_date
from seatwise.functions.policy import DEFAULT_AS_OF
from seatwise.operators.ledger import OFFERING_KEY, SESSION_KEY, live_bookings, with_ledger_of
from seatwise.session import cut_lineage
from seatwise.sources.tables import Tables


def stable_seats(wishes: DataFrame, seats: DataFrame) -> DataFrame:
    """The stable allocation that is best for every seeker: ``seeker``, ``place``, ``choice``.

    ``wishes`` has one row per ``seeker`` and ``place`` wanted, with ``choice``
    (1 is best) and ``standing``, which orders the seekers of a place, best
    first, without ties. ``seats`` gives the ``seats`` of each ``place``; one
    that is not listed has none. Seekers without a seat are left out. Each
    round turns someone away for good, so the rounds come to an end.
    """
    most = seats.agg(F.max("seats")).first()[0] or 0
    open_wishes = cut_lineage(wishes.join(seats.where("seats > 0"), "place"), "wishes")
    nth = F.row_number().over(Window.partitionBy("place").orderBy("standing"))
    limits = None
    while True:
        left = open_wishes
        if limits is not None:
            left = left.join(limits.select("place", "last"), "place", "left").where("last is null or standing <= last")
        best = left.groupBy("seeker").agg(F.min(F.struct("choice", "place", "standing", "seats")).alias("w")).select("seeker", "w.*")
        # The fixed bound lets every task drop all but its own best applicants before the shuffle.
        ranked = best.withColumn("nth", nth).where(F.col("nth") <= most + 1)
        full = ranked.groupBy("place").agg(F.max(F.when(F.col("nth") == F.col("seats"), F.col("standing"))).alias("last"),
                                           F.max(F.col("nth") > F.col("seats")).alias("turned_away")).where("turned_away")
        if limits is not None:
            full = (full.unionByName(limits.withColumn("turned_away", F.lit(False))).groupBy("place")
                    .agg(F.min("last").alias("last"), F.max("turned_away").alias("turned_away")))
        limits = cut_lineage(full, "limits")
        if limits.where("turned_away").isEmpty():
            return best.select("seeker", "place", "choice")


def allocate_seats(t: Tables, as_of=DEFAULT_AS_OF, share: float = 0.5) -> DataFrame:
    """One row per customer and course with bookings after ``as_of``: the session given, and which ``choice`` it was.

    Each session has ``share`` of its room's seats. Customers want what they
    booked, then the other sessions of those offerings, the earlier the
    better. Sessions prefer those who booked them, then those who first
    booked the course, then the smaller customer id. Courses do not affect
    each other, and no customer and session would rather have each other
    than what they got.
    """
    ahead = t.sessions.where(F.col("date") > F.lit(as_date(as_of))).dropDuplicates(SESSION_KEY)
    ahead = ahead.select(*SESSION_KEY, F.col("date").alias("held_on"), "start_time", "rid")
    booked = (live_bookings(with_ledger_of(t, ahead)).join(ahead.select(*SESSION_KEY), SESSION_KEY, "left_semi")
              .groupBy("cust_id", *SESSION_KEY).agg(F.min("date").alias("since")))
    booked = cut_lineage(booked, "booked_ahead")
    since = booked.groupBy("cust_id", "course_id").agg(F.min("since").alias("since"))
    order = Window.partitionBy("cust_id", "course_id").orderBy(F.col("other"), "held_on", "start_time", "launch_date", "sid")
    wishes = (booked.select("cust_id", *OFFERING_KEY).distinct().join(ahead, OFFERING_KEY)
              .join(booked.select("cust_id", *SESSION_KEY, F.lit(False).alias("other")), ["cust_id", *SESSION_KEY], "left")
              .join(since, ["cust_id", "course_id"]).withColumn("other", F.coalesce("other", F.lit(True)))
              .withColumn("choice", F.row_number().over(order))
              .select(F.struct("cust_id", "course_id").alias("seeker"), F.struct(*SESSION_KEY).alias("place"), "choice",
                      F.struct("other", "since", "cust_id").alias("standing")))
    seats = (ahead.join(t.rooms.select("rid", "seating_capacity"), "rid")
             .select(F.struct(*SESSION_KEY).alias("place"), F.floor(F.col("seating_capacity") * F.lit(str(share)).cast("decimal(10,6)")).cast("int").alias("seats")))
    given = stable_seats(wishes, seats)
    return (since.select("cust_id", "course_id")
            .join(given.select("seeker.*", "place.launch_date", "place.sid", "choice"), ["cust_id", "course_id"], "left"))
