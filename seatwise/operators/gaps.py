"""Exact free teaching time of rooms, instructors, and instructors with their rooms."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatwise.functions.calendar import as_date, date_array, days
from seatwise.functions.policy import BREAK_HOURS, DEFAULT_AS_OF, TEACHING_BLOCKS
from seatwise.sources.tables import Tables

HOURS = "decimal(4,2)"


def gaps_between(busy: DataFrame, keys: list[str], start: str = "start_time", end: str = "end_time") -> DataFrame:
    """Stretches that no interval of the same ``keys`` covers: ``keys``, ``free_from``, ``free_to``.

    They lie between the first start and the last end. Intervals are read by
    their start while the latest end so far is kept; where the next one starts
    later than that, there is a gap.
    """
    earlier = Window.partitionBy(*keys).orderBy(start, end).rowsBetween(Window.unboundedPreceding, -1)
    return (busy.withColumn("free_from", F.max(end).over(earlier)).where(F.col("free_from") < F.col(start))
            .select(*keys, "free_from", F.col(start).alias("free_to")))


def _in_blocks(subjects: DataFrame, busy: DataFrame) -> DataFrame:
    """The busy times of every subject and day cut to the teaching blocks, whose ends count as busy for no time."""
    blocks = F.explode(F.array(*[F.struct(F.lit(lo).cast(HOURS).alias("opens"), F.lit(hi).cast(HOURS).alias("closes"))
                                 for lo, hi in TEACHING_BLOCKS]))
    keys = ["eid", "rid", "day"]

    def rows(df: DataFrame, start: Column, end: Column) -> DataFrame:
        return df.select(*keys, F.col("b.opens").alias("block"), start.alias("start_time"), end.alias("end_time"))

    ends = subjects.select(*keys, blocks.alias("b")).withColumn("edge", F.explode(F.array("b.opens", "b.closes")))
    taken = busy.select(*keys, "start_time", "end_time", blocks.alias("b")).where("start_time < b.closes and end_time > b.opens")
    return rows(ends, F.col("edge"), F.col("edge")).unionByName(
        rows(taken, F.greatest("start_time", "b.opens"), F.least("end_time", "b.closes")))


def free_gaps(t: Tables, as_of=DEFAULT_AS_OF, span_days: int = 14) -> DataFrame:
    """The longest unbroken free stretches of teaching time on every weekday from ``as_of``.

    Rows have a room (``eid`` null), an instructor who still works that day
    (``rid`` null), or both where some session of these days names them
    together; then both are free. An instructor also rests before and after
    each session. Sessions that do not end after they start take no time.
    """
    start = as_date(as_of)
    open_days = days(start, start + dt.timedelta(days=span_days - 1), weekdays_only=True)
    spine = F.explode(date_array(open_days)).alias("day")
    rooms = t.rooms.select("rid", spine)
    staff = (t.employees.where("category = 'instructor'").select("eid", "depart_date", spine)
             .where("depart_date is null or depart_date >= day").drop("depart_date"))
    held = t.sessions.where(F.col("date").isin(open_days)).withColumnRenamed("date", "day")
    pairs = held.select("eid", "rid").distinct().join(rooms, "rid").join(staff, ["eid", "day"]).select("eid", "rid", "day")
    held = held.where("end_time > start_time").select("eid", "rid", "day", "start_time", "end_time")
    resting = held.select("eid", "day", (F.col("start_time") - BREAK_HOURS).alias("start_time"), (F.col("end_time") + BREAK_HOURS).alias("end_time"))
    in_room = held.select("rid", "day", "start_time", "end_time")
    no_one, nowhere = F.lit(None).cast("bigint").alias("eid"), F.lit(None).cast("bigint").alias("rid")
    columns = ["eid", "rid", "day"]
    subjects = rooms.select(no_one, "rid", "day").unionByName(staff.select("eid", nowhere, "day")).unionByName(pairs)
    times = [*columns, "start_time", "end_time"]
    busy = (in_room.select(no_one, *in_room.columns).select(*times)
            .unionByName(resting.select(nowhere, *resting.columns).select(*times))
            .unionByName(pairs.join(in_room, ["rid", "day"]).select(*times))
            .unionByName(pairs.join(resting, ["eid", "day"]).select(*times)))
    busy = _in_blocks(subjects, busy)
    # Sessions in unknown rooms or by staff who have left have no block ends, and no row here.
    known = subjects.select(*[F.col(c).alias(f"_{c}") for c in columns])
    same = [busy[c].eqNullSafe(known[f"_{c}"]) for c in columns]
    found = gaps_between(busy.join(known, same, "left_semi"), [*columns, "block"])
    return found.select(*columns, F.col("free_from").cast(HOURS).alias("free_from"), F.col("free_to").cast(HOURS).alias("free_to"))
