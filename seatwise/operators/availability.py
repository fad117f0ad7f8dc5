"""Who and what is free when: rooms, instructors and hour slots.

Requests name slots (date, start, duration) or courses; the answers are the
rooms or instructors free for them. Busy time comes from the sessions table
through equi-joins on (room or instructor, date) plus an interval test, so
each lookup touches only that resource's sessions of that day. Hour-slot
lists are computed per (resource, day) from at most seven slots, which keeps
every collected array bounded.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.functions.calendar import as_date, date_array, days, month_start, slot_array
from seatwise.functions.intervals import overlap_pairs
from seatwise.functions.policy import (BREAK_HOURS, DEFAULT_AS_OF, PART_TIME_MONTHLY_CAP,
                                       TEACHING_BLOCKS)
from seatwise.operators.ledger import SESSION_KEY
from seatwise.operators.staff import instructor_month_hours
from seatwise.sources.tables import Tables

SLOTS_TYPE = "array<struct<date:date,start_time:decimal(4,2),duration:decimal(4,2)>>"


def in_teaching_block(start: Column, end: Column) -> Column:
    """True when [start, end) lies wholly inside one teaching block."""
    inside = [(start >= lo) & (end <= hi) for lo, hi in TEACHING_BLOCKS]
    out = inside[0]
    for cond in inside[1:]:
        out = out | cond
    return out & (start < end)


def room_conflicts(t: Tables) -> DataFrame:
    """For each sessions row, how many other sessions share its room and time."""
    rows = t.sessions.groupBy(*SESSION_KEY, "rid", "date", "start_time", "end_time").agg(
        F.count(F.lit(1)).alias("_copies"))
    pairs = overlap_pairs(rows, ["rid", "date"], [*SESSION_KEY, "start_time", "end_time"])
    same = ((F.col("a_course_id") == F.col("b_course_id"))
            & (F.col("a_launch_date") == F.col("b_launch_date"))
            & (F.col("a_sid") == F.col("b_sid")))
    pairs = pairs.where(~same)
    ident = [*SESSION_KEY, "start_time", "end_time"]
    copies = rows.select("rid", "date", *ident, "_copies")
    # each unordered pair counts for both rows, weighted by the other's copies
    def side(me: str, other: str) -> DataFrame:
        return (pairs.select("rid", "date", *[F.col(f"{me}_{c}").alias(c) for c in ident],
                             *[F.col(f"{other}_{c}").alias(f"o_{c}") for c in ident])
                .join(copies.select("rid", "date", *[F.col(c).alias(f"o_{c}") for c in ident],
                                    F.col("_copies").alias("_w")),
                      ["rid", "date", *[f"o_{c}" for c in ident]])
                .select("rid", "date", *ident, "_w"))
    counts = (side("a", "b").unionByName(side("b", "a"))
              .groupBy("rid", "date", *ident).agg(F.sum("_w").alias("overlaps")))
    return (t.sessions.join(counts, ["rid", "date", *ident], "left")
            .select(*SESSION_KEY, "rid",
                    F.coalesce("overlaps", F.lit(0)).cast("bigint").alias("overlaps")))


def _slot_literal(slots: Iterable[tuple]) -> Column:
    return F.array(*[F.struct(F.lit(as_date(d)).alias("date"),
                              F.lit(s).cast("decimal(4,2)").alias("start_time"),
                              F.lit(n).cast("decimal(4,2)").alias("duration"))
                     for d, s, n in slots]).cast(SLOTS_TYPE)


def _free_rooms(t: Tables, slots: list[tuple], clash) -> DataFrame:
    """Rooms with no clashing session for each slot.

    The slot list is a bounded parameter, exploded per room row, so the
    work is proportional to the answer (slots x rooms).
    """
    asked = (t.rooms.select("rid")
             .withColumn("slot", F.explode(_slot_literal(slots)))
             .select("rid", "slot.date", "slot.start_time",
                     (F.col("slot.start_time") + F.col("slot.duration")).alias("_end")))
    dates = sorted({as_date(d) for d, _, _ in slots})
    busy = (t.sessions.where(F.col("date").isin(*dates))
            .select("rid", "date", F.col("start_time").alias("s_start"),
                    F.col("end_time").alias("s_end")))
    cond = ((asked.rid == busy.rid) & (asked.date == busy.date)
            & clash(busy.s_start, busy.s_end, asked.start_time, asked["_end"]))
    return asked.join(busy, cond, "left_anti").select("date", "start_time", "rid")


def find_rooms(t: Tables, slots: list[tuple]) -> DataFrame:
    """Rooms free for each (date, start, duration) slot; back-to-back allowed.

    Slots off the teaching calendar (weekends, outside the blocks) get no room.
    """
    ok = [(d, s, n) for d, s, n in slots
          if as_date(d).weekday() < 5 and any(lo <= s and s + n <= hi for lo, hi in TEACHING_BLOCKS)]
    if not ok:
        return t.spark.createDataFrame([], "date date, start_time decimal(4,2), rid bigint")
    return _free_rooms(t, ok, lambda bs, be, s, e: (bs < e) & (be > s))


def find_rooms_closed(t: Tables, slots: list[tuple]) -> DataFrame:
    """As ``find_rooms`` but a session touching the slot's start or end clashes,
    and no teaching-calendar check is made."""
    return _free_rooms(t, slots, lambda bs, be, s, e: (bs <= e) & (be >= s))


def _taken_slots(sessions: DataFrame, key: str, taken) -> DataFrame:
    """Per (key, date), the set of hour slots that ``taken(h)`` marks busy."""
    return (sessions.select(key, "date", F.explode(F.filter(slot_array(), taken)).alias("h"))
            .groupBy(key, "date").agg(F.collect_set("h").alias("_taken")))


def _free(taken: str = "_taken") -> Column:
    return F.array_except(slot_array(), F.coalesce(F.col(taken), F.array().cast("array<int>")))


def room_free_hours(t: Tables, start, end, weekdays_only: bool) -> DataFrame:
    """Free hour slots of every room on every (week)day of [start, end]."""
    spine = days(as_date(start), as_date(end), weekdays_only)
    sessions = t.sessions.where(F.col("date").between(as_date(start), as_date(end)))
    taken = _taken_slots(sessions, "rid",
                         lambda h: (F.col("start_time") < h + 1) & (F.col("end_time") > h))
    return (t.rooms.select("rid", "seating_capacity")
            .withColumn("day", F.explode(date_array(spine)))
            .join(taken.withColumnRenamed("date", "day"), ["rid", "day"], "left")
            .select("rid", "seating_capacity", "day", _free().alias("available_hours")))


def get_available_rooms(t: Tables, as_of=DEFAULT_AS_OF, span_days: int = 14) -> DataFrame:
    """Each room's free slots on every weekday of the two weeks from ``as_of``."""
    d = as_date(as_of)
    return room_free_hours(t, d, d + dt.timedelta(days=span_days - 1), True)


def available_rooms_all_days(t: Tables, as_of=DEFAULT_AS_OF, span_days: int = 14) -> DataFrame:
    """As ``get_available_rooms`` with Saturdays and Sundays included."""
    d = as_date(as_of)
    return room_free_hours(t, d, d + dt.timedelta(days=span_days - 1), False)


def specialists(t: Tables) -> DataFrame:
    """(eid, name, area, salary_type, depart_date) for every instructor and area."""
    return (t.employees.where(F.col("category") == "instructor")
            .select("eid", "name", "salary_type", "depart_date",
                    F.explode(F.array_distinct("course_areas")).alias("course_area"))
            .where(F.col("course_area").isNotNull()))


def _with_course(t: Tables, requests: DataFrame) -> DataFrame:
    return requests.join(t.courses.select("course_id", "course_area", "duration"), "course_id")


def eligible_instructors(t: Tables, requests: DataFrame) -> DataFrame:
    """Instructors who may teach each (course_id, date, start_time) request.

    Specialist in the course's area, not departed by the date, rested (no own
    session within the break of the slot) and, when paid by the hour, under
    the monthly cap after teaching it. ``hours_left`` is what the cap leaves
    of the month, null without a cap. Requests that name an ``eid`` are
    checked for that instructor alone.
    """
    named = ["eid"] if "eid" in requests.columns else []
    req = (_with_course(t, requests.select("course_id", "date", "start_time", *named))
           .withColumn("_end", F.col("start_time") + F.col("duration"))
           .where((F.weekday("date") < 5) & in_teaching_block(F.col("start_time"), F.col("_end"))))
    cand = (req.join(specialists(t), ["course_area", *named])
            .where(F.col("depart_date").isNull() | (F.col("depart_date") >= F.col("date"))))
    hours = instructor_month_hours(t).withColumnRenamed("month", "_month")
    cand = (cand.withColumn("_month", F.trunc("date", "month"))
            .join(hours.hint("merge"), ["eid", "_month"], "left")
            .where((F.col("salary_type") == "monthly")
                   | (F.coalesce("hours", F.lit(0)) + F.col("duration") <= PART_TIME_MONTHLY_CAP)))
    capped = F.coalesce(F.col("salary_type") != "monthly", F.lit(True))
    cand = cand.withColumn("hours_left", F.when(capped, PART_TIME_MONTHLY_CAP - F.coalesce("hours", F.lit(0))))
    own = t.sessions.select(F.col("eid").alias("s_eid"), F.col("date").alias("s_date"),
                            F.col("start_time").alias("s_start"), F.col("end_time").alias("s_end"))
    # the timetable grows with the company, so it is dealt out by instructor and never sent whole to every task
    rested = cand.join(
        own.hint("merge"),
        (cand.eid == own.s_eid) & (cand.date == own.s_date)
        & (own.s_start < cand["_end"] + BREAK_HOURS) & (own.s_end > cand.start_time - BREAK_HOURS),
        "left_anti")
    return rested.select("course_id", "date", "start_time", "eid", "name", "hours_left")


def find_instructors(t: Tables, requests: DataFrame) -> DataFrame:
    """``eligible_instructors`` without the hours left."""
    return eligible_instructors(t, requests).drop("hours_left")


def get_available_instructors(t: Tables, requests: DataFrame, start, end) -> DataFrame:
    """Free teaching hours of each eligible specialist, per request course and weekday."""
    lo, hi = as_date(start), as_date(end)
    month = month_start(lo)
    hours = (instructor_month_hours(t).where(F.col("month") == F.lit(month))
             .select("eid", "hours"))
    cand = (_with_course(t, requests.select("course_id").distinct())
            .join(specialists(t), "course_area")
            .where(F.col("depart_date").isNull() | (F.col("depart_date") >= F.lit(hi)))
            .join(hours, "eid", "left")
            .withColumn("hours", F.coalesce("hours", F.lit(0)).cast("decimal(8,2)"))
            .where((F.col("salary_type") == "monthly")
                   | (F.col("hours") + F.col("duration") <= PART_TIME_MONTHLY_CAP)))
    sessions = t.sessions.where(F.col("date").between(lo, hi))
    taken = _taken_slots(
        sessions, "eid",
        lambda h: (F.col("start_time") < h + BREAK_HOURS) & (F.col("end_time") > h - BREAK_HOURS))
    return (cand.withColumn("day", F.explode(date_array(days(lo, hi, True))))
            .join(taken.withColumnRenamed("date", "day"), ["eid", "day"], "left")
            .select("course_id", "eid", "name", "hours", "day", _free().alias("available_hours")))


def available_instructors_all_days(t: Tables, requests: DataFrame, start, end) -> DataFrame:
    """Free hours of every specialist of each request course on every day.

    No cap or departure test. Hours are the specialist's hours of this
    course in the month of ``start``; a session blocks whole hours from the
    floor of its start through floor(start) + floor(length).
    """
    lo, hi = as_date(start), as_date(end)
    first = month_start(lo)
    nxt = (first.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    course_hours = (t.sessions.where((F.col("date") >= F.lit(first)) & (F.col("date") < F.lit(nxt)))
                    .groupBy("eid", "course_id")
                    .agg(F.sum(F.col("end_time") - F.col("start_time")).alias("hours")))
    cand = (_with_course(t, requests.select("course_id").distinct())
            .join(specialists(t), "course_area")
            .join(course_hours, ["eid", "course_id"], "left")
            .withColumn("hours", F.coalesce("hours", F.lit(0)).cast("decimal(8,2)")))
    first_hour = F.floor("start_time")
    last_hour = first_hour + F.floor(F.col("end_time") - F.col("start_time"))
    sessions = t.sessions.where(F.col("date").between(lo, hi))
    taken = _taken_slots(sessions, "eid", lambda h: (h >= first_hour) & (h <= last_hour))
    return (cand.withColumn("day", F.explode(date_array(days(lo, hi, False))))
            .join(taken.withColumnRenamed("date", "day"), ["eid", "day"], "left")
            .select("course_id", "eid", "name", "hours", "day", _free().alias("available_hours")))
