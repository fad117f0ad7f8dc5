"""Mend the future timetable: other instructors and rooms for sessions that break the rules."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwise.functions.calendar import as_date
from seatwise.functions.policy import DEFAULT_AS_OF, PART_TIME_MONTHLY_CAP
from seatwise.operators.audits import audit_room_overlap, audit_session_instructor
from seatwise.operators.changes import clear_of, slot_length
from seatwise.operators.ledger import OFFERING_KEY, SESSION_KEY, session_occupancy
from seatwise.operators.staff import instructor_month_hours
from seatwise.session import cut_lineage
from seatwise.sources.sinks import keyed_update
from seatwise.sources.tables import Tables

# A sessions row by key and time, so that repeated keys are kept apart.
SLOT = [*SESSION_KEY, "date", "start_time", "end_time"]


def instructor_faults(t: Tables) -> DataFrame:
    """Sessions whose instructor breaks a rule."""
    return audit_session_instructor(t).select(*SESSION_KEY).distinct()


def room_faults(t: Tables, students: DataFrame) -> DataFrame:
    """Sessions whose room is unknown, too small for ``students``, or shared with another session."""
    pairs = audit_room_overlap(t)
    a, b = [pairs.select(*[F.col(f"{side}_{c}").alias(c) for c in SESSION_KEY]) for side in "ab"]
    small = (t.sessions.join(t.rooms, "rid", "left").join(students, SESSION_KEY, "left")
             .where(F.col("seating_capacity").isNull() | (F.col("seating_capacity") < F.col("students"))))
    return small.select(*SESSION_KEY).unionByName(a).unionByName(b).distinct()


def suitable_instructors(t: Tables, asked: DataFrame) -> DataFrame:
    """Every instructor who may take over each session, with the hours their monthly cap leaves."""
    staff = (t.employees.where("category = 'instructor'")
             .select("eid", "depart_date", "salary_type", F.explode(F.array_distinct("course_areas")).alias("course_area")))
    hours = instructor_month_hours(t).withColumnRenamed("month", "_month")
    left = F.when(F.col("salary_type") == "hourly", PART_TIME_MONTHLY_CAP - F.coalesce("hours", F.lit(0)))
    found = (asked.drop("eid").join(t.courses.select("course_id", "course_area"), "course_id").join(staff, "course_area")
             .where("depart_date is null or depart_date >= date")
             .withColumn("_month", F.trunc("date", "month")).join(hours, ["eid", "_month"], "left")
             .withColumn("hours_left", left).where(F.col("hours_left").isNull() | (slot_length() <= F.col("hours_left"))))
    return clear_of(found, t.sessions, "eid").withColumn("preference", F.lit(0))


def suitable_rooms(t: Tables, asked: DataFrame, students: DataFrame) -> DataFrame:
    """Every free room that holds each session's students, rooms of about the smallest size preferred."""
    found = (asked.drop("rid").join(students, SESSION_KEY)
             .join(t.rooms.select("rid", "seating_capacity"), F.col("seating_capacity") >= F.col("students"))
             .withColumn("preference", F.floor(F.log2(F.greatest("seating_capacity", F.lit(1))))))
    return clear_of(found, t.sessions, "rid").withColumn("hours_left", F.lit(None).cast("decimal(10,2)"))


def _mend(t: Tables, key: str, as_of, faults: Callable[[Tables], DataFrame],
          suitable: Callable[[Tables, DataFrame], DataFrame]) -> tuple[Tables, DataFrame]:
    """Replace ``key`` (``eid`` or ``rid``) of faulty future sessions until nothing more can be cured.

    In every round each faulty session picks one suitable replacement, spread
    by a hash. Per day, one session joins each replacement and one leaves
    each instructor or room, so what a move cures by itself stays as it is.
    A round that has any candidate cures at least one session, and none moves
    twice, so the rounds come to an end. Returns the new tables and the
    sessions that nothing could cure.
    """
    future = F.col("date") > F.lit(as_date(as_of))
    session = F.struct(*SLOT)
    unmoved = t.sessions.select(*SLOT, key)
    month = Window.partitionBy(key, F.trunc("date", "month")).orderBy(*SLOT)
    while True:
        faulty = cut_lineage(t.sessions.where(future).join(faults(t), SESSION_KEY, "left_semi"), "timetable_faults")
        if faulty.isEmpty():
            return t, faulty
        asked = faulty.join(unmoved, [*SLOT, key], "left_semi").withColumn("_old", F.col(key))
        picked = (suitable(t, asked).groupBy(*SLOT)
                  .agg(F.min_by(F.struct(key, "hours_left"),
                                F.struct("preference", F.xxhash64(key, *SESSION_KEY), key)).alias("_p"), F.min("_old").alias("_old"))
                  .select(*SLOT, "_p.*", "_old"))
        picked = cut_lineage(picked, "timetable_picks")
        if picked.isEmpty():
            return t, faulty
        leaving = picked.groupBy("_old", "date").agg(F.min(session).alias("_first"))
        moves = picked.join(leaving, ["_old", "date"]).where(session == F.col("_first")).drop("_first")
        joining = moves.groupBy(key, "date").agg(F.min(session).alias("_first"))
        moves = (moves.join(joining, [key, "date"]).where(session == F.col("_first"))
                 .withColumn("_sum", F.sum(slot_length()).over(month))
                 .where(F.col("hours_left").isNull() | (F.col("_sum") <= F.col("hours_left"))))
        t = t.with_table("sessions", cut_lineage(
            keyed_update(t.sessions, moves.select(*SLOT, key), SLOT, [key]), "timetable"))


def repair_timetable(t: Tables, as_of=DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The repairs per future session, and the new ``sessions`` and ``offerings``.

    Only an instructor or room at fault is replaced, and only by one that
    cures the fault without causing another. Stored capacities of offerings
    follow the seats of the new rooms.
    """
    students = cut_lineage(session_occupancy(t).dropDuplicates(SESSION_KEY), "students")
    new, untaught = _mend(t, "eid", as_of, instructor_faults, suitable_instructors)
    new, unhoused = _mend(new, "rid", as_of, lambda now: room_faults(now, students),
                          lambda now, asked: suitable_rooms(now, asked, students))
    given = new.sessions.select(*SLOT, F.col("eid").alias("new_eid"), F.col("rid").alias("new_rid"))
    left = [faulty.select(*SESSION_KEY, F.lit(True).alias(name)).distinct()
            for name, faulty in (("instructor_fault", untaught), ("room_fault", unhoused))]
    repairs = (t.sessions.where(F.col("date") > F.lit(as_date(as_of)))
               .join(given.dropDuplicates(SLOT), SLOT)
               .join(left[0], SESSION_KEY, "left").join(left[1], SESSION_KEY, "left")
               .na.fill(False, ["instructor_fault", "room_fault"])
               .select(*SESSION_KEY, F.col("eid").alias("old_eid"), "new_eid", F.col("rid").alias("old_rid"), "new_rid",
                       "instructor_fault", "room_fault"))
    repairs = cut_lineage(repairs, "timetable_repairs")
    seats = [t.rooms.select(F.col("rid").alias(f"{side}_rid"), F.col("seating_capacity").alias(side)) for side in ("old", "new")]
    shift = (repairs.where("old_rid <> new_rid").join(seats[0], "old_rid", "left").join(seats[1], "new_rid")
             .groupBy(*OFFERING_KEY).agg(F.sum(F.col("new") - F.coalesce("old", F.lit(0))).alias("_shift")))
    capacity = (F.col("seating_capacity") + F.coalesce("_shift", F.lit(0))).cast("int")
    offerings = (t.offerings.join(shift, OFFERING_KEY, "left").withColumn("seating_capacity", capacity)
                 .select(*t.offerings.columns))
    return repairs, new.sessions, offerings
