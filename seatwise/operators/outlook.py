"""Capacity and liability reports: how full each offering is, what
cancelling every standing booking today would cost, and how much of each
instructor's and each room's teaching time is used.

Each is a grouped sum (partially aggregated before the shuffle) joined to
its dimension on the key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.functions.calendar import as_date
from seatwise.functions.policy import (DEFAULT_AS_OF, NOTICE_DAYS, REFUND_RATE,
                                       TEACHING_BLOCKS)
from seatwise.operators.ledger import (OFFERING_KEY, SESSION_KEY, live_bookings_detail,
                                       offering_enrolment, session_occupancy)
from seatwise.operators.offerings import offering_rollup
from seatwise.operators.staff import instructor_month_hours
from seatwise.sources.tables import Tables


def offering_fill_rate(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per offering: stored capacity, capacity of its sessions' rooms,
    target, net enrolment, seats left and the share of stored seats taken.

    ``fill_rate`` is null when the stored capacity is 0; ``below_target`` marks
    offerings whose enrolment has not reached the target number of
    registrations, ``is_open`` those still taking registrations.
    """
    d = as_date(as_of)
    stored = (t.offerings.select(*OFFERING_KEY, "registration_deadline",
                                 "target_number_registrations",
                                 F.col("seating_capacity").alias("stored_capacity"))
              .dropDuplicates(OFFERING_KEY))
    rooms = offering_rollup(t).select(*OFFERING_KEY,
                                      F.col("seating_capacity").alias("session_capacity"))
    enrolled = F.coalesce(F.col("enrolled"), F.lit(0)).cast("bigint")
    return (stored.join(offering_enrolment(t), OFFERING_KEY, "left")
            .join(rooms, OFFERING_KEY, "left")
            .select(*OFFERING_KEY, "registration_deadline",
                    (F.col("registration_deadline") >= F.lit(d)).alias("is_open"),
                    "target_number_registrations", "stored_capacity", "session_capacity",
                    enrolled.alias("enrolled"),
                    (F.col("stored_capacity") - enrolled).cast("bigint").alias("seats_left"),
                    F.when(F.col("stored_capacity") > 0,
                           enrolled / F.col("stored_capacity")).alias("fill_rate"),
                    (enrolled < F.col("target_number_registrations")).alias("below_target")))


def refund_liability(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per offering, the standing bookings of sessions after ``as_of`` and
    what cancelling all of them today would return.

    Card bookings of a session at least a week ahead refund 90% of the fee;
    package bookings that far ahead return their credit. Bookings of sessions
    inside the week can still be cancelled but return nothing.
    """
    d = as_date(as_of)
    notice = d + dt.timedelta(days=NOTICE_DAYS)
    sessions = (t.sessions.select(*SESSION_KEY, F.col("date").alias("session_date"))
                .dropDuplicates(SESSION_KEY))
    fees = t.offerings.select(*OFFERING_KEY, "fees").dropDuplicates(OFFERING_KEY)
    standing = (live_bookings_detail(t).select(*SESSION_KEY, "kind")
                .join(sessions, SESSION_KEY)
                .where(F.col("session_date") > F.lit(d))
                .join(fees, OFFERING_KEY, "left"))
    card = F.col("kind") == "register"
    package = F.col("kind") == "redeem"
    early = F.col("session_date") >= F.lit(notice)

    def count_if(cond):
        return F.count(F.when(cond, F.lit(1))).cast("bigint")

    refund = F.when(card & early, F.round(F.col("fees") * F.lit(REFUND_RATE), 2))
    return (standing.groupBy(*OFFERING_KEY)
            .agg(count_if(card).alias("card_bookings"),
                 count_if(package).alias("package_bookings"),
                 count_if(card & early).alias("refundable_bookings"),
                 F.coalesce(F.sum(refund), F.lit(0)).cast("decimal(20,2)").alias("refund_liability"),
                 count_if(package & early).alias("returnable_credits")))


# Teaching hours a day offers: the lengths of the teaching blocks summed.
BLOCK_HOURS_PER_DAY = sum(end - start for start, end in TEACHING_BLOCKS)


def instructor_utilisation(t: Tables) -> DataFrame:
    """Per instructor and month taught, the share of teaching-block time used.

    ``available_hours`` is the block hours of every weekday of the month on
    which the instructor was employed (from the join date, through the
    departure date when there is one); ``utilisation`` is taught hours over
    available hours, null when none were available. One row per instructor
    on the staff list and month with a session.
    """
    staff = (t.employees.where(F.col("category") == "instructor")
             .select("eid", "name", "salary_type", "join_date", "depart_date"))
    hours = instructor_month_hours(t).join(staff, "eid")
    first = F.greatest(F.col("month"), F.col("join_date"))
    last = F.least(F.last_day("month"), F.coalesce(F.col("depart_date"), F.last_day("month")))
    # at most 31 days per row, built inside the row
    weekdays = F.when(first <= last, F.size(F.filter(
        F.sequence(first, last), lambda day: F.weekday(day) < 5))).otherwise(F.lit(0))
    available = (weekdays * F.lit(BLOCK_HOURS_PER_DAY)).cast("int")
    return hours.select(
        "eid", "name", "salary_type", "month", "hours", available.alias("available_hours"),
        F.when(available > 0, F.col("hours").cast("double") / available).alias("utilisation"))


def room_utilisation(t: Tables) -> DataFrame:
    """Per room and month with a session: hours booked against the teaching-block
    hours of the month's weekdays, and seats filled against seats offered.

    ``seats_offered`` is the room's capacity once per session and
    ``seats_filled`` the sessions' net enrolment, which can exceed the seats
    offered when a room is over-booked.
    """
    rooms = t.rooms.select("rid", "location", "seating_capacity")
    month = F.col("month")
    weekdays = F.size(F.filter(F.sequence(month, F.last_day(month)),
                               lambda day: F.weekday(day) < 5))
    available = (weekdays * F.lit(BLOCK_HOURS_PER_DAY)).cast("int")
    used = (t.sessions.dropDuplicates(SESSION_KEY)
            .join(session_occupancy(t).dropDuplicates(SESSION_KEY), SESSION_KEY, "left")
            .join(rooms, "rid")
            .groupBy("rid", "location", F.trunc("date", "month").alias("month"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("sessions"),
                 F.sum(F.col("end_time") - F.col("start_time")).cast("decimal(10,2)")
                 .alias("session_hours"),
                 F.sum("seating_capacity").cast("bigint").alias("seats_offered"),
                 F.sum(F.coalesce(F.col("students"), F.lit(0))).cast("bigint").alias("seats_filled")))
    return used.select(
        "rid", "location", "month", "sessions", "session_hours",
        available.alias("available_hours"),
        (F.col("session_hours").cast("double") / available).alias("hour_utilisation"),
        "seats_offered", "seats_filled",
        F.when(F.col("seats_offered") > 0,
               F.col("seats_filled") / F.col("seats_offered")).alias("seat_fill_rate"))
