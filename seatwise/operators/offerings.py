"""Course offerings and sessions: rollups, open seats, timetables, promotion."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwise.functions.calendar import add_months, as_date, as_timestamp, hour_of_day
from seatwise.functions.policy import (DEFAULT_AS_OF, DEFAULT_AS_OF_TIME, INACTIVITY_MONTHS,
                                       INTEREST_BOOKINGS, MIN_POPULAR_OFFERINGS)
from seatwise.operators.ledger import (OFFERING_KEY, SESSION_KEY, booking_ledger,
                                       customer_net_bookings, session_occupancy)
from seatwise.sources.tables import Tables

OFFERING_COLUMNS = ["course_id", "launch_date", "start_date", "end_date", "registration_deadline",
                    "target_number_registrations", "seating_capacity", "fees", "eid"]


def offering_rollup(t: Tables) -> DataFrame:
    """First and last session date and summed room capacity of each offering."""
    rooms = t.rooms.select("rid", F.col("seating_capacity").alias("room_capacity"))
    return (t.sessions.join(rooms, "rid", "left")
            .groupBy(*OFFERING_KEY)
            .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"),
                 F.sum(F.coalesce("room_capacity", F.lit(0))).cast("bigint").alias("seating_capacity")))


def refreshed_offerings(t: Tables, offerings: DataFrame | None = None,
                        sessions_rollup: DataFrame | None = None) -> DataFrame:
    """Offerings with stored dates and capacity replaced by the session rollup.

    ``changed`` flags rows where any of the three differs. Offerings without
    sessions keep their stored values.
    """
    o = offerings if offerings is not None else t.offerings
    r = (sessions_rollup if sessions_rollup is not None else offering_rollup(t)).select(
        *OFFERING_KEY, F.col("start_date").alias("_start"), F.col("end_date").alias("_end"),
        F.col("seating_capacity").cast("int").alias("_cap"), F.lit(True).alias("_has"))
    j = o.join(r, OFFERING_KEY, "left")
    has = F.coalesce("_has", F.lit(False))
    new_start = F.when(has, F.col("_start")).otherwise(F.col("start_date"))
    new_end = F.when(has, F.col("_end")).otherwise(F.col("end_date"))
    new_cap = F.when(has, F.col("_cap")).otherwise(F.col("seating_capacity"))
    changed = has & (~F.col("start_date").eqNullSafe(F.col("_start"))
                     | ~F.col("end_date").eqNullSafe(F.col("_end"))
                     | ~F.col("seating_capacity").eqNullSafe(F.col("_cap")))
    return j.select("course_id", "launch_date", new_start.alias("start_date"),
                    new_end.alias("end_date"), "registration_deadline",
                    "target_number_registrations", new_cap.alias("seating_capacity"),
                    "fees", "eid", changed.alias("changed"))


def open_offerings(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Offerings rows whose registration deadline is on or after ``as_of``."""
    return t.offerings.where(F.col("registration_deadline") >= F.lit(as_date(as_of)))


def enrolment_of(t: Tables, offerings: DataFrame) -> DataFrame:
    """Net enrolment of the given offerings (occupancy summed over sessions rows).

    The ledger is cut down to these offerings before it is aggregated, so
    only bookings of open offerings travel through the shuffle.
    """
    keys = offerings.select(*OFFERING_KEY).distinct()
    ledger = booking_ledger(t).join(keys, OFFERING_KEY, "left_semi")
    per_session = ledger.groupBy(*SESSION_KEY).agg(F.sum("delta").alias("students"))
    sessions = t.sessions.select(*SESSION_KEY).join(keys, OFFERING_KEY, "left_semi")
    return (sessions.join(per_session, SESSION_KEY, "left")
            .groupBy(*OFFERING_KEY)
            .agg(F.sum(F.coalesce("students", F.lit(0))).cast("bigint").alias("enrolled")))


def get_available_course_offerings(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Open offerings whose net enrolment is below their stored capacity."""
    o = open_offerings(t, as_of)
    net = F.coalesce("enrolled", F.lit(0))
    courses = t.courses.select("course_id", F.col("title").alias("course_title"), "course_area")
    return (o.join(enrolment_of(t, o), OFFERING_KEY, "left")
            .where(net < F.col("seating_capacity"))
            .join(courses, "course_id", "left")
            .select("course_id", "launch_date", "course_title", "course_area", "start_date",
                    "end_date", "registration_deadline", F.col("fees").alias("course_fees"),
                    (F.col("seating_capacity") - net).cast("bigint").alias("num_remaining_seats")))


def offerings_launched_only(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Open offerings with seats left that have already launched."""
    return get_available_course_offerings(t, as_of).where(
        F.col("launch_date") <= F.lit(as_date(as_of)))


def _session_occupancy_open(t: Tables, as_of) -> DataFrame:
    o = open_offerings(t, as_of).select(*OFFERING_KEY).distinct()
    ledger = booking_ledger(t).join(o, OFFERING_KEY, "left_semi")
    per_session = ledger.groupBy(*SESSION_KEY).agg(F.sum("delta").alias("students"))
    return (t.sessions.join(o, OFFERING_KEY, "left_semi")
            .join(per_session, SESSION_KEY, "left")
            .withColumn("students", F.coalesce("students", F.lit(0)).cast("bigint")))


def get_available_course_sessions(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Sessions of open offerings that still have a free seat in their room."""
    rooms = t.rooms.select("rid", F.col("seating_capacity").alias("room_capacity"))
    names = t.employees.select("eid", F.col("name").alias("instructor_name"))
    return (_session_occupancy_open(t, as_of)
            .join(rooms, "rid")
            .where(F.col("students") < F.col("room_capacity"))
            .join(names, "eid", "left")
            .select(*SESSION_KEY, F.col("date").alias("session_date"), "start_time",
                    "instructor_name",
                    (F.col("room_capacity") - F.col("students")).cast("bigint")
                    .alias("num_remaining_seats")))


def course_sessions_by_course(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every session of each launched open offering, with the offering's seats left."""
    launched = (offerings_launched_only(t, as_of)
                .select(*OFFERING_KEY, "num_remaining_seats").dropDuplicates(OFFERING_KEY))
    names = t.employees.select("eid", F.col("name").alias("instructor_name"))
    return (t.sessions.join(launched, OFFERING_KEY)
            .join(names, "eid", "left")
            .select(*SESSION_KEY, F.col("date").alias("session_date"), "start_time",
                    "instructor_name", "num_remaining_seats"))


def _not_ended(as_of_time, extra_hours=None):
    ts = as_timestamp(as_of_time)
    hour = F.lit(round(hour_of_day(ts), 6)).cast("decimal(10,6)")
    end = F.col("start_time") + extra_hours if extra_hours is not None else F.col("start_time")
    return ((F.col("session_date") > F.lit(ts.date()))
            | ((F.col("session_date") == F.lit(ts.date())) & (end > hour)))


def get_my_registrations(t: Tables, as_of=DEFAULT_AS_OF_TIME) -> DataFrame:
    """Each customer's booked sessions (net exactly 1) that have not yet ended."""
    held = (booking_ledger(t).groupBy("cust_id", *SESSION_KEY)
            .agg(F.sum("delta").alias("net")).where(F.col("net") == 1))
    sessions = (t.sessions.select(*SESSION_KEY, F.col("date").alias("session_date"),
                                  "start_time", "eid").dropDuplicates(SESSION_KEY))
    fees = t.offerings.select(*OFFERING_KEY, "fees").dropDuplicates(OFFERING_KEY)
    courses = t.courses.select("course_id", F.col("title").alias("course_title"), "duration")
    names = t.employees.select("eid", F.col("name").alias("instructor_name"))
    return (held.join(sessions, SESSION_KEY)
            .join(courses, "course_id", "left")
            .where(_not_ended(as_of, F.col("duration")))
            .join(fees, OFFERING_KEY, "left")
            .join(names, "eid", "left")
            .select("cust_id", *SESSION_KEY, "course_title", "fees", "session_date",
                    "start_time", "duration", "instructor_name"))


def my_offering_sessions(t: Tables, as_of=DEFAULT_AS_OF_TIME) -> DataFrame:
    """Every not-yet-started session of each offering a customer holds a booking in."""
    held = customer_net_bookings(t).where(F.col("net") > 0).select("cust_id", *OFFERING_KEY)
    sessions = (t.sessions.select(*SESSION_KEY, F.col("date").alias("session_date"), "start_time")
                .dropDuplicates(SESSION_KEY))
    return (held.join(sessions, OFFERING_KEY)
            .where(_not_ended(as_of))
            .select("cust_id", *SESSION_KEY, "session_date", "start_time"))


def popular_courses(t: Tables, as_of=DEFAULT_AS_OF,
                    min_offerings: int = MIN_POPULAR_OFFERINGS) -> DataFrame:
    """Often-offered courses whose offerings this year have rising enrolment."""
    year = as_date(as_of).year
    occ = (session_occupancy(t).groupBy(*OFFERING_KEY)
           .agg(F.sum("students").alias("enrolled")))
    o = (t.offerings.select(*OFFERING_KEY, "start_date")
         .join(occ, OFFERING_KEY, "left")
         .withColumn("net", F.coalesce("enrolled", F.lit(0)).cast("bigint")))
    total = o.groupBy("course_id").agg(F.count(F.lit(1)).alias("all_offerings"))
    this_year = o.where(F.year("start_date") == year)
    prev = F.lag("net").over(Window.partitionBy("course_id").orderBy("launch_date"))
    trend = (this_year.withColumn("_prev", prev)
             .groupBy("course_id")
             .agg(F.bool_and(F.col("_prev").isNull() | (F.col("net") > F.col("_prev"))).alias("_rising"),
                  F.count(F.lit(1)).alias("num_offerings"),
                  F.max_by("net", "launch_date").alias("num_latest_registrations")))
    return (trend.where(F.col("_rising"))
            .join(total.where(F.col("all_offerings") >= min_offerings), "course_id")
            .join(t.courses, "course_id")
            .select("course_id", F.col("title").alias("course_title"), "course_area",
                    F.col("num_offerings").cast("bigint").alias("num_offerings"),
                    F.col("num_latest_registrations").cast("bigint")
                    .alias("num_latest_registrations")))


def promote_courses(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Open offerings to suggest to inactive customers.

    Interests are the areas of a customer's three latest distinct (course,
    date) bookings, ties kept, or every area for customers who never booked.
    The top-3 per customer is a rank filter, which Spark limits map-side
    before the shuffle, so a customer with many bookings stays cheap.
    """
    d = as_date(as_of)
    since = add_months(d, -INACTIVITY_MONTHS)
    card_holders = (t.credit_cards.where(F.col("cust_id").isNotNull()).select("cust_id")
                    .join(t.customers.select("cust_id"), "cust_id", "left_semi").distinct())
    bookings = (booking_ledger(t)
                .where(F.col("kind").isin("register", "redeem") & (F.col("date") <= F.lit(d)))
                .select("cust_id", "course_id", "date").distinct())
    recent = bookings.where(F.col("date") >= F.lit(since)).select("cust_id").distinct()
    inactive = card_holders.join(recent, "cust_id", "left_anti")
    ranked = bookings.withColumn("_rank", F.rank().over(
        Window.partitionBy("cust_id").orderBy(F.col("date").desc())))
    booked_areas = (ranked.where(F.col("_rank") <= INTEREST_BOOKINGS)
                    .join(inactive, "cust_id", "left_semi")
                    .join(t.courses.select("course_id", "course_area"), "course_id")
                    .select("cust_id", "course_area"))
    never = inactive.join(bookings.select("cust_id").distinct(), "cust_id", "left_anti")
    # course_areas is a fixed, small dimension: one array row, broadcast.
    all_areas = t.course_areas.agg(F.collect_set("name").alias("_areas"))
    never_areas = (never.crossJoin(F.broadcast(all_areas))
                   .select("cust_id", F.explode("_areas").alias("course_area")))
    # both sides are made unique while small, so the large result needs no second shuffle
    interests = (booked_areas.unionByName(never_areas).distinct()
                 .join(t.customers.select("cust_id", "name").distinct(), "cust_id"))
    offers = (t.offerings.where(F.col("registration_deadline") >= F.lit(d))
              .join(t.courses.select("course_id", "title", "course_area"), "course_id")
              .select("course_area", "course_id", "title", "launch_date",
                      "registration_deadline", "fees").distinct())
    return (interests.join(offers, "course_area")
            .select("cust_id", "name", "course_area", "course_id", "title", "launch_date",
                    "registration_deadline", "fees"))
