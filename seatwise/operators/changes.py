"""Bulk change jobs: batches of requests applied to the tables.

Every job takes a request table (one row per request, ``req_id`` unique),
checks each request against the current tables, and returns a ``Change``:
the outcome of every request (status and the first failing reason), the rows
it adds to tables, and new versions of the tables it changes by key. Nothing
is edited in place; callers write the added rows and the new versions.

Requests that compete for something scarce (a seat, a credit, a room, an
instructor's hour) are admitted in ``req_id`` order. The admission ranks
are dense numbers inside each contested group, computed with range
partitioning so a group that a large share of the batch asks for is still
split across tasks. A request that passes its own checks but loses to an
earlier one is ``deferred``: it may succeed on the next run.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatwise.functions.calendar import as_date
from seatwise.functions.ids import next_ids, number_rows
from seatwise.functions.policy import (BREAK_HOURS, DEFAULT_AS_OF, NOTICE_DAYS, PAY_BY_CARD, PAY_BY_PACKAGE,
                                       REFUND_RATE)
from seatwise.operators import availability
from seatwise.operators.cards import current_card, newest_card
from seatwise.operators.ledger import (OFFERING_KEY, SESSION_KEY, booking_ledger,
                                       live_bookings_detail, session_occupancy, with_ledger_of)
from seatwise.operators.offerings import offering_rollup, refreshed_offerings
from seatwise.operators.packages import package_status
from seatwise.session import cut_lineage
from seatwise.sources.sinks import append_rows, keyed_delete, keyed_update, rows_of_touched_months
from seatwise.sources.tables import Tables

OUTCOME = ["req_id", "status", "reason"]
ROLES = ("manager", "administrator", "instructor")


class Change(NamedTuple):
    """Outcomes, whole new versions of some tables, rows to add to others, and new versions of some months' rows."""

    outcomes: DataFrame
    tables: dict[str, DataFrame]
    added: dict[str, DataFrame] = {}
    months: dict[str, DataFrame] = {}


def _rows_for(t: Tables, **rows: DataFrame) -> dict[str, DataFrame]:
    """New rows by table, in the columns of the table."""
    return {name: df.select(*t.raw(name).columns) for name, df in rows.items()}


def first_failure(checks: list[tuple[str, Column]]) -> Column:
    """The reason of the first check that fails; null checks pass."""
    reason = F.lit(None).cast("string")
    for name, failed in reversed(checks):
        reason = F.when(F.coalesce(failed, F.lit(False)), F.lit(name)).otherwise(reason)
    return reason


def status_of(reason: str = "reason") -> Column:
    return F.when(F.col(reason).isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))


def admit_in_order(df: DataFrame, group: list[str], limit: Column | None = None,
                   contested: Column | None = None) -> DataFrame:
    """Defer requests that lose to an earlier request of their group.

    Among the rows still eligible (null ``reason``), number them by req_id
    inside ``group``; rows beyond ``limit`` (default 1) get reason
    ``deferred`` and status ``deferred``. Rows for which ``contested`` does
    not hold take no part and stay as they are. The input is checkpointed
    first: it is read twice here, and admissions are chained.
    """
    df = cut_lineage(df)
    ok = df.where(F.col("reason").isNull())
    if contested is not None:
        ok = ok.where(contested)
    ranked = number_rows(ok.select("req_id", *group), ["req_id"], "_turn", group=group)
    out = df.join(ranked.select("req_id", "_turn"), "req_id", "left")
    cap = limit if limit is not None else F.lit(1)
    lost = F.col("_turn").isNotNull() & (F.col("_turn") > cap)
    return (out.withColumn("reason", F.when(lost, F.lit("deferred")).otherwise(F.col("reason")))
            .drop("_turn"))


def slot_length() -> Column:
    return F.col("end_time") - F.col("start_time")


def _dealt(df: DataFrame) -> DataFrame:
    """``df`` for a join in a round of admissions, with both sides dealt out by key.

    These rows grow with the batch. Sending them to every task would bring them
    all together on the driver first, in each round anew.
    """
    return df.hint("merge")


def clear_of(slots: DataFrame, taken: DataFrame, key: str) -> DataFrame:
    """The slots that no slot in ``taken`` of the same ``key`` and date overlaps.

    Instructors need a break between sessions, rooms do not.
    """
    gap = BREAK_HOURS if key == "eid" else 0
    other = taken.select(F.col(key).alias("_key"), F.col("date").alias("_date"),
                         (F.col("start_time") - gap).alias("_from"), (F.col("end_time") + gap).alias("_to"))
    return slots.join(_dealt(other), (F.col(key) == F.col("_key")) & (F.col("date") == F.col("_date"))
                      & (F.col("start_time") < F.col("_to")) & (F.col("end_time") > F.col("_from")), "left_anti")


def admit_slots(df: DataFrame, keys: list[str]) -> DataFrame:
    """Defer requests whose slot overlaps that of an earlier admitted request.

    ``keys`` name what a slot occupies (``rid`` a room, ``eid`` an
    instructor, whose ``hours_left`` also run down). In every round the
    requests that come first on their date for everything they occupy are
    admitted, and those they overlap drop out. A day has room for a few
    sessions only, so a room that a whole batch asks for takes a few rounds,
    each of them one grouped minimum and one join.
    """
    df = cut_lineage(df)
    hours = ["hours_left"] if "eid" in keys else []
    waiting = df.where(F.col("reason").isNull()).select("req_id", "date", "start_time", "end_time", *keys, *hours)
    admitted = []
    while not waiting.isEmpty():
        first = waiting
        for k in keys:
            first = (first.join(waiting.groupBy(k, "date").agg(F.min("req_id").alias("_first")), [k, "date"])
                     .where(F.col("req_id") == F.col("_first")).drop("_first"))
        if hours:
            month = Window.partitionBy("eid", F.trunc("date", "month")).orderBy("req_id")
            first = (first.withColumn("_sum", F.sum(slot_length()).over(month))
                     .where(F.col("hours_left").isNull() | (F.col("_sum") <= F.col("hours_left"))))
        first = cut_lineage(first)
        admitted.append(first.select("req_id"))
        waiting = waiting.join(first.select("req_id"), "req_id", "left_anti")
        for k in keys:
            waiting = clear_of(waiting, first, k)
        if hours:
            taught = first.groupBy("eid", F.trunc("date", "month").alias("_month")).agg(F.sum(slot_length()).alias("_taught"))
            waiting = (waiting.withColumn("_month", F.trunc("date", "month")).join(taught, ["eid", "_month"], "left")
                       .withColumn("hours_left", F.col("hours_left") - F.coalesce("_taught", F.lit(0)))
                       .drop("_month", "_taught")
                       .where(F.col("hours_left").isNull() | (F.col("hours_left") >= slot_length())))
        waiting = cut_lineage(waiting)
    if not admitted:
        return df
    ids = reduce(DataFrame.unionByName, admitted).withColumn("_admitted", F.lit(True))
    lost = F.col("reason").isNull() & F.col("_admitted").isNull()
    return (df.join(ids, "req_id", "left")
            .withColumn("reason", F.when(lost, F.lit("deferred")).otherwise(F.col("reason"))).drop("_admitted"))


def _outcome_status() -> Column:
    return (F.when(F.col("reason").isNull(), F.lit("accepted"))
            .when(F.col("reason") == "deferred", F.lit("deferred"))
            .otherwise(F.lit("rejected")))


def _outcomes(df: DataFrame, *extra: str) -> DataFrame:
    return df.select("req_id", _outcome_status().alias("status"),
                     F.when(F.col("reason") != "deferred", F.col("reason")).alias("reason"), *extra)


# ---------------------------------------------------------------- staff

def remove_employee(t: Tables, requests: DataFrame) -> Change:
    """Set departure dates. requests: req_id, eid, depart_date.

    Refused for staff who administer an offering whose deadline is after the
    departure, teach a session after it, or manage any area.
    """
    admin = t.offerings.groupBy("eid").agg(F.max("registration_deadline").alias("_deadline"))
    teach = t.sessions.groupBy("eid").agg(F.max("date").alias("_last_session"))
    manage = t.course_areas.groupBy("eid").agg(F.count(F.lit(1)).alias("_areas"))
    known = t.employees.select("eid", F.lit(True).alias("_known"))
    r = (requests.join(known, "eid", "left").join(admin, "eid", "left")
         .join(teach, "eid", "left").join(manage, "eid", "left"))
    d = F.col("depart_date")
    r = r.withColumn("reason", first_failure([
        ("unknown employee", F.col("_known").isNull()),
        ("administers open offering", F.col("_deadline") > d),
        ("teaches later session", F.col("_last_session") > d),
        ("manages area", F.col("_areas") > 0),
    ]))
    r = admit_in_order(r, ["eid"])
    accepted = r.where(F.col("reason").isNull()).select("eid", "depart_date")
    return Change(_outcomes(r), {
        "employees": keyed_update(t.employees, accepted, ["eid"], ["depart_date"])})


EMPLOYEE_FIELDS = ["name", "email", "phone", "address", "join_date", "category",
                   "salary_type", "salary", "course_areas"]


def add_employee(t: Tables, requests: DataFrame) -> Change:
    """Hire staff. requests: req_id plus the employee fields.

    Pay is monthly or hourly, only instructors are hourly, instructors need
    areas. New ids follow the largest existing one in req_id order. A new
    manager takes over the listed areas that exist (the latest request wins).
    """
    areas = F.coalesce("course_areas", F.array().cast("array<string>"))
    r = requests.withColumn("reason", first_failure([
        ("bad pay type", ~F.coalesce(F.col("salary_type").isin("monthly", "hourly"), F.lit(False))),
        ("bad category", ~F.coalesce(F.col("category").isin(*ROLES), F.lit(False))),
        ("hourly non-instructor", (F.col("salary_type") == "hourly")
         & (F.col("category") != "instructor")),
        ("no areas", (F.col("category") == "instructor") & (F.size(areas) == 0)),
    ]))
    ok = next_ids(r.where(F.col("reason").isNull()), t.employees, "eid", "req_id", "new_eid")
    r = r.join(ok.select("req_id", "new_eid"), "req_id", "left")
    hires = ok.select(F.col("new_eid").alias("eid"), *EMPLOYEE_FIELDS,
                      F.lit(None).cast("date").alias("depart_date"))
    takeovers = (ok.where(F.col("category") == "manager")
                 .select("req_id", "new_eid", F.explode(F.array_distinct("course_areas")).alias("name"))
                 .groupBy("name").agg(F.max_by("new_eid", "req_id").alias("eid")))
    return Change(_outcomes(r, "new_eid"), {
        "course_areas": keyed_update(t.course_areas, takeovers, ["name"], ["eid"]),
    }, _rows_for(t, employees=hires))


# ---------------------------------------------------------------- customers and cards

def add_customer(t: Tables, requests: DataFrame, as_of=DEFAULT_AS_OF) -> Change:
    """Register customers with a first card owned from ``as_of``.

    requests: req_id, name, address, phone, email, card_number, expiry_date.
    """
    d = as_date(as_of)
    taken = t.credit_cards.select(F.col("number").alias("card_number"), F.lit(True).alias("_taken"))
    r = requests.join(taken, "card_number", "left").withColumn("reason", first_failure([
        ("card expired", F.col("expiry_date") <= F.lit(d)),
        ("card in use", F.col("_taken")),
    ]))
    r = admit_in_order(r, ["card_number"])
    ok = next_ids(r.where(F.col("reason").isNull()), t.customers, "cust_id", "req_id", "new_cust_id")
    r = r.join(ok.select("req_id", "new_cust_id"), "req_id", "left")
    customers = ok.select(F.col("new_cust_id").alias("cust_id"), "name", "email", "phone", "address")
    cards = ok.select(F.col("card_number").alias("number"), F.col("new_cust_id").alias("cust_id"),
                      F.lit(d).alias("from_date"), "expiry_date")
    return Change(_outcomes(r, "new_cust_id"), {}, _rows_for(t, customers=customers, credit_cards=cards))


def update_credit_card(t: Tables, requests: DataFrame, as_of=DEFAULT_AS_OF) -> Change:
    """Add a new card for known customers, keeping the old ones.

    requests: req_id, cust_id, card_number, expiry_date. One card per
    customer per batch: the lowest req_id wins, the others are refused.
    """
    d = as_date(as_of)
    known = t.customers.select("cust_id", F.lit(True).alias("_known")).distinct()
    r = requests.join(known, "cust_id", "left").withColumn("reason", first_failure([
        ("unknown customer", F.col("_known").isNull()),
        ("card expired", F.col("expiry_date") <= F.lit(d)),
    ]))
    first = number_rows(r.where(F.col("reason").isNull()).select("req_id", "cust_id"),
                        ["req_id"], "_turn", group=["cust_id"])
    r = (r.join(first.select("req_id", "_turn"), "req_id", "left")
         .withColumn("reason", F.when(F.col("_turn") > 1, F.lit("duplicate request"))
                     .otherwise(F.col("reason"))))
    cards = (r.where(F.col("reason").isNull())
             .select(F.col("card_number").alias("number"), "cust_id", F.lit(d).alias("from_date"),
                     "expiry_date"))
    return Change(r.select("req_id", "cust_id", status_of().alias("status"), "reason"), {},
                  _rows_for(t, credit_cards=cards))


# ---------------------------------------------------------------- catalogue

def add_course(t: Tables, requests: DataFrame) -> Change:
    """New courses. requests: req_id, title, description, course_area, duration."""
    areas = t.course_areas.select(F.col("name").alias("course_area"), F.lit(True).alias("_area"))
    r = requests.join(areas, "course_area", "left").withColumn("reason", first_failure([
        ("unknown area", F.col("_area").isNull()),
        ("bad duration", F.col("duration") <= 0),
    ]))
    ok = next_ids(r.where(F.col("reason").isNull()), t.courses, "course_id", "req_id", "new_course_id")
    r = r.join(ok.select("req_id", "new_course_id"), "req_id", "left")
    courses = ok.select(F.col("new_course_id").alias("course_id"), "title", "description",
                        "course_area", "duration")
    return Change(_outcomes(r, "new_course_id"), {}, _rows_for(t, courses=courses))


def add_course_package(t: Tables, requests: DataFrame, as_of=DEFAULT_AS_OF) -> Change:
    """New packages. requests: req_id, name, num_free_registrations,
    sale_start_date, sale_end_date, price."""
    d = as_date(as_of)
    r = requests.withColumn("reason", first_failure([
        ("starts in the past", F.col("sale_start_date") < F.lit(d)),
        ("window reversed", F.col("sale_start_date") > F.col("sale_end_date")),
        ("negative price", F.col("price") < 0),
    ]))
    ok = next_ids(r.where(F.col("reason").isNull()), t.course_packages, "package_id", "req_id",
                  "new_package_id")
    r = r.join(ok.select("req_id", "new_package_id"), "req_id", "left")
    packs = ok.select(F.col("new_package_id").alias("package_id"), "num_free_registrations",
                      "sale_start_date", "sale_end_date", "name", "price")
    return Change(_outcomes(r, "new_package_id"), {}, _rows_for(t, course_packages=packs))


# ---------------------------------------------------------------- packages and bookings

def buy_course_package(t: Tables, requests: DataFrame, as_of=DEFAULT_AS_OF) -> Change:
    """Package purchases on each customer's newest card, dated ``as_of``.

    requests: req_id, cust_id, package_id. Refused without a card, while the
    customer's latest package is still in use, or on an expired card.
    """
    d = as_date(as_of)
    cards = newest_card(t)
    status = package_status(t, d).select("cust_id", F.col("status").alias("_pkg_status"))
    packs = t.course_packages.select("package_id", "num_free_registrations", "sale_start_date",
                                     "sale_end_date", F.lit(True).alias("_pkg"))
    r = (requests.join(cards, "cust_id", "left").join(status, "cust_id", "left")
         .join(packs, "package_id", "left"))
    r = r.withColumn("reason", first_failure([
        ("no card", F.col("card_number").isNull()),
        ("package in use", F.col("_pkg_status").isin("active", "partially active")),
        ("card expired", F.col("expiry_date") < F.lit(d)),
        ("unknown package", F.col("_pkg").isNull()),
        ("not on sale", (F.col("sale_start_date") > F.lit(d)) | (F.col("sale_end_date") < F.lit(d))),
    ]))
    r = admit_in_order(r, ["cust_id"])
    ok = F.col("reason").isNull()
    r = r.select("req_id", "reason", "package_id", "cust_id",
                 F.when(ok, F.col("card_number")).alias("card_number"),
                 F.when(ok, F.col("num_free_registrations")).alias("num_remaining_redemptions"))
    buys = (r.where(ok).select("package_id", "card_number", F.lit(d).alias("date"),
                               "num_remaining_redemptions"))
    return Change(_outcomes(r, "package_id", "card_number", "num_remaining_redemptions"),
                  {}, _rows_for(t, buys=buys))


def _session_dates(t: Tables) -> DataFrame:
    return (t.sessions.select(*SESSION_KEY, F.col("date").alias("session_date"), "start_time",
                              "rid", "eid").dropDuplicates(SESSION_KEY))


def cancel_registration(t: Tables, requests: DataFrame, as_of=DEFAULT_AS_OF) -> Change:
    """Cancel each customer's latest standing booking of an offering.

    requests: cust_id, course_id, launch_date (req_id optional). Card
    bookings cancelled at least a week ahead refund 90% of the fee; package
    bookings refund nothing but return their credit when a week ahead.
    """
    d = as_date(as_of)
    live = live_bookings_detail(t, ["date"])
    # latest booking date, then later session, then higher sid; a card booking wins a tie
    target = (live.groupBy("cust_id", *OFFERING_KEY)
              .agg(F.max_by(F.struct("sid", "kind", "session_date", "package_id", "card_number",
                                     "buy_date"),
                            F.struct("date", "session_date", "sid",
                                     (F.col("kind") == "register").alias("_card"))).alias("_t")))
    fees = t.offerings.select(*OFFERING_KEY, "fees").dropDuplicates(OFFERING_KEY)
    r = (requests.join(target, ["cust_id", *OFFERING_KEY], "left").join(fees, OFFERING_KEY, "left")
         .withColumn("reason", first_failure([
             ("no live booking", F.col("_t").isNull()),
             ("session started", ~F.coalesce(F.col("_t.session_date") > F.lit(d), F.lit(False))),
         ])))
    ok = F.col("reason").isNull()
    early = F.col("_t.session_date") >= F.lit(d + dt.timedelta(days=NOTICE_DAYS))
    card = F.col("_t.kind") == "register"
    refund = F.when(card & early, F.round(F.col("fees") * F.lit(REFUND_RATE), 2)).otherwise(F.lit(0))
    r = r.select("*", F.col("_t.sid").alias("sid"),
                 F.when(ok, refund).cast("decimal(10,2)").alias("refund_amt"),
                 F.when(ok, F.when(card, 0).otherwise(1)).cast("int").alias("package_credit"))
    r = cut_lineage(r)  # outcomes, cancellations and credits are all taken from it
    accepted = r.where(ok)
    cancels = accepted.select("cust_id", *SESSION_KEY, F.lit(d).alias("date"), "refund_amt",
                              "package_credit",
                              F.lit(dt.datetime(d.year, d.month, d.day)).alias("recorded_at"))
    credits = (accepted.where(~card & early)
               .groupBy(F.col("_t.package_id").alias("package_id"),
                        F.col("_t.card_number").alias("card_number"),
                        F.col("_t.buy_date").alias("date"))
               .agg(F.count(F.lit(1)).alias("_back")))
    buys = (t.buys.join(credits, ["package_id", "card_number", "date"], "left")
            .select("package_id", "card_number", "date",
                    (F.col("num_remaining_redemptions") + F.coalesce("_back", F.lit(0)))
                    .cast("int").alias("num_remaining_redemptions")))
    outcomes = r.select("cust_id", *SESSION_KEY, status_of().alias("status"), "reason",
                        "refund_amt", "package_credit")
    return Change(outcomes, {"buys": buys}, _rows_for(t, cancels=cancels))


def _seats(t: Tables, ledger: DataFrame | None = None) -> DataFrame:
    rooms = t.rooms.select("rid", F.col("seating_capacity").alias("capacity"))
    return (_session_dates(t).join(rooms, "rid", "left")
            .join(session_occupancy(t, ledger).dropDuplicates(SESSION_KEY), SESSION_KEY, "left")
            .withColumn("free", F.col("capacity") - F.coalesce("students", F.lit(0))))


def register_session(t: Tables, requests: DataFrame, as_of=DEFAULT_AS_OF) -> Change:
    """Book sessions by card (payment_method 0) or package credit (1).

    requests: req_id, cust_id, course_id, launch_date, sid, payment_method.
    Each request is checked on its own, then admitted in req_id order: one
    per customer and course, then within each purchase's credits, then
    within each session's free seats.
    """
    d = as_date(as_of)
    known = t.customers.select("cust_id", F.lit(True).alias("_known")).distinct()
    # read for the seats taken and for the courses a customer holds
    ledger = cut_lineage(booking_ledger(t).select("cust_id", *SESSION_KEY, "delta"))
    seats = _seats(t, ledger)
    deadlines = (t.offerings.select(*OFFERING_KEY, "registration_deadline")
                 .dropDuplicates(OFFERING_KEY))
    held = (ledger.groupBy("cust_id", "course_id")
            .agg(F.sum("delta").alias("_held")))
    card = current_card(t, d).withColumnRenamed("card_number", "_card")
    # the purchase with the smallest positive stored balance pays a package booking
    owners = t.credit_cards.where(F.col("cust_id").isNotNull()).select(
        F.col("number").alias("card_number"), "cust_id")
    purse = (t.distinct("buys").where(F.col("num_remaining_redemptions") > 0)
             .join(owners, "card_number")
             .groupBy("cust_id")
             .agg(F.min_by(F.struct("package_id", "card_number", F.col("date").alias("buy_date"),
                                    "num_remaining_redemptions"),
                           F.struct("num_remaining_redemptions", "date", "package_id"))
                  .alias("_p")))
    r = (requests.join(known, "cust_id", "left")
         .join(seats.select(*SESSION_KEY, "free", F.lit(True).alias("_session")), SESSION_KEY, "left")
         .join(deadlines, OFFERING_KEY, "left")
         .join(held, ["cust_id", "course_id"], "left")
         .join(card, "cust_id", "left").join(purse, "cust_id", "left"))
    by_card = F.col("payment_method") == PAY_BY_CARD
    by_package = F.col("payment_method") == PAY_BY_PACKAGE
    r = r.withColumn("reason", first_failure([
        ("unknown customer", F.col("_known").isNull()),
        ("unknown session", F.col("_session").isNull()),
        ("bad payment method", ~(by_card | by_package)),
        ("registration closed", F.col("registration_deadline") < F.lit(d)),
        ("already registered for course", F.col("_held") > 0),
        ("no valid card", by_card & F.col("_card").isNull()),
        ("no package credit", by_package & F.col("_p").isNull()),
        ("session full", F.col("free") <= 0),
    ]))
    r = admit_in_order(r, ["cust_id", "course_id"])
    r = r.withColumn("_pkey", F.when(by_package, F.to_json("_p")))
    r = admit_in_order(r, ["_pkey"], F.col("_p.num_remaining_redemptions"), contested=by_package)
    r = admit_in_order(r, SESSION_KEY, F.col("free"))
    ok = F.col("reason").isNull()
    r = r.select("*", F.when(ok, F.when(by_card, F.col("_card")).otherwise(F.col("_p.card_number")))
                 .alias("card_number"),
                 F.when(ok & by_package, F.col("_p.package_id")).alias("package_id"),
                 F.when(ok & by_package, F.col("_p.buy_date")).alias("buy_date"))
    booked = r.where(ok).select(
        "card_number", *SESSION_KEY, F.lit(d).alias("date"), "payment_method", "package_id",
        "buy_date", F.lit(dt.datetime(d.year, d.month, d.day)).alias("recorded_at"))
    used = (booked.where(F.col("payment_method") == PAY_BY_PACKAGE)
            .groupBy("package_id", "card_number", F.col("buy_date").alias("date"))
            .agg(F.count(F.lit(1)).alias("_used")))
    buys = (t.buys.join(used, ["package_id", "card_number", "date"], "left")
            .select("package_id", "card_number", "date",
                    (F.col("num_remaining_redemptions") - F.coalesce("_used", F.lit(0)))
                    .cast("int").alias("num_remaining_redemptions")))
    return Change(_outcomes(r, "card_number", "package_id", "buy_date"),
                  {"buys": buys}, _rows_for(t, registrations=booked))


def update_course_session(t: Tables, requests: DataFrame, as_of=DEFAULT_AS_OF) -> Change:
    """Move each customer's latest standing booking of an offering to another session.

    requests: req_id, cust_id, course_id, launch_date, new_sid. Both sessions
    must lie after ``as_of``, and the new one must have a free seat; seats are
    taken in req_id order. Of the registrations only the months with a moved
    booking get a new version.
    """
    d = as_date(as_of)
    t = with_ledger_of(t, requests)
    live = live_bookings_detail(t)
    latest = (live.groupBy("cust_id", *OFFERING_KEY)
              .agg(F.max_by(F.struct("sid", "date", "recorded_at", "card_number", "kind",
                                     "package_id", "buy_date"),
                            F.struct("date", "recorded_at", "sid")).alias("_b")))
    seats = _seats(t).select(*OFFERING_KEY, F.col("sid").alias("new_sid"), "session_date",
                             "free", F.lit(True).alias("_session"))
    r = (requests.join(latest, ["cust_id", *OFFERING_KEY], "left")
         .join(seats, [*OFFERING_KEY, "new_sid"], "left").withColumn("_sid", F.col("_b.sid"))
         .join(_session_dates(t).select(*OFFERING_KEY, F.col("sid").alias("_sid"), F.col("session_date").alias("_booked_date")),
               [*OFFERING_KEY, "_sid"], "left"))
    r = r.withColumn("reason", first_failure([
        ("no live booking", F.col("_b").isNull()),
        ("booked session held", F.col("_booked_date") <= F.lit(d)),
        ("unknown session", F.col("_session").isNull()),
        ("same session", F.col("_b.sid") == F.col("new_sid")),
        ("session started", F.col("session_date") <= F.lit(d)),
        ("session full", F.col("free") <= 0),
    ]))
    r = admit_in_order(r, ["cust_id", *OFFERING_KEY])
    r = admit_in_order(r, [*OFFERING_KEY, "new_sid"], F.col("free"))
    moves = r.where(F.col("reason").isNull()).select(
        F.col("_b.card_number").alias("card_number"), *OFFERING_KEY,
        F.col("_b.sid").alias("sid"), F.col("_b.date").alias("date"),
        F.col("_b.recorded_at").alias("recorded_at"), F.col("new_sid").alias("_to"))
    regs = (rows_of_touched_months(t.registrations, moves, "date")
            .join(moves, ["card_number", *SESSION_KEY, "date", "recorded_at"], "left")
            .withColumn("sid", F.coalesce("_to", "sid")))
    return Change(_outcomes(r, F.col("_b.sid").alias("old_sid"), "new_sid"), {},
                  months={"registrations": regs.select(*t.registrations.columns, "month")})


# ---------------------------------------------------------------- timetable

def _future_session(t: Tables, requests: DataFrame, d: dt.date) -> DataFrame:
    return requests.join(_session_dates(t).withColumn("_session", F.lit(True)), SESSION_KEY, "left")


def update_instructor(t: Tables, requests: DataFrame, as_of=DEFAULT_AS_OF) -> Change:
    """Give future sessions another eligible instructor.

    requests: req_id, course_id, launch_date, sid, eid. The instructor must
    pass the same rules as a new booking of the slot (specialist, employed,
    rested, under the part-time cap), so the current instructor is refused.
    The rules hold across the batch: later requests see the hours that
    earlier ones have filled.
    """
    d = as_date(as_of)
    r = _future_session(t, requests.withColumnRenamed("eid", "new_eid"), d).drop("eid").withColumnsRenamed(
        {"new_eid": "eid", "session_date": "date"})
    asked = r.where(F.col("_session").isNotNull()).select("course_id", "date", "start_time", "eid")
    fits = (availability.eligible_instructors(t, asked.distinct()).drop("name").withColumn("_fits", F.lit(True)))
    durations = t.courses.select("course_id", "duration")
    r = (r.join(fits, ["course_id", "date", "start_time", "eid"], "left").join(durations, "course_id", "left")
         .withColumn("end_time", F.col("start_time") + F.col("duration")))
    r = r.withColumn("reason", first_failure([
        ("unknown session", F.col("_session").isNull()),
        ("session started", F.col("date") <= F.lit(d)),
        ("instructor not eligible", F.col("_fits").isNull()),
    ]))
    r = admit_slots(admit_in_order(r, SESSION_KEY), ["eid"])
    moves = r.where(F.col("reason").isNull()).select(*SESSION_KEY, "eid")
    return Change(_outcomes(r, F.col("eid").alias("new_eid")),
                  {"sessions": keyed_update(t.sessions, moves, SESSION_KEY, ["eid"])})


def update_room(t: Tables, requests: DataFrame, as_of=DEFAULT_AS_OF) -> Change:
    """Move future sessions to rooms that are free and hold the current students.

    requests: req_id, course_id, launch_date, sid, rid. The offering's
    capacity moves by the difference between the rooms. Moves into one room
    are admitted in req_id order as long as their hours do not overlap.
    """
    d = as_date(as_of)
    rooms = t.rooms.select(F.col("rid").alias("new_rid"), F.col("seating_capacity").alias("_new_cap"))
    old_caps = t.rooms.select("rid", F.col("seating_capacity").alias("_old_cap"))
    occ = session_occupancy(t).dropDuplicates(SESSION_KEY)
    r = (_future_session(t, requests.withColumnRenamed("rid", "new_rid"), d)
         .join(rooms, "new_rid", "left").join(old_caps, "rid", "left")
         .join(occ, SESSION_KEY, "left"))
    sessions = t.sessions.select(F.col("rid").alias("b_rid"), F.col("date").alias("b_date"),
                                 F.col("start_time").alias("b_start"), F.col("end_time").alias("b_end"),
                                 *[F.col(c).alias(f"b_{c}") for c in SESSION_KEY])
    ends = t.sessions.select(*SESSION_KEY, "end_time").dropDuplicates(SESSION_KEY)
    r = r.join(ends, SESSION_KEY, "left")
    clash = (sessions.join(r.select("req_id", "new_rid", "session_date", "start_time", "end_time",
                                    *SESSION_KEY),
                           (F.col("b_rid") == F.col("new_rid")) & (F.col("b_date") == F.col("session_date"))
                           & (F.col("b_start") < F.col("end_time")) & (F.col("b_end") > F.col("start_time"))
                           & ~((F.col("b_course_id") == F.col("course_id"))
                               & (F.col("b_launch_date") == F.col("launch_date"))
                               & (F.col("b_sid") == F.col("sid"))))
             .select("req_id").distinct().withColumn("_busy", F.lit(True)))
    r = r.join(clash, "req_id", "left")
    r = r.withColumn("reason", first_failure([
        ("unknown session", F.col("_session").isNull()),
        ("session started", F.col("session_date") <= F.lit(d)),
        ("unknown room", F.col("_new_cap").isNull()),
        ("room busy", F.col("_busy")),
        ("room too small", F.col("_new_cap") < F.coalesce("students", F.lit(0))),
    ]))
    r = r.drop("rid").withColumnsRenamed({"new_rid": "rid", "session_date": "date"})
    r = admit_slots(admit_in_order(r, SESSION_KEY), ["rid"]).withColumnRenamed("rid", "new_rid")
    ok = r.where(F.col("reason").isNull())
    moves = ok.select(*SESSION_KEY, F.col("new_rid").alias("rid"))
    shift = (ok.groupBy(*OFFERING_KEY)
             .agg(F.sum(F.col("_new_cap") - F.coalesce("_old_cap", F.lit(0))).alias("_shift")))
    offerings = (t.offerings.join(shift, OFFERING_KEY, "left")
                 .withColumn("seating_capacity",
                             (F.col("seating_capacity") + F.coalesce("_shift", F.lit(0))).cast("int"))
                 .select(*t.offerings.columns))
    return Change(_outcomes(r, "new_rid"), {
        "sessions": keyed_update(t.sessions, moves, SESSION_KEY, ["rid"]),
        "offerings": offerings})


def remove_session(t: Tables, requests: DataFrame, as_of=DEFAULT_AS_OF) -> Change:
    """Delete sessions without students, never an offering's last one.

    requests: course_id, launch_date, sid (req_id optional). Offerings
    that lose sessions get their dates and capacity from what remains.
    """
    d = as_date(as_of)
    occ = session_occupancy(t).dropDuplicates(SESSION_KEY)
    r = (_future_session(t, requests, d).join(occ, SESSION_KEY, "left")
         .withColumn("reason", first_failure([
             ("unknown session", F.col("_session").isNull()),
             ("has students", F.col("students") > 0),
             ("session held", F.col("session_date") < F.lit(d)),
         ])))
    total = (t.sessions.select(*SESSION_KEY).distinct().groupBy(*OFFERING_KEY)
             .agg(F.count(F.lit(1)).alias("_all")))
    passing = (r.where(F.col("reason").isNull()).select(*SESSION_KEY).distinct()
               .groupBy(*OFFERING_KEY).agg(F.count(F.lit(1)).alias("_asked"),
                                           F.max("sid").alias("_top")))
    r = (r.join(total, OFFERING_KEY, "left").join(passing, OFFERING_KEY, "left")
         .withColumn("reason", F.when(F.col("reason").isNull() & (F.col("_asked") == F.col("_all"))
                                      & (F.col("sid") == F.col("_top")), F.lit("last session"))
                     .otherwise(F.col("reason"))))
    r = cut_lineage(r)  # outcomes, sessions and offerings are all taken from it
    gone = r.where(F.col("reason").isNull()).select(*SESSION_KEY).distinct()
    sessions = keyed_delete(t.sessions, gone, SESSION_KEY)
    touched = gone.select(*OFFERING_KEY).distinct()
    rollup = offering_rollup(t.with_table("sessions", sessions)).join(touched, OFFERING_KEY, "left_semi")
    offerings = refreshed_offerings(t, sessions_rollup=rollup).drop("changed")
    return Change(r.select(*SESSION_KEY, status_of().alias("status"), "reason"),
                  {"sessions": sessions, "offerings": offerings})


def _slot_checks(t: Tables, r: DataFrame) -> DataFrame:
    """Flag requested sessions (date, start_time, end_time, rid, eid) that
    clash with the timetable: room busy, instructor not eligible."""
    room_busy = (r.select("req_id", "rid", "date", "start_time", "end_time")
                 .join(t.sessions.select("rid", "date", F.col("start_time").alias("s_start"),
                                         F.col("end_time").alias("s_end")), ["rid", "date"])
                 .where((F.col("s_start") < F.col("end_time")) & (F.col("s_end") > F.col("start_time")))
                 .select("req_id").distinct().withColumn("_room_busy", F.lit(True)))
    fits = (availability.eligible_instructors(
        t, r.select("course_id", "date", "start_time", "eid").distinct())
        .drop("name").withColumn("_fits", F.lit(True)))
    rooms = t.rooms.select("rid", F.col("seating_capacity").alias("room_capacity"))
    return (r.join(room_busy, "req_id", "left")
            .join(fits, ["course_id", "date", "start_time", "eid"], "left")
            .join(rooms, "rid", "left"))


def add_session(t: Tables, requests: DataFrame, as_of=DEFAULT_AS_OF) -> Change:
    """Add sessions to open offerings.

    requests: req_id, course_id, launch_date, sid, date, start_time, eid,
    rid. The slot must be on the teaching calendar, the room free, the
    instructor eligible and the offering's own sessions clear of it. Offering
    dates widen and capacity is recomputed. These rules also hold between
    the requests of a batch, in req_id order.
    """
    d = as_date(as_of)
    o = (t.offerings.select(*OFFERING_KEY, "registration_deadline").dropDuplicates(OFFERING_KEY)
         .withColumn("_offering", F.lit(True)))
    dur = t.courses.select("course_id", "duration")
    existing = t.sessions.select(*SESSION_KEY, F.lit(True).alias("_exists")).distinct()
    r = (requests.join(o, OFFERING_KEY, "left").join(dur, "course_id", "left")
         .join(existing, SESSION_KEY, "left")
         .withColumn("end_time", F.col("start_time") + F.col("duration")))
    r = _slot_checks(t, r)
    own = (r.select("req_id", *OFFERING_KEY, "date", "start_time", "end_time")
           .join(t.sessions.select(*OFFERING_KEY, "date", F.col("start_time").alias("o_start"),
                                   F.col("end_time").alias("o_end")), [*OFFERING_KEY, "date"])
           .where((F.col("o_start") < F.col("end_time")) & (F.col("o_end") > F.col("start_time")))
           .select("req_id").distinct().withColumn("_own_clash", F.lit(True)))
    r = r.join(own, "req_id", "left")
    r = r.withColumn("reason", first_failure([
        ("unknown offering", F.col("_offering").isNull()),
        ("registration closed", F.col("registration_deadline") < F.lit(d)),
        ("session exists", F.col("_exists")),
        ("unknown course", F.col("duration").isNull()),
        ("not a teaching slot", (F.weekday("date") >= 5)
         | ~availability.in_teaching_block(F.col("start_time"), F.col("end_time"))),
        ("unknown room", F.col("room_capacity").isNull()),
        ("room busy", F.col("_room_busy")),
        ("instructor not eligible", F.col("_fits").isNull()),
        ("offering clash", F.col("_own_clash")),
    ]))
    r = r.withColumn("offering", F.concat_ws(" ", *OFFERING_KEY))
    r = admit_slots(admit_in_order(r, SESSION_KEY), ["rid", "eid", "offering"])
    # read several times below
    new = cut_lineage(r.where(F.col("reason").isNull()).select(*t.sessions.columns))
    sessions = append_rows(t.sessions, new)
    touched = new.select(*OFFERING_KEY).distinct()
    rollup = offering_rollup(t.with_table("sessions", sessions)).join(touched, OFFERING_KEY, "left_semi")
    return Change(_outcomes(r), {
        "offerings": refreshed_offerings(t, sessions_rollup=rollup).drop("changed")}, _rows_for(t, sessions=new))


OFFERING_REQUEST = ("req_id bigint, course_id bigint, fees decimal(10,2), launch_date date, "
                    "registration_deadline date, target_number_registrations int, eid bigint, "
                    "sessions array<struct<date:date,start_time:decimal(4,2),rid:bigint>>")


SLOT = ["course_area", "duration", "date", "start_time"]


def _first_in_line(slots: DataFrame, group: list[str]) -> DataFrame:
    """The requests (``req_id``) whose every slot comes first in its group."""
    first = slots.groupBy(*group).agg(F.min("req_id").alias("_first"))
    return (slots.join(_dealt(first), group).groupBy("req_id")
            .agg(F.bool_and(F.col("_first") == F.col("req_id")).alias("_ok")).where("_ok").select("req_id"))


def _checked_slots(t: Tables, base: DataFrame) -> DataFrame:
    """One row per wanted session with the first reason why it cannot take place."""
    slots = (base.select("req_id", "course_id", "course_area", "duration", "launch_date",
                         F.posexplode("sessions").alias("_pos", "s"))
             .select("req_id", "course_id", "course_area", "duration", "launch_date",
                     (F.col("_pos") + 1).cast("int").alias("sid"), "s.date", "s.start_time",
                     (F.col("s.start_time") + F.col("duration")).alias("end_time"), "s.rid"))
    rooms = t.rooms.select("rid", F.col("seating_capacity").alias("room_capacity"))
    slots = cut_lineage(slots.join(rooms, "rid", "left"))
    open_rooms = clear_of(slots, t.sessions, "rid").select("req_id", "sid", F.lit(True).alias("_open"))
    order = Window.partitionBy("req_id", "date").orderBy("start_time", "sid")
    return (slots.join(open_rooms, ["req_id", "sid"], "left")
            .withColumn("_before", F.lag("end_time").over(order))
            .withColumn("reason", first_failure([
                ("not a teaching slot", (F.weekday("date") >= 5)
                 | ~availability.in_teaching_block(F.col("start_time"), F.col("end_time"))),
                ("unknown room", F.col("room_capacity").isNull()),
                ("room busy", F.col("_open").isNull()),
                ("sessions clash", F.col("_before") > F.col("start_time")),
            ])).drop("_open", "_before"))


def _staff_round(t: Tables, waiting: DataFrame, pick: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """One round of giving whole offerings their instructors.

    Returns the sessions placed, the requests for which no instructor is left,
    and the requests that came first everywhere and still cannot be staffed.
    The k-th request for a slot gets its k-th eligible instructor, and an
    offering is placed if all of its instructors are free for all of it.
    """
    # eligibility depends on area, length and time, so one course stands for all alike
    asked = waiting.groupBy(*SLOT).agg(F.min("course_id").alias("course_id"))
    ranks = Window.partitionBy(*SLOT).orderBy(F.col("eid") if pick == "lowest" else F.col("eid").desc())
    fits = cut_lineage(availability.eligible_instructors(t, asked).join(asked, ["course_id", "date", "start_time"])
                       .select(*SLOT, "eid", "hours_left", F.row_number().over(ranks).cast("long").alias("_turn")))
    hopeless = waiting.join(fits, SLOT, "left_anti").select("req_id").distinct()
    hopeful = waiting.join(_dealt(hopeless), "req_id", "left_anti")
    front = hopeful.join(_dealt(_first_in_line(hopeful, ["rid", "date"])), "req_id", "left_semi")
    turns = cut_lineage(number_rows(front, ["req_id", "sid"], "_turn", group=SLOT))
    given = cut_lineage(turns.join(_dealt(fits), [*SLOT, "_turn"]))
    month = Window.partitionBy("eid", F.trunc("date", "month")).orderBy("req_id", "sid")
    day = Window.partitionBy("eid", "date").orderBy("start_time", "sid")
    rested = F.coalesce(F.lag("end_time").over(day) + BREAK_HOURS <= F.col("start_time"), F.lit(True))
    capped = F.coalesce(F.sum(slot_length()).over(month) > F.col("hours_left"), F.lit(False))
    placed = (given.join(_dealt(_first_in_line(given, ["eid", "date"])), "req_id", "left_semi")
              .withColumn("_ok", rested).withColumn("_over", capped)
              .groupBy("req_id").agg(F.bool_and(F.col("_ok") & ~F.col("_over")).alias("_ok"), F.count("*").alias("_given"))
              .join(_dealt(turns.groupBy("req_id").agg(F.count("*").alias("_wanted"))), "req_id")
              .where(F.col("_ok") & (F.col("_given") == F.col("_wanted"))).select("req_id"))
    stuck = turns.groupBy("req_id").agg(F.max("_turn").alias("_turn")).where("_turn = 1").select("req_id")
    return cut_lineage(given.join(_dealt(placed), "req_id", "left_semi")), cut_lineage(hopeless), stuck


def add_course_offering(t: Tables, requests: DataFrame, as_of=DEFAULT_AS_OF,
                        pick: str = "lowest", check_target: bool = True) -> Change:
    """Create offerings with their sessions, all or nothing per offering.

    requests: see ``OFFERING_REQUEST``. Sessions are numbered in array order
    and each gets the lowest (or, with ``pick="highest"``, the highest)
    eligible instructor still free. Everything that does not depend on other
    requests is checked first, so a bad request never takes a room or an
    instructor from a good one. The rest compete in req_id order, in rounds:
    each round sees only offerings placed whole in the rounds before, and
    offerings that can no longer be placed are deferred.
    """
    d = as_date(as_of)
    courses = t.courses.select("course_id", "course_area", "duration", F.lit(True).alias("_course"))
    admins = (t.employees.where(F.col("category") == "administrator")
              .select("eid", F.lit(True).alias("_admin")).distinct())
    existing = t.offerings.select(*OFFERING_KEY, F.lit(True).alias("_exists")).distinct()
    base = cut_lineage(requests.join(courses, "course_id", "left").join(admins, "eid", "left")
                       .join(existing, OFFERING_KEY, "left"))
    slots = cut_lineage(_checked_slots(t, base))
    verdict = slots.groupBy("req_id").agg(
        F.min_by("reason", F.struct(F.col("reason").isNull(), "sid")).alias("_slot_reason"),
        F.sum("room_capacity").alias("_capacity"), F.min("date").alias("_start"), F.max("date").alias("_end"))
    checks = [
        ("unknown course", F.col("_course").isNull()),
        ("offering exists", F.col("_exists")),
        ("not an administrator", F.col("_admin").isNull()),
        ("no sessions", F.coalesce(F.size("sessions"), F.lit(0)) <= 0),
        ("deadline passed", F.col("registration_deadline") < F.lit(d)),
    ]
    if check_target:
        checks.append(("capacity below target", F.col("_capacity") < F.col("target_number_registrations")))
    r = base.join(verdict, "req_id", "left")
    r = r.withColumn("reason", F.coalesce(first_failure(checks), F.col("_slot_reason")))
    r = cut_lineage(admit_in_order(r, OFFERING_KEY))

    waiting = cut_lineage(slots.drop("reason", "room_capacity")
                          .join(r.where(F.col("reason").isNull()).select("req_id"), "req_id", "left_semi"))
    placed, unstaffed = t.sessions.limit(0).withColumn("req_id", F.lit(0).cast("long")), None
    # who may teach depends on the sessions of the same month alone, so no round has to read the others
    near = cut_lineage(rows_of_touched_months(t.sessions, waiting, "date").select(*t.sessions.columns))
    while not waiting.isEmpty():
        now = t.with_table("sessions", append_rows(near, placed))
        new, hopeless, stuck = _staff_round(now, waiting, pick)
        unstaffed = hopeless if unstaffed is None else unstaffed
        placed = placed.unionByName(new.select(*placed.columns))
        gone = hopeless.unionByName(stuck if new.isEmpty() else new.select("req_id"))
        late = waiting.join(_dealt(clear_of(waiting, new, "rid")), ["req_id", "sid"], "left_anti").select("req_id")
        waiting = cut_lineage(waiting.join(_dealt(gone.unionByName(late)), "req_id", "left_anti"))
    if unstaffed is not None:
        done = placed.select("req_id").distinct().withColumn("_placed", F.lit(True))
        r = (r.join(done, "req_id", "left").join(unstaffed.withColumn("_unstaffed", F.lit(True)), "req_id", "left")
             .withColumn("reason", F.coalesce("reason", F.when(F.col("_placed"), None)
                                              .when(F.col("_unstaffed"), "no instructor").otherwise("deferred"))))
    new_offerings = r.where(F.col("reason").isNull()).select(
        "course_id", "launch_date", F.col("_start").alias("start_date"), F.col("_end").alias("end_date"),
        "registration_deadline", "target_number_registrations",
        F.col("_capacity").cast("int").alias("seating_capacity"), "fees", "eid")
    return Change(_outcomes(r), {}, _rows_for(t, offerings=new_offerings, sessions=placed))
