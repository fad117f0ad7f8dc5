"""Data-quality audits: one row per violation of a business rule.

Every audit reads whole tables and returns the offending rows with the rule
they break. Rules that depend on the order of events (running enrolment,
credits used so far) first reduce the events to one row per key and day, so
the running sums run over windows no longer than the number of distinct
days, however many bookings a hot session or customer has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatwise.functions.calendar import as_date
from seatwise.functions.intervals import overlap_pairs
from seatwise.functions.policy import (BREAK_HOURS, DEFAULT_AS_OF, NOTICE_DAYS, PAY_BY_CARD,
                                       PAY_BY_PACKAGE, PART_TIME_MONTHLY_CAP)
from seatwise.operators.availability import in_teaching_block
from seatwise.operators.ledger import PURCHASE_KEY, SESSION_KEY, booking_ledger, with_ledger_of
from seatwise.operators.packages import purchases
from seatwise.operators.staff import instructor_month_hours
from seatwise.sources.tables import Tables

ROLES = ("manager", "administrator", "instructor")
PAY_TYPES = ("monthly", "hourly")


def _rules(df: DataFrame, checks: list[tuple[str, Column]], columns: list[str]) -> DataFrame:
    """One row per input row and failed check; nulls in a check mean 'passed'."""
    flags = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])
    return (df.select(*columns, F.explode(F.array_compact(flags)).alias("rule"))
            .select("rule", *columns))


def audit_employee_pay_role(t: Tables) -> DataFrame:
    e = t.employees
    checks = [
        ("pay type", ~F.coalesce(F.col("salary_type").isin(*PAY_TYPES), F.lit(False))),
        ("category", ~F.coalesce(F.col("category").isin(*ROLES), F.lit(False))),
        ("part-timer not instructor", (F.col("salary_type") == "hourly")
         & ~F.coalesce(F.col("category") == "instructor", F.lit(False))),
    ]
    return _rules(e, checks, ["eid"]).withColumn("detail", F.lit(None).cast("string"))


def audit_customer_has_card(t: Tables) -> DataFrame:
    owners = t.credit_cards.where(F.col("cust_id").isNotNull()).select("cust_id")
    return t.customers.select("cust_id").join(owners, "cust_id", "left_anti")


def audit_card_has_owner(t: Tables) -> DataFrame:
    known = t.customers.select("cust_id", F.lit(True).alias("_known")).distinct()
    return (t.credit_cards.join(known, "cust_id", "left")
            .where(F.col("_known").isNull())
            .select(F.col("number").alias("card_number"), "cust_id"))


def audit_card_expiry(t: Tables) -> DataFrame:
    return (t.credit_cards.where(F.col("from_date") >= F.col("expiry_date"))
            .select(F.col("number").alias("card_number"), "from_date", "expiry_date"))


def audit_instructor_has_area(t: Tables) -> DataFrame:
    areas = F.filter("course_areas", lambda a: a.isNotNull())
    return (t.employees.where((F.col("category") == "instructor")
                              & (F.col("course_areas").isNull() | (F.size(areas) == 0)))
            .select("eid"))


def audit_offering_has_session(t: Tables) -> DataFrame:
    keys = t.sessions.select("course_id", "launch_date").distinct()
    return (t.offerings.select("course_id", "launch_date")
            .join(keys, ["course_id", "launch_date"], "left_anti"))


def audit_area_manager_active(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    staff = t.employees.select("eid", "depart_date", F.lit(True).alias("_known"))
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown manager"))
              .when(F.col("depart_date") <= F.lit(as_date(as_of)), F.lit("departed manager")))
    return (t.course_areas.join(staff, "eid", "left")
            .select(F.col("name").alias("area"), "eid", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def _card_owner(t: Tables) -> DataFrame:
    return t.credit_cards.select(F.col("number").alias("card_number"), "cust_id", "from_date",
                                 "expiry_date", F.lit(True).alias("_card"))


def audit_purchases(t: Tables) -> DataFrame:
    """Purchases breaking the buying rules on their own date.

    The previous purchase of a customer is found per (customer, day): the
    best purchase of each day, then the previous day's via a window over
    that customer's purchase days only.
    """
    buys = t.distinct("buys").select("package_id", "card_number", F.col("date").alias("buy_date"),
                                    "num_remaining_redemptions")
    pk = t.course_packages.select("package_id", "sale_start_date", "sale_end_date",
                                  F.lit(True).alias("_pkg"))
    # the latest session date among each purchase's redemptions
    sessions = t.sessions.select(*SESSION_KEY, F.col("date").alias("session_date")).distinct()
    redeemed_until = (t.distinct("registrations").where(F.col("payment_method") == PAY_BY_PACKAGE)
                      .join(sessions, SESSION_KEY)
                      .groupBy(*PURCHASE_KEY).agg(F.max("session_date").alias("_last_session")))
    day_best = (purchases(t).groupBy("cust_id", "buy_date")
                .agg(F.max(F.struct("package_id", "card_number", "buy_date",
                                    "num_remaining_redemptions")).alias("_best")))
    prev = (day_best.withColumn("_prev", F.lag("_best").over(
        Window.partitionBy("cust_id").orderBy("buy_date")))
        .select("cust_id", "buy_date", "_prev"))
    prev = (prev.join(redeemed_until.select(
        F.col("package_id").alias("_pp"), F.col("card_number").alias("_pc"),
        F.col("buy_date").alias("_pd"), "_last_session"),
        (F.col("_prev.package_id") == F.col("_pp")) & (F.col("_prev.card_number") == F.col("_pc"))
        & (F.col("_prev.buy_date") == F.col("_pd")), "left")
        .select("cust_id", "buy_date", "_prev", "_last_session"))
    j = (buys.join(_card_owner(t), "card_number", "left")
         .join(pk, "package_id", "left")
         .join(prev, ["cust_id", "buy_date"], "left"))
    d = F.col("buy_date")
    in_use = (F.col("_prev").isNotNull()
              & ((F.col("_prev.num_remaining_redemptions") > 0)
                 | (F.col("_last_session") >= F.date_add(d, NOTICE_DAYS))))
    checks = [
        ("card not owned", F.col("_card").isNull() | F.col("cust_id").isNull()
         | (F.col("from_date") > d)),
        ("card expired", F.col("expiry_date") < d),
        ("unknown package", F.col("_pkg").isNull()),
        ("not on sale", (d < F.col("sale_start_date")) | (d > F.col("sale_end_date"))),
        ("previous package in use", in_use),
    ]
    return _rules(j, checks, ["package_id", "card_number", "buy_date"])


def _with_offering(t: Tables, bookings: DataFrame) -> DataFrame:
    """The bookings with their offering's ``registration_deadline``, and ``_session`` true if the session is known.

    Offerings carry the numbers of their sessions, so bookings are dealt out once for both.
    """
    key = ["course_id", "launch_date"]
    deadlines = t.offerings.select(*key, "registration_deadline").dropDuplicates(key)
    sessions = t.sessions.groupBy(*key).agg(F.collect_set("sid").alias("_sids"))
    return (bookings.join(deadlines.join(sessions, key, "full_outer"), key, "left")
            .withColumn("_session", F.when(F.array_contains("_sids", F.col("sid")), True)).drop("_sids"))


BOOKING_COLUMNS = ["card_number", *SESSION_KEY, "date", "recorded_at"]


def audit_registrations(t: Tables) -> DataFrame:
    """Card bookings on an unowned or expired card, an unknown session or too late."""
    r = _with_offering(t, t.distinct("registrations", by="card_number").where(F.col("payment_method") == PAY_BY_CARD)
                       .join(_card_owner(t), "card_number", "left"))
    checks = [
        ("card not owned", F.col("_card").isNull() | F.col("cust_id").isNull()
         | (F.col("from_date") > F.col("date"))),
        ("card expired", F.col("expiry_date") < F.col("date")),
        ("unknown session", F.col("_session").isNull()),
        ("after deadline", F.col("date") > F.col("registration_deadline")),
    ]
    return _rules(r, checks, BOOKING_COLUMNS)


def audit_redemptions(t: Tables, with_credit_rule: bool = True) -> DataFrame:
    """Package bookings of an unknown purchase or session, too late, or beyond credit.

    Credits are counted per purchase in (date, arrival) order; cancellations
    do not give them back here.
    """
    known_buys = (t.buys.select("package_id", "card_number", F.col("date").alias("buy_date"),
                                F.lit(True).alias("_buy")).distinct())
    credits = t.course_packages.select("package_id", "num_free_registrations")
    booked = t.distinct("registrations").where(F.col("payment_method") == PAY_BY_PACKAGE)
    r = _with_offering(t, booked.join(known_buys, PURCHASE_KEY, "left")).join(credits, "package_id", "left")
    checks = [
        ("unknown purchase", F.col("_buy").isNull()),
        ("unknown session", F.col("_session").isNull()),
        ("after deadline", F.col("date") > F.col("registration_deadline")),
    ]
    if with_credit_rule:
        # Redemptions are numbered in day buckets, so a purchase redeemed far
        # more often than its credits allow is still spread over many tasks:
        # per (purchase, day) counts (partially aggregated before the
        # shuffle), a running total over that purchase's days (one row per
        # day), and a number inside one purchase's day.
        day = [*PURCHASE_KEY, "date"]
        per_day = booked.groupBy(*day).agg(F.count(F.lit(1)).alias("_day_n"))
        earlier_days = Window.partitionBy(*PURCHASE_KEY).orderBy("date").rowsBetween(
            Window.unboundedPreceding, -1)
        before = per_day.select(*[F.col(c).alias(f"_d_{c}") for c in day],
                                F.coalesce(F.sum("_day_n").over(earlier_days), F.lit(0))
                                .alias("_before"))
        within = F.row_number().over(
            Window.partitionBy(*day).orderBy("recorded_at", *SESSION_KEY))
        same_day = [F.col(c).eqNullSafe(F.col(f"_d_{c}")) for c in day]
        r = (r.withColumn("_within", within)
             .join(before, same_day)
             .drop(*[f"_d_{c}" for c in day])
             .withColumn("_nth", F.col("_before") + F.col("_within")))
        checks.append(("no credit left", F.col("_nth") > F.col("num_free_registrations")))
    return _rules(r, checks, BOOKING_COLUMNS)


CANCEL_COLUMNS = ["cust_id", *SESSION_KEY, "date", "recorded_at"]


def audit_cancellations(t: Tables) -> DataFrame:
    """Cancellations of unknown customers or sessions, after the session, or of
    nothing: more cancellations than bookings by that day for the customer."""
    c = t.distinct("cancels")
    group = ["cust_id", *SESSION_KEY]
    booked = (booking_ledger(t).where(F.col("kind") != "cancel")
              .groupBy(*group, "date").agg(F.count(F.lit(1)).alias("_b")))
    cancelled = c.groupBy(*group, "date").agg(F.count(F.lit(1)).alias("_c"))
    upto = Window.partitionBy(*group).orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    daily = (booked.join(cancelled, [*group, "date"], "full_outer")
             .withColumn("_bs", F.sum(F.coalesce("_b", F.lit(0))).over(upto))
             .withColumn("_cs", F.sum(F.coalesce("_c", F.lit(0))).over(upto))
             .where(F.col("_c").isNotNull())
             .select(*group, "date", (F.col("_bs") < F.col("_cs")).alias("_nothing")))
    sessions = (t.sessions.select(*SESSION_KEY, F.col("date").alias("_sdate"))
                .dropDuplicates(SESSION_KEY))
    known = t.customers.select("cust_id", F.lit(True).alias("_cust")).distinct()
    j = (c.join(known, "cust_id", "left")
         .join(sessions.withColumn("_session", F.lit(True)), SESSION_KEY, "left")
         .join(daily, [*group, "date"], "left"))
    checks = [
        ("unknown customer", F.col("_cust").isNull()),
        ("unknown session", F.col("_session").isNull()),
        ("after session", F.col("date") > F.col("_sdate")),
        ("nothing to cancel", F.col("_nothing")),
    ]
    return _rules(j, checks, CANCEL_COLUMNS)


def _session_rows(t: Tables) -> DataFrame:
    return t.sessions.dropDuplicates()


def audit_room_overlap(t: Tables) -> DataFrame:
    """Unordered pairs of distinct sessions that overlap in one room on one day."""
    ids = [*SESSION_KEY, "start_time", "end_time"]
    pairs = overlap_pairs(_session_rows(t).select("rid", "date", *ids), ["rid", "date"], ids)
    a = F.struct(*[F.col(f"a_{c}").alias(c) for c in SESSION_KEY])
    b = F.struct(*[F.col(f"b_{c}").alias(c) for c in SESSION_KEY])
    lo, hi = F.least(a, b), F.greatest(a, b)
    return (pairs.where(a != b)
            .select("rid", "date",
                    *[lo[c].alias(f"a_{c}") for c in SESSION_KEY],
                    *[hi[c].alias(f"b_{c}") for c in SESSION_KEY])
            .distinct())


def audit_offering_overlap(t: Tables) -> DataFrame:
    """Pairs of sessions of one offering on one day whose hours overlap."""
    group = ["course_id", "launch_date", "date"]
    rows = _session_rows(t).select(*group, "sid", "start_time", "end_time")
    pairs = overlap_pairs(rows, group, ["sid", "start_time", "end_time"])
    return (pairs.where(F.col("a_sid") != F.col("b_sid"))
            .select(*group, F.least("a_sid", "b_sid").alias("a_sid"),
                    F.greatest("a_sid", "b_sid").alias("b_sid"))
            .distinct())


def audit_session_calendar(t: Tables) -> DataFrame:
    rooms = t.rooms.select("rid", F.lit(True).alias("_room")).distinct()
    s = t.sessions.join(rooms, "rid", "left")
    checks = [
        ("unknown room", F.col("_room").isNull()),
        ("not a teaching day", F.weekday("date") >= 5),
        ("outside teaching block", ~in_teaching_block(F.col("start_time"), F.col("end_time"))),
    ]
    return _rules(s, checks, SESSION_KEY).distinct()


def audit_session_instructor(t: Tables) -> DataFrame:
    """Sessions taught by a non-specialist, a departed instructor, without a
    break, or beyond the part-time monthly cap."""
    s = _session_rows(t)
    staff = t.employees.select(F.col("eid"), "category", "course_areas", "depart_date",
                               "salary_type", F.lit(True).alias("_emp"))
    area = t.courses.select("course_id", "course_area")
    hours = instructor_month_hours(t).withColumnRenamed("month", "_month")
    ids = [*SESSION_KEY, "start_time", "end_time"]
    busy = overlap_pairs(s.select("eid", "date", *ids), ["eid", "date"], ids, pad=BREAK_HOURS / 2)
    same = F.lit(True)
    for c in SESSION_KEY:
        same = same & (F.col(f"a_{c}") == F.col(f"b_{c}"))
    busy = busy.where(~same)
    tired = (busy.select(*[F.col(f"a_{c}").alias(c) for c in SESSION_KEY])
             .unionByName(busy.select(*[F.col(f"b_{c}").alias(c) for c in SESSION_KEY]))
             .distinct().withColumn("_tired", F.lit(True)))
    j = (s.join(staff, "eid", "left").join(area, "course_id", "left")
         .withColumn("_month", F.trunc("date", "month"))
         .join(hours, ["eid", "_month"], "left")
         .join(tired, SESSION_KEY, "left"))
    specialist = (F.coalesce(F.col("_emp"), F.lit(False))
                  & F.coalesce(F.col("category") == "instructor", F.lit(False))
                  & F.coalesce(F.array_contains("course_areas", F.col("course_area")), F.lit(False)))
    checks = [
        ("not specialist", ~specialist),
        ("departed", F.col("depart_date") < F.col("date")),
        ("no break", F.col("_tired")),
        ("over monthly cap", (F.col("salary_type") == "hourly")
         & (F.col("hours") > PART_TIME_MONTHLY_CAP)),
    ]
    return _rules(j, checks, [*SESSION_KEY, "eid"]).distinct()


def end_of_day_totals(ledger: DataFrame, group: list[str]) -> DataFrame:
    """Running net per group taken at the end of each date with activity."""
    daily = ledger.groupBy(*group, "date").agg(F.sum("delta").alias("_day"))
    upto = Window.partitionBy(*group).orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("net", F.sum("_day").over(upto))


def audit_duplicate_enrolment(t: Tables) -> DataFrame:
    """Customers who at some day's end held more than one booking of a course."""
    totals = end_of_day_totals(booking_ledger(t), ["cust_id", "course_id"])
    return (totals.groupBy("cust_id", "course_id")
            .agg(F.min(F.when(F.col("net") > 1, F.col("date"))).alias("first_date"),
                 F.max("net").cast("bigint").alias("max_net"))
            .where(F.col("first_date").isNotNull()))


def audit_overbooking(t: Tables) -> DataFrame:
    """Sessions whose end-of-day enrolment exceeded their room's capacity.

    Days are only looked at where a session has more bookings in all than seats.
    """
    rooms = (t.sessions.select(*SESSION_KEY, "rid").dropDuplicates(SESSION_KEY)
             .join(t.rooms.select("rid", F.col("seating_capacity").alias("capacity")), "rid"))
    crowded = (t.registrations.groupBy(*SESSION_KEY).agg(F.count(F.lit(1)).alias("_booked"))
               .join(rooms, SESSION_KEY).where("_booked > capacity"))
    totals = end_of_day_totals(booking_ledger(with_ledger_of(t, crowded)), SESSION_KEY)
    return (totals.join(rooms, SESSION_KEY)
            .groupBy(*SESSION_KEY, "capacity")
            .agg(F.min(F.when(F.col("net") > F.col("capacity"), F.col("date"))).alias("first_date"),
                 F.max("net").cast("bigint").alias("max_students"))
            .where(F.col("first_date").isNotNull())
            .select(*SESSION_KEY, "first_date", "max_students", "capacity"))


def _key_text(cols: list[str]) -> Column:
    parts = [F.coalesce(F.date_format(F.col(c), "yyyy-MM-dd") if c.endswith("date")
                        else F.col(c).cast("string"), F.lit("")) for c in cols]
    return F.concat_ws("|", *parts)


# (child table, child columns, parent table, parent columns, child filter)
REFERENCES = [
    ("offerings", ["course_id"], "courses", ["course_id"], None),
    ("offerings", ["eid"], "employees", ["eid"], None),
    ("sessions", ["course_id", "launch_date"], "offerings", ["course_id", "launch_date"], None),
    ("sessions", ["eid"], "employees", ["eid"], None),
    ("sessions", ["rid"], "rooms", ["rid"], None),
    ("courses", ["course_area"], "course_areas", ["name"], None),
    ("course_areas", ["eid"], "employees", ["eid"], None),
    ("credit_cards", ["cust_id"], "customers", ["cust_id"], "cust_id IS NOT NULL"),
    ("buys", ["package_id"], "course_packages", ["package_id"], None),
    ("buys", ["card_number"], "credit_cards", ["number"], None),
    ("registrations", ["card_number"], "credit_cards", ["number"], None),
    ("registrations", ["course_id", "launch_date", "sid"], "sessions",
     ["course_id", "launch_date", "sid"], None),
    ("registrations", ["package_id", "card_number", "buy_date"], "buys",
     ["package_id", "card_number", "date"], "payment_method = 1"),
    ("cancels", ["cust_id"], "customers", ["cust_id"], None),
    ("cancels", ["course_id", "launch_date", "sid"], "sessions",
     ["course_id", "launch_date", "sid"], None),
]

KEYED = {
    "employees": ["eid"], "course_areas": ["name"], "courses": ["course_id"], "rooms": ["rid"],
    "offerings": ["course_id", "launch_date"], "sessions": ["course_id", "launch_date", "sid"],
    "customers": ["cust_id"], "credit_cards": ["number"], "course_packages": ["package_id"],
    "buys": ["package_id", "card_number", "date"],
}


def audit_key_rules() -> list[str]:
    return ["duplicate key"] + sorted({f"unresolved {c}.{p}" for c, _, p, _, _ in REFERENCES})


def audit_keys(t: Tables) -> DataFrame:
    """Repeated keys and references that resolve to nothing, across all tables."""
    parts = []
    for table, key in KEYED.items():
        parts.append(t.raw(table).groupBy(*key).agg(F.count(F.lit(1)).alias("occurrences"))
                     .where(F.col("occurrences") > 1)
                     .select(F.lit(table).alias("table_name"), F.lit("duplicate key").alias("rule"),
                             _key_text(key).alias("key_text"), "occurrences"))
    for child, ccols, parent, pcols, cond in REFERENCES:
        rows = t.raw(child)
        if cond:
            rows = rows.where(cond)
        keys = t.raw(parent).select(*[F.col(p).alias(c) for c, p in zip(ccols, pcols)], F.lit(None).cast("int").alias("_used"), F.lit(1).alias("_known"))
        # References and keys are counted in one group, which takes no join and no sorting.
        # A null part never matches a parent key, so it counts as unresolved.
        counted = (rows.select(*ccols, F.lit(1).alias("_used"), F.lit(None).cast("int").alias("_known"))
                   .unionByName(keys.dropna(subset=ccols)).groupBy(*ccols)
                   .agg(F.count("_used").alias("occurrences"), F.count("_known").alias("_keys")))
        parts.append(counted.where("occurrences > 0 and _keys = 0")
                     .select(F.lit(child).alias("table_name"),
                             F.lit(f"unresolved {child}.{parent}").alias("rule"),
                             _key_text(ccols).alias("key_text"), "occurrences"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
