"""Change jobs on hand-built rows: refusals, competing requests and the rows they write.

All people, cards and bookings here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from support import data_dir

from seatwise import Tables
from seatwise.functions.ids import number_rows
from seatwise.functions.policy import DEFAULT_AS_OF
from seatwise.operators import changes, ledger
from seatwise.plans.jobs import apply_change
from seatwise.session import work_dir
from seatwise.sources.schemas import schema_of

D = dt.date
LAUNCH = D(2021, 6, 1)
MON, TUE, WED = D(2021, 7, 5), D(2021, 7, 6), D(2021, 7, 7)
AT = dt.datetime(2021, 6, 2)

ROWS = {
    "course_areas": [("Art", 1), ("Music", 1)],
    "employees": [
        (1, "Mo", None, None, "x", D(2019, 1, 1), None, "manager", "monthly", 5000, []),
        (2, "Ad", None, None, "x", D(2019, 1, 1), None, "administrator", "monthly", 4000, []),
        (11, "Ina", None, None, "x", D(2019, 1, 1), None, "instructor", "monthly", 4000, ["Art"]),
        (12, "Hal", None, None, "x", D(2019, 1, 1), None, "instructor", "hourly", 40, ["Art"]),
        (13, "Mu", None, None, "x", D(2019, 1, 1), None, "instructor", "monthly", 4000, ["Music"])],
    "courses": [(1, "Draw", None, "Art", 2), (2, "Paint", None, "Art", 1), (3, "Sing", None, "Music", 2)],
    "rooms": [(1, "small", 1), (2, "large", 10), (3, "middle", 2)],
    "offerings": [(1, LAUNCH, MON, TUE, D(2021, 6, 30), 5, 11, 100, 2), (2, LAUNCH, MON, MON, D(2021, 6, 10), 1, 2, 80, 2)],
    # the hourly instructor teaches 28 of 30 hours in July
    "sessions": [(1, LAUNCH, 1, MON, 9, 11, 11, 1), (1, LAUNCH, 2, TUE, 9, 11, 11, 2), (2, LAUNCH, 1, MON, 9, 10, 11, 3)] + [
        (2, LAUNCH, 10 + k, D(2021, 7, 12 + k), 14, 18, 12, 3) for k in (0, 1, 2, 3, 4, 7, 8)],
    "customers": [(i, f"C{i}", None, None, "x") for i in range(1, 7)],
    "credit_cards": [(f"c{i}", i, D(2020, 1, 1), D(2021, 1, 1) if i == 4 else D(2025, 1, 1)) for i in (1, 2, 3, 4, 6)],
    "course_packages": [(1, 3, D(2021, 1, 1), D(2021, 12, 31), "Three", 50)],
    "buys": [(1, "c3", D(2021, 5, 1), 1)],
    "registrations": [("c1", 1, LAUNCH, 2, D(2021, 6, 2), 0, None, None, AT), ("c3", 2, LAUNCH, 1, D(2021, 6, 2), 1, 1, D(2021, 5, 1), AT)],
    "cancels": [],
}


@pytest.fixture(scope="module")
def t(spark):
    def row(schema, values):
        return tuple(Decimal(v) if v is not None and f.dataType.typeName() == "decimal" else v
                     for f, v in zip(schema.fields, values))

    return Tables.of(spark, {n: spark.createDataFrame([row(schema_of(n), r) for r in rows], schema_of(n))
                             for n, rows in ROWS.items()})


def asked(spark, ddl, *rows):
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows, 1)], f"req_id long, {ddl}")


def reads_bookings(df):
    return "payment_method" in df._jdf.queryExecution().optimizedPlan().toString()


def results(change):
    return [r.reason or r.status for r in change.outcomes.orderBy("req_id").collect()]


def test_bookings_compete_for_seats_and_credits(spark, t):
    req = asked(spark, "cust_id long, course_id long, launch_date date, sid int, payment_method int",
                (1, 1, LAUNCH, 1, 0), (2, 1, LAUNCH, 1, 0), (6, 1, LAUNCH, 1, 0), (3, 1, LAUNCH, 2, 1), (4, 1, LAUNCH, 2, 0),
                (9, 1, LAUNCH, 1, 0), (2, 1, LAUNCH, 9, 0), (6, 1, LAUNCH, 2, 7), (6, 2, LAUNCH, 1, 0), (6, 1, LAUNCH, 2, 1))
    change = changes.register_session(t, req)
    assert results(change) == [
        "already registered for course", "accepted", "deferred", "accepted", "no valid card", "unknown customer",
        "unknown session", "bad payment method", "registration closed", "no package credit"]
    assert {(r.card_number, r.sid, r.package_id) for r in change.added["registrations"].collect()} == {("c2", 1, None), ("c3", 2, 1)}
    assert [r.num_remaining_redemptions for r in change.tables["buys"].collect()] == [0]


def test_bookings_are_read_once_for_seats_and_courses(spark, t, monkeypatch):
    reads, events = [], ledger.ledger_events
    monkeypatch.setattr(ledger, "ledger_events", lambda tables: reads.append(tables) or events(tables))
    req = asked(spark, "cust_id long, course_id long, launch_date date, sid int, payment_method int", (2, 1, LAUNCH, 2, 0))
    changes.register_session(t, req)
    assert len(reads) == 1


def test_written_bookings_hold_the_new_rows_only(spark, t):
    req = asked(spark, "cust_id long, course_id long, launch_date date, sid int, payment_method int", (2, 1, LAUNCH, 2, 0))
    out = work_dir(spark, "booking-test")
    assert apply_change(changes.register_session(t, req), out).count() == 1
    assert spark.read.parquet(f"{out}/added/registrations.parquet").count() == 1


def test_cancellation_refunds_cards_and_returns_credits(spark, t):
    req = asked(spark, "cust_id long, course_id long, launch_date date", (1, 1, LAUNCH), (3, 2, LAUNCH), (2, 1, LAUNCH)).drop("req_id")
    change = changes.cancel_registration(t, req)
    got = {r.cust_id: (r.reason, r.refund_amt, r.package_credit) for r in change.outcomes.collect()}
    assert got == {1: (None, Decimal("90.00"), 0), 3: (None, Decimal("0.00"), 1), 2: ("no live booking", None, None)}
    assert change.added["cancels"].count() == 2
    assert [r.num_remaining_redemptions for r in change.tables["buys"].collect()] == [2]
    # the bookings are looked up once, not again for everything that is written
    assert not any(map(reads_bookings, (change.outcomes, change.added["cancels"], change.tables["buys"])))


def test_the_latest_booking_moves_and_other_months_stay(spark, t):
    booked = lambda card, sid, day: (card, 1, LAUNCH, sid, day, 0, None, None, dt.datetime(day.year, day.month, day.day))
    offering = "1, date'2021-06-01'"
    sessions = spark.sql(f"""select * from values ({offering}, 1, date'2021-06-10', 2), ({offering}, 2, date'2021-07-05', 2),
        ({offering}, 3, date'2021-07-06', 3), ({offering}, 4, date'2021-07-07', 1) as s(course_id, launch_date, sid, date, rid)""")
    rows = [booked("c1", 2, D(2021, 6, 2)), booked("c1", 3, D(2021, 6, 5)), booked("c2", 1, D(2021, 6, 3)),
            booked("c3", 2, D(2021, 5, 30)), booked("c6", 2, D(2021, 4, 1))]
    regs = spark.createDataFrame(rows, schema_of("registrations"))
    given = {n: t.raw(n) for n in ROWS} | {"registrations": regs, "sessions": t.sessions.limit(0).unionByName(
        sessions, allowMissingColumns=True)}
    req = asked(spark, "cust_id long, course_id long, launch_date date, new_sid int",
                (1, 1, LAUNCH, 4), (3, 1, LAUNCH, 4), (2, 1, LAUNCH, 3), (6, 1, LAUNCH, 2), (4, 1, LAUNCH, 3), (3, 1, LAUNCH, 9))
    change = changes.update_course_session(Tables.of(spark, given), req, D(2021, 6, 15))
    assert results(change) == ["accepted", "deferred", "booked session held", "same session", "no live booking", "unknown session"]
    # June alone is written: its later booking of the first customer has moved, the earlier one has not.
    out = work_dir(spark, "move-test")
    apply_change(change, out)
    written = spark.read.parquet(f"{out}/months/registrations.parquet").collect()
    assert {str(r.month) for r in written} == {"2021-06-01"}
    assert sorted((r.card_number, r.date.day, r.sid) for r in written) == [("c1", 2, 2), ("c1", 5, 4), ("c2", 3, 1)]


def test_new_instructors_keep_their_rest_and_monthly_hours(spark, t):
    future = t.with_table("sessions", t.sessions.withColumn("eid", F.when(F.col("eid") == 11, 99).otherwise(F.col("eid"))))
    req = asked(spark, "course_id long, launch_date date, sid int, eid long",
                (1, LAUNCH, 1, 12), (2, LAUNCH, 1, 12), (1, LAUNCH, 2, 12), (1, LAUNCH, 2, 13), (1, LAUNCH, 7, 11), (2, LAUNCH, 1, 11))
    change = changes.update_instructor(future, req)
    # one two-hour session fills the month; what overlaps it or exceeds the cap has to wait
    assert results(change) == ["accepted", "deferred", "deferred", "instructor not eligible", "unknown session", "deferred"]
    moved = change.tables["sessions"].where("course_id = 1 and sid = 1").first()
    assert moved.eid == 12


def test_rooms_are_shared_by_hours_that_do_not_overlap(spark, t):
    later = t.sessions.withColumn("start_time", F.when(F.col("course_id") == 1, 14).otherwise(F.col("start_time")).cast("decimal(4,2)"))
    later = later.withColumn("end_time", F.when(F.col("course_id") == 1, 16).otherwise(F.col("end_time")).cast("decimal(4,2)"))
    req = asked(spark, "course_id long, launch_date date, sid int, rid long",
                (1, LAUNCH, 1, 2), (2, LAUNCH, 1, 2), (1, LAUNCH, 2, 3), (1, LAUNCH, 2, 77), (2, LAUNCH, 5, 2), (2, LAUNCH, 1, 1))
    change = changes.update_room(t.with_table("sessions", later), req)
    assert results(change) == ["accepted", "accepted", "accepted", "unknown room", "unknown session", "deferred"]
    caps = {r.course_id: r.seating_capacity for r in change.tables["offerings"].collect()}
    assert caps == {1: 11 + 9 - 8, 2: 2 + 8}


def test_added_sessions_respect_each_other(spark, t):
    ddl = "course_id long, launch_date date, sid int, date date, start_time decimal(4,2), eid long, rid long"
    nine, ten, two = Decimal(9), Decimal(10), Decimal(14)
    req = asked(spark, ddl, (1, LAUNCH, 3, WED, nine, 11, 2), (1, LAUNCH, 4, WED, ten, 12, 1), (1, LAUNCH, 5, WED, two, 11, 2),
                (1, LAUNCH, 3, WED, two, 12, 3), (1, LAUNCH, 6, D(2021, 7, 10), nine, 11, 2), (2, LAUNCH, 3, WED, nine, 11, 2),
                (1, LAUNCH, 7, TUE, nine, 12, 2), (1, LAUNCH, 8, WED, two, 13, 3))
    change = changes.add_session(t, req)
    assert results(change) == ["accepted", "deferred", "accepted", "deferred", "not a teaching slot", "registration closed",
                               "room busy", "instructor not eligible"]
    assert sorted(r.sid for r in change.added["sessions"].collect()) == [3, 5]
    offering = change.tables["offerings"].where("course_id = 1").first()
    assert offering.end_date == WED and offering.seating_capacity == 1 + 10 + 10 + 10


def test_staff_customers_and_cards(spark, t):
    ddl = ("name string, email string, phone string, address string, join_date date, category string, "
           "salary_type string, salary decimal(10,2), course_areas array<string>")
    person = lambda cat, pay, areas: ("N", None, None, "x", MON, cat, pay, Decimal(1), areas)
    change = changes.add_employee(t, asked(spark, ddl, person("manager", "monthly", ["Music", "None such"]), person("manager", "hourly", []),
                                           person("cook", "monthly", []), person("instructor", "daily", []),
                                           person("instructor", "monthly", None), person("instructor", "hourly", ["Art"])))
    assert results(change) == ["accepted", "hourly non-instructor", "bad category", "bad pay type", "no areas", "accepted"]
    assert {r.eid for r in change.added["employees"].collect()} == {14, 15}
    assert {r.name: r.eid for r in change.tables["course_areas"].collect()} == {"Art": 1, "Music": 14}
    leave = changes.remove_employee(t, asked(spark, "eid long, depart_date date", (1, MON), (2, LAUNCH), (11, MON), (13, MON), (99, MON), (13, TUE)))
    assert results(leave) == ["manages area", "administers open offering", "teaches later session", "accepted", "unknown employee", "deferred"]
    assert {r.eid for r in leave.tables["employees"].where("depart_date is not null").collect()} == {13}
    new = changes.add_customer(t, asked(spark, "name string, address string, phone string, email string, card_number string, expiry_date date",
                                        ("A", "x", None, None, "n1", MON), ("B", "x", None, None, "n2", LAUNCH), ("C", "x", None, None, "n1", MON)))
    assert results(new) == ["accepted", "card expired", "deferred"]
    assert [(r.number, r.cust_id) for r in new.added["credit_cards"].collect()] == [("n1", 7)]


def test_session_removal_keeps_the_last_one(spark, t):
    change = changes.remove_session(t, t.sessions.select("course_id", "launch_date", "sid"))
    got = {(r.course_id, r.sid): r.reason for r in change.outcomes.collect()}
    assert got[(1, 2)] == "has students" and got[(1, 1)] is None and got[(2, 1)] == "has students"
    assert change.tables["sessions"].count() == 2
    # students are counted once, not again for everything that is written
    assert not any(map(reads_bookings, (change.outcomes, *change.tables.values())))


def test_offerings_are_placed_whole_and_only_true_clashes_wait(spark):
    """On given tables: no rule is broken, and no deferred offering could still be placed."""
    t = Tables.at(spark, data_dir("sf0.001"))
    room = t.sessions.groupBy("course_id").agg(F.max_by("rid", F.struct("date", "sid")).alias("rid"))
    slot = lambda k: F.struct(F.date_add(F.lit(D(2021, 7, 26)), k).alias("date"), F.when(F.col("duration") <= 3, 9).otherwise(14)
                              .cast("decimal(4,2)").alias("start_time"), F.col("rid"))
    req = number_rows(t.courses.join(room, "course_id"), ["course_id"], "req_id").select(
        "req_id", "course_id", F.lit(100).cast("decimal(10,2)").alias("fees"), F.lit(DEFAULT_AS_OF).alias("launch_date"),
        F.lit(D(2021, 7, 15)).alias("registration_deadline"), F.lit(1).alias("target_number_registrations"),
        F.lit(t.employees.where("category = 'administrator'").agg(F.min("eid")).first()[0]).alias("eid"),
        F.array(slot(0), slot(1)).alias("sessions"))
    change = changes.add_course_offering(t, req)
    outcome = {r.req_id: r for r in change.outcomes.collect()}
    new = [r.asDict() for r in change.added["sessions"].collect()]
    assert len(new) == 2 * sum(r.status == "accepted" for r in outcome.values()) > 0
    old = [r.asDict() for r in t.sessions.where("date >= '2021-07-01' and date < '2021-08-01'").collect()]
    staff = {r.eid: r for r in t.employees.where("category = 'instructor'").collect()}
    courses = {r.course_id: r for r in t.courses.collect()}

    def room_free(s, others):
        return all(o is s or o["rid"] != s["rid"] or o["date"] != s["date"] or o["start_time"] >= s["end_time"]
                   or o["end_time"] <= s["start_time"] for o in others)

    def may_teach(eid, s, others):
        own = [o for o in others if o is not s and o["eid"] == eid]
        e, hours = staff[eid], sum(o["end_time"] - o["start_time"] for o in own)
        return (courses[s["course_id"]].course_area in (e.course_areas or []) and (e.depart_date is None or e.depart_date >= s["date"])
                and (e.salary_type == "monthly" or hours + s["end_time"] - s["start_time"] <= 30)
                and all(o["date"] != s["date"] or o["start_time"] >= s["end_time"] + 1 or o["end_time"] <= s["start_time"] - 1 for o in own))

    everything = old + new
    assert all(room_free(s, everything) and may_teach(s["eid"], s, everything) for s in new)
    for r in req.collect():
        if outcome[r.req_id].status == "deferred":
            wanted = [dict(course_id=r.course_id, date=s.date, start_time=s.start_time, rid=s.rid,
                           end_time=s.start_time + courses[r.course_id].duration) for s in r.sessions]
            assert not all(room_free(s, everything) and any(may_teach(e, s, everything) for e in staff) for s in wanted)


def test_taken_slots_are_dealt_out_by_key(spark):
    # small enough to be sent to every task, which a batch that grows must never rely on
    slots = spark.createDataFrame([(1, MON, 9, 11), (1, MON, 14, 16), (2, MON, 9, 11)], "rid long, date date, start_time int, end_time int")
    free = changes.clear_of(slots, slots.where("rid = 1 and start_time = 9"), "rid")
    assert "BroadcastHashJoin" not in free._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.rid, r.start_time) for r in free.collect()) == [(1, 14), (2, 9)]
