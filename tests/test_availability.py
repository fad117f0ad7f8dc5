import datetime as dt
from decimal import Decimal

import pytest

from support import assert_same, data_dir
from seatwise import Tables
from seatwise.operators import availability, availability_sql

SETS = ["sf0.001", "odd"]

CASES = [
    (availability.room_conflicts, availability_sql.ROOM_CONFLICTS),
    (availability.get_available_rooms, availability_sql.GET_AVAILABLE_ROOMS),
    (availability.available_rooms_all_days, availability_sql.AVAILABLE_ROOMS_ALL_DAYS),
]

SESSION_DDL = ("course_id bigint, launch_date date, sid int, date date, "
               "start_time decimal(4,2), end_time decimal(4,2), eid bigint, rid bigint")


@pytest.mark.parametrize("which", SETS)
@pytest.mark.parametrize("op,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, which, op, sql):
    path = data_dir(which)
    assert_same(op(Tables.at(spark, path)), path, sql)


def test_find_rooms_back_to_back_and_closed(spark):
    d = dt.date(2021, 2, 9)
    rooms = spark.createDataFrame([(1, "A", 10), (2, "B", 10)],
                                  "rid bigint, location string, seating_capacity int")
    sessions = spark.createDataFrame(
        [(1, d, 1, d, Decimal("9"), Decimal("10"), 5, 1)], SESSION_DDL)
    t = Tables.of(spark, {"rooms": rooms, "sessions": sessions})
    free = sorted(r.rid for r in availability.find_rooms(t, [(d, 10, 1)]).collect())
    assert free == [1, 2]
    closed = sorted(r.rid for r in availability.find_rooms_closed(t, [(d, 10, 1)]).collect())
    assert closed == [2]
    # a Saturday slot is off the teaching calendar
    assert availability.find_rooms(t, [(dt.date(2021, 2, 13), 10, 1)]).count() == 0
    hours = {r.day: r.available_hours for r in
             availability.room_free_hours(t, d, d, True).where("rid = 1").collect()}
    assert hours[d] == [10, 11, 14, 15, 16, 17]


def test_find_instructors_break_and_cap(spark):
    d = dt.date(2021, 3, 1)  # a Monday
    emp = spark.createDataFrame([
        (1, "Full", None, None, None, dt.date(2015, 1, 1), None, "instructor", "monthly",
         Decimal("5000"), ["Math"]),
        (2, "Part", None, None, None, dt.date(2015, 1, 1), None, "instructor", "hourly",
         Decimal("50"), ["Math"]),
    ], "eid bigint, name string, email string, phone string, address string, join_date date, "
       "depart_date date, category string, salary_type string, salary decimal(10,2), "
       "course_areas array<string>")
    courses = spark.createDataFrame(
        [(10, "One hour", None, "Math", Decimal("1")), (11, "Ninety", None, "Math", Decimal("1.5"))],
        "course_id bigint, title string, description string, course_area string, duration decimal(4,2)")
    # eid 1 teaches 9-10 that day; eid 2 already has 29 hours this month
    sessions = spark.createDataFrame(
        [(99, d, 1, d, Decimal("9"), Decimal("10"), 1, 1)]
        + [(98, d, k, dt.date(2021, 3, 2 + k), Decimal("9"), Decimal("10"), 2, 1) for k in range(29)],
        SESSION_DDL)
    t = Tables.of(spark, {"employees": emp, "courses": courses, "sessions": sessions})
    req = spark.createDataFrame(
        [(10, d, Decimal("10.5")), (10, d, Decimal("11")), (11, d, Decimal("14"))],
        "course_id bigint, date date, start_time decimal(4,2)")
    got = sorted((r.course_id, float(r.start_time), r.eid)
                 for r in availability.find_instructors(t, req).collect())
    assert got == [(10, 10.5, 2), (10, 11.0, 1), (10, 11.0, 2), (11, 14.0, 1)]
