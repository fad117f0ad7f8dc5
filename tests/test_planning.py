"""Fee cube, room stock and course paths against plain versions."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from support import data_dir
from seatwise import Tables
from seatwise.operators import fee_cube, ledger, paths, room_stock
from seatwise.session import cut_lineage


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_rooms_needed(spark, which):
    t = Tables.at(spark, data_dir(which))
    key = lambda r: (r.course_id, r.launch_date, r.sid)
    sessions = {key(s): s for s in t.sessions.collect() if s.end_time > s.start_time}
    students = {key(s): s.students for s in ledger.session_occupancy(t).collect()}
    rows = room_stock.rooms_needed(t).collect()
    assert Counter(map(key, rows)) == Counter(list(sessions))
    days = defaultdict(list)
    for r in rows:
        assert r.size in [10 * 2 ** k for k in range(12)] and students[key(r)] <= r.size
        assert r.size == 10 or students[key(r)] > r.size / 2
        days[r.date, r.size].append(r)
    for held in days.values():
        times = [(sessions[key(r)], r) for r in held]
        most = max(sum(o.start_time <= s.start_time < o.end_time for o, _ in times) for s, _ in times)
        assert {r.rooms_needed for r in held} == {most} and {r.room_no for r in held} == set(range(1, most + 1))
        assert not any(a.room_no == b.room_no and s.start_time < o.end_time and o.start_time < s.end_time
                       for i, (s, a) in enumerate(times) for o, b in times[:i])
    assert max(r.rooms_needed for r in rows) > 1


def plain_paths(booked, max_days, min_customers):
    """Counts from every path each customer follows, extended booking by booking."""
    follow = defaultdict(set)
    for who, dates in booked.items():
        stack = [((course,), day) for course, day in dates]
        seen = set(stack)
        while stack:
            path, day = stack.pop()
            follow[path].add(who)
            for course, later in dates:
                longer = ((*path, course), later)
                if 0 < (later - day).days <= max_days and course not in path and longer not in seen:
                    seen.add(longer)
                    stack.append(longer)
    return {("|".join(map(str, p)), len(p), len(w)) for p, w in follow.items() if len(p) > 1 and len(w) >= min_customers}


@pytest.mark.parametrize("max_days,min_customers", [(90, 3), (300, 12)])
def test_course_paths(spark, max_days, min_customers):
    t = Tables.at(spark, data_dir("sf0.001"))
    t = t.with_table("registrations", t.registrations.where("course_id <= 5"))
    booked = defaultdict(set)
    for b in ledger.booking_ledger(t).where("kind <> 'cancel'").collect():
        booked[b.cust_id].add((b.course_id, b.date))
    want = plain_paths(booked, max_days, min_customers)
    got = [tuple(r) for r in paths.course_paths(t, max_days, min_customers).collect()]
    assert len(got) == len(set(got)) and set(got) == want
    assert max(n for _, n, _ in want) > 2


def test_only_ways_along_frequent_paths_are_stored(spark, monkeypatch):
    """Each of 30 courses is booked before and after course 0, but hardly any two of them by the same person."""
    bookings = []
    for course in range(1, 31):
        for person in range(6):
            who = 10 * course + person
            other = 1 + (course + person) % 30
            bookings += [(who, c, dt.date(2021, 1, d), "register") for d, c in ((1, course), (2, 0), (3, other))]
    t = Tables(spark, frames={}).with_derived(
        "ledger_events", spark.createDataFrame(bookings, "cust_id bigint, course_id bigint, date date, kind string"))
    stored = {}

    def keep(df, job):
        stored.setdefault(job, []).append(cut_lineage(df, job))
        return stored[job][-1]

    monkeypatch.setattr(paths, "cut_lineage", keep)
    got = {r.path for r in paths.course_paths(t, 180, 5).collect()}
    assert got == {f"{c}|0" for c in range(1, 31)} | {f"0|{c}" for c in range(1, 31)}
    kept = {"|".join(map(str, r.path)) for df in stored["paths_reached"] for r in df.select("path").distinct().collect()}
    assert kept == got
