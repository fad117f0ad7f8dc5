"""Free time against a plain search in steps of a few minutes."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from support import data_dir
from seatwise import Tables
from seatwise.operators import gaps

STEP = Decimal("0.25")
AS_OF = dt.date(2021, 6, 15)


def plain_gaps(busy):
    """Free stretches of both teaching blocks, found quarter hour by quarter hour."""
    found = []
    for lo, hi in ((9, 12), (14, 18)):
        at, since = Decimal(lo), None
        while at <= hi:
            free = at < hi and not any(s < at + STEP and e > at for s, e in busy)
            if free and since is None:
                since = at
            if not free and since is not None:
                found.append((since, at))
                since = None
            at += STEP
    return found


@pytest.mark.parametrize("which", ["sf0.001", "crowded"])
def test_gaps(spark, which):
    t = Tables.at(spark, data_dir("sf0.001"))
    staff, rooms = t.employees.collect(), t.rooms.collect()
    if which == "crowded":
        # Made-up sessions that overlap, touch, leave the blocks, take no time, or are in unknown places.
        teachers = [e.eid for e in staff if e.category == "instructor"][:3] + [99999]
        rows, k = [], 0
        for day in range(5):
            for start, end in ((8, 9.5), (9.5, 10), (9.75, 11), (13, 14.25), (16, 16), (15, 14), (16.5, 20), (10.25, 10.5)):
                k += 1
                rows.append((k % 7, AS_OF, k, AS_OF + dt.timedelta(days=day), Decimal(str(start)), Decimal(str(end)),
                             teachers[k * k % 4], [rooms[0].rid, rooms[1].rid, 99999][k % 3]))
        t = t.with_table("sessions", spark.createDataFrame(rows, t.sessions.schema))
    sessions = t.sessions.collect()
    days = [d for d in (AS_OF + dt.timedelta(days=n) for n in range(14)) if d.weekday() < 5]
    taught, used = defaultdict(list), defaultdict(list)
    for s in sessions:
        if s.end_time > s.start_time:
            taught[s.eid, s.date].append((s.start_time - 1, s.end_time + 1))
            used[s.rid, s.date].append((s.start_time, s.end_time))
    known = {r.rid for r in rooms}
    works = {(e.eid, d) for e in staff for d in days if e.category == "instructor" and (e.depart_date is None or e.depart_date >= d)}
    pairs = {(s.eid, s.rid) for s in sessions if s.date in days and s.rid in known}
    subjects = [(None, r, d) for r in known for d in days] + [(e, None, d) for e, d in works]
    subjects += [(e, r, d) for e, r in pairs for d in days if (e, d) in works]
    want = {(e, r, d, *gap) for e, r, d in subjects for gap in plain_gaps(taught[e, d] + used[r, d])}
    got = [tuple(r) for r in gaps.free_gaps(t, AS_OF).collect()]
    assert len(got) == len(set(got)) and set(got) == want
    assert any(e is not None and r is not None for e, r, *_ in want)
