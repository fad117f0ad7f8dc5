"""The mended timetable, judged session by session in plain Python."""

import tempfile
from collections import defaultdict

import pytest

from support import data_dir
from seatwise import Tables
from seatwise.operators import ledger
from seatwise.plans import jobs

AS_OF = "2021-06-15"


def _meets(s, o, gap=0):
    return (s.date == o.date and o is not s and o.start_time < s.end_time + gap and o.end_time > s.start_time - gap)


class Timetable:
    def __init__(self, t, sessions):
        self.sessions = sessions
        self.staff = {e.eid: e for e in t.employees.collect()}
        self.area = {c.course_id: c.course_area for c in t.courses.collect()}
        self.seats = {r.rid: r.seating_capacity for r in t.rooms.collect()}
        self.students = {tuple(r)[:3]: r.students for r in ledger.session_occupancy(t).collect()}
        self.by_eid, self.by_rid = defaultdict(list), defaultdict(list)
        for s in sessions:
            self.by_eid[s.eid].append(s)
            self.by_rid[s.rid].append(s)

    def bad_instructor(self, s, eid):
        e = self.staff.get(eid)
        if (e is None or e.category != "instructor" or self.area[s.course_id] not in (e.course_areas or [])
                or (e.depart_date and e.depart_date < s.date)):
            return True
        others = [o for o in self.by_eid[eid] if o is not s]
        month = [o for o in others if (o.date.year, o.date.month) == (s.date.year, s.date.month)]
        hours = sum(o.end_time - o.start_time for o in [*month, s])
        return any(_meets(s, o, 1) for o in others) or (e.salary_type == "hourly" and hours > 30)

    def bad_room(self, s, rid):
        return (self.seats.get(rid, -1) < self.students[(s.course_id, s.launch_date, s.sid)]
                or any(_meets(s, o) for o in self.by_rid[rid]))


@pytest.mark.parametrize("which", ["sf0.01", "planted"])
def test_repairs(spark, planted_dir, which):
    t = Tables.at(spark, planted_dir if which == "planted" else data_dir(which))
    as_of = "2020-12-31" if which == "planted" else AS_OF
    out = tempfile.mkdtemp(prefix="seatwise-repair-")
    rows = {tuple(r)[:3]: r for r in jobs.repair_timetable(t, out, as_of).collect()}
    written = spark.read.parquet(f"{out}/sessions.parquet")
    before, after = (Timetable(t, df.collect()) for df in (t.sessions, written))
    old = {(s.course_id, s.launch_date, s.sid): s for s in before.sessions}
    assert len(after.sessions) == len(old)
    assert len(rows) == sum(str(s.date) > as_of for s in before.sessions) > 0
    assert any(r.old_eid != r.new_eid for r in rows.values())
    if which == "planted":
        assert any(r.old_rid != r.new_rid for r in rows.values())
    for s in after.sessions:
        key = (s.course_id, s.launch_date, s.sid)
        was, row = old[key], rows.get(key)
        assert (s.date, s.start_time, s.end_time) == (was.date, was.start_time, was.end_time)
        for fault, col, options, name in ((Timetable.bad_instructor, "eid", after.staff, "instructor_fault"),
                                          (Timetable.bad_room, "rid", after.seats, "room_fault")):
            now, then = fault(after, s, s[col]), fault(before, was, was[col])
            assert then or not now
            if s[col] != was[col]:
                assert row is not None and then and not now
            if row is not None:
                assert row[name] == now and row[f"new_{col}"] == s[col] and row[f"old_{col}"] == was[col]
                if now:
                    assert all(fault(after, s, other) for other in options if other != s[col])
    capacity = {(o.course_id, o.launch_date): o.seating_capacity for o in t.offerings.collect()}
    for r in rows.values():
        if (r.course_id, r.launch_date) in capacity:
            capacity[(r.course_id, r.launch_date)] += before.seats.get(r.new_rid, 0) - before.seats.get(r.old_rid, 0)
    assert capacity == {(o.course_id, o.launch_date): o.seating_capacity
                        for o in spark.read.parquet(f"{out}/offerings.parquet").collect()}
    again = jobs.repair_timetable(t.with_table("sessions", written), f"{out}/again", as_of)
    assert again.where("old_eid <> new_eid or old_rid <> new_rid").isEmpty()
