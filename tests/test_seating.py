"""Seats against one application at a time, in plain Python."""

import random
from collections import defaultdict

import pytest

from support import data_dir
from seatwise import Tables
from seatwise.operators import ledger, seating

AS_OF = "2021-06-15"


def one_by_one(wishes, standing, seats):
    """Customers apply in turn; ``wishes`` lists each seeker's places, best first."""
    held, waiting, at = defaultdict(list), list(wishes), defaultdict(int)
    while waiting:
        who = waiting.pop()
        if at[who] == len(wishes[who]):
            continue
        place = wishes[who][at[who]]
        at[who] += 1
        held[place].append(who)
        held[place].sort(key=lambda w: standing[w, place])
        waiting += held[place][seats.get(place, 0):]
        del held[place][seats.get(place, 0):]
    return {who: place for place, inside in held.items() for who in inside}


def test_made_up_wishes(spark):
    rng = random.Random(8)
    places, people = range(12), range(150)
    seats = {p: rng.choice([0, 1, 3, 20]) for p in places if p != 5}
    wishes = {w: rng.sample(places, rng.randint(1, 8)) for w in people}
    standing = {(w, p): rng.random() for w in people for p in places}
    rows = [(w, p, i + 1, standing[w, p]) for w, listed in wishes.items() for i, p in enumerate(listed)]
    got = seating.stable_seats(spark.createDataFrame(rows, "seeker int, place int, choice int, standing double"),
                               spark.createDataFrame(list(seats.items()), "place int, seats int"))
    assert {r.seeker: r.place for r in got.collect()} == one_by_one(wishes, standing, seats)
    assert all(wishes[r.seeker][r.choice - 1] == r.place for r in got.collect())


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_allocation(spark, which):
    t = Tables.at(spark, data_dir(which))
    key = lambda r: (r.course_id, r.launch_date, r.sid)
    size = {r.rid: r.seating_capacity for r in t.rooms.collect()}
    ahead = {key(s): s for s in t.sessions.collect() if str(s.date) > AS_OF}
    seats = {k: size.get(s.rid, 0) // 4 for k, s in ahead.items()}
    booked, since = defaultdict(set), {}
    for b in ledger.live_bookings(t).collect():
        if key(b) in ahead:
            who = (b.cust_id, b.course_id)
            booked[who].add(key(b))
            since[who] = min(b.date, since.get(who, b.date))
    of_offering = defaultdict(list)
    for k in ahead:
        of_offering[k[:2]].append(k)
    order = lambda k: (ahead[k].date, ahead[k].start_time, k[1], k[2])
    wishes = {who: sorted({k for mine in keys for k in of_offering[mine[:2]]}, key=lambda k: (k not in keys, *order(k)))
              for who, keys in booked.items()}
    standing = {(who, k): (k not in booked[who], since[who], who[0]) for who, listed in wishes.items() for k in listed}
    given = one_by_one(wishes, standing, seats)
    want = {(*who, *(given[who][1:] if who in given else (None, None)), wishes[who].index(given[who]) + 1 if who in given else None) for who in wishes}
    rows = seating.allocate_seats(t, AS_OF, 0.25).select("cust_id", "course_id", "launch_date", "sid", "choice").collect()
    assert len(rows) == len(want) and {tuple(r) for r in rows} == want
    assert {None, 1, 2} <= {r.choice for r in rows}
