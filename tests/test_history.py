"""Room history and misspelt customers against plain versions."""

import datetime as dt
import random
import tempfile
from collections import Counter, defaultdict

from support import data_dir
from seatwise import Tables
from seatwise.operators import audits, history, ledger, misspelt
from seatwise.plans import jobs
from pyspark.sql import functions as F

key = lambda r: (r.course_id, r.launch_date, r.sid)


def test_history_of_moves(spark):
    schema = "course_id long, launch_date date, sid int, rid long"
    day = dt.date(2021, 1, 1)
    version = lambda *rows: spark.createDataFrame([(1, day, sid, rid) for sid, rid in rows], schema)
    # Made-up moves: away and back, a session that goes, one that comes, and one without a room.
    versions = [("2021-01-01", version((1, 5), (2, 5), (3, None))), ("2021-02-01", version((1, 6), (3, None), (4, 7))),
                ("2021-03-01", version((1, 5), (2, 5), (3, 8), (4, 7)))]
    rows = jobs.keep_room_history(versions, tempfile.mkdtemp(prefix="seatwise-history-")).collect()
    when = lambda d: d and d.strftime("%m-%d")
    assert sorted((r.sid, when(r.valid_from), when(r.valid_to), r.rid) for r in rows) == [
        (1, "01-01", "01-31", 5), (1, "02-01", "02-28", 6), (1, "03-01", None, 5), (2, "01-01", "01-31", 5),
        (2, "03-01", None, 5), (3, "01-01", "02-28", None), (3, "03-01", None, 8), (4, "02-01", None, 7)]


def test_overbooking_day_by_day(spark, planted_dir):
    t = Tables.at(spark, planted_dir)
    small = t.rooms.agg(F.min_by("rid", "seating_capacity")).first()[0]
    moved = t.sessions.withColumn("rid", F.when(F.col("sid") % 2 == 0, F.lit(small)).otherwise(F.col("rid")))
    versions = [("2020-06-01", moved), ("2020-12-01", t.sessions)]
    periods = jobs.keep_room_history(versions, tempfile.mkdtemp(prefix="seatwise-history-"))
    rows = history.overbooking_by_history(t, periods).collect()
    deltas = defaultdict(Counter)
    for b in ledger.booking_ledger(t).collect():
        deltas[key(b)][b.date] += b.delta
    seats = {r.rid: r.seating_capacity for r in t.rooms.collect()}
    for r in rows:
        first = str(r.valid_from) == "2020-06-01"
        days = [d for d in deltas[key(r)] if (first or d >= r.valid_from) and (r.valid_to is None or d <= r.valid_to)]
        if not first:
            days.append(r.valid_from)
        most = max([sum(n for d, n in deltas[key(r)].items() if d <= day) for day in days] + [0] * first)
        assert (r.most_students, r.capacity, r.overbooked) == (most, seats.get(r.rid), r.rid in seats and most > seats[r.rid])
    assert len(rows) > len({key(r) for r in rows}) and any(r.overbooked and r.valid_to for r in rows)
    same = jobs.keep_room_history([("2020-06-01", t.sessions), ("2020-12-01", t.sessions)], tempfile.mkdtemp(prefix="seatwise-history-"))
    flagged = {key(r) for r in history.overbooking_by_history(t, same).where("overbooked").collect()}
    assert flagged == {key(r) for r in audits.audit_overbooking(t).collect()} != set()


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_misspelt_customers(spark):
    rng = random.Random(6)
    names = ["Ann Lee", "Bo", "Ann Li", "Åsa Groß", "Maximilian Featherstone"]
    streets = ["1 High St", "12 Long Meadow Lane, Upper Town", "1 High Stt", "", "77 Sixteen Char"]
    people = [(rng.choice(names), rng.choice([None, "a@b.c", "ann@lee.example"]), rng.choice(streets)) for _ in range(40)]

    def typo(text):
        at = rng.randrange(len(text) + 1) if text else 0
        return (text or "")[:at] + rng.choice(["", "x", "É"]) + (text or "")[at + rng.choice([0, 1]):]

    for name, email, street in people[:]:
        for _ in range(3):
            fields = [name, email, street]
            for _ in range(rng.randint(1, 3)):
                at = rng.randrange(3)
                fields[at] = typo(fields[at])
            people.append(tuple(fields))
    people.append((" ann lee ", "A@B.C", "1 HIGH ST\t"))
    rng.shuffle(people)
    spelt = [[(f or "").strip().upper() for f in p] for p in people]
    group = list(range(len(people)))
    for i in range(len(people)):
        for j in range(i):
            if group[i] != group[j] and sum(map(edits, spelt[i], spelt[j])) <= 2:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    sizes = Counter(group)
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(people)], "cust_id long, name string, email string, address string")
    got = [tuple(r) for r in misspelt.likely_same_customers(rows).collect()]
    assert sorted(got) == [(i, g, sizes[g]) for i, g in enumerate(group) if sizes[g] > 1]
    assert len(sizes) > 5
