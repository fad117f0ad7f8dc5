"""The fewest rooms of each size that a day's timetable gets by with."""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.operators.ledger import SESSION_KEY, session_occupancy
from seatwise.sources.tables import Tables

SMALLEST_ROOM = 10


def _number_rooms(day: pd.DataFrame) -> pd.DataFrame:
    """Give each session of one day the lowest free room of its size; a new one is opened only when none is free."""
    numbered = []
    for _, rows in day.sort_values(["start_time", "end_time", *SESSION_KEY]).groupby("size"):
        busy: list[tuple] = []
        free: list[int] = []
        rooms = []
        for start, end in zip(rows["start_time"], rows["end_time"]):
            while busy and busy[0][0] <= start:
                heapq.heappush(free, heapq.heappop(busy)[1])
            room = heapq.heappop(free) if free else len(busy) + 1
            heapq.heappush(busy, (end, room))
            rooms.append(room)
        numbered.append(rows.assign(room_no=rooms, rooms_needed=max(rooms)))
    return pd.concat(numbered)[[*SESSION_KEY, "date", "size", "rooms_needed", "room_no"]]


def rooms_needed(t: Tables) -> DataFrame:
    """One row per session that takes time: its room ``size``, how many such rooms its day needs, and which it gets.

    Sizes double from ``SMALLEST_ROOM``. Sessions that meet end to start can
    share a room. Days do not affect each other, and one day's timetable is
    short, so each day is one group.
    """
    students = session_occupancy(t).dropDuplicates(SESSION_KEY)
    tens = F.greatest(F.ceil(F.col("students") / SMALLEST_ROOM), F.lit(1))
    size = F.when(tens == 1, F.lit(SMALLEST_ROOM)).otherwise(F.expr(f"shiftleft({SMALLEST_ROOM}L, length(bin(tens - 1)))"))
    held = (t.sessions.where("end_time > start_time").join(students, SESSION_KEY).withColumn("tens", tens)
            .select(*SESSION_KEY, "date", "start_time", "end_time", size.cast("bigint").alias("size")))
    return held.groupBy("date").applyInPandas(
        _number_rooms, "course_id bigint, launch_date date, sid int, date date, size bigint, rooms_needed bigint, room_no bigint")
