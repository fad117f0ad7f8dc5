"""Which courses customers book one after another: frequent ordered paths with a time limit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.operators.ledger import ledger_events
from seatwise.session import cut_lineage
from seatwise.sources.tables import Tables


def _longer(reached: DataFrame, step: DataFrame, max_days: int) -> DataFrame:
    """Every way along a path with one later booking of another course added."""
    follows = (F.col("n.date") > F.col("r.date")) & (F.col("n.date") <= F.date_add("r.date", max_days))
    return (reached.alias("r").join(step.alias("n"), "cust_id").where(follows & ~F.array_contains("path", F.col("next")))
            .select("cust_id", F.concat("path", F.array("next")).alias("path"), F.col("n.date").alias("date")))


def _frequent(reached: DataFrame, min_customers: int) -> DataFrame:
    """The paths that enough customers follow, with their number."""
    return (reached.select("path", "cust_id").distinct().groupBy("path").agg(F.count("*").alias("customers"))
            .where(F.col("customers") >= min_customers))


def course_paths(t: Tables, max_days: int = 180, min_customers: int = 20) -> DataFrame:
    """Every path of two or more different courses that at least ``min_customers`` customers follow.

    Each booking on a path is dated after the one before, by ``max_days`` at
    most. Frequent paths grow by one course at a time, each customer's only
    by their own later bookings, so a course that nearly everybody books adds
    no work for pairs of courses that nobody took together. The longer paths
    are counted first, and only the ways along frequent ones are kept. Of a
    customer's way along a path only the dates on which it can end are kept,
    so someone with thousands of bookings adds no more rows to a path than
    there are such dates.
    """
    booked = ledger_events(t).where("kind <> 'cancel'").select("cust_id", "course_id", "date").distinct()
    common = booked.select("cust_id", "course_id").distinct().groupBy("course_id").count().where(F.col("count") >= min_customers)
    booked = cut_lineage(booked.join(common.select("course_id"), "course_id"), "path_bookings")
    step = booked.select("cust_id", F.col("course_id").alias("next"), "date")

    reached = booked.select("cust_id", F.array("course_id").alias("path"), "date")
    found = None
    while True:
        longer = _longer(reached, step, max_days)
        frequent = cut_lineage(_frequent(longer, min_customers), "frequent_paths")
        found = frequent if found is None else found.unionByName(frequent)
        if frequent.isEmpty():
            return found.select(F.array_join("path", "|").alias("path"), F.size("path").alias("courses"), "customers")
        reached = cut_lineage(longer.distinct().join(frequent.select("path"), "path", "left_semi"), "paths_reached")
