"""Totals updated from changes against totals built anew."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from seatwise.operators import offerings, rollup_changes


def changed(t, name):
    """An earlier version of the tables in which one of them was different."""
    df = t.raw(name)
    if name in ("registrations", "cancels"):
        return t.with_table(name, df.where(F.col("recorded_at") < dt.datetime(2021, 6, 1)))
    if name == "sessions":
        other = df.where("course_id % 4 <> 0 or sid <> 2").withColumn("date", F.when(F.col("course_id") % 5 == 1, F.date_add("date", 30)).otherwise(F.col("date")))
        return t.with_table(name, other.unionByName(df.where("sid = 1 and course_id % 3 = 0").withColumn("sid", F.lit(99))))
    if name == "credit_cards":
        owner = F.when(F.col("cust_id") % 10 == 5, F.lit(None)).when(F.col("cust_id") % 3 == 1, F.col("cust_id") + 1).otherwise(F.col("cust_id"))
        return t.with_table(name, df.withColumn("cust_id", owner))
    if name == "buys":
        return t.with_table(name, df.where("package_id % 7 <> 0"))
    column = {"rooms": "seating_capacity", "course_packages": "num_free_registrations"}[name]
    return t.with_table(name, df.withColumn(column, F.when(F.col(df.columns[0]) == 3, F.col(column) + 5).otherwise(F.col(column))))


def test_only_days_that_differ_are_compared(spark):
    shape = "day int, a int, b int"
    old = [(1, 1, 1), (1, 2, 2), (2, 5, None), (3, 1, 1), (3, 1, 1), (4, 7, 7), (4, 8, 8), (None, 1, 1), (6, 1, 2)]
    new = [(1, 2, 2), (1, 1, 1), (2, None, 5), (3, 1, 1), (4, 7, 8), (4, 8, 7), (None, 1, 2), (6, 1, 2)]
    old, new = (spark.createDataFrame(rows, shape) for rows in (old, new))
    want = sorted(map(str, rollup_changes.changed_rows(old, new).collect()))
    assert sorted(map(str, rollup_changes.changed_rows(old, new, "day").collect())) == want and len(want) == 9
    both = old.withColumn("_more", F.lit(-1)).unionByName(new.withColumn("_more", F.lit(1)))
    assert {r[0] for r in rollup_changes._changed_days(both, new.columns, "day").collect()} == {2, 3, 4, None}
