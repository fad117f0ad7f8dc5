"""Distributed numbering against a plain per-group row_number."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from seatwise.functions.ids import next_ids, number_rows
from support import data_dir


def _brute(rows, group_of, key_of):
    out = {}
    for g in {group_of(r) for r in rows}:
        members = sorted((r for r in rows if group_of(r) == g), key=key_of)
        out.update({key_of(r): i + 1 for i, r in enumerate(members)})
    return out


def test_number_rows_matches_brute_force(spark):
    # made-up rows: a hot group spread over every range, a null group,
    # a singleton, and order values that repeat across groups
    rows = ([("hot", i % 7, i) for i in range(300)] + [(None, 3, i) for i in range(12)]
            + [("one", 0, 5)] + [("two", 1, 1), ("two", 1, 0)])
    df = spark.createDataFrame(rows, "g string, day int, k int")
    got = {(r.g, r.day, r.k): r.n
           for r in number_rows(df, ["day", "k"], "n", group=["g"], ranges=5).collect()}
    want = _brute(rows, lambda r: r[0], lambda r: r)
    assert got == {(g, d, k): n for (g, d, k), n in want.items()}


def test_number_rows_agrees_with_a_window_on_real_rows(spark):
    r = (spark.read.parquet(f"{data_dir('sf0.01')}/registrations.parquet").dropDuplicates()
         .where(F.col("payment_method") == 1))
    key = ["package_id", "card_number", "buy_date"]
    order = ["date", "recorded_at", "course_id", "launch_date", "sid"]
    ours = number_rows(r, order, "n", group=key)
    plain = r.withColumn("n", F.row_number().over(Window.partitionBy(*key).orderBy(*order)))
    assert ours.count() == r.count()
    assert ours.exceptAll(plain.select(*ours.columns)).count() == 0


def test_next_ids_continue_after_the_largest(spark):
    existing = spark.createDataFrame([(4,), (9,), (2,)], "eid long")
    new = spark.createDataFrame([(30,), (10,), (20,)], "req_id long")
    got = {r.req_id: r.eid for r in next_ids(new, existing, "eid", "req_id", "eid").collect()}
    assert got == {10: 10, 20: 11, 30: 12}
