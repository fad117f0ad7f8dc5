"""Comparison helpers shared by the test suites.

The folder holding the sf0.001, sf0.01, sf0.1 and odd table sets comes from
the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

from seatwise.sources.schemas import RAW_TABLES


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", float(v))
    if isinstance(v, float):
        return ("n", round(v, 6))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", float(v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, dict):
        return ("s", tuple(_norm(x) for x in v.values()))
    if hasattr(v, "asDict"):
        return ("s", tuple(_norm(x) for x in v))
    if isinstance(v, (list, tuple)):
        return ("a", tuple(_norm(x) for x in v))
    if v is None:
        return ("z", None)
    return ("v", v)


def normalise(rows) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def duck(path: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in RAW_TABLES:
        f = os.path.join(path, f"{name}.parquet")
        if os.path.exists(f):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con


def sql_rows(path: str, sql: str, columns: list[str]) -> list:
    con = duck(path)
    rel = con.sql(sql)
    got = rel.columns
    assert got == columns, f"SQL columns {got} != {columns}"
    return rel.fetchall()


def assert_same(df, path: str, sql: str, allow_empty: bool = False):
    """The Spark rows equal the SQL rows as multisets, column for column."""
    rows = df.collect()
    expected = sql_rows(path, sql, df.columns)
    a, b = normalise(rows), normalise(expected)
    if not allow_empty:
        assert b, "reference SQL returned no rows"
    if a != b:
        extra = [r for r in a if r not in b][:5]
        missing = [r for r in b if r not in a][:5]
        raise AssertionError(
            f"{len(a)} Spark rows vs {len(b)} SQL rows\n"
            f"only in Spark: {extra}\nonly in SQL: {missing}")


def plan_without_broadcasts(spark, build) -> str:
    """The physical plan of ``build()`` when no table is small enough to send to every task."""
    limits = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in limits}
    try:
        for name, value in limits.items():
            spark.conf.set(name, value)
        return build()._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def write_planted(base: str, out: str) -> str:
    """Copy the tables in ``base`` to ``out`` with rows that break the rules.

    The added rows are made up for the tests: staff with bad pay or
    categories, areas with unknown or departed managers, sessions that
    clash in a room and within an offering, off-calendar sessions and an
    overbooked small room.
    """
    import pyarrow as pa
    import pyarrow.parquet as pq

    d = dt.date
    extra = {
        "employees": [
            dict(eid=9001, name="Hourly Manager", email=None, phone=None, address="x",
                 join_date=d(2018, 1, 1), depart_date=None, category="manager",
                 salary_type="hourly", salary=decimal.Decimal("20.00"), course_areas=[]),
            dict(eid=9002, name="Odd Pay", email=None, phone=None, address="x",
                 join_date=d(2018, 1, 1), depart_date=None, category="intern",
                 salary_type="weekly", salary=decimal.Decimal("20.00"), course_areas=None),
            dict(eid=9003, name="No Areas", email=None, phone=None, address="x",
                 join_date=d(2018, 1, 1), depart_date=None, category="instructor",
                 salary_type="monthly", salary=decimal.Decimal("3000.00"), course_areas=[]),
            dict(eid=9004, name="Null Areas", email=None, phone=None, address="x",
                 join_date=d(2018, 1, 1), depart_date=None, category="instructor",
                 salary_type="hourly", salary=decimal.Decimal("30.00"), course_areas=[None]),
            dict(eid=9005, name="Gone Manager", email=None, phone=None, address="x",
                 join_date=d(2018, 1, 1), depart_date=d(2021, 1, 1), category="manager",
                 salary_type="monthly", salary=decimal.Decimal("5000.00"), course_areas=[]),
        ],
        "course_areas": [dict(name="Planted Orphan Area", eid=99999),
                         dict(name="Planted Left Area", eid=9005)],
        "rooms": [dict(rid=9100, location="Tiny room", seating_capacity=1)],
        "sessions": [
            # a clash in room 9100 and inside one offering, on a Tuesday
            dict(course_id=1, launch_date=d(2019, 1, 1), sid=101, date=d(2021, 3, 2),
                 start_time=decimal.Decimal("10.00"), end_time=decimal.Decimal("12.00"), eid=9003, rid=9100),
            dict(course_id=1, launch_date=d(2019, 1, 1), sid=102, date=d(2021, 3, 2),
                 start_time=decimal.Decimal("11.00"), end_time=decimal.Decimal("12.00"), eid=9003, rid=9100),
            # touching the first one: no clash
            dict(course_id=1, launch_date=d(2019, 1, 1), sid=103, date=d(2021, 3, 2),
                 start_time=decimal.Decimal("9.00"), end_time=decimal.Decimal("10.00"), eid=9004, rid=9100),
            # a Saturday, outside the blocks, in an unknown room
            dict(course_id=1, launch_date=d(2019, 1, 1), sid=104, date=d(2021, 3, 6),
                 start_time=decimal.Decimal("12.00"), end_time=decimal.Decimal("13.50"), eid=9001, rid=9999),
        ],
    }
    os.makedirs(out, exist_ok=True)
    for name in RAW_TABLES:
        table = pq.read_table(os.path.join(base, f"{name}.parquet"))
        if name in extra:
            table = pa.concat_tables([table, pa.Table.from_pylist(extra[name], schema=table.schema)])
        if name == "registrations":
            # three card bookings of the one-seat room: overbooked
            cards = pq.read_table(os.path.join(base, "credit_cards.parquet")).to_pylist()[:3]
            rows = [dict(card_number=c["number"], course_id=1, launch_date=d(2019, 1, 1), sid=101,
                         date=d(2021, 2, 1), payment_method=0, package_id=None, buy_date=None,
                         recorded_at=dt.datetime(2021, 2, 1, 10, k)) for k, c in enumerate(cards)]
            table = pa.concat_tables([table, pa.Table.from_pylist(rows, schema=table.schema)])
        pq.write_table(table, os.path.join(out, f"{name}.parquet"))
    return out
