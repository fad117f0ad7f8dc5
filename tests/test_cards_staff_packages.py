import datetime as dt
from decimal import Decimal

import pytest
from seatwise import Tables
from seatwise.operators import ( staff,
                                )

SETS = ["sf0.001", "odd"]


def test_pay_truncates_to_cents(spark):
    emp = spark.createDataFrame(
        [(1, "A", None, None, None, dt.date(2021, 4, 11), None, "administrator", "monthly", Decimal("1000.00"), [])],
        "eid bigint, name string, email string, phone string, address string, join_date date, "
        "depart_date date, category string, salary_type string, salary decimal(10,2), "
        "course_areas array<string>")
    ses = spark.createDataFrame([], "course_id bigint, launch_date date, sid int, date date, "
                                    "start_time decimal(4,2), end_time decimal(4,2), eid bigint, rid bigint")
    t = Tables.of(spark, {"employees": emp, "sessions": ses})
    row = staff.pay_salary(t, dt.date(2021, 4, 30)).collect()[0]
    # 20 of 30 days of 1000.00 is 666.666..., cut to 666.66
    assert (row.num_work_days, str(row.amount)) == (20, "666.66")
