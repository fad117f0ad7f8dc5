"""Staff: the wide roster, teaching hours and monthly pay."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.functions.calendar import as_date, date_array, month_start
from seatwise.functions.policy import DEFAULT_PAY_DATE
from seatwise.sources.tables import Tables


def employee_roster(t: Tables) -> DataFrame:
    """One wide row per employee: role, pay type and rate, area count, dates."""
    e = t.employees
    full = F.col("salary_type") == "monthly"
    part = F.col("salary_type") == "hourly"
    areas = F.coalesce(F.size(F.array_distinct(F.filter("course_areas", lambda a: a.isNotNull()))),
                       F.lit(0))
    return e.select(
        "eid", "name", F.col("category").alias("role"),
        F.when(full, F.lit("full_time")).when(part, F.lit("part_time")).alias("pay_type"),
        F.when(full, F.col("salary")).alias("monthly_salary"),
        F.when(part, F.col("salary")).alias("hourly_rate"),
        F.coalesce(F.col("category") == "instructor", F.lit(False)).alias("is_instructor"),
        F.greatest(areas, F.lit(0)).cast("int").alias("num_areas"),
        "join_date", "depart_date")


def instructor_month_hours(t: Tables) -> DataFrame:
    """Teaching hours of each instructor per calendar month (every sessions row)."""
    return (t.sessions
            .groupBy("eid", F.trunc("date", "month").alias("month"))
            .agg(F.sum(F.col("end_time") - F.col("start_time")).cast("decimal(8,2)").alias("hours")))


def truncate_cents(x: Column) -> Column:
    """Cut a money amount to whole cents, toward zero."""
    return F.when(x >= 0, F.floor(x, F.lit(2))).otherwise(F.ceil(x, F.lit(2)))


def pay_for_months(t: Tables, months: list[dt.date]) -> DataFrame:
    """Pay of every employee on the payroll in each of the given months.

    Returns the pay_salary columns plus ``month`` (first day). The months
    list is a bounded parameter, exploded per employee row.
    """
    firsts = sorted({month_start(as_date(m)) for m in months})
    e = t.employees.withColumn("month", F.explode(date_array(firsts)))
    month_end = F.last_day("month")
    e = e.where((F.col("join_date") <= month_end)
                & (F.col("depart_date").isNull() | (F.col("depart_date") >= F.col("month"))))
    hours = instructor_month_hours(t)
    e = e.join(hours, ["eid", "month"], "left")
    full = F.col("salary_type") == "monthly"
    part = F.col("salary_type") == "hourly"
    days = (F.datediff(F.least(F.coalesce("depart_date", month_end), month_end),
                       F.greatest("join_date", "month")) + 1)
    days_in_month = F.dayofmonth(month_end)
    work_hours = F.coalesce("hours", F.lit(0).cast("decimal(8,2)")).cast("decimal(8,2)")
    amount = (F.when(full, truncate_cents(F.col("salary") * days / days_in_month))
              .when(part, truncate_cents(F.col("salary") * work_hours)))
    return e.select(
        "eid", "name",
        F.when(full, F.lit("Full-time")).when(part, F.lit("Part-time")).alias("status"),
        F.when(full, days).cast("int").alias("num_work_days"),
        F.when(part, work_hours).alias("num_work_hours"),
        F.when(part, F.col("salary")).alias("hourly_rate"),
        F.when(full, F.col("salary")).alias("monthly_salary"),
        amount.cast("decimal(12,2)").alias("amount"),
        "month")


def pay_salary(t: Tables, as_of=DEFAULT_PAY_DATE) -> DataFrame:
    """Pay of all staff on the payroll in the month of ``as_of``."""
    return pay_for_months(t, [as_date(as_of)]).drop("month")


def pay_slips(pay: DataFrame, as_of=DEFAULT_PAY_DATE) -> DataFrame:
    """Pay rows as slips dated ``as_of``, keyed for month-wise replacement."""
    d = as_date(as_of)
    return pay.select(
        "eid", F.lit(d).alias("payment_date"), "amount", "num_work_hours", "num_work_days",
        F.lit(month_start(d)).alias("pay_month"))
