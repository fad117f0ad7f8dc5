"""Load tables kept in the older layout and convert them to the main one.

The older layout splits staff into subtype tables (full-time and part-time
pay, managers, administrators, instructors, specialisations), keeps card
bookings and package redemptions in separate tables, writes session hours
as HHmm integers (930 is 09:30) and leaves a cancellation's refund or credit
null when it is zero. Columns are bound by name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ALTERNATE_DDL = {
    "customers": "cust_id bigint, cust_name string, address string, phone string, email string",
    "credit_cards": ("credit_card_number string, cvv string, expiry_date date, from_date date, "
                     "cust_id bigint"),
    "employees": ("eid bigint, ename string, phone string, address string, email string, "
                  "join_date date, depart_date date"),
    "full_time_emp": "eid bigint, monthly_salary decimal(10,2)",
    "part_time_emp": "eid bigint, hourly_rate decimal(10,2)",
    "managers": "eid bigint",
    "administrators": "eid bigint",
    "instructors": "eid bigint",
    "specializes": "eid bigint, area_name string",
    "course_areas": "area_name string, eid bigint",
    "courses": "course_id bigint, title string, duration decimal(4,2), description string, area_name string",
    "course_packages": ("package_id bigint, sale_start_date date, sale_end_date date, "
                        "num_free_registrations int, package_name string, price decimal(10,2)"),
    "rooms": "rid bigint, location string, seating_capacity int",
    "offerings": ("launch_date date, course_id bigint, eid bigint, start_date date, end_date date, "
                  "registration_deadline date, target_number_registrations int, "
                  "seating_capacity int, fees decimal(10,2)"),
    "sessions": ("sid int, start_time int, end_time int, session_date date, launch_date date, "
                 "course_id bigint, rid bigint, conduct_by bigint"),
    "registers": ("registers_date date, credit_card_number string, course_id bigint, "
                  "launch_date date, sid int, recorded_at timestamp"),
    "redeems": ("redeems_date date, buys_date date, package_id bigint, credit_card_number string, "
                "course_id bigint, launch_date date, sid int, recorded_at timestamp"),
    "buys": ("buys_date date, num_remaining_redemptions int, package_id bigint, "
             "credit_card_number string, cust_id bigint"),
    "cancels": ("date date, cust_id bigint, course_id bigint, launch_date date, sid int, "
                "refund decimal(10,2), package_credit int, recorded_at timestamp"),
}


def hhmm_to_hours(col: Column) -> Column:
    """930 -> 9.50: hours plus minutes over sixty."""
    return (F.floor(col / 100) + (col % 100) / F.lit(60)).cast("decimal(4,2)")


def hours_to_hhmm(col: Column) -> Column:
    """9.50 -> 930."""
    return (F.floor(col) * 100 + F.round((col - F.floor(col)) * 60)).cast("int")


def read_alternate(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    schema = {n: T._parse_datatype_string(d) for n, d in ALTERNATE_DDL.items()}
    return {n: spark.read.schema(s).parquet(f"{path.rstrip('/')}/{n}.parquet") for n, s in schema.items()}


def load_alternate_layout(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """The twelve main tables built from the older layout under ``path``."""
    b = read_alternate(spark, path)
    role = (b["managers"].select("eid", F.lit("manager").alias("category"), F.lit(1).alias("_o"))
            .unionByName(b["administrators"].select("eid", F.lit("administrator").alias("category"),
                                                    F.lit(2).alias("_o")))
            .unionByName(b["instructors"].select("eid", F.lit("instructor").alias("category"),
                                                 F.lit(3).alias("_o")))
            .groupBy("eid").agg(F.min_by("category", "_o").alias("category")))
    pay = (b["full_time_emp"].select("eid", F.lit("monthly").alias("salary_type"),
                                     F.col("monthly_salary").alias("salary"))
           .unionByName(b["part_time_emp"].select("eid", F.lit("hourly").alias("salary_type"),
                                                  F.col("hourly_rate").alias("salary")))
           .groupBy("eid").agg(F.first("salary_type").alias("salary_type"),
                               F.first("salary").alias("salary")))
    areas = (b["specializes"].groupBy("eid")
             .agg(F.array_sort(F.collect_list("area_name")).alias("course_areas")))
    employees = (b["employees"].join(role, "eid", "left").join(pay, "eid", "left")
                 .join(areas, "eid", "left")
                 .select("eid", F.col("ename").alias("name"), "email", "phone", "address",
                         "join_date", "depart_date", "category", "salary_type", "salary",
                         F.coalesce("course_areas", F.array().cast("array<string>")).alias("course_areas")))
    registrations = (
        b["registers"].select(F.col("credit_card_number").alias("card_number"), "course_id",
                              "launch_date", "sid", F.col("registers_date").alias("date"),
                              F.lit(0).alias("payment_method"),
                              F.lit(None).cast("bigint").alias("package_id"),
                              F.lit(None).cast("date").alias("buy_date"), "recorded_at")
        .unionByName(
            b["redeems"].select(F.col("credit_card_number").alias("card_number"), "course_id",
                                "launch_date", "sid", F.col("redeems_date").alias("date"),
                                F.lit(1).alias("payment_method"), "package_id",
                                F.col("buys_date").alias("buy_date"), "recorded_at")))
    return {
        "employees": employees,
        "course_areas": b["course_areas"].select(F.col("area_name").alias("name"), "eid"),
        "courses": b["courses"].select("course_id", "title", "description",
                                       F.col("area_name").alias("course_area"), "duration"),
        "rooms": b["rooms"],
        "offerings": b["offerings"].select("course_id", "launch_date", "start_date", "end_date",
                                           "registration_deadline", "target_number_registrations",
                                           "seating_capacity", "fees", "eid"),
        "sessions": b["sessions"].select(
            "course_id", "launch_date", "sid", F.col("session_date").alias("date"),
            hhmm_to_hours(F.col("start_time")).alias("start_time"),
            hhmm_to_hours(F.col("end_time")).alias("end_time"),
            F.col("conduct_by").alias("eid"), "rid"),
        "customers": b["customers"].select("cust_id", F.col("cust_name").alias("name"), "email",
                                           "phone", "address"),
        "credit_cards": b["credit_cards"].select(F.col("credit_card_number").alias("number"),
                                                 "cust_id", "from_date", "expiry_date"),
        "course_packages": b["course_packages"].select(
            "package_id", "num_free_registrations", "sale_start_date", "sale_end_date",
            F.col("package_name").alias("name"), "price"),
        "buys": b["buys"].select("package_id", F.col("credit_card_number").alias("card_number"),
                                 F.col("buys_date").alias("date"), "num_remaining_redemptions"),
        "registrations": registrations,
        "cancels": b["cancels"].select(
            "cust_id", "course_id", "launch_date", "sid", "date",
            F.coalesce("refund", F.lit(0).cast("decimal(10,2)")).alias("refund_amt"),
            F.coalesce("package_credit", F.lit(0)).alias("package_credit"), "recorded_at"),
    }
