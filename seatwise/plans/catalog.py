"""Runnable queries: each takes a session and a folder of tables.

These are the entry points a scheduler or the command line calls. Each reads
the tables under ``path`` (``<path>/<table>.parquet``), runs one job at its
default reporting date and returns the result DataFrame. Jobs that write
tables put them in a fresh folder under the session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatwise.functions import sql_functions
from seatwise.operators import (audits, availability, cancellations, cards, fee_cube as cube, fees, forecast, gaps,
                                ledger, offerings, outlook, outreach, packages, paths, retention, revenue, room_stock,
                                seating, staff)
from seatwise.plans import jobs, nightly, quality
from seatwise.session import work_dir
from seatwise.sources import ingest
from seatwise.sources.tables import Tables
from seatwise.streaming import runs


def _t(spark: SparkSession, path: str) -> Tables:
    return Tables.at(spark, path)


# Ledger and enrolment
def booking_ledger(spark: SparkSession, path: str) -> DataFrame:
    return ledger.booking_ledger(_t(spark, path))


def session_occupancy(spark: SparkSession, path: str) -> DataFrame:
    return ledger.session_occupancy(_t(spark, path))


def customer_net_bookings(spark: SparkSession, path: str) -> DataFrame:
    return ledger.customer_net_bookings(_t(spark, path))


def live_bookings(spark: SparkSession, path: str) -> DataFrame:
    return ledger.live_bookings(_t(spark, path))


# Cards and packages
def customer_cards(spark: SparkSession, path: str) -> DataFrame:
    return cards.customer_cards(_t(spark, path))


def current_card(spark: SparkSession, path: str) -> DataFrame:
    return cards.current_card(_t(spark, path))


def package_status(spark: SparkSession, path: str) -> DataFrame:
    return packages.package_status(_t(spark, path))


def package_balance(spark: SparkSession, path: str) -> DataFrame:
    return packages.package_balance(_t(spark, path))


def reconcile_package_balance(spark: SparkSession, path: str) -> DataFrame:
    return jobs.reconcile_package_balance(_t(spark, path), work_dir(spark, "reconcile"))


def get_available_course_packages(spark: SparkSession, path: str) -> DataFrame:
    return packages.get_available_course_packages(_t(spark, path))


def get_my_course_package(spark: SparkSession, path: str) -> DataFrame:
    return packages.get_my_course_package(_t(spark, path))


def top_packages(spark: SparkSession, path: str) -> DataFrame:
    return packages.top_packages(_t(spark, path))


def top_packages_cumulative(spark: SparkSession, path: str) -> DataFrame:
    return packages.top_packages_cumulative(_t(spark, path))


# Staff
def employee_roster(spark: SparkSession, path: str) -> DataFrame:
    return staff.employee_roster(_t(spark, path))


def instructor_month_hours(spark: SparkSession, path: str) -> DataFrame:
    return staff.instructor_month_hours(_t(spark, path))


def pay_salary(spark: SparkSession, path: str) -> DataFrame:
    return jobs.pay_salary(_t(spark, path), work_dir(spark, "pay_slips"))


# Offerings and sessions
def offering_rollup(spark: SparkSession, path: str) -> DataFrame:
    return offerings.offering_rollup(_t(spark, path))


def refresh_offering_rollup(spark: SparkSession, path: str) -> DataFrame:
    return jobs.refresh_offering_rollup(_t(spark, path), work_dir(spark, "offering_refresh"))


def get_available_course_offerings(spark: SparkSession, path: str) -> DataFrame:
    return offerings.get_available_course_offerings(_t(spark, path))


def offerings_launched_only(spark: SparkSession, path: str) -> DataFrame:
    return offerings.offerings_launched_only(_t(spark, path))


def get_available_course_sessions(spark: SparkSession, path: str) -> DataFrame:
    return offerings.get_available_course_sessions(_t(spark, path))


def course_sessions_by_course(spark: SparkSession, path: str) -> DataFrame:
    return offerings.course_sessions_by_course(_t(spark, path))


def get_my_registrations(spark: SparkSession, path: str) -> DataFrame:
    return offerings.get_my_registrations(_t(spark, path))


def my_offering_sessions(spark: SparkSession, path: str) -> DataFrame:
    return offerings.my_offering_sessions(_t(spark, path))


def popular_courses(spark: SparkSession, path: str) -> DataFrame:
    return offerings.popular_courses(_t(spark, path))


def promote_courses(spark: SparkSession, path: str) -> DataFrame:
    return offerings.promote_courses(_t(spark, path))


# Fees and reports
def offering_net_fees(spark: SparkSession, path: str) -> DataFrame:
    return fees.offering_net_fees(_t(spark, path))


def manager_total_fees(spark: SparkSession, path: str) -> DataFrame:
    return fees.manager_total_fees(_t(spark, path))


def manager_top_offerings(spark: SparkSession, path: str) -> DataFrame:
    return fees.manager_top_offerings(_t(spark, path))


def view_summary_report(spark: SparkSession, path: str) -> DataFrame:
    return fees.view_summary_report(_t(spark, path))


def view_manager_report(spark: SparkSession, path: str) -> DataFrame:
    return fees.view_manager_report(_t(spark, path))


# Rooms
def room_conflicts(spark: SparkSession, path: str) -> DataFrame:
    return availability.room_conflicts(_t(spark, path))


def get_available_rooms(spark: SparkSession, path: str) -> DataFrame:
    return availability.get_available_rooms(_t(spark, path))


def available_rooms_all_days(spark: SparkSession, path: str) -> DataFrame:
    return availability.available_rooms_all_days(_t(spark, path))


# Audits
def audit_employee_pay_role(spark: SparkSession, path: str) -> DataFrame:
    return audits.audit_employee_pay_role(_t(spark, path))


def audit_customer_has_card(spark: SparkSession, path: str) -> DataFrame:
    return audits.audit_customer_has_card(_t(spark, path))


def audit_card_has_owner(spark: SparkSession, path: str) -> DataFrame:
    return audits.audit_card_has_owner(_t(spark, path))


def audit_card_expiry(spark: SparkSession, path: str) -> DataFrame:
    return audits.audit_card_expiry(_t(spark, path))


def audit_instructor_has_area(spark: SparkSession, path: str) -> DataFrame:
    return audits.audit_instructor_has_area(_t(spark, path))


def audit_offering_has_session(spark: SparkSession, path: str) -> DataFrame:
    return audits.audit_offering_has_session(_t(spark, path))


def audit_area_manager_active(spark: SparkSession, path: str) -> DataFrame:
    return audits.audit_area_manager_active(_t(spark, path))


def audit_purchases(spark: SparkSession, path: str) -> DataFrame:
    return audits.audit_purchases(_t(spark, path))


def audit_redemptions(spark: SparkSession, path: str) -> DataFrame:
    return audits.audit_redemptions(_t(spark, path))


def audit_registrations(spark: SparkSession, path: str) -> DataFrame:
    return audits.audit_registrations(_t(spark, path))


def audit_cancellations(spark: SparkSession, path: str) -> DataFrame:
    return audits.audit_cancellations(_t(spark, path))


def audit_room_overlap(spark: SparkSession, path: str) -> DataFrame:
    return audits.audit_room_overlap(_t(spark, path))


def audit_offering_overlap(spark: SparkSession, path: str) -> DataFrame:
    return audits.audit_offering_overlap(_t(spark, path))


def audit_session_calendar(spark: SparkSession, path: str) -> DataFrame:
    return audits.audit_session_calendar(_t(spark, path))


def audit_session_instructor(spark: SparkSession, path: str) -> DataFrame:
    return audits.audit_session_instructor(_t(spark, path))


def audit_duplicate_enrolment(spark: SparkSession, path: str) -> DataFrame:
    return audits.audit_duplicate_enrolment(_t(spark, path))


def audit_overbooking(spark: SparkSession, path: str) -> DataFrame:
    return audits.audit_overbooking(_t(spark, path))


def audit_keys(spark: SparkSession, path: str) -> DataFrame:
    return audits.audit_keys(_t(spark, path))


# Batch plans
def ingest_raw_tables(spark: SparkSession, path: str) -> DataFrame:
    return ingest.ingest_raw_tables(spark, path, work_dir(spark, "ingest"))


def data_quality_report(spark: SparkSession, path: str) -> DataFrame:
    return quality.data_quality_report(_t(spark, path), work_dir(spark, "quality"))


def nightly_refresh(spark: SparkSession, path: str) -> DataFrame:
    return nightly.nightly_refresh(spark, path, work_dir(spark, "nightly"))


def monthly_close(spark: SparkSession, path: str) -> DataFrame:
    return nightly.monthly_close(spark, path, work_dir(spark, "monthly_close"))


# Streams, drained over the folder's files
def session_occupancy_stream(spark: SparkSession, path: str) -> DataFrame:
    return runs.run_session_occupancy(spark, path, path, work_dir(spark, "occupancy_stream"))


def monthly_fees_stream(spark: SparkSession, path: str) -> DataFrame:
    return runs.run_monthly_fees(spark, path, path, work_dir(spark, "fees_stream"))


def booking_validation_stream(spark: SparkSession, path: str) -> DataFrame:
    return runs.run_booking_validation(spark, path, path, work_dir(spark, "validation_stream"))


def register_sql_functions(spark: SparkSession, path: str) -> DataFrame:
    """Register the SQL functions and run the seats-left report written with them."""
    sql_functions.register_sql_functions(spark, _t(spark, path))
    return spark.sql(sql_functions.SEATS_LEFT_SQL)


# Offering outlook
def offering_fill_rate(spark: SparkSession, path: str) -> DataFrame:
    return outlook.offering_fill_rate(_t(spark, path))


def refund_liability(spark: SparkSession, path: str) -> DataFrame:
    return outlook.refund_liability(_t(spark, path))


def instructor_utilisation(spark: SparkSession, path: str) -> DataFrame:
    return outlook.instructor_utilisation(_t(spark, path))


def room_utilisation(spark: SparkSession, path: str) -> DataFrame:
    return outlook.room_utilisation(_t(spark, path))


def customer_retention(spark: SparkSession, path: str) -> DataFrame:
    return retention.customer_retention(_t(spark, path))


def forecast_enrolment(spark: SparkSession, path: str) -> DataFrame:
    return forecast.forecast_enrolment(_t(spark, path))


# Customers and the books
def recommend_courses(spark: SparkSession, path: str) -> DataFrame:
    return outreach.recommend_courses(_t(spark, path))


def merge_duplicate_customers(spark: SparkSession, path: str) -> DataFrame:
    return jobs.merge_duplicate_customers(_t(spark, path), work_dir(spark, "merge_customers"))


def forget_customers(spark: SparkSession, path: str) -> DataFrame:
    return jobs.forget_customers(_t(spark, path), work_dir(spark, "forget_customers"))


def package_revenue(spark: SparkSession, path: str) -> DataFrame:
    return revenue.package_revenue(_t(spark, path))


def fee_restatement(spark: SparkSession, path: str) -> DataFrame:
    return revenue.fee_restatement(_t(spark, path))


def repair_timetable(spark: SparkSession, path: str) -> DataFrame:
    return jobs.repair_timetable(_t(spark, path), work_dir(spark, "repair_timetable"))


# Planning with what is booked
def match_cancellations(spark: SparkSession, path: str) -> DataFrame:
    return cancellations.match_cancellations(_t(spark, path))


def free_gaps(spark: SparkSession, path: str) -> DataFrame:
    return gaps.free_gaps(_t(spark, path))


def allocate_seats(spark: SparkSession, path: str) -> DataFrame:
    return seating.allocate_seats(_t(spark, path))


def rooms_needed(spark: SparkSession, path: str) -> DataFrame:
    return room_stock.rooms_needed(_t(spark, path))


def fee_cube(spark: SparkSession, path: str) -> DataFrame:
    return cube.fee_cube(_t(spark, path))


def course_paths(spark: SparkSession, path: str) -> DataFrame:
    return paths.course_paths(_t(spark, path))
