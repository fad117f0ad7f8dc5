"""The nightly batch and the month-end close.

Nightly: ingest the raw files, rebuild the ledger and derived tables from
the curated ones, repair stored offering and purchase values, and run the
audits. Each step writes its own table; a step whose table already carries
Spark's _SUCCESS marker from an earlier run for the same date and source is not
redone, so a restart after a stop resumes where it left off. Every step is
deterministic, so resuming and redoing give the same tables.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.functions.calendar import as_date
from seatwise.functions.policy import DEFAULT_AS_OF, DEFAULT_PAY_DATE
from seatwise.operators import fees, ledger, offerings, packages
from seatwise.plans import jobs
from seatwise.plans.quality import AUDIT_RULES, data_quality_report
from seatwise.session import run_jobs
from seatwise.sources.ingest import ingest_raw_tables, read_quarantine
from seatwise.sources.schemas import RAW_TABLES
from seatwise.sources.sinks import table_written, write_table
from seatwise.sources.tables import Tables


def _step(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    if not table_written(spark, path):
        write_table(build(), path)
    return spark.read.parquet(path)


def nightly_folder(src: str, out: str, as_of=DEFAULT_AS_OF) -> str:
    """Where the nightly tables of a date and source are kept."""
    return f"{out}/{as_date(as_of).isoformat()}-{zlib.crc32(src.rstrip('/').encode()):08x}"


def nightly_refresh(spark: SparkSession, src: str, out: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Run the daily batch; returns (table_name, rows) per table written.

    Every date and source has its own folder under ``out``, so the tables of
    one run are never taken for those of another.
    """
    d = as_date(as_of)
    out = nightly_folder(src, out, d)
    if not table_written(spark, f"{out}/ingest_summary"):
        ingest_raw_tables(spark, src, out)
    # curated tables hold no exact repeats, so the jobs need not drop them again
    t = Tables.at(spark, f"{out}/curated", deduplicated=True)
    # the signed ledger over the largest tables is written once and read by
    # every derived table that needs it
    events = _step(spark, f"{out}/derived/booking_ledger", lambda: ledger.ledger_events(t))
    t = t.with_derived("ledger_events", events)
    derived = {
        "session_occupancy": lambda: ledger.session_occupancy(t),
        "customer_net_bookings": lambda: ledger.customer_net_bookings(t),
        "live_bookings": lambda: ledger.live_bookings(t),
        "package_status": lambda: packages.package_status(t, d),
        "offering_rollup": lambda: offerings.offering_rollup(t),
        "refresh_offering_rollup": lambda: offerings.refreshed_offerings(t),
        "package_balance": lambda: packages.package_balance(t),
        "reconcile_package_balance": lambda: packages.balance_corrections(t),
        "offering_net_fees": lambda: fees.offering_net_fees(t),
    }
    written = run_jobs({name: (lambda name=name, build=build:
                               _step(spark, f"{out}/derived/{name}", build))
                        for name, build in derived.items()})
    written["booking_ledger"] = events
    # repaired stored values, merged by key into new versions of the tables
    written.update(run_jobs({
        "offerings_repaired": lambda: _step(
            spark, f"{out}/repaired/offerings.parquet",
            lambda: written["refresh_offering_rollup"].drop("changed")),
        "buys_repaired": lambda: _step(
            spark, f"{out}/repaired/buys.parquet",
            lambda: packages.reconciled_buys(t, written["reconcile_package_balance"])),
    }))
    if not table_written(spark, f"{out}/quality/quality_summary"):
        data_quality_report(t, f"{out}/quality", d)
    written["data_quality_report"] = spark.read.parquet(f"{out}/quality/quality_summary")

    tally = {f"curated.{n}": spark.read.parquet(f"{out}/curated/{n}.parquet")
             for n in RAW_TABLES}
    tally["quarantine"] = read_quarantine(spark, out)
    tally.update({f"audits.{n}": spark.read.parquet(f"{out}/quality/audits/{n}") for n in AUDIT_RULES})
    tally.update(written)
    counts = list(run_jobs({name: df.count for name, df in tally.items()}).items())
    summary = spark.createDataFrame(counts, "table_name string, rows bigint")
    summary.coalesce(1).write.mode("overwrite").parquet(f"{out}/nightly_summary")
    return spark.read.parquet(f"{out}/nightly_summary")


def monthly_close(spark: SparkSession, src: str, out: str, as_of=DEFAULT_PAY_DATE) -> DataFrame:
    """Pay salaries, write slips, and produce the month's summary and manager reports.

    Returns (report, rows, total): the sum of pay amounts, of total_salaries
    and of total_registration_fee respectively.
    """
    t = Tables.at(spark, src)
    d = as_date(as_of)
    pay = jobs.pay_salary(t, f"{out}/pay_slips", d)
    write_table(fees.view_summary_report(t, d, 1), f"{out}/view_summary_report")
    write_table(fees.view_manager_report(t, d), f"{out}/view_manager_report")
    summary = spark.read.parquet(f"{out}/view_summary_report")
    managers = spark.read.parquet(f"{out}/view_manager_report")

    def line(report: str, df: DataFrame, col: str) -> DataFrame:
        return df.agg(F.lit(report).alias("report"), F.count(F.lit(1)).alias("rows"),
                      F.coalesce(F.sum(col), F.lit(0)).cast("decimal(20,2)").alias("total"))

    return (line("pay_salary", pay, "amount")
            .unionByName(line("view_summary_report", summary, "total_salaries"))
            .unionByName(line("view_manager_report", managers, "total_registration_fee")))
