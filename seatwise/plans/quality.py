"""The data-quality report: every audit run once, details kept, counts summarised."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.functions.policy import DEFAULT_AS_OF
from seatwise.operators import audits
from seatwise.session import run_jobs
from seatwise.sources.sinks import write_table
from seatwise.sources.tables import Tables

# Each audit with the rule values it can emit; audits without a rule column
# report under their own name.
AUDIT_RULES: dict[str, list[str]] = {
    "audit_employee_pay_role": ["pay type", "category", "part-timer not instructor"],
    "audit_customer_has_card": ["audit_customer_has_card"],
    "audit_card_has_owner": ["audit_card_has_owner"],
    "audit_card_expiry": ["audit_card_expiry"],
    "audit_instructor_has_area": ["audit_instructor_has_area"],
    "audit_offering_has_session": ["audit_offering_has_session"],
    "audit_area_manager_active": ["audit_area_manager_active"],
    "audit_purchases": ["card not owned", "card expired", "unknown package", "not on sale",
                        "previous package in use"],
    "audit_redemptions": ["unknown purchase", "unknown session", "after deadline",
                          "no credit left"],
    "audit_registrations": ["card not owned", "card expired", "unknown session",
                            "after deadline"],
    "audit_room_overlap": ["audit_room_overlap"],
    "audit_offering_overlap": ["audit_offering_overlap"],
    "audit_session_calendar": ["unknown room", "not a teaching day", "outside teaching block"],
    "audit_session_instructor": ["not specialist", "departed", "no break", "over monthly cap"],
    "audit_duplicate_enrolment": ["audit_duplicate_enrolment"],
    "audit_overbooking": ["audit_overbooking"],
    "audit_keys": audits.audit_key_rules(),
}


def audit_runners(as_of=DEFAULT_AS_OF) -> dict[str, Callable[[Tables], DataFrame]]:
    return {
        "audit_employee_pay_role": audits.audit_employee_pay_role,
        "audit_customer_has_card": audits.audit_customer_has_card,
        "audit_card_has_owner": audits.audit_card_has_owner,
        "audit_card_expiry": audits.audit_card_expiry,
        "audit_instructor_has_area": audits.audit_instructor_has_area,
        "audit_offering_has_session": audits.audit_offering_has_session,
        "audit_area_manager_active": lambda t: audits.audit_area_manager_active(t, as_of),
        "audit_purchases": audits.audit_purchases,
        "audit_redemptions": audits.audit_redemptions,
        "audit_registrations": audits.audit_registrations,
        "audit_room_overlap": audits.audit_room_overlap,
        "audit_offering_overlap": audits.audit_offering_overlap,
        "audit_session_calendar": audits.audit_session_calendar,
        "audit_session_instructor": audits.audit_session_instructor,
        "audit_duplicate_enrolment": audits.audit_duplicate_enrolment,
        "audit_overbooking": audits.audit_overbooking,
        "audit_keys": audits.audit_keys,
    }


def data_quality_report(t: Tables, out: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Write each audit's rows to ``<out>/audits/<audit>`` and return the summary.

    The summary has one row per audit and possible rule, zero when clean, and
    is written to ``<out>/quality_summary``. The audited tables are only read.
    """
    spark = t.spark

    def audit(name: str, run: Callable[[Tables], DataFrame]) -> DataFrame:
        path = f"{out}/audits/{name}"
        write_table(run(t), path)
        detail = spark.read.parquet(path)
        rule = F.col("rule") if "rule" in detail.columns else F.lit(name)
        return (detail.groupBy(rule.alias("rule"))
                .agg(F.count(F.lit(1)).alias("violations"))
                .select(F.lit(name).alias("audit"), "rule", "violations"))

    # the audits only read the tables, so they run side by side
    counts = list(run_jobs({name: (lambda name=name, run=run: audit(name, run))
                            for name, run in audit_runners(as_of).items()}).values())
    found = counts[0]
    for c in counts[1:]:
        found = found.unionByName(c)
    spine = spark.createDataFrame(
        [(a, r) for a, rules in AUDIT_RULES.items() for r in rules], "audit string, rule string")
    summary = (spine.join(found, ["audit", "rule"], "left")
               .select("audit", "rule",
                       F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations")))
    write_table(summary.coalesce(1), f"{out}/quality_summary")
    return spark.read.parquet(f"{out}/quality_summary")
