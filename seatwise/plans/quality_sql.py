"""Reference SQL (DuckDB dialect) for the data-quality summary in ``quality.py``."""

from seatwise.operators import audits_sql

# Audit name, the reference SQL of its rows, and the rules it can report
# (audits without a rule column report under their own name).
_AUDITS = [
    ("audit_employee_pay_role", audits_sql.AUDIT_EMPLOYEE_PAY_ROLE,
     ["pay type", "category", "part-timer not instructor"]),
    ("audit_customer_has_card", audits_sql.AUDIT_CUSTOMER_HAS_CARD, None),
    ("audit_card_has_owner", audits_sql.AUDIT_CARD_HAS_OWNER, None),
    ("audit_card_expiry", audits_sql.AUDIT_CARD_EXPIRY, None),
    ("audit_instructor_has_area", audits_sql.AUDIT_INSTRUCTOR_HAS_AREA, None),
    ("audit_offering_has_session", audits_sql.AUDIT_OFFERING_HAS_SESSION, None),
    ("audit_area_manager_active", audits_sql.AUDIT_AREA_MANAGER_ACTIVE, None),
    ("audit_purchases", audits_sql.AUDIT_PURCHASES,
     ["card not owned", "card expired", "unknown package", "not on sale", "previous package in use"]),
    ("audit_redemptions", audits_sql.AUDIT_REDEMPTIONS,
     ["unknown purchase", "unknown session", "after deadline", "no credit left"]),
    ("audit_registrations", audits_sql.AUDIT_REGISTRATIONS,
     ["card not owned", "card expired", "unknown session", "after deadline"]),
    ("audit_room_overlap", audits_sql.AUDIT_ROOM_OVERLAP, None),
    ("audit_offering_overlap", audits_sql.AUDIT_OFFERING_OVERLAP, None),
    ("audit_session_calendar", audits_sql.AUDIT_SESSION_CALENDAR,
     ["unknown room", "not a teaching day", "outside teaching block"]),
    ("audit_session_instructor", audits_sql.AUDIT_SESSION_INSTRUCTOR,
     ["not specialist", "departed", "no break", "over monthly cap"]),
    ("audit_duplicate_enrolment", audits_sql.AUDIT_DUPLICATE_ENROLMENT, None),
    ("audit_overbooking", audits_sql.AUDIT_OVERBOOKING, None),
    ("audit_keys", audits_sql.AUDIT_KEYS,
     ["duplicate key", "unresolved buys.course_packages", "unresolved buys.credit_cards",
      "unresolved cancels.customers", "unresolved cancels.sessions",
      "unresolved course_areas.employees", "unresolved courses.course_areas",
      "unresolved credit_cards.customers", "unresolved offerings.courses",
      "unresolved offerings.employees", "unresolved registrations.buys",
      "unresolved registrations.credit_cards", "unresolved registrations.sessions",
      "unresolved sessions.employees", "unresolved sessions.offerings",
      "unresolved sessions.rooms"]),
]


def _found(name: str, sql: str, rules) -> str:
    rule = "rule" if rules else f"'{name}'"
    return f"SELECT '{name}' AS audit, {rule} AS rule, count(*) AS n FROM ({sql}) GROUP BY ALL"


_SPINE = ", ".join(f"('{name}', '{r}')" for name, _, rules in _AUDITS for r in (rules or [name]))

DATA_QUALITY_REPORT = f"""
WITH spine AS (SELECT * FROM (VALUES {_SPINE}) t(audit, rule)),
found AS ({" UNION ALL ".join(_found(*a) for a in _AUDITS)})
SELECT spine.audit, spine.rule, CAST(coalesce(found.n, 0) AS BIGINT) AS violations
FROM spine LEFT JOIN found ON found.audit = spine.audit AND found.rule = spine.rule
"""
