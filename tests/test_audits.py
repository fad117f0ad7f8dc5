import pytest

from support import assert_same, data_dir, plan_without_broadcasts
from seatwise import Tables
from seatwise.operators import audits, audits_sql, ledger

SETS = ["sf0.001", "odd", "planted"]

CASES = [
    (audits.audit_employee_pay_role, audits_sql.AUDIT_EMPLOYEE_PAY_ROLE),
    (audits.audit_customer_has_card, audits_sql.AUDIT_CUSTOMER_HAS_CARD),
    (audits.audit_card_has_owner, audits_sql.AUDIT_CARD_HAS_OWNER),
    (audits.audit_card_expiry, audits_sql.AUDIT_CARD_EXPIRY),
    (audits.audit_instructor_has_area, audits_sql.AUDIT_INSTRUCTOR_HAS_AREA),
    (audits.audit_offering_has_session, audits_sql.AUDIT_OFFERING_HAS_SESSION),
    (audits.audit_area_manager_active, audits_sql.AUDIT_AREA_MANAGER_ACTIVE),
    (audits.audit_purchases, audits_sql.AUDIT_PURCHASES),
    (audits.audit_redemptions, audits_sql.AUDIT_REDEMPTIONS),
    (audits.audit_registrations, audits_sql.AUDIT_REGISTRATIONS),
    (audits.audit_cancellations, audits_sql.AUDIT_CANCELLATIONS),
    (audits.audit_room_overlap, audits_sql.AUDIT_ROOM_OVERLAP),
    (audits.audit_offering_overlap, audits_sql.AUDIT_OFFERING_OVERLAP),
    (audits.audit_session_calendar, audits_sql.AUDIT_SESSION_CALENDAR),
    (audits.audit_session_instructor, audits_sql.AUDIT_SESSION_INSTRUCTOR),
    (audits.audit_duplicate_enrolment, audits_sql.AUDIT_DUPLICATE_ENROLMENT),
    (audits.audit_overbooking, audits_sql.AUDIT_OVERBOOKING),
    (audits.audit_keys, audits_sql.AUDIT_KEYS),
]


@pytest.mark.parametrize("which", SETS)
@pytest.mark.parametrize("op,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, planted_dir, which, op, sql):
    # the clean sets may hold no violation of a rule; the planted set always does
    path = planted_dir if which == "planted" else data_dir(which)
    assert_same(op(Tables.at(spark, path)), path, sql, allow_empty=which != "planted")


def test_key_audit_neither_joins_nor_sorts(spark, planted_dir):
    # every key of both sides of a join would have to be held and sorted in one task
    plan = audits.audit_keys(Tables.at(spark, planted_dir))._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Sort " not in plan


def test_bookings_are_dealt_out_by_card_and_by_offering_only(spark):
    plan = plan_without_broadcasts(spark, lambda: audits.audit_registrations(Tables.at(spark, data_dir("sf0.001"))))
    # bookings by card and by offering, cards, offerings, sessions, and the last two once they are joined
    assert plan.count("Exchange hashpartitioning") == 6


def test_only_crowded_sessions_are_followed_by_day(spark, planted_dir, monkeypatch):
    seen = []
    totals = audits.end_of_day_totals
    monkeypatch.setattr(audits, "end_of_day_totals", lambda events, group: seen.append(events) or totals(events, group))
    t = Tables.at(spark, planted_dir)
    assert audits.audit_overbooking(t).count() > 0
    assert 0 < seen[0].count() < ledger.booking_ledger(t).count()
