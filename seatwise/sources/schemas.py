"""Declared schemas of the twelve raw tables.

Every read binds columns by name under these schemas, so a file that drifts
is caught at the door instead of deep inside a plan.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_TABLE_DDL = {
    "employees": (
        "eid bigint, name string, email string, phone string, address string, "
        "join_date date, depart_date date, category string, salary_type string, "
        "salary decimal(10,2), course_areas array<string>"),
    "course_areas": "name string, eid bigint",
    "courses": (
        "course_id bigint, title string, description string, course_area string, "
        "duration decimal(4,2)"),
    "rooms": "rid bigint, location string, seating_capacity int",
    "offerings": (
        "course_id bigint, launch_date date, start_date date, end_date date, "
        "registration_deadline date, target_number_registrations int, "
        "seating_capacity int, fees decimal(10,2), eid bigint"),
    "sessions": (
        "course_id bigint, launch_date date, sid int, date date, "
        "start_time decimal(4,2), end_time decimal(4,2), eid bigint, rid bigint"),
    "customers": "cust_id bigint, name string, email string, phone string, address string",
    "credit_cards": "number string, cust_id bigint, from_date date, expiry_date date",
    "course_packages": (
        "package_id bigint, num_free_registrations int, sale_start_date date, "
        "sale_end_date date, name string, price decimal(10,2)"),
    "buys": "package_id bigint, card_number string, date date, num_remaining_redemptions int",
    "registrations": (
        "card_number string, course_id bigint, launch_date date, sid int, date date, "
        "payment_method int, package_id bigint, buy_date date, recorded_at timestamp"),
    "cancels": (
        "cust_id bigint, course_id bigint, launch_date date, sid int, date date, "
        "refund_amt decimal(10,2), package_credit int, recorded_at timestamp"),
}

RAW_TABLES = tuple(RAW_TABLE_DDL)

# Columns that identify a row of each table (composite keys in order).
TABLE_KEYS = {
    "employees": ("eid",),
    "course_areas": ("name",),
    "courses": ("course_id",),
    "rooms": ("rid",),
    "offerings": ("course_id", "launch_date"),
    "sessions": ("course_id", "launch_date", "sid"),
    "customers": ("cust_id",),
    "credit_cards": ("number",),
    "course_packages": ("package_id",),
    "buys": ("package_id", "card_number", "date"),
    "registrations": ("card_number", "course_id", "launch_date", "sid"),
    "cancels": ("cust_id", "course_id", "launch_date", "sid"),
}

# Columns that must be present for a row to be usable at all: the keys, plus
# the event dates of the two fact tables.
REQUIRED_COLUMNS = {
    name: keys + (("date", "recorded_at") if name in ("registrations", "cancels") else ())
    for name, keys in TABLE_KEYS.items()
}


def schema_of(name: str) -> T.StructType:
    return T._parse_datatype_string(RAW_TABLE_DDL[name])


def same_type(declared: T.DataType, found: T.DataType) -> bool:
    """Type equality that accepts either timestamp flavour for timestamps.

    Parquet writers often store local timestamps without a zone; with the
    session clock in UTC both read to the same instants.
    """
    stamps = (T.TimestampType, T.TimestampNTZType)
    if isinstance(declared, stamps) and isinstance(found, stamps):
        return True
    if isinstance(declared, T.ArrayType) and isinstance(found, T.ArrayType):
        return same_type(declared.elementType, found.elementType)
    return declared == found


def schema_mismatches(name: str, found: T.StructType) -> list[str]:
    """Differences between a file's schema and the declared one, as text."""
    declared = schema_of(name)
    problems = []
    found_fields = {f.name: f.dataType for f in found.fields}
    for field in declared.fields:
        if field.name not in found_fields:
            problems.append(f"missing column {field.name}")
        elif not same_type(field.dataType, found_fields[field.name]):
            problems.append(
                f"column {field.name} is {found_fields[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    for extra in sorted(set(found_fields) - {f.name for f in declared.fields}):
        problems.append(f"undeclared column {extra}")
    return problems
