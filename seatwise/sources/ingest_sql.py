"""Reference SQL (DuckDB dialect) for the ingest counts of ``ingest.py``."""

# Required columns per table: the key columns, plus the event date and
# arrival time of bookings and cancellations.
_REQUIRED = {
    "employees": ["eid"],
    "course_areas": ["name"],
    "courses": ["course_id"],
    "rooms": ["rid"],
    "offerings": ["course_id", "launch_date"],
    "sessions": ["course_id", "launch_date", "sid"],
    "customers": ["cust_id"],
    "credit_cards": ["number"],
    "course_packages": ["package_id"],
    "buys": ["package_id", "card_number", "date"],
    "registrations": ["card_number", "course_id", "launch_date", "sid", "date", "recorded_at"],
    "cancels": ["cust_id", "course_id", "launch_date", "sid", "date", "recorded_at"],
}


def _counts(table: str, required: list[str]) -> str:
    bad = " OR ".join(f"{c} IS NULL" for c in required)
    return f"""
SELECT '{table}' AS table_name, read AS rows_read, kept AS rows_kept,
       read - kept - bad AS rows_repeated, bad AS rows_quarantined
FROM (SELECT CAST((SELECT count(*) FROM {table}) AS BIGINT) AS read,
             CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {table} WHERE NOT ({bad}))) AS BIGINT) AS kept,
             CAST((SELECT count(*) FROM {table} WHERE {bad}) AS BIGINT) AS bad)"""


INGEST_RAW_TABLES = "\nUNION ALL".join(_counts(t, cols) for t, cols in _REQUIRED.items())
