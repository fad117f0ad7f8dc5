"""Jobs that write tables: repaired offerings and balances, pay slips.

Each job computes its result lazily, writes it once, and returns the written
table read back, so callers continue from the files rather than recomputing
the plan.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.functions.calendar import as_date, month_start
from seatwise.functions.policy import DEFAULT_AS_OF, DEFAULT_PAY_DATE
from seatwise.operators import cover, customers, forget, offerings, packages, repair, rollup_changes, staff
from seatwise.operators.history import extend_history
from seatwise.operators.ledger import SESSION_KEY
from seatwise.sources.sinks import keyed_delete, keyed_update, write_and_read, write_table
from seatwise.sources.tables import Tables


def refresh_offering_rollup(t: Tables, out: str) -> DataFrame:
    """Merge session-derived dates and capacity into offerings.

    Writes ``<out>/offerings.parquet`` (the corrected table) and returns every
    offerings row with a ``changed`` flag.
    """
    result = write_and_read(offerings.refreshed_offerings(t), f"{out}/offering_refresh")
    write_table(result.drop("changed"), f"{out}/offerings.parquet")
    return result


def reconcile_package_balance(t: Tables, out: str) -> DataFrame:
    """Correct stored purchase balances; writes ``<out>/buys.parquet``.

    Returns the purchases whose balance changed, with old and new values.
    """
    changes = write_and_read(packages.balance_corrections(t), f"{out}/balance_changes")
    write_table(packages.reconciled_buys(t, changes), f"{out}/buys.parquet")
    return changes


def merge_duplicate_customers(t: Tables, out: str) -> DataFrame:
    """Give every person entered more than once a single id, and return the ids given up.

    Writes ``<out>/customers.parquet`` without the rows given up, and
    ``credit_cards`` and ``cancels`` beside it with the kept ids.
    """
    given_up = write_and_read(customers.duplicate_customers(t), f"{out}/given_up")
    write_table(keyed_delete(t.customers, given_up, ["cust_id"]), f"{out}/customers.parquet")
    for name in ("credit_cards", "cancels"):
        write_table(customers.with_kept_ids(t.raw(name), given_up), f"{out}/{name}.parquet")
    return write_and_read(customers.merge_counts(t, given_up), f"{out}/merged")


def forget_customers(t: Tables, out: str, as_of=DEFAULT_AS_OF, months: int = forget.INACTIVE_MONTHS) -> DataFrame:
    """Remove the personal data of customers inactive for ``months``, and return one row for each of them.

    Writes ``customers`` without their contact data, and ``credit_cards``,
    ``buys`` and ``registrations`` with other numbers for their cards, each to
    ``<out>/<table>.parquet``. Which new number took the place of which old
    one is written nowhere. The tables belong together: another run gives
    other numbers.
    """
    forgotten = write_and_read(forget.inactive_customers(t, as_of, months), f"{out}/forgotten")
    code = forget.secret_codes()
    numbers = forget.new_card_numbers(t.credit_cards, forgotten, code)
    write_table(forget.without_person(t.customers, forgotten, code), f"{out}/customers.parquet")
    for name, column in (("credit_cards", "number"), ("buys", "card_number"), ("registrations", "card_number")):
        write_table(forget.with_new_numbers(t.raw(name), numbers, column), f"{out}/{name}.parquet")
    return forgotten


def repair_timetable(t: Tables, out: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Mend instructors and rooms of future sessions, and return one row per session.

    Writes the new ``<out>/sessions.parquet`` and ``<out>/offerings.parquet``.
    """
    repairs, new_sessions, new_offerings = repair.repair_timetable(t, as_of)
    write_table(new_sessions, f"{out}/sessions.parquet")
    write_table(new_offerings, f"{out}/offerings.parquet")
    return repairs


def cover_departures(t: Tables, leavers: DataFrame, out: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Hand the later sessions of ``leavers`` to colleagues, and return one row per such session.

    Writes the new ``<out>/sessions.parquet``; sessions that nobody can take over keep their instructor.
    """
    covered = write_and_read(cover.cover_departures(t, leavers, as_of), f"{out}/covered")
    changes = covered.where("new_eid is not null").select(*SESSION_KEY, F.col("new_eid").alias("eid"))
    write_table(keyed_update(t.sessions, changes, SESSION_KEY, ["eid"]), f"{out}/sessions.parquet")
    return covered


def keep_room_history(versions: Iterable[tuple[object, DataFrame]], out: str) -> DataFrame:
    """Build the dated room history from versions of ``sessions``, each with the date it holds from, oldest first.

    Every version writes the history as extended by it to ``<out>/room_history/<date>``.
    """
    history = None
    for since, sessions in versions:
        history = write_and_read(extend_history(history, sessions, since), f"{out}/room_history/{as_date(since).isoformat()}")
    return history


def incremental_rollups(stored: dict[str, DataFrame], old: Tables, new: Tables, out: str) -> DataFrame:
    """Bring stored totals of the ``old`` tables up to the ``new`` ones, and return the rows that changed.

    Writes every total of ``stored`` to ``<out>/<total>``; only the keys that a change touches are computed.
    """
    changes = []
    for name, refresh in rollup_changes.touched_totals(old, new).items():
        refresh = refresh._replace(rows=write_and_read(refresh.rows, f"{out}/touched/{name}"))
        write_table(rollup_changes.updated_total(stored[name], refresh), f"{out}/{name}")
        changes.append(rollup_changes.total_changes(name, stored[name], refresh))
    return write_and_read(reduce(DataFrame.unionByName, changes), f"{out}/changes")


def pay_salary(t: Tables, slips: str, as_of=DEFAULT_PAY_DATE) -> DataFrame:
    """Compute the month's pay and write its slips.

    Slips are partitioned by pay month and written with dynamic partition
    overwrite, so a rerun for a month replaces exactly that month's slips.
    """
    d = as_date(as_of)
    pay = write_and_read(staff.pay_salary(t, d), f"{slips}/_runs/{month_start(d).isoformat()}")
    (staff.pay_slips(pay, d).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("pay_month").parquet(slips))
    return pay


def read_pay_slips(t: Tables, slips: str) -> DataFrame:
    return t.spark.read.parquet(slips).withColumn("pay_month", F.to_date("pay_month"))


def apply_change(change, out: str) -> DataFrame:
    """Write what a change job adds and changes, and its outcomes.

    Rows to add go to ``<out>/added/<table>.parquet`` alone, ready to be
    moved into the table's folder; the files already there are not touched.
    Months of a table that changed go to ``<out>/months/<table>.parquet``, a
    folder each, to take the place of the same months in a table kept by month.
    Tables changed by key go to ``<out>/<table>.parquet`` whole, outcomes to
    ``<out>/outcomes``; the written outcomes are returned.
    """
    for name, df in change.added.items():
        write_table(df, f"{out}/added/{name}.parquet")
    for name, df in change.months.items():
        write_table(df, f"{out}/months/{name}.parquet", ["month"])
    for name, df in change.tables.items():
        write_table(df, f"{out}/{name}.parquet")
    return write_and_read(change.outcomes, f"{out}/outcomes")
