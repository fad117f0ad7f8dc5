import os
import tempfile

import pytest

from support import assert_same, data_dir
from seatwise import Tables
from seatwise.plans import nightly, nightly_sql, quality, quality_sql


def scratch(tag: str) -> str:
    return tempfile.mkdtemp(prefix=f"seatwise-{tag}-")


@pytest.mark.parametrize("which", ["sf0.001", "planted"])
def test_quality_report(spark, planted_dir, which):
    path = planted_dir if which == "planted" else data_dir(which)
    out = scratch("quality")
    got = quality.data_quality_report(Tables.at(spark, path), out)
    assert_same(got, path, quality_sql.DATA_QUALITY_REPORT)
    assert os.path.isdir(f"{out}/audits/audit_keys")


def test_monthly_close(spark):
    path = data_dir("sf0.001")
    out = scratch("close")
    got = nightly.monthly_close(spark, path, out)
    assert_same(got, path, nightly_sql.MONTHLY_CLOSE)
    # a second close of the same month replaces its slips instead of adding to them
    nightly.monthly_close(spark, path, out)
    slips = spark.read.parquet(f"{out}/pay_slips")
    pay_rows = [r for r in got.collect() if r.report == "pay_salary"][0].rows
    assert slips.count() == pay_rows


def test_nightly_refresh_resumes(spark):
    from seatwise.operators import ledger
    path = data_dir("sf0.001")
    out = scratch("nightly")
    first = {r.table_name: r.rows for r in nightly.nightly_refresh(spark, path, out).collect()}
    assert first["booking_ledger"] == ledger.booking_ledger(Tables.at(spark, path)).count()
    again = {r.table_name: r.rows for r in nightly.nightly_refresh(spark, path, out).collect()}
    assert again == first
    # every folder with data files is listed once
    folder = nightly.nightly_folder(path, out)
    tables = {d for d, _, files in os.walk(folder) if "_SUCCESS" in files and "quarantine" not in d}
    assert len(first) == len(tables - {f"{folder}/ingest_summary", f"{folder}/nightly_summary"}) + 1
    assert nightly.nightly_folder(path, out, "2021-06-16") != folder != nightly.nightly_folder("/other", out)
