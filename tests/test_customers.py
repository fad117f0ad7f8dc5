import tempfile

import pytest
from pyspark.sql import functions as F

from support import assert_same, data_dir
from seatwise import Tables
from seatwise.operators import forecast, ledger
from seatwise.operators.customers_sql import MERGE_DUPLICATE_CUSTOMERS
from seatwise.operators.outreach_sql import RECOMMEND_COURSES
from seatwise.plans import jobs


def test_merged_customers_leave_nothing_to_merge(spark):
    path, out = data_dir("odd"), tempfile.mkdtemp(prefix="seatwise-merge-")
    t = Tables.at(spark, path)
    merged = jobs.merge_duplicate_customers(t, out)
    assert_same(merged, path, MERGE_DUPLICATE_CUSTOMERS)
    new = Tables.at(spark, out)
    assert new.customers.count() == t.customers.count() - merged.count()
    for name in ("credit_cards", "cancels"):
        assert new.raw(name).count() == t.raw(name).count()
        assert new.raw(name).join(merged, "cust_id", "left_semi").count() == 0
    assert jobs.merge_duplicate_customers(new, f"{out}/again").count() == 0
    upper = t.with_table("customers", t.customers.withColumns({c: F.upper(c) for c in ("name", "email", "address")}))
    assert set(jobs.merge_duplicate_customers(upper, f"{out}/upper").collect()) == set(merged.collect())


def test_customers_match_by_spelling(spark):
    # people made up for the test
    rows = [(1, "Ana Groß", "a@x.org", "Main 1"), (2, "ANA GROSS\xa0", " A@X.org", "　main 1\n"),
            (3, "Ana Gross", "a@x.org", "Main 2"), (4, "Bo", None, "Main 1"), (5, "Bo", "  ", "Main 1"),
            (6, "Bo", None, "Main 1"), (7, "Bo", "", "Main 1")]
    people = spark.createDataFrame(rows, "cust_id bigint, name string, email string, address string")
    empty = Tables.at(spark, data_dir("sf0.001"))
    t = Tables.of(spark, {"customers": people.withColumn("phone", F.lit(None).cast("string")),
                          "credit_cards": empty.credit_cards.limit(0), "cancels": empty.cancels.limit(0)})
    got = jobs.merge_duplicate_customers(t, tempfile.mkdtemp(prefix="seatwise-merge-")).collect()
    assert [tuple(r) for r in got] == [(2, 1, 0, 0)]


@pytest.mark.parametrize("as_of", ["2021-01-15", "2021-06-15"])
def test_forecast_beats_filling_seats_as_usual(spark, as_of):
    t = Tables.at(spark, data_dir("sf0.01"))
    got = forecast.forecast_enrolment(t, as_of).toPandas()
    o = t.offerings.select("course_id", "launch_date", "registration_deadline", "seating_capacity")
    final = (o.join(ledger.booking_ledger(t), ["course_id", "launch_date"], "left")
             .groupBy(*o.columns).agg(F.coalesce(F.sum(F.when(F.col("date") <= F.col("registration_deadline"),
                                                              F.col("delta"))), F.lit(0)).alias("final")).toPandas())
    past = final[final.registration_deadline.astype(str) < as_of]
    both = got.merge(final, on=["course_id", "launch_date"])
    assert len(both) == len(got) == (final.registration_deadline.astype(str) >= as_of).sum() >= 50
    usual = both.seating_capacity * past.final.sum() / past.seating_capacity.sum()
    assert (both.forecast - both.final).abs().mean() < (usual - both.final).abs().mean()
    assert (both.forecast >= 0).all()


def test_forecast_ignores_the_future_and_needs_no_past(spark):
    t = Tables.at(spark, data_dir("sf0.001"))
    known = t
    for name in ("registrations", "cancels"):
        known = known.with_table(name, t.raw(name).where("date <= '2021-06-15'"))
    assert set(forecast.forecast_enrolment(known).collect()) == set(forecast.forecast_enrolment(t).collect())
    first = forecast.forecast_enrolment(t, "2018-01-01").collect()
    assert len(first) == t.offerings.count() and all(r.forecast == r.enrolled_now == 0 for r in first)
