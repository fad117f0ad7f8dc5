import pytest
from pyspark.sql import functions as F

from support import assert_same, data_dir
from seatwise import Tables
from seatwise.operators import revenue, revenue_sql


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_matches_sql(spark, which):
    path = data_dir(which)
    t = Tables.at(spark, path)
    assert_same(revenue.package_revenue(t), path, revenue_sql.PACKAGE_REVENUE)
    assert_same(revenue.fee_restatement(t), path, revenue_sql.FEE_RESTATEMENT)


def test_half_cents_round_away_from_zero(spark):
    rows = spark.sql("select cast(1.01 as decimal(10,2)) price, 2 num_free_registrations, x from values (1L), (-1L), (0L) v(x)")
    got = [str(r[0]) for r in rows.orderBy(F.desc("x")).select(revenue._share_of_price("x")).collect()]
    assert got == ["0.51", "0.00", "-0.51"]
