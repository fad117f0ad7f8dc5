import pytest

from support import assert_same, data_dir
from seatwise.operators.retention_sql import CUSTOMER_RETENTION
from seatwise.plans import catalog


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_retention_matches_its_sql(spark, which):
    path = data_dir(which)
    got = catalog.customer_retention(spark, path)
    assert_same(got, path, CUSTOMER_RETENTION)
    assert all(r.active == r.customers for r in got.where("months_since = 0").collect())
