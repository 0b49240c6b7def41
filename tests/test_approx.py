"""Approximate queries stay within their stated error against exact answers."""

import pytest

from tests.compare import duck_connection
from tillstar.plans import jobs


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_daily_unique_customers_error_bound(spark, request, which):
    folder = request.getfixturevalue(which)
    con = duck_connection(folder)
    exact = {
        (str(d), r): (n, c) for d, r, n, c in con.sql(
            "SELECT f.sale_date, s.region, count(*), count(DISTINCT f.customer_id) FROM fact_sales f "
            "JOIN dim_store s ON f.store_id = s.store_id WHERE f.is_return = false GROUP BY 1, 2").fetchall()
    }
    got = jobs.approx_daily_unique_customers_job(spark, folder).collect()
    assert len(got) == len(exact)
    for row in got:
        n, c = exact[(str(row.sale_date), row.region)]
        assert row.rows == n
        if c < 100:
            assert row.approx_customers == c
        else:
            assert abs(row.approx_customers - c) <= 0.05 * c


def test_value_quantiles_rank_bounds(spark, sf001):
    values = sorted(float(r.lifetime_value) for r in jobs.customer_lifetime_value_job(spark, sf001).collect())
    n = len(values)
    got = jobs.approx_customer_value_quantiles_job(spark, sf001).orderBy("percentile").collect()
    assert [r.percentile for r in got] == [0.10, 0.25, 0.50, 0.75, 0.90, 0.99]
    prev = None
    for r in got:
        v = float(r.value)
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert ranks, "value must be observed"
        assert any(n * (r.percentile - 0.01) <= k <= n * (r.percentile + 0.01) for k in ranks)
        assert prev is None or v >= prev
        prev = v
