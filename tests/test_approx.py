import math

import duckdb
import pytest
from pyspark.sql import functions as F

from orderlens.plans import analysis_jobs as aj
from orderlens.sources import tables
from tests.oracle import duck_rows


def test_approx_column_profile_close_to_exact(spark, odd):
    got = {r.column_name: r for r in aj.approx_column_profile(spark, odd).collect()}
    lines = tables.order_lines(spark, odd)
    assert set(got) == set(lines.columns)
    exact = lines.agg(*[F.count_distinct(c).alias(c) for c in lines.columns]).first()
    nulls = lines.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in lines.columns]).first()
    within = 0
    for c in lines.columns:
        assert got[c].num_nulls == nulls[c]
        assert got[c].approx_unique_values >= 0
        within += abs(got[c].approx_unique_values - exact[c]) <= 0.05 * max(exact[c], 1)
    assert within >= math.ceil(0.95 * len(lines.columns))


def test_approx_distinct_customers_per_month(spark, odd):
    got = {r.month_start: r.approx_customers for r in aj.approx_distinct_customers_per_month(spark, odd).collect()}
    _, rows = duck_rows(
        "select date_trunc('month', order_date)::date, count(distinct customer_name) from order_lines group by 1", odd
    )
    exact = dict(rows)
    assert set(got) == set(exact)
    ok = sum(abs(got[m] - exact[m]) <= 0.05 * max(exact[m], 1) for m in exact)
    assert ok >= math.ceil(0.95 * len(exact))


def _customer_totals(odd):
    _, rows = duck_rows(
        "select coalesce(sum(sales), 0) from order_lines where customer_name is not null group by customer_name", odd
    )
    return sorted(float(r[0]) for r in rows)


def test_approx_quantiles_rank_bound(spark, odd):
    totals = _customer_totals(odd)
    n = len(totals)
    for r in aj.approx_customer_sales_quantiles(spark, odd).collect():
        target = math.ceil(r.fraction * n)
        ranks = [i + 1 for i, v in enumerate(totals) if abs(v - float(r.value)) < 1e-9]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_approx_cvi_median_rank_bound(spark, odd):
    from orderlens.operators import customers

    lines = tables.order_lines(spark, odd)
    pairs = lines.where("customer_name is not null").select("customer_name", "territory").distinct()
    scored = pairs.join(customers.customer_value_index(lines), "customer_name").collect()
    groups = {}
    for r in scored:
        groups.setdefault(r.territory or "Missing", []).append(r.cvi)
    exact = {r.territory: r for r in aj.cvi_by_territory(spark, odd).collect()}
    for r in aj.approx_cvi_by_territory(spark, odd).collect():
        vals = sorted(groups[r.territory])
        n = len(vals)
        assert r["count"] == exact[r.territory]["count"] == n
        assert r.mean == pytest.approx(exact[r.territory].mean)
        middle = (n + 1) / 2
        ranks = [i + 1 for i, v in enumerate(vals) if v == pytest.approx(r.median, rel=1e-12)]
        assert ranks and min(abs(k - middle) for k in ranks) <= 0.01 * n + 1


def test_top_products_cover_true_leaders(spark, odd):
    got = aj.approx_top_products(spark, odd).collect()
    _, rows = duck_rows(
        "select product_code, sum(quantity_ordered) from order_lines "
        "where product_code is not null and quantity_ordered is not null group by 1 order by 2 desc, 1", odd
    )
    assert [r.rank for r in got] == list(range(1, len(got) + 1))
    assert [(r.product_code, r.approx_quantity) for r in got] == [(p, int(q)) for p, q in rows[:10]]


def test_segments_cover_every_customer(spark, odd):
    seg = aj.customer_segments(spark, odd)
    n = tables.order_lines(spark, odd).where("customer_name is not null").select("customer_name").distinct().count()
    assert seg.count() == n
    assert seg.where("segment is null").count() == 0
