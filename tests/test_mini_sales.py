"""Exact cases on ten invented order lines (order 6 and 7 carry a time of day)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlens.operators import customers, indices, performance, reports

ROWS = [
    (1, 1, "2023-11-30 00:00", "A", "P1", "Cars", 10, 100, "Shipped", "EMEA"),
    (1, 2, "2023-11-30 00:00", "A", "P2", "Ships", 5, 50, "Shipped", "EMEA"),
    (2, 1, "2023-12-01 00:00", "B", "P1", "Cars", 20, 200, "Shipped", None),
    (3, 1, "2024-01-13 00:00", "A", "P1", "Cars", 30, 300, "Cancelled", "EMEA"),
    (4, 1, "2024-01-14 00:00", "A", "P1", "Cars", 15, 150, "Shipped", "EMEA"),
    (5, 1, "2024-01-14 00:00", "C", "P3", "Cars", 4, 80, "Disputed", "EMEA"),
    (6, 1, "2024-02-29 14:30", "B", "P2", "Ships", 10, 120, "On Hold", None),
    (7, 1, "2024-02-29 15:00", "D", "P3", "Cars", 2, 40, "Shipped", "APAC"),
    (8, 1, "2024-11-05 00:00", "A", "P1", "Cars", 20, 200, "Shipped", "EMEA"),
    (9, 1, "2024-11-06 00:00", "B", "P1", "Cars", 20, 360, "Shipped", None),
]


@pytest.fixture(scope="module")
def mini(spark):
    df = spark.createDataFrame(
        [(a, b, dt.datetime.strptime(c, "%Y-%m-%d %H:%M"), d, e, f, g, Decimal(h), i, j) for a, b, c, d, e, f, g, h, i, j in ROWS],
        "order_number bigint, order_line_number int, order_date timestamp_ntz, customer_name string, "
        "product_code string, product_line string, quantity_ordered int, sales decimal(18,2), status string, territory string",
    )
    return df.withColumn("month_id", F.month("order_date")).withColumn("year_id", F.year("order_date"))


@pytest.fixture(scope="module")
def calendar(spark):
    return spark.range(0, 800).select(F.date_add(F.lit(dt.date(2023, 6, 1)), F.col("id").cast("int")).alias("date_actual"))


def test_first_products(mini):
    got = {(r.year_id, r.month_id): r.product_code for r in reports.first_product_per_month(mini).collect()}
    assert got == {(2023, 11): "P1", (2023, 12): "P1", (2024, 1): "P1", (2024, 2): "P2", (2024, 11): "P1"}
    ties = {(r.year_id, r.month_id, r.product_code) for r in reports.first_products_with_ties(mini).collect()}
    assert (2023, 11, "P2") in ties and len(ties) == 6


def test_common_products(mini):
    assert sorted(r.product_code for r in reports.top_customer_common_products(mini).collect()) == ["P1", "P2"]
    assert sorted(r.product_code for r in reports.top_customer_common_products(mini.where("order_number != 6")).collect()) == ["P1"]
    assert reports.top_customer_common_products(mini, k=3).count() == 0


def test_quantity_increases(mini):
    assert sorted(r.order_number for r in reports.quantity_increases(mini).collect()) == [3, 8]


def test_quantity_increases_shuffle_the_lines_once(mini, capsys):
    reports.quantity_increases(mini).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan


@pytest.mark.parametrize("busy_rows", [0, reports.BUSY_ROWS])
def test_quantity_increases_of_large_and_small_groups(mini, monkeypatch, busy_rows):
    """Missing names, products, dates and quantities and repeated lines count alike in groups split by day and whole ones."""
    monkeypatch.setattr(reports, "BUSY_ROWS", busy_rows)
    monkeypatch.setattr(reports, "BUSY_SHARE", 0)
    day = dt.datetime(2024, 1, 1)
    rows = [(1, day, None, "P1", 1), (2, day, None, "P1", 2), (2, day, None, "P1", 2), (3, None, None, "P1", 3),
            (4, day, "A", None, 5), (5, day + dt.timedelta(1), "A", None, 6), (6, day, "A", "P1", 9),
            (7, day, "B", "P1", 1), (8, day + dt.timedelta(2), "B", "P1", None), (9, day + dt.timedelta(3), "B", "P1", 4)]
    lines = mini.sparkSession.createDataFrame(
        [(n, 1, d, c, p, q, None) for n, d, c, p, q in rows],
        "order_number bigint, order_line_number int, order_date timestamp_ntz, customer_name string, "
        "product_code string, quantity_ordered int, sales decimal(18,2)")
    got = sorted((r.order_number, r.qty, r.prev_qty) for r in reports.quantity_increases(lines).collect())
    assert got == [(2, 2, 1), (3, 3, 2), (5, 6, 5)]


def test_customers(mini):
    life = {r.customer_name: (r.total_sales, r.months_active) for r in customers.customer_lifetime(mini).collect()}
    assert life == {"A": (800, 2), "B": (680, 3), "C": (80, 1), "D": (40, 1)}
    ym = {r.customer_name: r.months_active for r in customers.customer_lifetime(mini, "year_month").collect()}
    assert ym["A"] == 3
    cvi = {r.customer_name: r.cvi for r in customers.customer_value_index(mini).collect()}
    assert cvi == pytest.approx({"A": 2.0, "B": 1.7, "C": 0.2, "D": 0.1})
    terr = {r.territory: (r.mean, r.median, r['count']) for r in customers.cvi_by(mini, "territory").collect()}
    assert terr == {"APAC": pytest.approx((0.1, 0.1, 1)), "EMEA": pytest.approx((1.1, 1.1, 2)), "Missing": pytest.approx((1.7, 1.7, 1))}
    pl = {r.product_line: (r.mean, r.median, r['count']) for r in customers.cvi_by(mini, "product_line", False, True).collect()}
    assert pl == {"Cars": pytest.approx((1.0, 0.95, 4)), "Ships": pytest.approx((1.85, 1.85, 2))}
    ts = {r.territory: (r.mean, r.median, r['count']) for r in customers.territory_sales_summary(mini).collect()}
    assert ts == {"APAC": pytest.approx((40, 40, 1)), "EMEA": pytest.approx((440, 440, 2)), None: pytest.approx((680, 680, 1))}


def test_two_territories(mini):
    moved = mini.withColumn("territory", F.when(F.col("order_number") == 8, "APAC").otherwise(F.col("territory")))
    terr = {r.territory: r['count'] for r in customers.cvi_by(moved, "territory").collect()}
    assert terr["APAC"] == 2 and terr["EMEA"] == 2
    pl = {r.product_line: r['count'] for r in customers.cvi_by(moved, "product_line", False, True).collect()}
    assert pl == {"Cars": 4, "Ships": 2}


def test_indices_and_disruption(mini):
    d = performance.disrupted_orders(mini).first()
    assert (d.n_orders, d.disrupted_sales) == (3, 500) and d.share == pytest.approx(0.3125)
    pop = {r.product_code: r.popularity_index for r in indices.item_popularity_index(mini).collect()}
    assert pop == pytest.approx({"P1": 115 / 136, "P2": 15 / 136, "P3": 6 / 136})
    rpu = {r.product_code: r.revenue_per_unit for r in indices.revenue_per_unit(mini).collect()}
    assert rpu == pytest.approx({"P1": 1310 / 115, "P2": 170 / 15, "P3": 20})
    pen = {(r.territory, r.product_code): r.penetration_index for r in indices.item_penetration_index(mini).collect()}
    assert pen[("APAC", "P3")] == pytest.approx(13.333333, rel=1e-6)


def test_product_line_seasonal_index(mini):
    got = {(r.product_line, r.month_id): (r.seasonal_index, r.n_years)
           for r in performance.seasonal_index(mini, by=("product_line",)).collect()}
    assert len(got) == 24
    # Ships: 50 in November 2023 and 120 in February 2024, so each month is 12 average months once.
    assert got[("Ships", 11)] == pytest.approx((6.0, 2))
    assert got[("Ships", 2)] == pytest.approx((6.0, 2))
    assert got[("Ships", 5)] == pytest.approx((0.0, 2))
    # Cars, December: 200 of 2023's 300 (mean 25) and nothing in 2024.
    assert got[("Cars", 12)] == pytest.approx((4.0, 2))
    overall = {r.month_id: r.seasonal_index for r in performance.seasonal_index(mini).collect()}
    assert sum(overall.values()) == pytest.approx(12.0)


def test_recency_frequency_value(mini):
    got = {r.customer_name: (r.recency_days, r.n_orders, r.r_score, r.f_score, r.m_score, r.rfm_cell)
           for r in customers.recency_frequency_value(mini).collect()}
    # Recency cut points 0.75, 126, 262.5; orders 1, 2, 3.25; sales 70, 380, 710.
    assert got == {
        "A": (1, 4, 3, 4, 4, "344"),
        "B": (0, 3, 4, 3, 3, "433"),
        "C": (297, 1, 1, 1, 2, "112"),
        "D": (251, 1, 2, 1, 1, "211"),
    }
