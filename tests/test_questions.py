"""Baskets, yearly changes, associations, cohorts, customer forecasts and backtests against plain calculations."""

import datetime as dt
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from orderlens.operators import reference_sql
from orderlens.operators.associations import CATEGORICAL, VALUE_FACTORS, column_associations, customer_value_drivers
from orderlens.operators.backtest import forecast_backtest
from orderlens.operators.baskets import products_bought_together
from orderlens.operators.changes import sales_change_price_volume
from orderlens.operators.cohorts import customer_cohort_value
from orderlens.operators.customer_forecast import customer_value_forecast
from orderlens.sources.tables import order_lines
from tests.oracle import assert_matches


@pytest.fixture(scope="module")
def lines(spark, odd):
    return order_lines(spark, odd)


@pytest.fixture(scope="module")
def table(odd):
    return pd.read_parquet(f"{odd}/order_lines.parquet").assign(sales=lambda t: t.sales.astype(float))


@pytest.mark.parametrize("report", [products_bought_together, sales_change_price_volume, customer_cohort_value])
def test_reports_equal_their_sql(lines, odd, report):
    assert_matches(report(lines), reference_sql(report.__name__), odd)


@pytest.mark.parametrize("report", [products_bought_together, sales_change_price_volume, customer_cohort_value, column_associations,
                                    customer_value_drivers, forecast_backtest, customer_value_forecast])
def test_empty_order_lines(lines, report):
    assert report(lines.limit(0)).count() == 0


def test_pairs_of_one_huge_order(spark):
    # Order 1 holds every product and is paired block by block; order 2 repeats a row; order 3 has no product.
    rows = [(1, f"P{i:03}") for i in range(90)] + [(2, "P001"), (2, "P002"), (2, "P001"), (3, None), (4, "é"), (4, "P002")]
    got = products_bought_together(spark.createDataFrame(rows, "order_number long, product_code string"), block=8).collect()
    baskets = [{p for o, p in rows if o == order and p} for order in (1, 2, 4)]
    expected = Counter(pair for b in baskets for pair in combinations(sorted(b), 2))
    assert {(r.product_a, r.product_b): r.n_orders for r in got} == expected and len(got) == len(expected)


def test_volume_effect_rounds_half_a_cent_away_from_zero(spark):
    # Invented sales: last year's price is half a cent a piece, and the quantity changes by one up or down.
    rows = [("up", 2021, "0.01", 2), ("up", 2022, "1.00", 3), ("down", 2021, "0.01", 2), ("down", 2022, "1.00", 1),
            ("new", 2022, "5.00", 1), ("gone", 2021, "5.00", 1), ("none", 2021, None, 1)]
    df = spark.createDataFrame(rows, "product_code string, y int, sales string, quantity_ordered int").select(
        "product_code", F.make_date("y", F.lit(3), F.lit(1)).cast("timestamp").alias("order_date"), F.col("sales").cast("decimal(18,2)").alias("sales"), "quantity_ordered")
    got = {r.product_code: tuple(map(float, r[2:])) for r in sales_change_price_volume(df).collect()}
    assert got == {"up": (0.99, 0.01, 0.98), "down": (0.99, -0.01, 1.0), "new": (5, 5, 0), "gone": (-5, -5, 0)}


def test_associations_equal_full_tables(lines, table):
    got = {(r.column_a, r.column_b): (r.chi_square, r.cramers_v) for r in column_associations(lines).collect()}
    assert set(got) == set(combinations(CATEGORICAL, 2))
    text = table[list(CATEGORICAL)].astype(object).where(table[list(CATEGORICAL)].notna(), "(none)")
    for (a, b), (chi_square, v) in got.items():
        seen = pd.crosstab(text[a], text[b]).to_numpy(float)
        expected = np.outer(seen.sum(1), seen.sum(0)) / seen.sum()
        exact = ((seen - expected) ** 2 / expected).sum()
        assert chi_square == pytest.approx(exact) and v == pytest.approx((exact / seen.sum() / (min(seen.shape) - 1)) ** 0.5)


def test_association_of_constant_and_independent_columns(spark):
    df = spark.createDataFrame([(i % 2, i // 2 % 2, "x", i % 2) for i in range(8)], "a int, b int, c string, d int")
    got = {(r.column_a, r.column_b): tuple(r)[2:] for r in column_associations(df, "abcd").collect()}
    assert got["a", "b"] == (0, 0) and got["a", "c"] == (0, None) and got["a", "d"] == (8, 1)


def test_value_drivers_equal_a_plain_analysis_of_variance(lines, table):
    named = table[table.customer_name.notna()]
    totals = named.groupby("customer_name").sales.sum()
    got = {r.factor: r for r in customer_value_drivers(lines).collect()}
    doubled = {r.factor: r for r in customer_value_drivers(lines.unionAll(lines)).collect()}
    assert set(got) == set(VALUE_FACTORS)
    for factor, r in got.items():
        pairs = named[["customer_name", factor]].drop_duplicates()
        pairs = pairs.dropna() if factor == "product_line" else pairs.fillna("(none)")
        cvi = pairs.customer_name.map(totals / totals.mean())
        means = cvi.groupby(pairs[factor]).transform("mean")
        share = ((means - cvi.mean()) ** 2).sum() / ((cvi - cvi.mean()) ** 2).sum()
        groups = pairs[factor].nunique()
        assert (r.n_groups, r.n_pairs) == (groups, len(pairs)) and r.explained_share == pytest.approx(share)
        assert r.f_ratio == pytest.approx(share / (groups - 1) / ((1 - share) / (len(pairs) - groups)))
        assert doubled[factor].explained_share == pytest.approx(share) and doubled[factor].n_pairs == len(pairs)


def _expected_backtest(sales, actual_of):
    """One least-squares fit per month end; ``sales`` by month from the first one with rows."""
    out = {}
    for t, month in enumerate(sales.index):
        year, m = month.year, month.month
        if year == sales.index[0].year or m == 12 or (year, 12) not in actual_of:
            continue
        past = sales.iloc[:t + 1]
        so_far, forecast = past[past.index.year == year].sum(), None
        if t >= 12:
            effects = np.array([[p.month == k for k in range(1, 13)] + [i] for i, p in enumerate(past.index)], float)
            fit = np.linalg.lstsq(effects, past.to_numpy(), rcond=None)[0]
            forecast = so_far + sum(fit[k - 1] + fit[12] * (t + k - m) for k in range(m + 1, 13))
        earlier = sales[sales.index.year < year]
        part = earlier[earlier.index.month <= m].sum()
        out[year, m] = forecast, so_far * earlier.sum() / part if part else None, sales[sales.index.year == year].sum()
    return out


@pytest.mark.parametrize("start", ["2021-01-01", "2021-05-01"])
def test_backtest_equals_separate_fits(lines, table, start):
    kept = table[(table.order_date >= start) & ((table.order_date < "2022-03-01") | (table.order_date >= "2022-04-01"))]
    sales = kept.groupby(kept.order_date.dt.to_period("M")).sales.sum().resample("M").asfreq().fillna(0.0)
    expected = _expected_backtest(sales, {(p.year, p.month) for p in kept.order_date.dt.to_period("M").unique()})
    some = lines.where((F.col("order_date") >= start) & (F.trunc("order_date", "month") != dt.date(2022, 3, 1)))
    got = {}
    for r in forecast_backtest(some).collect():
        got.setdefault((r.as_of.year, r.as_of.month), {})[r.method] = r
    assert set(got) == set(expected)
    for at, (regression, scaling, actual) in expected.items():
        for method, forecast in (("regression", regression), ("scaling", scaling)):
            r = got[at][method]
            assert r.actual == pytest.approx(actual) and r.forecast == (None if forecast is None else pytest.approx(forecast))
            assert r.error_share == (None if forecast is None else pytest.approx((forecast - actual) / actual))


def test_customer_forecast_beats_last_year_and_sees_no_later_row(lines):
    got = {r.customer_name: r for r in customer_value_forecast(lines).collect()}
    error = sum(abs(r.predicted_sales - float(r.actual_sales)) for r in got.values())
    assert len(got) >= 500 and error < 0.9 * sum(abs(float(r.last_year_sales - r.actual_sales)) for r in got.values())
    early = lines.where(F.col("order_date") < "2024-07-01")
    changed = early.unionByName(lines.where(F.col("order_date") >= "2024-07-01").withColumn("sales", (F.col("sales") * 3).cast("decimal(18,2)")))
    for other in (early, changed):
        later = {r.customer_name: r.predicted_sales for r in customer_value_forecast(other).collect()}
        assert later == {c: r.predicted_sales for c, r in got.items()}


def test_customer_forecast_without_a_past_repeats_last_year(spark):
    rows = [("A", "2023-08-01", 10), ("B", "2024-06-30", 5), ("C", "2024-07-01", 7), (None, "2023-08-01", 1)]
    df = spark.createDataFrame(rows, "customer_name string, d string, sales int").select(
        "customer_name", F.to_timestamp("d").alias("order_date"), F.col("sales").cast("decimal(18,2)").alias("sales"))
    got = {r.customer_name: tuple(map(float, r[1:])) for r in customer_value_forecast(df).collect()}
    assert got == {"A": (10, 0, 10), "B": (0, 0, 0)}
