"""Dashboard totals, the business report, the customer table and product offers."""

import datetime as dt
import math
import re
from collections import Counter
from itertools import combinations

import pytest

from orderlens.operators import addresses, baskets, reference_sql
from orderlens.operators.addresses import customer_address_history
from orderlens.operators.baskets import next_product_offers
from orderlens.operators.dashboard import business_performance, sales_dashboard_cube
from orderlens.operators.quality import name_key
from orderlens.plans import analysis_jobs as jobs
from orderlens.sources.tables import order_lines
from tests.oracle import assert_matches


@pytest.mark.parametrize("folder", ["odd", "sf001"])
@pytest.mark.parametrize("report", [sales_dashboard_cube, next_product_offers, customer_address_history])
def test_reports_equal_their_sql(spark, request, folder, report):
    base_dir = request.getfixturevalue(folder)
    assert_matches(report(order_lines(spark, base_dir)), reference_sql(report.__name__), base_dir)


@pytest.mark.parametrize("report", [sales_dashboard_cube, next_product_offers, customer_address_history, business_performance])
def test_empty_order_lines(spark, odd, report):
    assert report(order_lines(spark, odd).limit(0)).count() == 0


def test_business_report_equals_the_single_reports(spark, odd):
    got = {(r.dimension, r.value): r for r in jobs.business_performance_report(spark, odd).collect()}
    whole = got["all", "all"]
    years = {r.year_id: r for r in jobs.ytd_sales(spark, odd).collect()}
    assert (whole.ytd_sales, whole.last_ytd_sales) == (years[2024].ytd_sales, years[2023].ytd_sales)
    assert math.isclose(whole.growth, float(whole.ytd_sales) / float(whole.last_ytd_sales) - 1)
    assert math.isclose(whole.mean_cvi, 1) and whole.n_customers == jobs.customer_value_index(spark, odd).count()

    def same(job, dimension, column, reported):
        rows = {r[dimension] or "Missing": r[reported] for r in job(spark, odd).collect() if r[dimension] or dimension == "territory"}
        found = {value: r[column] for (d, value), r in got.items() if d == dimension}
        assert found.keys() == rows.keys() and len(rows) > 2
        assert all((a is None) == (rows[k] is None) and (a is None or math.isclose(a, rows[k], rel_tol=1e-9)) for k, a in found.items())

    assert math.isclose(whole.regression_forecast, jobs.forecast_regression(spark, odd).first().full_year_forecast)
    assert math.isclose(whole.scaling_forecast, jobs.forecast_scaling(spark, odd).first().full_year_forecast)
    same(jobs.forecast_regression_by_product_line, "product_line", "regression_forecast", "full_year_forecast")
    same(jobs.forecast_scaling_by_territory, "territory", "scaling_forecast", "full_year_forecast")
    same(jobs.disrupted_orders_by_territory, "territory", "disrupted_share", "share")
    same(jobs.cvi_by_country, "country", "mean_cvi", "mean")
    same(jobs.cvi_by_territory, "territory", "n_customers", "count")
    for part in ("territory", "country"):
        assert sum(r.ytd_sales for (d, _), r in got.items() if d == part) <= whole.ytd_sales


def test_a_return_to_an_old_address_is_a_new_stay(spark, odd):
    """Two moves on one day, a respelt name and a line without a date."""
    schema = order_lines(spark, odd).schema
    days = [dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1, 9), dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 2, 1), None]
    rows = [{"customer_name": name, "order_number": i, "order_line_number": 1, "order_date": day, "city": city, "state": state}
            for i, (name, day, city, state) in enumerate(zip(["Ann", "ANN ", "Ann", "ann", "Ann"], days, "ABAAA", [None, "x", "z", "y", "z"]))]
    lines = spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)
    got = [tuple(r) for r in customer_address_history(lines).orderBy("stay_no").select(
        "name_key", "stay_no", "customer_name", "city", "state", "valid_from", "valid_to", "n_orders").collect()]
    assert got == [("ann", 1, "Ann", "A", None, days[0], days[1], 1), ("ann", 2, "Ann", "B", "x", days[1], days[2], 1),
                   ("ann", 3, "Ann", "A", "z", days[2], None, 3)]


def test_address_history_puts_more_lines_into_more_tasks(spark, odd, capsys, monkeypatch):
    """Tasks hold a bounded number of lines, whatever the size of the table, and many of them give the same stays."""
    lines = order_lines(spark, odd)
    named = lines.where("customer_name is not null").count()
    monkeypatch.setattr(addresses, "TASK_LINES", named // 20)
    history = customer_address_history(lines)
    history.explain()
    parts = {int(n) for n in re.findall(r"hashpartitioning\(name_key#\w+, day#\w+, run#\w+, (\d+)\)", capsys.readouterr().out)}
    assert parts == {named // (named // 20) + 1}
    assert_matches(history, reference_sql("customer_address_history"), odd)


def test_dashboard_levels_are_told_apart_within_an_order_or_customer(spark, odd, capsys):
    """No table holds every order or customer once per level."""
    sales_dashboard_cube(order_lines(spark, odd)).explain()
    plan = capsys.readouterr().out
    assert re.search(r"keys=\[order_number#", plan) and not re.search(r"keys=\[(order_number|customer_name)#\w+, dims", plan)


def test_offers_add_up_in_groups_of_customers_and_blocks_of_products(spark, odd, capsys, monkeypatch):
    """Customers never meet the pairs of their products row by row, and many small groups give the same offers."""
    lines = order_lines(spark, odd)
    offers = next_product_offers(lines)
    offers.explain()
    assert not re.search(r"Join \[owned#", capsys.readouterr().out)
    monkeypatch.setattr(baskets, "GROUP_CUSTOMERS", 3)
    monkeypatch.setattr(baskets, "GROUP_PAIRS", 500)
    assert_matches(next_product_offers(lines), reference_sql("next_product_offers"), odd)


@pytest.mark.parametrize("block", [1, 3, 64])
def test_product_pairs_are_built_where_a_basket_lies(spark, capsys, block):
    """Only baskets of more than a block are dealt out; repeated rows and a missing basket name change nothing."""
    baskets_of = {"a": "PQRSTUV", "b": "QQP", "c": "T", None: "VPT"}
    items = spark.createDataFrame([(b, p) for b, products in baskets_of.items() for p in products], "basket string, product_code string")
    pairs = baskets._pairs(baskets._baskets(items, "basket").checkpoint(), "basket", block)
    pairs.explain()
    dealt = re.findall(r"Exchange hashpartitioning\((\w+)#\w+, (\w+)#", capsys.readouterr().out)
    assert sorted(dealt) == [("basket", "start"), ("product_a", "product_b")]
    expected = Counter(pair for products in baskets_of.values() for pair in combinations(sorted(set(products)), 2))
    assert {(r.product_a, r.product_b): r.baskets for r in pairs.collect()} == expected


def test_name_keys_of_repeated_and_missing_names(spark):
    names = spark.createDataFrame([(n,) for n in ["Ann", " ANN", "Ann", None, ""]], "name string")
    assert [r[0] for r in names.coalesce(1).select(name_key("name")).collect()] == ["ann", "ann", "ann", None, ""]
    assert names.where("name is null").select(name_key("name")).collect() == [(None,)]
