"""Customer, performance and index report jobs over a folder of order tables.

Jobs that the exploratory analysis saves as files also write a CSV with a header
row below the session's checkpoint folder (or ``out_dir`` when given).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import (
    addresses, associations, backtest, baskets, changes, cohorts, customer_forecast, customers, dashboard, forecast, indices, performance,
)
from orderlens.session import new_work_dir
from orderlens.sources import store, tables
from orderlens.sources.files import write_csv_once


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.order_lines(spark, base_dir)


# Customers -------------------------------------------------------------------------

def customer_lifetime(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lifetime value per customer, highest total first; also written as CSV."""
    result = customers.customer_lifetime(_lines(spark, base_dir))
    return write_csv_once(result, out_dir or new_work_dir(spark, "customer_lifetime"))


def customer_lifetime_year_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lifetime value counting active months as distinct calendar months across years."""
    return customers.customer_lifetime(_lines(spark, base_dir), month_basis="year_month")


def customer_value_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.customer_value_index(_lines(spark, base_dir))


def cvi_by_territory(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """CVI statistics over the customers seen in each territory; also written as CSV."""
    result = customers.cvi_by(_lines(spark, base_dir), "territory")
    return write_csv_once(result, out_dir or new_work_dir(spark, "cvi_by_territory"))


def cvi_by_product_line(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """CVI statistics over the customers who bought each product line; also written as CSV."""
    result = customers.cvi_by(_lines(spark, base_dir), "product_line", label_missing=False, drop_missing=True)
    return write_csv_once(result, out_dir or new_work_dir(spark, "cvi_by_product_line"))


def cvi_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.cvi_by(_lines(spark, base_dir), "country")


def customer_recency_frequency_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quartile scores of recency, order count and total sales for every named customer."""
    return customers.recency_frequency_value(_lines(spark, base_dir))


def approx_cvi_by_territory(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.approx_cvi_by(_lines(spark, base_dir), "territory")


def territory_sales_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.territory_sales_summary(_lines(spark, base_dir))


def multi_territory_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.multi_territory_customers(_lines(spark, base_dir))


def approx_customer_sales_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.customer_sales_quantiles(_lines(spark, base_dir))


def customer_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.customer_segments(_lines(spark, base_dir))


# Performance -----------------------------------------------------------------------

def sales_performance_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    return performance.sales_performance_monthly(_lines(spark, base_dir))


def sales_performance_quarterly(spark: SparkSession, base_dir: str) -> DataFrame:
    return performance.sales_performance_quarterly(_lines(spark, base_dir))


def sales_performance_by_product_line(spark: SparkSession, base_dir: str) -> DataFrame:
    return performance.sales_performance_by_product_line(_lines(spark, base_dir))


def ytd_sales(spark: SparkSession, base_dir: str, as_of: dt.date = performance.AS_OF) -> DataFrame:
    return performance.ytd_sales(_lines(spark, base_dir), as_of)


def ytd_sales_by_product_line(spark: SparkSession, base_dir: str, as_of: dt.date = performance.AS_OF) -> DataFrame:
    return performance.ytd_sales(_lines(spark, base_dir), as_of, by=("product_line",))


def disrupted_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return performance.disrupted_orders(_lines(spark, base_dir))


def disrupted_orders_by_territory(spark: SparkSession, base_dir: str) -> DataFrame:
    return performance.disrupted_orders(_lines(spark, base_dir), by=("territory",))


def disrupted_orders_by_product_line(spark: SparkSession, base_dir: str) -> DataFrame:
    return performance.disrupted_orders(_lines(spark, base_dir), by=("product_line",))


def status_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return performance.status_summary(_lines(spark, base_dir))


def sales_by_deal_size(spark: SparkSession, base_dir: str) -> DataFrame:
    return performance.sales_by_deal_size(_lines(spark, base_dir))


def country_sales_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    return performance.country_sales_breakdown(_lines(spark, base_dir))


def city_sales_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    return performance.city_sales_breakdown(_lines(spark, base_dir))


def product_line_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    return performance.product_line_by_country(_lines(spark, base_dir))


def seasonal_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return performance.seasonal_index(_lines(spark, base_dir))


def product_line_seasonal_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seasonal index of each product line over the years in which the line sold."""
    return performance.seasonal_index(_lines(spark, base_dir), by=("product_line",))


def approx_distinct_customers_per_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return performance.approx_distinct_customers_per_month(_lines(spark, base_dir))


def approx_top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return performance.top_products_by_quantity(_lines(spark, base_dir))


def approx_column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return performance.approx_column_profile(_lines(spark, base_dir))


# Indices ---------------------------------------------------------------------------

def item_popularity_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return indices.item_popularity_index(_lines(spark, base_dir))


def revenue_per_unit(spark: SparkSession, base_dir: str) -> DataFrame:
    return indices.revenue_per_unit(_lines(spark, base_dir))


def item_penetration_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return indices.item_penetration_index(_lines(spark, base_dir), "territory")


def item_penetration_index_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    return indices.item_penetration_index(_lines(spark, base_dir), "country")


# Forecasts -------------------------------------------------------------------------

def forecast_regression(spark: SparkSession, base_dir: str, as_of: dt.date = performance.AS_OF) -> DataFrame:
    return forecast.forecast_regression(_lines(spark, base_dir), as_of)


def forecast_regression_by_product_line(spark: SparkSession, base_dir: str,
                                        as_of: dt.date = performance.AS_OF) -> DataFrame:
    return forecast.forecast_regression(_lines(spark, base_dir), as_of, by=("product_line",))


def forecast_scaling(spark: SparkSession, base_dir: str, as_of: dt.date = performance.AS_OF) -> DataFrame:
    return forecast.forecast_scaling(_lines(spark, base_dir), as_of)


def forecast_scaling_by_territory(spark: SparkSession, base_dir: str, as_of: dt.date = performance.AS_OF) -> DataFrame:
    return forecast.forecast_scaling(_lines(spark, base_dir), as_of, by=("territory",))


# Questions across products, customers and years -------------------------------------

def products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every pair of products ordered together, and how much more often than chance would have it."""
    return baskets.products_bought_together(_lines(spark, base_dir))


def sales_change_price_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each product's change in yearly sales came from quantity and how much from price."""
    return changes.sales_change_price_volume(_lines(spark, base_dir))


def column_associations(spark: SparkSession, base_dir: str) -> DataFrame:
    """How closely each two categorical columns of the order lines hang together."""
    return associations.column_associations(_lines(spark, base_dir))


def customer_value_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """How strongly place, product line and deal size go with a customer's value."""
    return associations.customer_value_drivers(_lines(spark, base_dir))


def customer_cohort_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers by the month of their first order: how many still order, and what they brought so far."""
    return cohorts.customer_cohort_value(_lines(spark, base_dir))


def customer_value_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's predicted sales of the half-year after the as-of date, beside what it then bought."""
    return customer_forecast.customer_value_forecast(_lines(spark, base_dir))


def forecast_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both full-year forecasts as they would have been at every month end of past years."""
    return backtest.forecast_backtest(_lines(spark, base_dir))


def next_product_offers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five products to offer each customer next, going by what similar customers bought."""
    return baskets.next_product_offers(_lines(spark, base_dir))


# Dashboards and the customer table ---------------------------------------------------

def sales_dashboard_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals for any mix of year, month, territory, product line and status, so that a dashboard never recounts."""
    return dashboard.sales_dashboard_cube(_lines(spark, base_dir))


def business_performance_report(spark: SparkSession, base_dir: str, as_of: dt.date = performance.AS_OF) -> DataFrame:
    """The whole sales report in one table, overall and by territory, country and product line."""
    return dashboard.business_performance(_lines(spark, base_dir), as_of)


def customer_address_history(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Stores the customer table at ``path``, by default in a fresh folder: each customer's addresses with their time."""
    path = path or new_work_dir(spark, "customer_address_history")
    store.create_table(addresses.customer_address_history(_lines(spark, base_dir)), path)
    return store.read_stored(spark, path)
