"""Sales performance reports: periods, year to date, status, deal size, disrupted orders,
geography breakdowns, seasonality and approximate counts for very large data.

All are grouped aggregates with map-side partial aggregation, so a hot key (one
customer, product or country with a large share of the lines) is reduced in every
task before anything is shuffled. Shares of a grand total divide by one scalar
fetched with a one-row aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import MONEY, is_disrupted, money_sum, month_start, quarter_start, ratio

AS_OF = dt.date(2024, 6, 30)


def grand_total(lines: DataFrame, col: str = "sales"):
    """Sum of the non-null values of ``col`` over all rows (one-row action)."""
    return lines.agg(F.sum(col).alias("t")).first()["t"]


def period_performance(lines: DataFrame, period: F.Column, period_name: str, by: tuple[str, ...] = (),
                       customers: bool = True) -> DataFrame:
    """Sales, quantity, orders, lines (and customers) per period and optional keys."""
    aggs = [
        money_sum("sales").alias("total_sales"),
        F.coalesce(F.sum("quantity_ordered"), F.lit(0)).cast("bigint").alias("total_quantity"),
        F.count_distinct("order_number").alias("n_orders"),
        F.count(F.lit(1)).alias("n_lines"),
    ]
    if customers:
        aggs.append(F.count_distinct("customer_name").alias("n_customers"))
    return lines.groupBy(period.alias(period_name), *by).agg(*aggs)


def sales_performance_monthly(lines: DataFrame) -> DataFrame:
    return period_performance(lines, month_start("order_date"), "month_start")


def sales_performance_quarterly(lines: DataFrame) -> DataFrame:
    return period_performance(lines, quarter_start("order_date"), "quarter_start")


def sales_performance_by_product_line(lines: DataFrame) -> DataFrame:
    return period_performance(lines, month_start("order_date"), "month_start", by=("product_line",), customers=False)


def in_ytd(as_of: dt.date, ts: str = "order_date") -> F.Column:
    """True for timestamps from 1 January through the month and day of ``as_of`` (whole day)."""
    m, d = as_of.month, as_of.day
    return (F.month(ts) < m) | ((F.month(ts) == m) & (F.dayofmonth(ts) <= d))


def ytd_sales(lines: DataFrame, as_of: dt.date = AS_OF, by: tuple[str, ...] = ()) -> DataFrame:
    """Year-to-date (cut at the month and day of ``as_of``) and full-year sales per year."""
    return lines.groupBy(F.year("order_date").alias("year_id"), *by).agg(
        F.coalesce(F.sum(F.when(in_ytd(as_of), F.col("sales"))), F.lit(0)).cast(MONEY).alias("ytd_sales"),
        money_sum("sales").alias("full_year_sales"),
    )


def disrupted_orders(lines: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Orders, lines and sales in cancelled, on-hold or disputed lines, and their share of sales."""
    d = is_disrupted("status")
    agg = lines.groupBy(*by).agg(
        F.count_distinct(F.when(d, F.col("order_number"))).alias("n_orders"),
        F.count(F.when(d, F.lit(1))).alias("n_lines"),
        F.coalesce(F.sum(F.when(d, F.col("sales"))), F.lit(0)).cast(MONEY).alias("disrupted_sales"),
        F.sum("sales").alias("_all"),
    )
    return agg.select(*by, "n_orders", "n_lines", "disrupted_sales", ratio("disrupted_sales", "_all").alias("share"))


def status_summary(lines: DataFrame) -> DataFrame:
    return lines.groupBy("year_id", "status").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("order_number").alias("n_orders"),
        money_sum("sales").alias("total_sales"),
    )


def sales_by_deal_size(lines: DataFrame) -> DataFrame:
    return lines.groupBy("deal_size").agg(
        F.count(F.lit(1)).alias("n_lines"),
        money_sum("sales").alias("total_sales"),
        F.avg(F.col("sales").cast("double")).alias("avg_sales"),
    )


def country_sales_breakdown(lines: DataFrame) -> DataFrame:
    total = grand_total(lines)
    agg = lines.groupBy("country").agg(
        money_sum("sales").alias("total_sales"),
        F.count_distinct("customer_name").alias("n_customers"),
        F.count_distinct("order_number").alias("n_orders"),
    )
    return agg.select("*", ratio("total_sales", F.lit(total)).alias("share"))


def city_sales_breakdown(lines: DataFrame) -> DataFrame:
    return lines.groupBy("country", "city").agg(
        money_sum("sales").alias("total_sales"),
        F.count_distinct("customer_name").alias("n_customers"),
        F.count_distinct("order_number").alias("n_orders"),
    )


def product_line_by_country(lines: DataFrame) -> DataFrame:
    """Sales of each product line per country and its share of the country's sales.

    The country totals come from the (country, line) aggregate itself: a window
    over each country's few product-line rows, not over the lines.
    """
    agg = lines.groupBy("country", "product_line").agg(
        money_sum("sales").alias("total_sales"), F.sum("sales").alias("_raw")
    )
    w = Window.partitionBy("country")
    return agg.select(
        "country", "product_line", "total_sales",
        ratio("total_sales", F.sum("_raw").over(w)).alias("share_of_country"),
    )


def seasonal_index(lines: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Mean over years of (month's sales / that year's average month), per month of year.

    With ``by`` (for example the product line) each group has its own years, those
    with rows of that group; a null key is a group of its own. Years whose sales are
    all 0 are skipped. After the partial (group, year, month) aggregate every
    (group, year) holds at most 12 month sums, gathered into one small map, so the
    zero-filled months need neither a join nor a window.
    """
    monthly = lines.groupBy(*by, F.year("order_date").alias("y"), F.month("order_date").alias("m")).agg(
        F.coalesce(F.sum("sales"), F.lit(0)).alias("s")
    )
    years = monthly.groupBy(*by, "y").agg(
        F.map_from_entries(F.collect_list(F.struct("m", "s"))).alias("by_month"),
        (F.sum("s") / 12).alias("mean"),
    ).where(F.col("mean") != 0)
    months = years.select(*by, "by_month", "mean", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("m"))
    ratios = months.select(
        *by, "m", ratio(F.coalesce(F.col("by_month")[F.col("m")], F.lit(0)), "mean").alias("r")
    )
    return ratios.groupBy(*by, F.col("m").cast("int").alias("month_id")).agg(
        F.avg("r").alias("seasonal_index"),
        F.count(F.lit(1)).alias("n_years"),
    )


def approx_distinct_customers_per_month(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct customers per month (relative error about ``rsd``)."""
    return lines.groupBy(month_start("order_date").alias("month_start")).agg(
        F.approx_count_distinct("customer_name", rsd).alias("approx_customers")
    )


def top_products_by_quantity(lines: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the largest quantity, ranked (ties: product code).

    The per-product sums are partial aggregates, so memory per task is bounded by
    the number of distinct products it sees, and the counts are exact, which meets
    any approximation bound; only the k winners reach the driver's final sort.
    """
    sums = (
        lines.where(F.col("product_code").isNotNull() & F.col("quantity_ordered").isNotNull())
        .groupBy("product_code")
        .agg(F.sum("quantity_ordered").cast("bigint").alias("approx_quantity"))
    )
    top = sums.orderBy(F.col("approx_quantity").desc(), F.col("product_code").asc()).limit(k)
    w = Window.orderBy(F.col("approx_quantity").desc(), F.col("product_code").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "product_code", "approx_quantity")


def approx_column_profile(df: DataFrame) -> DataFrame:
    """Exact null counts and HyperLogLog distinct counts for every column, in one pass."""
    aggs = []
    for c in df.columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n__{c}"))
        aggs.append(F.approx_count_distinct(c, 0.01).alias(f"d__{c}"))
    row = df.agg(*aggs)
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"n__{c}").alias("num_nulls"),
                   F.col(f"d__{c}").alias("approx_unique_values")) for c in df.columns]
    )
    return row.select(F.inline(pairs)).select(
        "column_name", F.col("num_nulls").cast("bigint"), F.col("approx_unique_values").cast("bigint")
    )
