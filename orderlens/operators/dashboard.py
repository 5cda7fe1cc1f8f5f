"""Figures for dashboards: totals at every level of detail, and the whole sales report in one table."""

from __future__ import annotations

import datetime as dt
from functools import partial, reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import MONEY, is_disrupted, money_sum, ratio
from orderlens.operators.customers import MISSING_LABEL, customer_value_index
from orderlens.operators.forecast import forecast_regression, forecast_scaling
from orderlens.operators.performance import AS_OF, in_ytd

DIMENSIONS = ("year_id", "month_id", "territory", "product_line", "status")
# The parts into which the business report splits sales, beside the whole.
REPORT_PARTS = ("territory", "country", "product_line")


def _numbered(cells: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """``cells`` with the number ``cell``, and the bits that each dimension has in it.

    A dimension's bits number its values from 1, null included. Without them the number is that of
    the total over the dimension, so one number stands for a row of any level.
    """
    sizes = cells.agg(*[F.count_distinct(F.struct(name)).alias(name) for name in DIMENSIONS]).first()
    bits, used, cell = {}, 0, F.lit(0).cast("bigint")
    for name in DIMENSIONS:
        width = sizes[name].bit_length()
        values = cells.select(F.col(name).alias("value")).distinct().withColumn(f"{name}_no", F.row_number().over(Window.orderBy("value")))
        cells = cells.join(values, F.col(name).eqNullSafe(F.col("value"))).drop("value")
        cell = cell + F.shiftleft(F.col(f"{name}_no").cast("bigint"), used)
        bits[name] = (1 << width) - 1 << used
        used += width
    if used > 63:
        raise ValueError(f"the dimensions have too many different values: {sizes.asDict()}")
    return cells.withColumn("cell", cell).drop(*[f"{name}_no" for name in DIMENSIONS]), bits


def _levels(bits: dict[str, int]) -> list[tuple[list[str], int]]:
    """Each subset of DIMENSIONS with its bits."""
    subsets = [[name for name, own in zip(DIMENSIONS, used) if own] for used in product([True, False], repeat=len(DIMENSIONS))]
    return [(names, sum(bits[name] for name in names)) for names in subsets]


def _total(mask: int, cell: Column) -> Column:
    """The number of the total that a cell belongs to at the level with the bits ``mask``."""
    return cell.bitwiseAND(F.lit(mask).cast("bigint"))


def _at_all_levels(cells: DataFrame, bits: dict[str, int], *kept: str) -> DataFrame:
    """Every cell once for each subset of DIMENSIONS: ``dims`` names the subset, other dimensions are null."""
    levels = [F.struct(F.lit(",".join(names)).alias("dims"), _total(mask, F.col("cell")).alias("cell"), *[
        (F.col(name) if name in names else F.lit(None).cast(cells.schema[name].dataType)).alias(name) for name in DIMENSIONS])
        for names, mask in _levels(bits)]
    return cells.select(*kept, F.inline(F.array(*levels)))


def _distinct_at_all_levels(lines: DataFrame, bits: dict[str, int], key: str, count: str) -> DataFrame:
    """The number of different non-null ``key`` values in each cell of every level.

    The cells of each key value are gathered first, as numbers. Its cells of all levels are then told
    apart within its row, so only counts move and nothing is sorted or kept for the levels.
    """
    held = lines.where(F.col(key).isNotNull()).groupBy(key).agg(F.collect_set("cell").alias("cells"))
    levels = [F.transform("cells", partial(_total, mask)) for _, mask in _levels(bits)]
    return held.select(F.explode(F.array_distinct(F.flatten(F.array(*levels)))).alias("cell")).groupBy("cell").agg(F.count(F.lit(1)).alias(count))


def sales_dashboard_cube(lines: DataFrame) -> DataFrame:
    """Lines, orders, customers, quantity and sales for every mix of year, month, territory, product line and status.

    ``dims`` names the dimensions of a row; the others are null, so a null territory differs from
    a total over territories. An order or a customer can count in several rows of a level.
    """
    cells, bits = _numbered(lines.groupBy(*DIMENSIONS).agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum(F.col("quantity_ordered").cast("bigint")).alias("total_quantity"),
        F.sum("sales").alias("total_sales")).checkpoint())
    cells = cells.checkpoint()
    numbers = cells.select("cell", *[F.col(name).alias(f"{name}_") for name in DIMENSIONS])
    same = reduce(lambda a, b: a & b, [F.col(name).eqNullSafe(F.col(f"{name}_")) for name in DIMENSIONS])
    placed = lines.select("order_number", "customer_name", *DIMENSIONS).join(F.broadcast(numbers), same)
    totals = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_lines", "total_quantity")]
    sums = _at_all_levels(cells, bits, "n_lines", "total_quantity", "total_sales").groupBy("dims", *DIMENSIONS, "cell").agg(
        *totals, money_sum("total_sales").alias("total_sales"))
    return (sums.join(_distinct_at_all_levels(placed, bits, "order_number", "n_orders"), "cell", "left")
            .join(_distinct_at_all_levels(placed, bits, "customer_name", "n_customers"), "cell", "left")
            .select("dims", *DIMENSIONS, "n_lines", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_orders", "n_customers")],
                    "total_quantity", "total_sales"))


def _by_part(rows: DataFrame, *kept: str) -> DataFrame:
    """Every row once for the whole and once for its value of each of REPORT_PARTS."""
    parts = [("all", F.lit("all")), ("territory", F.coalesce("territory", F.lit(MISSING_LABEL))),
             *[(name, F.col(name)) for name in REPORT_PARTS if name != "territory"]]
    return rows.select(*kept, F.inline(F.array(*[F.struct(F.lit(name).alias("dimension"), value.alias("value")) for name, value in parts]))
                       ).where(F.col("value").isNotNull())


def business_performance(lines: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Year to date, both full-year forecasts, disrupted sales and customer value, for the whole and by part.

    One row for everything and one per territory (null as ``Missing``), country and product
    line. The lines are summed by day once; all sales figures come from those sums.
    """
    daily = lines.groupBy(*REPORT_PARTS, F.to_date("order_date").cast("timestamp_ntz").alias("order_date"),
                          is_disrupted("status").alias("disrupted")).agg(F.sum("sales").cast(MONEY).alias("sales")).checkpoint()
    parts = _by_part(daily, "order_date", "disrupted", "sales")
    key = ["dimension", "value"]

    def of_year(year: int) -> F.Column:
        return F.when(in_ytd(as_of) & (F.year("order_date") == year), F.col("sales"))

    sales = parts.groupBy(*key).agg(
        money_sum(of_year(as_of.year)).alias("ytd_sales"), money_sum(of_year(as_of.year - 1)).alias("last_ytd_sales"),
        money_sum(F.when(F.col("disrupted"), F.col("sales"))).alias("disrupted"), money_sum("sales").alias("sales"))
    pairs = _by_part(lines.where(F.col("customer_name").isNotNull()).select("customer_name", *REPORT_PARTS).distinct(), "customer_name").distinct()
    value = pairs.join(customer_value_index(lines), "customer_name").groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_customers"), F.avg("cvi").alias("mean_cvi"))
    regression = forecast_regression(parts, as_of, key).select(*key, F.col("full_year_forecast").alias("regression_forecast"))
    scaling = forecast_scaling(parts, as_of, key).select(*key, F.col("full_year_forecast").alias("scaling_forecast"))
    return sales.join(regression, key, "left").join(scaling, key, "left").join(value, key, "left").select(
        *key, "ytd_sales", "last_ytd_sales", (ratio("ytd_sales", "last_ytd_sales") - 1).alias("growth"),
        "regression_forecast", "scaling_forecast", ratio("disrupted", "sales").alias("disrupted_share"),
        F.coalesce("n_customers", F.lit(0)).cast("bigint").alias("n_customers"), "mean_cvi")
