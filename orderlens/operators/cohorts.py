"""Customers followed by the month of their first order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import MONEY, money_sum, month_start, ratio
from orderlens.operators.customers import named_customers


def customer_cohort_value(lines: DataFrame) -> DataFrame:
    """Per cohort and month since its start: customers, active ones, sales and value so far.

    The lines are reduced to one row per customer and month first, which is all that is
    shuffled by customer. The grid has every month from each cohort's start to the latest
    month with orders, also those without any. Rows without an order date don't count.
    """
    dated = lines.where(F.col("order_date").isNotNull()).withColumn("month", month_start("order_date"))
    last_month = dated.agg(F.max("month")).first()[0]
    monthly = named_customers(dated).groupBy("customer_name", "month").agg(money_sum("sales").alias("sales"))
    start = F.min("month").over(Window.partitionBy("customer_name"))
    seen = monthly.withColumn("cohort_month", start).groupBy("cohort_month", "month").agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("sales").alias("sales"))
    months = F.sequence(F.col("cohort_month"), F.lit(last_month), F.expr("interval 1 month"))
    grid = seen.where("cohort_month = month").select("cohort_month", F.col("active_customers").alias("cohort_size"), F.explode(months).alias("month"))
    so_far = Window.partitionBy("cohort_month").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = grid.join(seen, ["cohort_month", "month"], "left").withColumn("total_sales", F.coalesce("sales", F.lit(0)).cast(MONEY))
    return filled.select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"), "cohort_size",
        F.coalesce("active_customers", F.lit(0)).alias("active_customers"), "total_sales",
        ratio(F.sum("total_sales").over(so_far), "cohort_size").alias("value_per_customer"))
