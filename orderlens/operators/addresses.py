"""Where customers ordered from, and since when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import asc_last, money_sum
from orderlens.operators.quality import name_key

ADDRESS = ["country", "city", "address_line1"]
# What may vary within a stay; the most frequent value counts.
DETAILS = ["state", "postal_code", "territory"]
# About how many lines a task puts in order; more lines make more tasks, not larger ones.
TASK_LINES = 250_000


def _new_run(before: Window) -> F.Column:
    """1 where a row's address differs from the one before it, or where none is before it."""
    same = F.lag(F.lit(True)).over(before)
    for c in ADDRESS:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(before))
    return F.when(same, 0).otherwise(1)


def _most_frequent(value: str, times: str) -> F.Column:
    """The value counted most often, the smallest of several; ``times`` holds the counts."""
    return F.min_by(value, F.struct(-F.col(times), F.col(value)))


def customer_address_history(lines: DataFrame) -> DataFrame:
    """One row per customer and stay: an unbroken run of order lines from one address.

    Names that differ only in case, spacing or Unicode form are one customer, shown in the
    most frequent spelling. Going back to an old address starts a new stay; a stay ends when the
    next one starts. Runs are found within each day first, and only those are put in
    order per customer, so a customer with a large share of all lines is no task of its own.
    """
    named = lines.where(F.col("customer_name").isNotNull())
    names = named.groupBy("customer_name").agg(F.count(F.lit(1)).alias("n")).withColumn("name_key", name_key("customer_name")).checkpoint()
    shown = names.groupBy("name_key").agg(_most_frequent("customer_name", "n").alias("customer_name"))

    day = ["name_key", "day"]
    in_day = Window.partitionBy(*day).orderBy(*asc_last("order_date", "order_number", "order_line_number", *ADDRESS))
    dated = named.select(name_key("customer_name").alias("name_key"), F.to_date("order_date").alias("day"),
                         "order_date", "order_number", "order_line_number", *ADDRESS, *DETAILS, "sales")
    # Lines of a customer compress so well that partitions of a usual size in bytes would hold too many to sort in memory.
    parts = (names.agg(F.sum("n")).first()[0] or 0) // TASK_LINES + 1
    runs = dated.repartition(parts, *day).withColumn("new", _new_run(in_day)).withColumn("run", F.sum("new").over(in_day))
    # An order's lines of one run are one row from here on.
    orders = runs.groupBy(*day, "run", *ADDRESS, *DETAILS, "order_number").agg(
        F.min("order_date").alias("order_date"), F.count(F.lit(1)).alias("n"), F.sum("sales").alias("sales")).checkpoint()

    by_run = Window.partitionBy("name_key").orderBy(*asc_last("day", "run"))
    numbered = orders.select(*day, "run", *ADDRESS).distinct().withColumn("new", _new_run(by_run)).select(
        "name_key", F.coalesce("day", F.lit("0001-01-01").cast("date")).alias("day"), "run", F.sum("new").over(by_run).cast("int").alias("stay_no"))
    placed = orders.withColumn("day", F.coalesce("day", F.lit("0001-01-01").cast("date"))).repartition(parts, *day, "run").join(numbered, [*day, "run"])

    stay = ["name_key", "stay_no"]
    details = placed.select(*stay, "n", F.inline(F.array(*[F.struct(F.lit(c).alias("detail"), F.col(c).alias("value")) for c in DETAILS])))
    counted = details.where(F.col("value").isNotNull()).groupBy(*stay, "detail", "value").agg(F.sum("n").alias("n"))
    usual = counted.groupBy(*stay, "detail").agg(_most_frequent("value", "n").alias("value")).groupBy(*stay).agg(
        *[F.max(F.when(F.col("detail") == c, F.col("value"))).alias(c) for c in DETAILS])
    stays = placed.groupBy(*stay, *ADDRESS).agg(
        F.min("order_date").alias("valid_from"), F.count_distinct("order_number").alias("n_orders"), money_sum("sales").alias("total_sales"))
    following = Window.partitionBy("name_key").orderBy("stay_no")
    return (stays.withColumn("valid_to", F.lead("valid_from").over(following)).join(usual, stay, "left").join(shown, "name_key")
            .select(*stay, "customer_name", "address_line1", "city", "state", "postal_code", "country", "territory",
                    "valid_from", "valid_to", "n_orders", "total_sales"))
