"""How closely columns of the order lines, and customers' value, hang together."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import money_sum, ratio
from orderlens.operators.customers import named_customers

CATEGORICAL = ("status", "deal_size", "product_line", "territory", "country", "qtr_id", "month_id", "year_id")
VALUE_FACTORS = ("territory", "country", "city", "product_line", "deal_size")


def column_associations(lines: DataFrame, columns: Sequence[str] = CATEGORICAL) -> DataFrame:
    """Chi-square and Cramér's V of every two of ``columns``; null is a value like others.

    The lines are read once and reduced to their different combinations of all columns; the
    contingency tables of all pairs come from those. Combinations of two values that never
    occur together add their expected counts, which are what the others leave of all rows.
    """
    combos = lines.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
    pairs = F.array(*[F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), F.col(a).cast("string").alias("a"), F.col(b).cast("string").alias("b"))
                      for a, b in combinations(columns, 2)])
    pair = ["column_a", "column_b"]
    seen = combos.select("n", F.inline(pairs)).groupBy(*pair, "a", "b").agg(F.sum("n").cast("double").alias("o"))
    total = F.sum("o").over(Window.partitionBy(*pair))
    rows, cols = (F.sum("o").over(Window.partitionBy(*pair, v)) for v in "ab")
    expected = seen.withColumns({"n": total, "e": rows * cols / total})
    # Structs count a null as a value.
    sums = expected.groupBy(*pair).agg(
        F.first("n").alias("n"), F.sum(F.pow(F.col("o") - F.col("e"), 2) / F.col("e")).alias("met"), F.sum("e").alias("e"),
        F.count_distinct(F.struct("a")).alias("r"), F.count_distinct(F.struct("b")).alias("c"))
    unmet = F.when(F.col("r") * F.col("c") > 1, F.greatest(F.col("n") - F.col("e"), F.lit(0.0))).otherwise(0.0)
    return sums.withColumn("chi_square", F.col("met") + unmet).select(
        *pair, "chi_square", F.sqrt(F.try_divide(F.col("chi_square"), F.col("n") * (F.least("r", "c") - 1))).alias("cramers_v"))


def customer_value_drivers(lines: DataFrame, factors: Sequence[str] = VALUE_FACTORS, named_only: Sequence[str] = ("product_line",)) -> DataFrame:
    """For each factor, the share of the differences in customer value (CVI) that its values explain.

    A one-way analysis of variance over the different (customer, value) pairs of a factor,
    each with the customer's overall CVI. Null is a value, except for the factors in
    ``named_only``, where it is left out. Counts, means and squared deviations per value are
    aggregates that Spark merges, so all factors share each pass and the lines are read once.
    """
    sold = named_customers(lines).groupBy("customer_name", *factors).agg(money_sum("sales").alias("sales")).checkpoint()
    totals = sold.groupBy("customer_name").agg(F.sum("sales").cast("double").alias("total"))
    mean_total = totals.agg(F.avg("total")).first()[0]
    values = F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).alias("value")) for f in factors])
    pairs = sold.select("customer_name", F.inline(values)).where(F.col("value").isNotNull() | ~F.col("factor").isin(*named_only)).distinct()
    groups = pairs.join(totals, "customer_name").withColumn("cvi", ratio("total", F.lit(mean_total))).groupBy("factor", "value").agg(
        F.count(F.lit(1)).alias("n"), F.avg("cvi").alias("mean"), (F.var_pop("cvi") * F.count("cvi")).alias("inside")).checkpoint()
    overall = groups.groupBy("factor").agg(
        F.count(F.lit(1)).alias("n_groups"), F.sum("n").alias("n_pairs"), F.sum("inside").alias("inside"),
        F.try_divide(F.sum(F.col("n") * F.col("mean")), F.sum("n")).alias("overall"))
    # One row per factor.
    between = groups.select("factor", "n", "mean").join(F.broadcast(overall), "factor").groupBy("factor", "n_groups", "n_pairs", "inside").agg(
        F.sum(F.col("n") * F.pow(F.col("mean") - F.col("overall"), 2)).alias("between"))
    explained = F.try_divide(F.col("between"), F.col("between") + F.col("inside"))
    f_ratio = F.try_divide(F.try_divide(explained, F.col("n_groups") - 1), F.try_divide(1 - explained, F.col("n_pairs") - F.col("n_groups")))
    return between.select("factor", "n_groups", "n_pairs", explained.alias("explained_share"), f_ratio.alias("f_ratio"))
