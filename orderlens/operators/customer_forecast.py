"""Each customer's sales of the coming half-year, predicted from its order history."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import MONEY, money_sum
from orderlens.operators.customers import named_customers

CUSTOMERS_AS_OF = dt.date(2024, 6, 30)
# Half-years back from the predicted one that are learned from: the same season of the last two years.
LEARNED = (2, 4)
FEATURES = ["same_season", "last_half", "usual", "one"]
PASSES = 6


def customer_value_forecast(lines: DataFrame, as_of: dt.date = CUSTOMERS_AS_OF) -> DataFrame:
    """Per customer known by ``as_of``, the end of a month: last year's, actual and predicted sales of the next six months.

    A linear model predicts a half-year from the same one a year before, the latest one, and the
    average one so far. It is fitted to the same season of past years, each seen from its own
    start, so no row after ``as_of`` touches a prediction. The fit minimises absolute errors,
    which keeps a few very large customers from deciding for all. Customers with too short
    a history in the table are predicted to repeat last year's half-year.
    """
    month = (F.year("order_date") - as_of.year) * 12 + F.month("order_date") - as_of.month
    halves = named_customers(lines).withColumn("back", -F.floor((month - 1) / 6)).where("back >= 0").groupBy("customer_name", "back").agg(
        money_sum("sales").alias("sales"))
    history = halves.groupBy("customer_name").agg(
        F.map_from_entries(F.collect_list(F.struct("back", "sales"))).alias("sales"), F.max("back").alias("oldest")).where("oldest > 0").checkpoint()
    oldest = history.agg(F.max("oldest")).first()[0] or 0
    weights = _fit(_seen_from(history, [b for b in LEARNED if b < oldest], oldest))
    predicted = sum((F.col(c) * w for c, w in zip(FEATURES, weights)), F.lit(0.0))
    # Cents, so that the order in which sums were added up does not show.
    return _seen_from(history, [0], oldest).select(
        "customer_name", F.coalesce(F.col("sales")[F.lit(2).cast("long")], F.lit(0)).cast(MONEY).alias("last_year_sales"),
        F.coalesce(F.col("sales")[F.lit(0).cast("long")], F.lit(0)).cast(MONEY).alias("actual_sales"),
        F.round(F.greatest(predicted, F.lit(0.0)), 2).alias("predicted_sales"))


def _seen_from(history: DataFrame, halves: list[int], oldest: int) -> DataFrame:
    """Each customer as it was before each of ``halves``, with the sales that followed."""
    at = F.col("at")
    before = F.aggregate(F.map_entries(F.col("sales")), F.lit(0.0), lambda total, e: total + F.when(e["key"] > at, e["value"].cast("double")).otherwise(0.0))
    seen = history.withColumn("at", F.explode(F.array(*[F.lit(h).cast("long") for h in halves]).cast("array<long>"))).where(F.col("oldest") > at)

    def sales(back: F.Column) -> F.Column:
        return F.coalesce(F.try_element_at("sales", back).cast("double"), F.lit(0.0))

    return seen.select("customer_name", "sales", sales(at).alias("followed"), sales(at + 2).alias("same_season"), sales(at + 1).alias("last_half"),
                       (before / (F.lit(oldest) - at)).alias("usual"), F.lit(1.0).alias("one"))


def _fit(examples: DataFrame) -> list[float]:
    """Weights with the least absolute error, by least squares that count large errors less each time.

    Spark sums up the products of every two columns; only those few sums reach the driver.
    """
    examples = examples.select(*FEATURES, "followed").checkpoint()
    columns = [*FEATURES, "followed"]
    weights = None
    for _ in range(PASSES):
        error = F.lit(1.0) if weights is None else F.abs(F.col("followed") - sum((F.col(c) * w for c, w in zip(FEATURES, weights)), F.lit(0.0)))
        counts_for = 1 / F.greatest(error, F.lit(1.0))
        sums = examples.agg(*[F.sum(F.col(a) * F.col(b) * counts_for) for a in FEATURES for b in columns]).first()
        if sums[0] is None:
            return [1.0, 0.0, 0.0, 0.0]
        table = np.array(sums, float).reshape(len(FEATURES), len(columns))
        weights = [float(w) for w in np.linalg.lstsq(table[:, :-1], table[:, -1], rcond=1e-12)[0]]
    return weights
