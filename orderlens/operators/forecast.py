"""Full-year sales forecasts, for one series or one per group (``by``).

Regression: monthly sales y (zero-filled from the first month with sales through
the as-of month) are fitted with a month-of-year effect and a linear trend in the
month index t: y = a(month) + b t. Least squares gives, with means per month of
year, b = sum((t - tbar_m)(y - ybar_m)) / sum((t - tbar_m)^2) and
fitted(t) = ybar_m + b (t - tbar_m). The forecast is the actual year to date plus
the fitted remaining months. It needs at least 13 months of history.

Scaling: this year's year to date times (earlier years' full-year sales / their
year-to-date sales at the same cut).

Both are plain grouped aggregates over a (series, month) table, so any number of
series is fitted in one distributed pass, and both have a SQL statement of them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.performance import AS_OF, in_ytd

MIN_MONTHS = 13


def _month_index(month: F.Column, first: dt.date) -> F.Column:
    return ((F.year(month) - first.year) * 12 + F.month(month) - first.month).cast("int")


def forecast_regression(lines: DataFrame, as_of: dt.date = AS_OF, by: Sequence[str] = ()) -> DataFrame:
    """Per series: actual_ytd, predicted_rest, full_year_forecast and slope for the year of ``as_of``.

    Without ``by`` there is one series, returned with its year_id. With ``by``, rows
    whose keys are null are left out, and every series starts at the first month with
    rows of any key. A series whose rows all come later is one of zeros.
    """
    keys = list(by) or ["_series"]
    year = as_of.year
    last_month = dt.date(as_of.year, as_of.month, 1)
    end = dt.datetime(as_of.year + (as_of.month == 12), as_of.month % 12 + 1, 1)
    if not by:
        lines = lines.withColumn("_series", F.lit(1))
    scoped = lines.where(F.col("order_date") < F.lit(end))
    first = scoped.agg(F.min(F.trunc(F.to_date("order_date"), "month")).alias("f")).first()["f"]
    lines, scoped = lines.dropna(subset=keys), scoped.dropna(subset=keys)
    series_keys = lines.select(*keys).distinct()
    if first is None or _months_between(first, last_month) < MIN_MONTHS:
        nulls = [F.lit(None).cast("double").alias(c) for c in ("actual_ytd", "predicted_rest", "full_year_forecast", "slope")]
        if by:
            return series_keys.select(*keys, *nulls)
        return lines.sparkSession.range(1).select(F.lit(year).alias("year_id"), *nulls)
    month = F.trunc(F.to_date("order_date"), "month")
    monthly = scoped.groupBy(*keys, month.alias("month")).agg(F.sum("sales").cast("double").alias("y"))
    seeds = series_keys.select(
        *keys, F.explode(F.sequence(F.lit(first), F.lit(last_month), F.expr("interval 1 month"))).alias("month"),
        F.lit(0.0).alias("y"),
    )
    series = (
        seeds.unionByName(monthly)
        .groupBy(*keys, "month").agg(F.coalesce(F.sum("y"), F.lit(0.0)).alias("y"))
        .select(*keys, "month", "y", _month_index(F.col("month"), first).alias("t"), F.month("month").alias("m"))
    )
    per_m = series.groupBy(*keys, "m").agg(F.avg("t").alias("tbar"), F.avg("y").alias("ybar"))
    fit = series.join(per_m, [*keys, "m"]).groupBy(*keys).agg(
        F.try_divide(
            F.sum((F.col("t") - F.col("tbar")) * (F.col("y") - F.col("ybar"))),
            F.sum(F.pow(F.col("t") - F.col("tbar"), 2)),
        ).alias("slope"),
        F.sum(F.when(F.year("month") == year, F.col("y")).otherwise(F.lit(0.0))).alias("actual_ytd"),
    )
    t_future = F.lit((year - first.year) * 12 - first.month) + F.col("m")
    rest = (
        per_m.where(F.col("m") > as_of.month)
        .join(fit.select(*keys, "slope"), keys)
        .groupBy(*keys)
        .agg(F.sum(F.col("ybar") + F.col("slope") * (t_future - F.col("tbar"))).alias("predicted_rest"))
    )
    out = fit.join(rest, keys, "left").select(
        *keys,
        F.when(F.col("slope").isNotNull(), F.col("actual_ytd")).alias("actual_ytd"),
        F.when(F.col("slope").isNotNull(), F.coalesce(F.col("predicted_rest"), F.lit(0.0))).alias("predicted_rest"),
        "slope",
    ).withColumn("full_year_forecast", F.col("actual_ytd") + F.col("predicted_rest"))
    cols = ["actual_ytd", "predicted_rest", "full_year_forecast", "slope"]
    if by:
        return out.select(*keys, *cols)
    return out.select(F.lit(year).cast("int").alias("year_id"), *cols)


def _months_between(first: dt.date, last: dt.date) -> int:
    return (last.year - first.year) * 12 + last.month - first.month + 1


def forecast_scaling(lines: DataFrame, as_of: dt.date = AS_OF, by: Sequence[str] = ()) -> DataFrame:
    """Per series: ytd_sales of the as-of year, scaling_factor from earlier years, the forecast."""
    by = list(by)
    year = as_of.year
    per_year = lines.groupBy(*by, F.year("order_date").alias("y")).agg(
        F.sum(F.when(in_ytd(as_of), F.col("sales"))).cast("double").alias("ytd"),
        F.sum("sales").cast("double").alias("full"),
    )
    agg = per_year.groupBy(*by).agg(
        F.coalesce(F.sum(F.when(F.col("y") == year, F.col("ytd"))), F.lit(0.0)).alias("ytd_sales"),
        F.try_divide(
            F.sum(F.when(F.col("y") < year, F.coalesce(F.col("full"), F.lit(0.0)))),
            F.sum(F.when(F.col("y") < year, F.coalesce(F.col("ytd"), F.lit(0.0)))),
        ).alias("scaling_factor"),
    )
    cols = [*by, "ytd_sales", "scaling_factor", (F.col("ytd_sales") * F.col("scaling_factor")).alias("full_year_forecast")]
    return agg.select(*cols) if by else agg.select(F.lit(year).cast("int").alias("year_id"), *cols)
