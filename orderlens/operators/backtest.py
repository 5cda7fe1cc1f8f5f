"""Both full-year forecasts replayed at every month end of past years."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import month_start
from orderlens.operators.forecast import MIN_MONTHS

UP_TO_NOW = (Window.unboundedPreceding, Window.currentRow)


def forecast_backtest(lines: DataFrame) -> DataFrame:
    """For January to November of each past year and either method: forecast, actual sales and error.

    Past years have rows in December and are not the first year with rows. The lines are read
    once, into one row per month. Sums of the least-squares fit run along each month of the year, so
    a fit for every month end comes from one pass over them instead of a fit per date.
    """
    sold = lines.where(F.col("order_date").isNotNull()).groupBy(month_start("order_date").alias("month")).agg(
        F.sum("sales").cast("double").alias("sales")).checkpoint()
    ends = sold.agg(F.min("month").alias("first"), F.max("month").alias("last")).first()
    first = F.lit(ends["first"]).cast("date")
    months = sold.sparkSession.range(1).select(F.explode(F.sequence(
        first, F.lit(ends["last"]).cast("date"), F.expr("interval 1 month"))).alias("month")).join(sold, "month", "left").select(
        "month", F.year("month").alias("y"), F.month("month").alias("m"), F.months_between("month", first).cast("int").alias("t"),
        F.coalesce("sales", F.lit(0.0)).alias("sales"))
    in_year = Window.partitionBy("y")
    dated = months.select(
        "*", F.sum("sales").over(in_year.orderBy("m").rowsBetween(*UP_TO_NOW)).alias("ytd"), F.sum("sales").over(in_year).alias("actual"))
    past_years = sold.where((F.month("month") == 12) & (F.year("month") > F.year(first))).select(F.year("month").alias("y"))
    earlier = Window.partitionBy("m").orderBy("y").rowsBetween(Window.unboundedPreceding, -1)
    before = [F.coalesce(F.sum(c).over(earlier), F.lit(0.0)).alias(f"{c}_before") for c in ("actual", "ytd")]
    scaled = F.col("ytd") * F.try_divide(F.col("actual_before"), F.col("ytd_before"))
    replayed = _with_whole_first_year(dated, first).select("*", *before).join(F.broadcast(past_years), "y", "left_semi").where("m < 12")
    fitted = replayed.join(_fitted_rest(months), "t", "left")
    methods = F.array(F.struct(F.lit("regression").alias("method"), (F.col("ytd") + F.col("rest")).alias("forecast")),
                      F.struct(F.lit("scaling").alias("method"), scaled.alias("forecast")))
    return fitted.select(F.last_day("month").alias("as_of"), "actual", F.inline(methods)).select(
        "as_of", "method", "forecast", "actual", F.try_divide(F.col("forecast") - F.col("actual"), F.col("actual")).alias("error_share"))


def _with_whole_first_year(dated: DataFrame, first: F.Column) -> DataFrame:
    """Adds the months of the first year before its first rows: nothing was sold, but its later sales count as earlier years' do."""
    missing = dated.where((F.col("month") == first) & (F.col("m") > 1)).withColumn("m", F.explode(F.sequence(F.lit(1), F.col("m") - 1)))
    return dated.unionByName(missing.withColumns({"month": F.make_date("y", "m", F.lit(1)), "t": F.lit(-1), "sales": F.lit(0.0), "ytd": F.lit(0.0)}))


def _fitted_rest(months: DataFrame) -> DataFrame:
    """(t, rest): the fitted sales of the months after t in its year, by month-of-year effects and a trend."""
    # Every month end sees all twelve months of the year, of which only its own gains a value.
    own = F.col("own") == F.col("m")
    value = {"n": F.lit(1), "st": F.col("t"), "sy": F.col("sales"), "stt": F.col("t") * F.col("t"), "sty": F.col("t") * F.col("sales")}
    along = Window.partitionBy("m").orderBy("t").rowsBetween(*UP_TO_NOW)
    sums = months.withColumnRenamed("m", "own").withColumn("m", F.explode(F.sequence(F.lit(1), F.lit(12)))).select(
        "t", "own", "m", *[F.sum(F.when(own, v).otherwise(0)).over(along).cast("double").alias(c) for c, v in value.items()])
    later = F.col("m") > F.col("own")
    mean_t, mean_y = F.try_divide("st", "n"), F.try_divide("sy", "n")
    fits = sums.groupBy("t").agg(
        F.try_divide(F.sum(F.col("sty") - F.col("st") * mean_y), F.sum(F.col("stt") - F.col("st") * mean_t)).alias("slope"),
        F.sum(F.when(later, mean_y).otherwise(0.0)).alias("level"),
        F.sum(F.when(later, F.col("t") + F.col("m") - F.col("own") - mean_t).otherwise(0.0)).alias("ahead"))
    return fits.where(F.col("t") >= MIN_MONTHS - 1).select("t", (F.col("level") + F.col("slope") * F.col("ahead")).alias("rest"))
