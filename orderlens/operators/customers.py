"""Customer value: lifetime measures, the customer value index (CVI) and its breakdowns.

CVI is a customer's total sales divided by the mean total over all customers, so it
says how much a customer spends relative to the average customer, whatever their
number of orders. The mean CVI over all customers is 1.

Customers are the distinct non-null customer_name values, compared exactly as
stored. Totals sum non-null sales over every status and are 0 when all are null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import MONEY, money_sum, ratio
from orderlens.operators.stats import exact_quantiles, join_groups, mean_median_count

MISSING_LABEL = "Missing"
# Fractions reported by the customer-total percentile summary.
QUANTILE_FRACTIONS = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99)
# Quartile cut points of the recency, frequency and value scores.
SCORE_FRACTIONS = (0.25, 0.5, 0.75)


def named_customers(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("customer_name").isNotNull())


def customer_lifetime(lines: DataFrame, month_basis: str = "month_of_year") -> DataFrame:
    """First and last order, active months, total and average monthly sales per customer.

    ``month_basis="month_of_year"`` counts distinct month_id values ignoring the year
    (at most 12); ``"year_month"`` counts distinct (year_id, month_id) pairs.
    Rows come highest total first.
    """
    if month_basis == "month_of_year":
        months = F.count_distinct("month_id")
    elif month_basis == "year_month":
        months = F.count_distinct("year_id", "month_id")
    else:
        raise ValueError(f"unknown month_basis {month_basis!r}")
    agg = named_customers(lines).groupBy("customer_name").agg(
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
        months.alias("months_active"),
        money_sum("sales").alias("total_sales"),
    )
    return agg.select(
        "customer_name", "first_order", "last_order", "months_active", "total_sales",
        ratio("total_sales", "months_active").alias("avg_sales_per_month"),
    ).orderBy(F.col("total_sales").desc(), F.col("customer_name").asc())


def customer_totals(lines: DataFrame) -> DataFrame:
    """(customer_name, customer_total_sales) per named customer."""
    return named_customers(lines).groupBy("customer_name").agg(money_sum("sales").alias("customer_total_sales"))


def customer_value_index(lines: DataFrame) -> DataFrame:
    """(customer_name, customer_total_sales, cvi); cvi is null when the mean total is 0.

    The mean over customers is one scalar, fetched with a one-row aggregate, so the
    division needs no join and no unpartitioned window.
    """
    totals = customer_totals(lines)
    mean_total = totals.agg(F.avg(F.col("customer_total_sales").cast("double")).alias("m")).first()["m"]
    return totals.select(
        "customer_name",
        "customer_total_sales",
        ratio("customer_total_sales", F.lit(mean_total)).alias("cvi"),
    )


def cvi_by(lines: DataFrame, dim: str, label_missing: bool = True, drop_missing: bool = False) -> DataFrame:
    """Mean, median and count of CVI over the distinct (customer, ``dim``) pairs.

    Each pair carries the customer's overall CVI, unweighted, so a customer seen
    under two values counts in both. The null value is labelled ``Missing`` or,
    with ``drop_missing``, left out.
    """
    pairs = named_customers(lines).select("customer_name", dim)
    if drop_missing:
        pairs = pairs.where(F.col(dim).isNotNull())
    pairs = pairs.distinct()
    cvi = customer_value_index(lines).select("customer_name", "cvi")
    scored = pairs.join(cvi, "customer_name", "left")
    out = mean_median_count(scored, [dim], "cvi")
    # Customers whose cvi is null (mean total 0) still count as pairs.
    counts = pairs.groupBy(dim).agg(F.count(F.lit(1)).alias("_n"))
    out = join_groups(counts, out, [dim], "left")
    key = F.coalesce(F.col(dim), F.lit(MISSING_LABEL)) if label_missing else F.col(dim)
    return out.select(key.alias(dim), "mean", "median", F.col("_n").alias("count"))


def approx_cvi_by(lines: DataFrame, dim: str, accuracy: int = 10_000) -> DataFrame:
    """cvi_by with an approximate median (a group value within 1/accuracy of the middle rank)."""
    pairs = named_customers(lines).select("customer_name", dim).distinct()
    cvi = customer_value_index(lines).select("customer_name", "cvi")
    scored = pairs.join(cvi, "customer_name", "left")
    return scored.groupBy(dim).agg(
        F.avg("cvi").alias("mean"),
        F.percentile_approx("cvi", 0.5, accuracy).alias("median"),
        F.count(F.lit(1)).alias("count"),
    ).select(F.coalesce(F.col(dim), F.lit(MISSING_LABEL)).alias(dim), "mean", "median", "count")


def territory_sales_summary(lines: DataFrame) -> DataFrame:
    """Mean, median and count of (customer, territory) sales totals per territory.

    Null customers and null territories are kept as values of their own; a
    customer active in two territories counts in each with the sales made there.
    """
    pair_totals = lines.groupBy("customer_name", "territory").agg(money_sum("sales").alias("total_sales"))
    return mean_median_count(pair_totals, ["territory"], "total_sales")


def multi_territory_customers(lines: DataFrame) -> DataFrame:
    """Customers whose lines carry more than one territory (null counts as one) or country."""
    agg = named_customers(lines).groupBy("customer_name").agg(
        (F.count_distinct("territory") + F.max(F.col("territory").isNull().cast("int"))).alias("n_territories"),
        F.count_distinct("country").alias("n_countries"),
    )
    return agg.where((F.col("n_territories") > 1) | (F.col("n_countries") > 1))


def customer_sales_quantiles(lines: DataFrame, fractions=QUANTILE_FRACTIONS, accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of customer totals: one customer total per fraction."""
    totals = customer_totals(lines)
    q = totals.agg(
        F.percentile_approx(
            F.col("customer_total_sales"), F.array(*[F.lit(f) for f in fractions]), accuracy
        ).alias("v")
    )
    return q.select(
        F.posexplode(F.col("v")).alias("i", "value")
    ).select(
        F.element_at(F.array(*[F.lit(float(f)) for f in fractions]), F.col("i") + 1).alias("fraction"),
        F.col("value").cast(MONEY).alias("value"),
    )


# Segment rules over lifetime measures, checked in order: (segment, condition).
def _segment_rules():
    recent = F.col("recency_days") <= 90
    return [
        ("champion", (F.col("cvi") >= 1.5) & recent),
        ("high_value_lapsing", F.col("cvi") >= 1.5),
        ("loyal", (F.col("n_orders") >= 3) & recent),
        ("new", (F.col("n_orders") < 3) & recent),
        ("at_risk", F.col("n_orders") >= 3),
        ("dormant", F.lit(True)),
    ]


def customer_segments(lines: DataFrame) -> DataFrame:
    """Behaviour segments from each customer's lifetime measures.

    Measures: recency (days from the last order to the latest order day in the
    data), number of orders, active year-months, total sales and CVI. Segments:
    champion (CVI >= 1.5, ordered in the last 90 days), high_value_lapsing (CVI >= 1.5),
    loyal (3+ orders, recent), new (fewer orders, recent), at_risk (3+ orders, not
    recent), dormant (the rest).
    """
    last_day = lines.agg(F.max(F.to_date("order_date")).alias("d")).first()["d"]
    measures = named_customers(lines).groupBy("customer_name").agg(
        F.max("order_date").alias("last_order"),
        F.count_distinct("order_number").alias("n_orders"),
        F.count_distinct("year_id", "month_id").alias("months_active"),
        money_sum("sales").alias("total_sales"),
    )
    mean_total = measures.agg(F.avg(F.col("total_sales").cast("double")).alias("m")).first()["m"]
    scored = measures.select(
        "*",
        F.datediff(F.lit(last_day), F.to_date("last_order")).alias("recency_days"),
        ratio("total_sales", F.lit(mean_total)).alias("cvi"),
    )
    seg = F.lit(None).cast("string")
    for name, cond in reversed(_segment_rules()):
        seg = F.when(F.coalesce(cond, F.lit(False)), F.lit(name)).otherwise(seg)
    return scored.select(
        "customer_name", "recency_days", "n_orders", "months_active", "total_sales", "cvi", seg.alias("segment")
    )


def _score(c: str, cuts: list, higher_is_better: bool) -> F.Column:
    """1 plus the number of cut points the value is strictly better than (null stays null)."""
    score = F.lit(1)
    for cut in cuts:
        if cut is not None:
            beats = F.col(c) > F.lit(cut) if higher_is_better else F.col(c) < F.lit(cut)
            score = score + beats.cast("int")
    return score


def recency_frequency_value(lines: DataFrame) -> DataFrame:
    """Recency, frequency and value scores from 1 to 4 per customer, by quartile among customers.

    Measures: recency_days (days from the customer's last order day to the latest
    order day in the data), n_orders (distinct order numbers) and total_sales.
    The cut points are the exact 25th, 50th and 75th percentiles of each measure
    over all customers, interpolated between neighbouring values. A score is 1
    plus the number of cut points the customer is strictly better than: a higher
    frequency or value, a lower recency. Tied customers share a score. rfm_cell
    joins the three scores, "444" being the best customers.

    The per-customer measures are checkpointed once; the cut points come from
    distributed passes over them (see ``exact_quantiles``) and scoring is a
    projection, so nothing is ranked in one partition.
    """
    last_day = lines.agg(F.max(F.to_date("order_date")).alias("d")).first()["d"]
    measures = named_customers(lines).groupBy("customer_name").agg(
        F.max("order_date").alias("last_order"),
        F.count_distinct("order_number").alias("n_orders"),
        money_sum("sales").alias("total_sales"),
    ).select(
        "customer_name",
        F.datediff(F.lit(last_day), F.to_date("last_order")).alias("recency_days"),
        "n_orders",
        "total_sales",
    ).checkpoint()
    cuts = exact_quantiles(measures, ["recency_days", "n_orders", "total_sales"], SCORE_FRACTIONS)
    r = _score("recency_days", cuts["recency_days"], higher_is_better=False)
    f = _score("n_orders", cuts["n_orders"], higher_is_better=True)
    m = _score("total_sales", cuts["total_sales"], higher_is_better=True)
    return measures.select(
        "customer_name", "recency_days", "n_orders", "total_sales",
        r.alias("r_score"), f.alias("f_score"), m.alias("m_score"),
        F.concat(r.cast("string"), f.cast("string"), m.cast("string")).alias("rfm_cell"),
    )
