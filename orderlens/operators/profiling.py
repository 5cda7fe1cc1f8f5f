"""Column profiles and distributions for any flat DataFrame.

All columns are profiled together: each row is unpivoted into (column, value)
pairs and one grouped count serves every statistic, so the number of scans does
not grow with the number of columns. Histogram bounds and density bandwidths are a
handful of scalars fetched with one aggregate; the per-value work stays on the
executors.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_MEASURES = ["quantity_ordered", "price_each", "sales", "msrp"]
CATEGORICAL_COLUMNS = ["status", "deal_size", "product_line", "territory", "country", "qtr_id", "month_id", "year_id"]
# Columns whose distributions the exploratory job does not chart, compared with
# column names ignoring case and underscores. POSTCODE matches no column.
DEFAULT_SKIP = [
    "ORDERNUMBER", "CONTACTLASTNAME", "ORDERDATE", "ORDERLINENUMBER", "PHONE",
    "CONTACTFIRSTNAME", "CUSTOMERNAME", "ADDRESSLINE1", "ADDRESSLINE2", "POSTCODE",
]
BINS = 30
CURVE_POINTS = 200
DISTINCT_THRESHOLD = 20


def _is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.NumericType)


def as_text(c: str, dtype: T.DataType) -> F.Column:
    """A value as text: integers as digits, decimals with their scale, timestamps as yyyy-MM-dd HH:mm:ss."""
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(F.col(c), "yyyy-MM-dd HH:mm:ss")
    return F.col(c).cast("string")


def exact_text(c: str, dtype: T.DataType) -> F.Column:
    """A text that differs whenever the value does: that of ``as_text``, with the fraction of a timestamp's second."""
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(F.col(c), "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return F.col(c).cast("string")


def long_values(df: DataFrame, cols: Sequence[str] | None = None, text=as_text) -> DataFrame:
    """(column_name, value) for every row and column: one generator, no extra scans."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), text(c, types[c]).alias("value")) for c in cols or df.columns])
    return df.select(F.inline(entries))


def column_quality_summary(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per column: nulls, distinct non-null values, the modal value (ties: smallest) and its count.

    Values of equal count are ordered in the column's own type: numbers by value, also where
    doubles could not tell them apart, the rest by text, which for dates and times is by time.
    """
    counts = long_values(df, cols, exact_text).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    numbers = [f.name for f in df.schema.fields if _is_numeric(f.dataType)]
    times = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType))]
    number = F.when(F.col("column_name").isin(numbers), F.col("value"))
    order = F.struct((-F.col("n")).alias("most"), number.try_cast("double").alias("number"), number.try_cast("decimal(38,18)").alias("exact"), F.col("value").alias("text"))
    present = F.col("value").isNotNull()
    agg = counts.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(~present, F.col("n"))), F.lit(0)).cast("bigint").alias("num_nulls"),
        F.count(F.when(present, F.lit(1))).alias("num_unique_values"),
        F.min(F.when(present, order)).alias("modal"))
    shown = F.when(F.col("column_name").isin(times), F.substring("modal.text", 1, 19)).otherwise(F.col("modal.text"))
    return agg.select("num_nulls", "num_unique_values", shown.alias("modal_value"),
                      F.coalesce(-F.col("modal.most"), F.lit(0)).cast("bigint").alias("modal_n"), "column_name")


def value_counts(df: DataFrame, cols: Sequence[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """Rows per (column, value), null counted as a value of its own."""
    return long_values(df, cols).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def _bounds(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple]:
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.min(x).alias(f"lo_{c}"), F.max(x).alias(f"hi_{c}"), F.count(x).alias(f"n_{c}"),
                 F.stddev_samp(x).alias(f"sd_{c}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"lo_{c}"], row[f"hi_{c}"], row[f"n_{c}"], row[f"sd_{c}"]) for c in cols}


def _measure_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x")) for c in cols])
    return df.select(F.inline(entries)).where(F.col("x").isNotNull())


# Measures are counts and amounts of money; finer differences do not move a value to another bin.
SMALLEST_STEP = 0.0001


def _bin_edges(lo: float, hi: float, bins: int) -> tuple[float, float, float]:
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    return lo, hi, (hi - lo) / bins


def histogram(df: DataFrame, cols: Sequence[str] = NUMERIC_MEASURES, bins: int = BINS) -> DataFrame:
    """Equal-width bin counts from min to max per column; the last bin is closed; empty bins included."""
    bounds = {c: b for c, b in _bounds(df, cols).items() if b[2]}
    if not bounds:
        return df.sparkSession.createDataFrame([], "column_name string, bin int, lower double, upper double, n bigint")
    used = list(bounds)
    edges = {c: _bin_edges(bounds[c][0], bounds[c][1], bins) for c in used}
    # Whole units of SMALLEST_STEP keep a value on a bin edge in the bin that starts there.
    ends = {c: [round(e / SMALLEST_STEP) for e in edges[c][:2]] for c in used}
    lo_of = F.create_map(*[x for c in used for x in (F.lit(c), F.lit(ends[c][0]).cast("decimal(20,0)"))])
    span_of = F.create_map(*[x for c in used for x in (F.lit(c), F.lit(max(ends[c][1] - ends[c][0], 1)).cast("decimal(20,0)"))])
    vals = _measure_values(df, used)
    above = F.round(F.col("x") / SMALLEST_STEP).cast("decimal(20,0)") - lo_of[F.col("column_name")]
    b = F.least(F.call_function("div", above * bins, span_of[F.col("column_name")]) + 1, F.lit(bins))
    counts = vals.groupBy("column_name", b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = df.sparkSession.range(1).select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(edges[c][0]).alias("lo"),
                                    F.lit(edges[c][2]).alias("w")) for c in used]))
    ).select("column_name", "lo", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.join(counts, ["column_name", "bin"], "left").select(
        "column_name", F.col("bin").cast("int"),
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
    )


def density_curve(df: DataFrame, cols: Sequence[str] = NUMERIC_MEASURES, points: int = CURVE_POINTS,
                  bins: int = BINS) -> DataFrame:
    """Gaussian kernel density on an even grid from min to max, with Scott's bandwidth.

    density(x) = 1/(n h) * sum_i phi((x - x_i) / h), h = stddev * n^(-1/5);
    scaled_count = density * n * (max - min) / bins, the height of a histogram bar.
    Distinct values are counted first; each (value, count) then contributes to every
    grid point in a generator, and the contributions are summed per point with a
    partial aggregate, so no value list is gathered anywhere.
    """
    stats = {c: b for c, b in _bounds(df, cols).items() if b[2] and b[2] >= 2 and b[3] and b[3] > 0}
    schema = "column_name string, point int, x double, density double, scaled_count double"
    if not stats:
        return df.sparkSession.createDataFrame([], schema)
    used = list(stats)
    params = {}
    for c in used:
        lo, hi, n, sd = stats[c]
        h = sd * n ** (-0.2)
        params[c] = (lo, (hi - lo) / (points - 1), h, n, (hi - lo) / bins)

    def m(i):
        return F.create_map(*[x for c in used for x in (F.lit(c), F.lit(float(params[c][i])))])

    lo_m, step_m, h_m, n_m, bw_m = m(0), m(1), m(2), m(3), m(4)
    distinct = _measure_values(df, used).groupBy("column_name", "x").agg(F.count(F.lit(1)).alias("cnt"))
    cn = F.col("column_name")
    expanded = distinct.select(
        "column_name", "cnt", "x", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")
    ).select(
        "column_name", "point",
        (lo_m[cn] + F.col("point") * step_m[cn]).alias("gx"),
        (F.col("cnt") * F.exp(-0.5 * F.pow(((lo_m[cn] + F.col("point") * step_m[cn]) - F.col("x")) / h_m[cn], 2))).alias("k"),
    )
    summed = expanded.groupBy("column_name", "point").agg(F.first("gx").alias("x"), F.sum("k").alias("k"))
    dens = summed.select(
        "column_name", F.col("point").cast("int"), "x",
        (F.col("k") / (n_m[cn] * h_m[cn] * F.lit(math.sqrt(2 * math.pi)))).alias("density"),
    )
    return dens.select("*", (F.col("density") * n_m[cn] * bw_m[cn]).alias("scaled_count"))


def _normalise_name(name: str) -> str:
    return name.replace("_", "").upper()


def column_distributions(df: DataFrame, skip: Iterable[str] = DEFAULT_SKIP, threshold: int = DISTINCT_THRESHOLD,
                         bins: int = BINS) -> DataFrame:
    """Value counts for text columns and columns with few distinct values (null counts as one),
    a histogram for the other columns; skipped columns are left out.

    One aggregate finds the distinct counts of the non-text columns; then one long
    value count and one histogram job cover every column.
    """
    skipped = {_normalise_name(s) for s in skip}
    fields = [f for f in df.schema.fields if _normalise_name(f.name) not in skipped]
    text_cols = [f.name for f in fields if isinstance(f.dataType, T.StringType)]
    other = [f.name for f in fields if not isinstance(f.dataType, T.StringType)]
    counts_cols, hist_cols = list(text_cols), []
    if other:
        row = df.agg(*[
            (F.count_distinct(F.col(c)) + F.max(F.col(c).isNull().cast("int"))).alias(c) for c in other
        ]).first()
        for c in other:
            (counts_cols if row[c] < threshold else hist_cols).append(c)
    order = [f.name for f in fields]
    counts_cols = [c for c in order if c in counts_cols]
    parts = []
    if counts_cols:
        vc = value_counts(df, counts_cols)
        parts.append(vc.select(
            "column_name", F.lit("counts").alias("kind"), "value",
            F.lit(None).cast("int").alias("bin"), F.lit(None).cast("double").alias("lower"),
            F.lit(None).cast("double").alias("upper"), "n",
        ))
    if hist_cols:
        h = histogram(df, hist_cols, bins)
        parts.append(h.select(
            "column_name", F.lit("histogram").alias("kind"), F.lit(None).cast("string").alias("value"),
            "bin", "lower", "upper", "n",
        ))
    if not parts:
        return df.sparkSession.createDataFrame(
            [], "column_name string, kind string, value string, bin int, lower double, upper double, n bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
