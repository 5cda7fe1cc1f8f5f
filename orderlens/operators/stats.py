"""Grouped statistics that stay distributed for very large groups.

``mean_median_count`` gives pandas-style mean, median and count per group. The
median is exact (the average of the two middle values for an even count) but no
group's values are ever gathered in one place: an approximate percentile first
brackets the middle ranks, the values below the bracket are only counted, and
the values inside it are reduced to (value, count) pairs and ordered to pick the
exact middle, so a value shared by a large share of a group is a single pair.
When the bracket check fails (the percentile's error bound rules this out; small
groups are bracketed exactly), the group falls back to its full value list.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rank accuracy of the bracketing percentile: about n / ACCURACY values per group
# fall inside the bracket and are sorted exactly.
ACCURACY = 10_000
_MARGIN = 3.0 / ACCURACY


def mean_median_count(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """(group..., mean, median, count) over the non-null values of ``value_col`` as doubles.

    Groups are compared null-safely, so a null group key is a group of its own.
    """
    g = list(group_cols)
    if not g:
        raise ValueError("mean_median_count needs at least one group column")
    vals = df.select(*g, F.col(value_col).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    stats = vals.groupBy(*g).agg(
        F.avg("_v").alias("mean"),
        F.count(F.lit(1)).alias("count"),
        F.percentile_approx(
            "_v", F.array(F.lit(max(0.0, 0.5 - _MARGIN)), F.lit(min(1.0, 0.5 + _MARGIN))), ACCURACY
        ).alias("_b"),
    ).select(*g, "mean", "count", F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi"))
    joined = join_groups(vals, stats.select(*g, "count", "_lo", "_hi"), g)
    # One pass: values below the bracket are counted, values inside it become
    # (value, count) pairs, so a value shared by many rows of a group is one pair.
    inside = F.col("_v").between(F.col("_lo"), F.col("_hi"))
    parts = joined.groupBy(*g, F.when(inside, F.col("_v")).alias("_bv")).agg(
        F.count(F.when(F.col("_v") < F.col("_lo"), 1)).alias("_below"),
        F.count(F.lit(1)).alias("_c"),
        F.first("count").alias("_n"),
    )
    # One window per group over its few pairs; the row outside the bracket (null _bv)
    # sorts first and carries the count below. ``_upto`` counts the group's values
    # <= _bv, so _bv fills the 0-based positions [_upto - _c, _upto).
    key = [F.col(c) for c in g]
    whole = Window.partitionBy(*key)
    running = whole.orderBy(F.col("_bv").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    below = F.sum("_below").over(whole)
    ranked = parts.select(
        *g, "_bv", "_n", below.alias("_below"),
        (below + F.coalesce(F.sum(F.when(F.col("_bv").isNotNull(), F.col("_c"))).over(running), F.lit(0))).alias("_upto"),
    ).where(F.col("_bv").isNotNull())
    i1 = F.floor((F.col("_n") - 1) / 2)
    i2 = F.floor(F.col("_n") / 2)
    picked = ranked.groupBy(*g).agg(
        F.first("_below").alias("_below"),
        F.min(F.when(F.col("_upto") > i1, F.col("_bv"))).alias("_a"),
        F.min(F.when(F.col("_upto") > i2, F.col("_bv"))).alias("_b"),
        F.first(i1).alias("_i1"),
    )
    out = join_groups(stats, picked, g, "left")
    ok = F.col("_a").isNotNull() & F.col("_b").isNotNull() & (F.col("_below") <= F.col("_i1"))
    bracketed = out.select(
        *g, "mean", "count", F.coalesce(ok, F.lit(False)).alias("_ok"),
        F.when(ok, (F.col("_a") + F.col("_b")) / 2).alias("median"),
    )
    # Groups whose bracket missed the middle (not expected) take the full-list median.
    missed = bracketed.where(~F.col("_ok")).select(*g)
    fallback = join_groups(vals, missed, g, "left_semi").groupBy(*g).agg(F.median("_v").alias("_full"))
    res = join_groups(bracketed, fallback, g, "left")
    return res.select(*g, "mean", F.coalesce("median", "_full").alias("median"), "count")


def join_groups(a: DataFrame, b: DataFrame, g: Sequence[str], how: str = "inner") -> DataFrame:
    """Joins on the group columns, null matching null; the right side's keys are renamed
    first so frames derived from the same source never clash."""
    renamed = b.select(*[F.col(c).alias(f"_rk{i}") for i, c in enumerate(g)],
                       *[c for c in b.columns if c not in g])
    cond = None
    for i, c in enumerate(g):
        e = F.col(c).eqNullSafe(F.col(f"_rk{i}"))
        cond = e if cond is None else cond & e
    out = a.join(renamed, cond, how)
    return out if how in ("left_semi", "left_anti") else out.drop(*[f"_rk{i}" for i in range(len(g))])


def exact_quantiles(df: DataFrame, value_cols: Sequence[str], fractions: Sequence[float]) -> dict[str, list]:
    """Exact linear-interpolation quantiles of each column, as {column: [one value per fraction]}.

    The value for fraction f lies at 0-based position (n - 1) * f of the sorted
    non-null values, interpolated between its two neighbours (as ``quantile_cont``
    in SQL engines). No task ever holds a column's values: an approximate
    percentile brackets each position, values below a bracket are only counted,
    and the values inside it are reduced to (value, count) pairs by a partial
    aggregate, so even a value held by a third of the rows is one pair. A bracket
    that misses its position (the percentile's rank error bound rules this out)
    is widened tenfold and that position retried, the last time over the whole
    range. Columns without values give None.
    """
    cols = list(value_cols)
    fr = [float(f) for f in fractions]
    vals = df.select(*[F.col(c).cast("double").alias(f"_v{i}") for i, c in enumerate(cols)])
    counts = vals.agg(*[F.count(f"_v{i}").alias(f"n{i}") for i in range(len(cols))]).first()
    out = {c: [None] * len(fr) for c in cols}
    pending = [(i, j) for i in range(len(cols)) if counts[f"n{i}"] for j in range(len(fr))]
    margin = _MARGIN
    while pending:
        # Each bracket spans at least two positions, so it holds the interpolation neighbour.
        spans = [max(margin, 2.0 / counts[f"n{i}"]) for i, _ in pending]
        bounds = vals.agg(*[
            F.percentile_approx(
                f"_v{i}", F.array(F.lit(max(0.0, fr[j] - m)), F.lit(min(1.0, fr[j] + m))), ACCURACY
            ).alias(f"b{k}")
            for k, ((i, j), m) in enumerate(zip(pending, spans))
        ]).first()
        brackets = [bounds[f"b{k}"] for k in range(len(pending))]
        below = vals.agg(*[
            F.count(F.when(F.col(f"_v{i}") < F.lit(brackets[k][0]), 1)).alias(f"below{k}")
            for k, (i, _) in enumerate(pending)
        ]).first()
        inside = F.array(*[
            F.when(F.col(f"_v{i}").between(F.lit(brackets[k][0]), F.lit(brackets[k][1])),
                   F.struct(F.lit(k).alias("k"), F.col(f"_v{i}").alias("v")))
            for k, (i, _) in enumerate(pending)
        ])
        pairs = (
            vals.select(F.explode(inside).alias("p")).where(F.col("p").isNotNull())
            .groupBy(F.col("p.k").alias("k"), F.col("p.v").alias("v")).agg(F.count(F.lit(1)).alias("c"))
        )
        start = F.create_map(*[x for k in range(len(pending)) for x in (F.lit(k), F.lit(below[f"below{k}"]))])
        w = Window.partitionBy("k").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        # ``upto`` counts the values <= v, so v fills the 0-based positions [upto - c, upto).
        ranked = pairs.select("k", "v", "c", (start[F.col("k")] + F.sum("c").over(w)).alias("upto"))
        targets = []
        for k, (i, j) in enumerate(pending):
            pos = (counts[f"n{i}"] - 1) * fr[j]
            r1 = int(math.floor(pos))
            r2 = r1 if pos == r1 else min(r1 + 1, counts[f"n{i}"] - 1)
            targets.append((k, r1, r2, pos - r1))
        r1_of = F.create_map(*[x for k, r1, _, _ in targets for x in (F.lit(k), F.lit(r1))])
        r2_of = F.create_map(*[x for k, _, r2, _ in targets for x in (F.lit(k), F.lit(r2))])
        picked = ranked.groupBy("k").agg(
            F.min(F.when(F.col("upto") > r1_of[F.col("k")], F.col("v"))).alias("a"),
            F.min(F.when(F.col("upto") > r2_of[F.col("k")], F.col("v"))).alias("b"),
        )
        got = {r["k"]: (r["a"], r["b"]) for r in picked.collect()}
        missed = []
        for k, r1, r2, frac in targets:
            i, j = pending[k]
            a, b = got.get(k, (None, None))
            if a is None or b is None or below[f"below{k}"] > r1:
                missed.append((i, j))
            else:
                out[cols[i]][j] = a + (b - a) * frac
        if missed and margin >= 1.0:
            raise RuntimeError("quantile brackets did not close")
        # The last retry brackets the whole range, which always holds every position.
        pending, margin = missed, min(margin * 10, 1.0)
    return out
