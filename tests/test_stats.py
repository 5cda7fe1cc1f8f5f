"""Exact quantiles against numpy on invented values with nulls, ties and one hot value."""

import random

import numpy as np
import pytest

from orderlens.operators.stats import exact_quantiles, mean_median_count

FRACTIONS = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]


@pytest.fixture(scope="module")
def values():
    rng = random.Random(7)
    rows = []
    for _ in range(30001):
        ints = float(rng.randint(0, 40)) if rng.random() < 0.9 else None
        hot = 7.0 if rng.random() < 0.35 else rng.uniform(-5, 5)
        rows.append((ints, rng.gauss(0, 1), hot))
    return rows


def test_exact_quantiles_match_numpy(spark, values):
    df = spark.createDataFrame(values, "ints double, normal double, hot double").repartition(7)
    got = exact_quantiles(df, ["ints", "normal", "hot"], FRACTIONS)
    for idx, name in enumerate(["ints", "normal", "hot"]):
        x = np.array([r[idx] for r in values if r[idx] is not None])
        assert got[name] == pytest.approx(list(np.quantile(x, FRACTIONS)), abs=1e-12)


def test_exact_quantiles_small_and_empty(spark):
    df = spark.createDataFrame([(3.0,), (None,), (1.0,)], "x double")
    assert exact_quantiles(df, ["x"], [0.0, 0.5, 1.0]) == {"x": [1.0, 2.0, 3.0]}
    assert exact_quantiles(df.where("false"), ["x"], [0.5]) == {"x": [None]}


def test_mean_median_count_matches_numpy(spark):
    rng = random.Random(11)
    rows = []
    for _ in range(20000):
        rows.append(("hot", 0.0 if rng.random() < 0.6 else rng.uniform(0, 10)))
    rows += [("even", float(v)) for v in (4, 1, 3, 2)]
    rows += [("one", 5.0), (None, 2.0), (None, 8.0), (None, 9.0), ("even", None)]
    rows += [("wide", rng.gauss(100, 30)) for _ in range(7001)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = {r.g: (r.mean, r.median, r["count"]) for r in mean_median_count(df, ["g"], "v").collect()}
    for key in ("hot", "even", "one", None, "wide"):
        x = np.array([v for k, v in rows if k == key and v is not None])
        assert got[key] == pytest.approx((x.mean(), float(np.median(x)), len(x)), abs=1e-9)
