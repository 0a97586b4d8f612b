"""Exact order statistics on values of any spread, and kernel densities without pairs that add nothing."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from riskframe.operators import distributions, quantiles


def test_ranks_are_exact_for_widely_spread_and_tied_values(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "WINDOW_LIMIT", 300)
    rng = random.Random(2)
    values = {
        "spread": [rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(20_000)],
        "tied": [float(rng.choice([0, 0, 0, 0, 1, 2, rng.random()])) for _ in range(20_000)],
        "infinite": [rng.choice([float("inf"), float("-inf"), rng.random()]) for _ in range(6_000)],
        "few": [3.0, 1.0, 2.0],
    }
    df = spark.createDataFrame([(g, v) for g, vs in values.items() for v in [*vs, None, float("nan")]], "g string, v double")
    ranks = lambda n: {0, n // 4, n // 2, n // 2 + 1, 3 * n // 4, n - 1}
    found = quantiles.exact_ranks(df, ["g"], "v", ranks)
    for group, own in values.items():
        own = sorted(own)
        assert found[(group,)] == {r: own[r] for r in ranks(len(own)) if r < len(own)}
        assert found.counts[(group,)] == len(own)


def test_a_pass_leaves_a_small_share_of_any_range(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "WINDOW_LIMIT", 3000)
    sketched = []
    sketch = quantiles.F.kll_sketch_agg_double
    monkeypatch.setattr(quantiles.F, "kll_sketch_agg_double", lambda *a: sketched.append(a) or sketch(*a))
    df = spark.range(100_000).selectExpr("1 as g", "pow(10, id / 200.0 - 250) as v")
    found = quantiles.exact_ranks(df, ["g"], "v", {(1,): [50_000]})
    assert found[(1,)][50_000] == pytest.approx(10 ** (50_000 / 200 - 250)) and len(sketched) == 1


def test_kernel_leaves_out_pairs_that_add_nothing(spark):
    values = [float(i % 100) / 100 for i in range(2000)] + [500.0]
    df = spark.createDataFrame([("a", 0, v) for v in values], "column string, TARGET int, value double")
    stats = distributions._bandwidths(df, "TARGET")
    distinct = df.groupBy("column", "TARGET", "value").agg(F.count("*").cast("double").alias("_wt"))
    pairs = distributions.kernel_pairs(distinct, stats, "TARGET", "value").count()
    assert pairs < 0.9 * distinct.count() * distributions.GRID_POINTS
    s = stats.first()
    for row in distributions._kernel_sum(distinct, stats, "TARGET", "value").collect():
        whole = sum(math.exp(-0.5 * ((row["x"] - v) / s["_h"]) ** 2) for v in values) / math.sqrt(2 * math.pi) / len(values) / s["_h"]
        assert row["density"] == pytest.approx(whole, rel=1e-9, abs=1e-300)
