"""Profiles, distributions, exact order statistics and ROC measures on small cases."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from riskframe.operators import quantiles
from riskframe.operators.distributions import density_by_class, histogram_by_class
from riskframe.operators.profile import band_counts, describe_numeric, running_band_totals


def test_describe_quartiles_are_interpolated(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,), (float("nan"),)], "x double")
    row = describe_numeric(df, ["x"]).collect()[0]
    assert row["count"] == 4 and row["mean"] == 4.0
    assert row["std"] == pytest.approx(4.082483, abs=1e-6)
    assert (row["q25"], row["q50"], row["q75"]) == (1.75, 2.5, 4.75)


def test_exact_ranks_match_sorting_when_refinement_is_forced(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "WINDOW_LIMIT", 50)
    monkeypatch.setattr(quantiles, "GRID", 4)
    rng = random.Random(7)
    values = [rng.choice([rng.gauss(0, 1), rng.expovariate(0.001), 5.0]) for _ in range(3000)]
    values += [float("inf"), float("-inf"), float("nan")]
    df = spark.createDataFrame([("a", v) for v in values] + [("b", 1.0), (None, 2.0), (None, 3.0)], "g string, v double")
    ranks = {0, 1, 17, 1500, 2999, 3001}
    found = quantiles.exact_ranks(df, ["g"], "v", {("a",): ranks, ("b",): {0}, (None,): {1}})
    ordered = sorted(v for v in values if not math.isnan(v))
    assert found[("a",)] == {r: ordered[r] for r in ranks}
    assert found[("b",)] == {0: 1.0}
    assert found[(None,)] == {1: 3.0}


def test_histogram_uses_freedman_diaconis_bins(spark):
    df = spark.createDataFrame([(0, 1.0), (0, 2.0), (0, 3.0), (0, 10.0)], "TARGET int, AMT_CREDIT double")
    rows = histogram_by_class(df, ["AMT_CREDIT"], "TARGET").orderBy("bin").collect()
    assert [r["n"] for r in rows] == [3, 0, 1]
    assert [r["bin_lo"] for r in rows] == [1.0, 4.0, 7.0] and rows[-1]["bin_hi"] == 10.0
    assert sum(r["density"] * 3.0 for r in rows) == pytest.approx(1.0)


def test_density_matches_direct_kernel_sum(spark):
    xs = [1.0, 2.0, 3.0, 10.0]
    df = spark.createDataFrame([(1, x) for x in xs], "TARGET int, AMT_CREDIT double")
    rows = density_by_class(df, ["AMT_CREDIT"], "TARGET").collect()
    assert len(rows) == 100
    h = float(np.std(xs, ddof=1)) * len(xs) ** -0.2
    for r in rows[:5]:
        expected = sum(math.exp(-0.5 * ((r["x"] - x) / h) ** 2) for x in xs) / math.sqrt(2 * math.pi) / (4 * h)
        assert r["density"] == pytest.approx(expected, rel=1e-12)
    at_two = sum(math.exp(-0.5 * ((2 - x) / h) ** 2) for x in xs) / math.sqrt(2 * math.pi) / (4 * h)
    assert at_two == pytest.approx(0.094565, abs=1e-6)


def test_enquiry_bands_and_running_totals(spark):
    vals = [0.0, 1.0, 2.0, 6.0, 49.0, 50.0, None]
    df = spark.createDataFrame([(0, v) for v in vals], "TARGET int, y double")
    bands = band_counts(df, "TARGET", "y", [2, 4, 6, 50], ["0-2", "2-4", "4-6", "6+"], [0, 1])
    got = {(r["TARGET"], r["band"]): r["n"] for r in bands.collect()}
    assert [got[(0, b)] for b in ["0-2", "2-4", "4-6", "6+"]] == [2, 1, 0, 2]
    assert [got[(1, b)] for b in ["0-2", "2-4", "4-6", "6+"]] == [0, 0, 0, 0]
    totals = {(r["TARGET"], r["bound"]): r["total"] for r in running_band_totals(bands, "TARGET", [2, 4, 6, 50]).collect()}
    assert [totals[(0, b)] for b in [2, 4, 6, 50]] == [2, 3, 3, 5]
