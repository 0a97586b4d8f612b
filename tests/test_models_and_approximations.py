"""Models find the signal on held-out rows; approximate queries stay within their promised error."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F
from riskframe.plans import profile_reports


def test_approximate_density_is_within_tolerance(spark, small_folder):
    exact = {(r[0], r[1], r[2]): (r[3], r[4]) for r in profile_reports.density_by_class(spark, small_folder).collect()}
    approx = {(r[0], r[1], r[2]): (r[3], r[4]) for r in profile_reports.density_by_class_approx(spark, small_folder).collect()}
    assert exact.keys() == approx.keys()
    peak = {}
    for (c, t, _), (_, d) in exact.items():
        peak[(c, t)] = max(peak.get((c, t), 0.0), d)
    for key, (x, d) in exact.items():
        ax, ad = approx[key]
        assert ax == pytest.approx(x, rel=1e-12)
        assert abs(ad - d) <= max(0.01 * d, 0.001 * peak[key[:2]])


def test_approximate_distinct_counts_are_within_five_percent(spark, small_folder):
    exact = dict(profile_reports.distinct_counts(spark, small_folder).collect())
    approx = dict(profile_reports.distinct_counts_approx(spark, small_folder).collect())
    for column, n in exact.items():
        if n <= 1:
            assert approx[column] == n
        else:
            assert abs(approx[column] - n) <= 0.05 * n


def test_approximate_quartiles_are_values_near_the_exact_position(spark, small_folder):
    rows = {r["Features"]: r for r in profile_reports.describe_numeric_approx(spark, small_folder).collect()}
    exact = {r["Features"]: r for r in profile_reports.describe_numeric(spark, small_folder).collect()}
    train = spark.read.parquet(f"{small_folder}/application_train.parquet")
    for column, row in rows.items():
        for k in ("count", "min", "max"):
            assert row[k] == exact[column][k]
        if row["count"] == 0:
            continue
        values = sorted(
            v for (v,) in train.select(F.col(column).cast("double")).collect() if v is not None and v == v
        )
        n = len(values)
        for p, q in ((0.25, row["q25"]), (0.5, row["q50"]), (0.75, row["q75"])):
            positions = [i for i, v in enumerate(values) if v == q]
            assert positions, f"{column} q{p} is not one of the values"
            target = p * (n - 1)
            assert min(abs(i - target) for i in positions) <= max(1.0, 0.01 * n)
