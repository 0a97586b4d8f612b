"""Saved models score new applications on their own; two models are compared on one holdout."""

from __future__ import annotations

import math
import tempfile

import pytest

from riskframe.operators.assembly import PredictorAssembler, column_means


def auc(rows, score):
    """The share of (unpaid, repaid) pairs in the right order, ties counting half."""
    unpaid, repaid = ([r[score] for r in rows if r["TARGET"] == label] for label in (1, 0))
    return sum((u > r) + (u == r) / 2 for u in unpaid for r in repaid) / len(unpaid) / len(repaid)


def test_gaps_take_the_mean_of_finite_values(spark):
    nan, inf = float("nan"), float("inf")
    df = spark.createDataFrame([(1.0, nan, 0), (3.0, None, 1), (None, inf, 0), (-inf, nan, 1)], "a double, b double, TARGET int")
    assert dict(column_means(df, ["a", "b"]).collect()) == {"a": 2.0, "b": None}
    filled = PredictorAssembler(strategy="mean").fit(df).fill(df).select("a", "b").collect()
    assert [tuple(r) for r in filled] == [(1.0, 0.0), (3.0, 0.0), (2.0, 0.0), (2.0, 0.0)]
