"""Stratified splits, template filling and the boosting round rules."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from riskframe.operators.sampling import stratified_folds, stratified_holdout, stratified_rank
from riskframe.operators.submission import TemplateError, attach_scores, check_template


def _labels(spark):
    rows = [(i, 1 if i % 10 == 0 else 0) for i in range(100)]
    return spark.createDataFrame(rows, "SK_ID_CURR long, TARGET int")


def test_holdout_keeps_class_shares_exactly(spark):
    out = stratified_holdout(_labels(spark), "TARGET", "SK_ID_CURR", 0.2, seed=5)
    got = {(r["TARGET"], r["holdout"]): r["n"] for r in out.groupBy("TARGET", "holdout").agg(F.count("*").alias("n")).collect()}
    assert got == {(0, True): 18, (0, False): 72, (1, True): 2, (1, False): 8}


def test_folds_are_balanced_and_independent_of_partitioning(spark):
    df = _labels(spark)
    a = stratified_folds(df, "TARGET", "SK_ID_CURR", 5, seed=5)
    b = stratified_folds(df.repartition(7), "TARGET", "SK_ID_CURR", 5, seed=5)
    assert sorted(a.collect()) == sorted(b.collect())
    counts = {(r["TARGET"], r["fold"]): r["n"] for r in a.groupBy("TARGET", "fold").agg(F.count("*").alias("n")).collect()}
    assert all(counts[(0, f)] == 18 and counts[(1, f)] == 2 for f in range(5))


def test_ranks_do_not_depend_on_the_number_of_buckets(spark):
    few, many = (stratified_rank(_labels(spark), "TARGET", "SK_ID_CURR", 5, rows_per_bucket=n)[0] for n in (1000, 7))
    assert sorted(few.collect()) == sorted(many.collect())


def test_template_is_filled_by_key(spark):
    template = spark.createDataFrame([(2, 0.5), (1, 0.5)], "SK_ID_CURR long, TARGET double")
    scores = spark.createDataFrame([(1, 0.1), (2, 0.9), (3, 0.3)], "SK_ID_CURR long, score double")
    check_template(template, scores)
    assert dict(attach_scores(template, scores).collect()) == {1: 0.1, 2: 0.9}


def test_template_with_repeated_or_unscored_keys_fails(spark):
    scores = spark.createDataFrame([(1, 0.1)], "SK_ID_CURR long, score double")
    repeated = spark.createDataFrame([(1, 0.5), (1, 0.5)], "SK_ID_CURR long, TARGET double")
    unscored = spark.createDataFrame([(1, 0.5), (4, 0.5)], "SK_ID_CURR long, TARGET double")
    with pytest.raises(TemplateError):
        check_template(repeated, scores)
    with pytest.raises(TemplateError):
        check_template(unscored, scores)
