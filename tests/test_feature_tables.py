"""Laws that tie the feature tables, their reports and the splits together on the real tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from riskframe.operators.rollups import ROLLUP_COLUMNS
from riskframe.plans import feature_reports
from riskframe.plans.features import LendingTables, build_feature_tables, unpruned_train_features
from tests.conftest import assert_same_rows


def test_shared_rollup_equals_the_training_columns(spark, small_folder):
    tables = LendingTables.read(spark, small_folder)
    shared = feature_reports.applicant_history_rollup(spark, small_folder).where("is_train").drop("is_train")
    direct = unpruned_train_features(tables).select("SK_ID_CURR", *ROLLUP_COLUMNS)
    assert_same_rows([tuple(r) for r in shared.collect()], [tuple(r) for r in direct.collect()])
    keys = shared.count() + feature_reports.applicant_history_rollup(spark, small_folder).where(~F.col("is_train")).count()
    assert keys == tables.train.count() + tables.test.count()


def test_test_table_has_the_kept_columns_without_the_label(spark, small_folder):
    features = build_feature_tables(LendingTables.read(spark, small_folder))
    assert features.test.columns == [c for c in features.train.columns if c != "TARGET"]
    assert features.train.count() == LendingTables.read(spark, small_folder).train.count()
    dropped = {r["column"] for r in feature_reports.dropped_columns_query(spark, small_folder).collect()}
    assert dropped.isdisjoint(features.train.columns)
    assert len(features.train.columns) + len(dropped) == 44 + 27


def test_holdout_and_folds_on_the_training_table(spark, small_folder):
    holdout = feature_reports.stratified_holdout_query(spark, small_folder)
    n = holdout.count()
    counts = {(r["TARGET"], r["holdout"]): r["n"] for r in holdout.groupBy("TARGET", "holdout").agg(F.count("*").alias("n")).collect()}
    total = math.ceil(0.2 * n)
    assert sum(v for (_, h), v in counts.items() if h) == total
    for label in {t for t, _ in counts}:
        c = counts.get((label, True), 0) + counts.get((label, False), 0)
        assert counts.get((label, True), 0) in (math.floor(c * total / n), math.ceil(c * total / n))
    folds = feature_reports.stratified_folds_query(spark, small_folder)
    per = folds.groupBy("TARGET", "fold").agg(F.count("*").alias("n")).collect()
    sizes = {}
    for r in per:
        sizes.setdefault(r["TARGET"], []).append(r["n"])
    for label, ns in sizes.items():
        c = sum(ns)
        assert all(x in (c // 5, -(-c // 5)) for x in ns)


def test_predictors_exclude_label_and_single_valued_columns(spark, small_folder):
    report = {r["column"]: r["dropped"] for r in feature_reports.constant_column_report_query(spark, small_folder).collect()}
    predictors = [r["column"] for r in feature_reports.predictor_list(spark, small_folder).orderBy("position").collect()]
    assert "TARGET" not in predictors and predictors[0] == "SK_ID_CURR"
    assert all(not report[c] for c in predictors)
    assert report["FLAG_MOBIL"] is True and "FLAG_MOBIL" not in predictors
    matrix = feature_reports.training_matrix_query(spark, small_folder).limit(3).collect()
    assert all(len(r["features"]) == len(predictors) for r in matrix)


def test_feature_plan_has_one_aggregation_per_history_and_no_python(spark, small_folder):
    plan = unpruned_train_features(LendingTables.read(spark, small_folder))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("HashAggregate(keys=[SK_ID_CURR") == 10  # partial and final for each of five histories
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("FileScan parquet") == 6
