"""Scalar features and history rollups on small hand-made rows, odd values included."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from riskframe.functions.columns import greater_flag, ratio
from riskframe.operators.rollups import (
    BUREAU_ROLLUP,
    CREDIT_CARD_ROLLUP,
    POS_CASH_ROLLUP,
    history_features,
)

NAN = float("nan")


def test_ratio_follows_floating_point_division(spark):
    rows = [(6.0, 3.0), (1.0, 0.0), (-1.0, 0.0), (0.0, 0.0), (None, 2.0), (NAN, 1.0), (1.0, NAN)]
    df = spark.createDataFrame(rows, "a double, b double")
    got = [r[0] for r in df.select(ratio(F.col("a"), F.col("b"))).collect()]
    assert got[0] == 2.0
    assert got[1] == math.inf and got[2] == -math.inf
    assert got[3:] == [None, None, None, None]


def test_income_flag_treats_gaps_as_false(spark):
    df = spark.createDataFrame([(2.0, 1.0), (1.0, 1.0), (None, 1.0), (NAN, 1.0)], "i double, c double")
    assert [r[0] for r in df.select(greater_flag(F.col("i"), F.col("c"))).collect()] == [1, 0, 0, 0]


def test_bureau_rollup_counts_exact_status_and_fills_zero(spark):
    apps = spark.createDataFrame([(1,), (2,), (3,)], "SK_ID_CURR bigint")
    bureau = spark.createDataFrame(
        [
            (1, 10, "Active", 100.0, None, -5.0),
            (1, 10, "Active", 100.0, None, -5.0),  # a row sent twice counts twice
            (1, 11, "active", 50.0, NAN, None),
            (1, 12, "Active ", None, None, None),
            (2, 20, None, 7.0, 3.0, 1.0),
            (None, 30, "Active", 1.0, 1.0, 1.0),  # no applicant: ignored
            (99, 40, "Active", 1.0, 1.0, 1.0),  # unknown applicant: ignored
        ],
        "SK_ID_CURR bigint, SK_ID_BUREAU bigint, CREDIT_ACTIVE string, AMT_CREDIT_SUM double, "
        "AMT_CREDIT_SUM_DEBT double, AMT_CREDIT_SUM_LIMIT double",
    ).withColumn("AMT_CREDIT_SUM_DEBT", F.nanvl("AMT_CREDIT_SUM_DEBT", F.lit(None).cast("double")))
    got = {r[0]: tuple(r[1:]) for r in history_features(apps, bureau, BUREAU_ROLLUP).collect()}
    assert got[1] == (2, 250.0, 0.0, -10.0, 4)
    assert got[2] == (0, 7.0, 3.0, 1.0, 1)
    assert got[3] == (0, 0.0, 0.0, 0.0, 0)


def test_pos_rollup_counts_months_not_loans(spark):
    apps = spark.createDataFrame([(1,), (2,)], "SK_ID_CURR bigint")
    pos = spark.createDataFrame(
        [(1, 5, "Active", 12.0, 6.0), (1, 5, "Active", 12.0, None), (1, 5, "Completed", None, 4.0)],
        "SK_ID_CURR bigint, SK_ID_PREV bigint, NAME_CONTRACT_STATUS string, CNT_INSTALMENT double, "
        "CNT_INSTALMENT_FUTURE double",
    )
    got = {r[0]: tuple(r[1:]) for r in history_features(apps, pos, POS_CASH_ROLLUP).collect()}
    assert got[1] == (3, 2, 12.0, 5.0)
    assert got[2] == (0, 0, 0.0, 0.0)


def test_card_rollup_keeps_null_without_rows(spark):
    apps = spark.createDataFrame([(1,), (2,)], "SK_ID_CURR bigint")
    card = spark.createDataFrame(
        [(1, 7, "Active", None, 1000.0, None, 3)],
        "SK_ID_CURR bigint, SK_ID_PREV bigint, NAME_CONTRACT_STATUS string, AMT_BALANCE double, "
        "AMT_CREDIT_LIMIT_ACTUAL double, AMT_DRAWINGS_CURRENT double, CNT_DRAWINGS_CURRENT bigint",
    )
    got = {r[0]: tuple(r[1:]) for r in history_features(apps, card, CREDIT_CARD_ROLLUP).collect()}
    assert got[1] == (1, 1, 0.0, 1000.0, 0.0, 3)
    assert got[2] == (None,) * 6
