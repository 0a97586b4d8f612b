"""Repayment behaviour, drift between tables and the approval table on hand-worked rows, all made up for the tests."""

from __future__ import annotations

import pytest

from riskframe.operators.drift import column_drift
from riskframe.operators.repayment import repayment_behaviour
from riskframe.sources.tables import INSTALLMENTS_PAYMENTS_COLUMNS


def test_instalment_paid_in_parts_is_late_by_its_last_payment(spark):
    schema = ", ".join(f"{c} {t}" for c, t in INSTALLMENTS_PAYMENTS_COLUMNS)
    payments = spark.createDataFrame([
        (7, 1, 1.0, 1, -30.0, -31.0, 100.0, 60.0),
        (7, 1, 1.0, 1, -30.0, -28.0, 100.0, 40.0),
        (7, 1, 1.0, 1, -30.0, -28.0, 100.0, 40.0),
        (7, 2, None, 1, -5.0, None, 10.0, None),
        (7, None, 1.0, 1, -5.0, -5.0, 10.0, 10.0),
    ], schema)
    applicants = spark.createDataFrame([(1,), (2,), (3,)], "SK_ID_CURR long")
    rows = sorted(tuple(r) for r in repayment_behaviour(applicants, payments).collect())
    assert rows == [(1, 1, 1, 0, 2.0, 100.0, 100.0), (2, 1, 0, 1, None, 10.0, 0.0), (3, 0, 0, 0, None, 0.0, 0.0)]


def test_drift_of_numbers_text_and_missing_values(spark):
    train = spark.createDataFrame([(1.0, "a", None), (2.0, "a", 1.0), (3.0, "b", 1.0), (4.0, None, 1.0)], "n double, t string, gone double")
    test = spark.createDataFrame([(3.0, "b", None), (4.0, "b", None)], "n double, t string, gone double")
    found = {r[0]: tuple(r)[1:] for r in column_drift(train, test).collect()}
    assert found["n"] == (0.0, 0.0, 0.5)
    assert found["t"] == (0.25, 0.0, pytest.approx(2 / 3))
    assert found["gone"] == (0.25, 1.0, None)
