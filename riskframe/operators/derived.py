"""Affordability features computed from an application's own columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.columns import greater_flag, ratio

# The six derived columns, in the order they are appended.
DERIVED_COLUMNS = [
    "INCOME_GT_CREDIT_FLAG",
    "CREDIT_INCOME_PERCENT",
    "ANNUITY_INCOME_PERCENT",
    "CREDIT_TERM",
    "DAYS_EMPLOYED_PERCENT",
    "CREDIT_PRICE_OF_GOODS_RATIO",
]


def add_derived_features(applications: DataFrame) -> DataFrame:
    """Append the income flag and five plain ratios (never scaled by 100).

    DAYS_EMPLOYED is used as stored: the placeholder for people without a job
    gives a negative ratio, and the feature keeps it.
    """
    c = F.col
    return applications.withColumns(
        {
            "INCOME_GT_CREDIT_FLAG": greater_flag(c("AMT_INCOME_TOTAL"), c("AMT_CREDIT")),
            "CREDIT_INCOME_PERCENT": ratio(c("AMT_CREDIT"), c("AMT_INCOME_TOTAL")),
            "ANNUITY_INCOME_PERCENT": ratio(c("AMT_ANNUITY"), c("AMT_INCOME_TOTAL")),
            "CREDIT_TERM": ratio(c("AMT_CREDIT"), c("AMT_ANNUITY")),
            "DAYS_EMPLOYED_PERCENT": ratio(c("DAYS_EMPLOYED"), c("DAYS_BIRTH")),
            "CREDIT_PRICE_OF_GOODS_RATIO": ratio(c("AMT_CREDIT"), c("AMT_GOODS_PRICE")),
        }
    )
