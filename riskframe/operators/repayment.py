"""How reliably applicants repaid the instalments of earlier loans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.sources.tables import KEY

INSTALMENT = [KEY, "SK_ID_PREV", "NUM_INSTALMENT_VERSION", "NUM_INSTALMENT_NUMBER", "DAYS_INSTALMENT", "AMT_INSTALMENT"]


def repayment_behaviour(applicants: DataFrame, payments: DataFrame) -> DataFrame:
    """Late and missed instalments, longest delay in days, and amounts due and paid per applicant.

    Several payments can settle one instalment, which counts as paid on the day of the last one.  A payment
    row that was sent twice counts once.  Applicants without payments get zeros and no delay.
    """
    instalments = payments.where(F.col(KEY).isNotNull()).distinct().groupBy(*INSTALMENT).agg(
        F.max("DAYS_ENTRY_PAYMENT").alias("paid_day"), F.sum("AMT_PAYMENT").alias("paid")
    )
    delay = F.col("paid_day") - F.col("DAYS_INSTALMENT")
    behaviour = instalments.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("instalments"),
        F.count_if(delay > 0).alias("late_instalments"),
        F.count_if(F.col("paid_day").isNull()).alias("missed_instalments"),
        F.max(delay).alias("max_delay"),
        F.sum("AMT_INSTALMENT").alias("amount_due"),
        F.sum("paid").alias("amount_paid"),
    )
    zeros = {c: 0 for c in behaviour.columns if c not in (KEY, "max_delay")}
    return applicants.select(KEY).distinct().join(behaviour, KEY, "left").fillna(zeros)
