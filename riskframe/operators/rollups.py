"""History rollups: one row per applicant from each history table.

Each history table becomes one grouped aggregation by SK_ID_CURR and is then
left-joined to the applications, so the application row count never changes.
The aggregates are all algebraic (count, count_if, sum, avg), so Spark runs a
partial aggregation before the shuffle: an applicant holding a third of a
table's rows costs one buffer per map task, not one giant group, and needs no
salting.  The five aggregations come out hash-partitioned on SK_ID_CURR, so
the joins that follow reuse that partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.columns import count_equal, count_present, mean, total
from riskframe.sources.tables import KEY


@dataclass(frozen=True)
class HistoryRollup:
    """How one history table turns into per-applicant columns.

    `outputs` maps each output column to an aggregate and its type, in output
    order.  `fill` is the value an applicant without any history row gets
    (None keeps NULL).
    """

    table: str
    outputs: list[tuple[str, Callable[[], Column], str]] = field(default_factory=list)
    fill: float | None = 0

    @property
    def columns(self) -> list[str]:
        return [name for name, _, _ in self.outputs]


BUREAU_ROLLUP = HistoryRollup(
    table="bureau",
    outputs=[
        ("NUMBER_OF_ACTIVE_CREDIT_BUREAU", lambda: count_equal(F.col("CREDIT_ACTIVE"), "Active"), "bigint"),
        ("TOTAL_CUSTOMER_CREDIT_BUREAU", lambda: total(F.col("AMT_CREDIT_SUM")), "double"),
        ("TOTAL_CUSTOMER_DEBT_BUREAU", lambda: total(F.col("AMT_CREDIT_SUM_DEBT")), "double"),
        ("TOTAL_CUSTOMER_LIMIT_BUREAU", lambda: total(F.col("AMT_CREDIT_SUM_LIMIT")), "double"),
        ("NUMBER_OF_PREVIOUS_CREDIT_BUREAU", lambda: count_present(F.col("SK_ID_BUREAU")), "bigint"),
    ],
)

POS_CASH_ROLLUP = HistoryRollup(
    table="pos_cash_balance",
    outputs=[
        ("NUMBER_OF_PREVIOUS_CREDIT_CASH", lambda: count_present(F.col("SK_ID_PREV")), "bigint"),
        ("NUMBER_OF_ACTIVE_CONTRACT_CASH", lambda: count_equal(F.col("NAME_CONTRACT_STATUS"), "Active"), "bigint"),
        ("AVG_OF_INSTALLMENTS_CASH", lambda: mean(F.col("CNT_INSTALMENT")), "double"),
        ("AVG_OF_INSTALLMENTS_LEFT_CASH", lambda: mean(F.col("CNT_INSTALMENT_FUTURE")), "double"),
    ],
)

# Card columns stay NULL for applicants without a card: the pruning rule then
# sees how many applicants have no card at all.
CREDIT_CARD_ROLLUP = HistoryRollup(
    table="credit_card_balance",
    outputs=[
        ("NUMBER_OF_ACTIVE_CONTRACT_CARD", lambda: count_equal(F.col("NAME_CONTRACT_STATUS"), "Active"), "bigint"),
        ("NUMBER_OF_PREVIOUS_CARD", lambda: count_present(F.col("SK_ID_PREV")), "bigint"),
        ("TOTAL_AMOUNT_BALANCE_CARD", lambda: total(F.col("AMT_BALANCE")), "double"),
        ("TOTAL_LIMIT_CARD", lambda: total(F.col("AMT_CREDIT_LIMIT_ACTUAL")), "double"),
        ("TOTAL_DRAVINGS_CARD", lambda: total(F.col("AMT_DRAWINGS_CURRENT")), "double"),
        ("COUNT_OF_DRAVINGS_CARD", lambda: total(F.col("CNT_DRAWINGS_CURRENT"), "bigint"), "bigint"),
    ],
    fill=None,
)

PREVIOUS_APPLICATION_ROLLUP = HistoryRollup(
    table="previous_application",
    outputs=[
        ("COUNT_OF_APPROVED_APPLS", lambda: count_equal(F.col("NAME_CONTRACT_STATUS"), "Approved"), "bigint"),
        ("NUMBER_OF_PREVIOUS_APPLS", lambda: count_present(F.col("SK_ID_PREV")), "bigint"),
        ("TOTAL_ANNUITY_APPLS", lambda: total(F.col("AMT_ANNUITY")), "double"),
        ("TOTAL_APPLS", lambda: total(F.col("AMT_APPLICATION")), "double"),
        ("TOTAL_CREDIT_APPLS", lambda: total(F.col("AMT_CREDIT")), "double"),
    ],
)

INSTALLMENT_ROLLUP = HistoryRollup(
    table="installments_payments",
    outputs=[
        ("AVERAGE_OF_INSTALLMENT_PAYMENT", lambda: mean(F.col("NUM_INSTALMENT_NUMBER")), "double"),
    ],
)

# The five rollups in the order their columns are appended to the applications.
HISTORY_ROLLUPS: list[HistoryRollup] = [
    BUREAU_ROLLUP,
    POS_CASH_ROLLUP,
    CREDIT_CARD_ROLLUP,
    PREVIOUS_APPLICATION_ROLLUP,
    INSTALLMENT_ROLLUP,
]

ROLLUP_COLUMNS: list[str] = [c for r in HISTORY_ROLLUPS for c in r.columns]


def aggregate_history(history: DataFrame, rollup: HistoryRollup) -> DataFrame:
    """One row per SK_ID_CURR with the rollup's columns; rows without a key are skipped."""
    return (
        history.where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(*[agg().cast(dtype).alias(name) for name, agg, dtype in rollup.outputs])
    )


def fill_missing_history(df: DataFrame, rollup: HistoryRollup) -> DataFrame:
    """Give applicants without history rows the rollup's fill value."""
    if rollup.fill is None:
        return df
    return df.withColumns(
        {name: F.coalesce(F.col(name), F.lit(rollup.fill).cast(dtype)) for name, _, dtype in rollup.outputs}
    )


def attach_history(applications: DataFrame, aggregated: DataFrame, rollup: HistoryRollup) -> DataFrame:
    """Left-join one aggregated history to the applications and apply the fill."""
    return fill_missing_history(applications.join(aggregated, KEY, "left"), rollup)


def attach_all_histories(applications: DataFrame, histories: dict[str, DataFrame]) -> DataFrame:
    """Append the 21 rollup columns, in order, to a table keyed by SK_ID_CURR."""
    out = applications
    for rollup in HISTORY_ROLLUPS:
        out = attach_history(out, aggregate_history(histories[rollup.table], rollup), rollup)
    return out


def history_features(applications: DataFrame, history: DataFrame, rollup: HistoryRollup) -> DataFrame:
    """SK_ID_CURR of every application plus one rollup's columns."""
    keys = applications.select(KEY)
    return attach_history(keys, aggregate_history(history, rollup), rollup).select(KEY, *rollup.columns)


def applicant_history_rollup(train: DataFrame, test: DataFrame, histories: dict[str, DataFrame]) -> DataFrame:
    """The 21 rollup columns once per applicant of either application table.

    `is_train` tells which table the applicant came from, so both feature
    tables can reuse the one result.
    """
    keys = train.select(KEY, F.lit(True).alias("is_train")).unionByName(
        test.select(KEY, F.lit(False).alias("is_train"))
    )
    return attach_all_histories(keys, histories).select(KEY, "is_train", *ROLLUP_COLUMNS)
