"""The feature tables: applications plus derived and history columns, then pruning.

Plan shape: six projected ratios on the applications, five grouped
aggregations (one per history table, each one shuffle with map-side
combining), and five left joins on SK_ID_CURR that keep the row count.
The rollup is computed once for training and test applicants together.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators.derived import DERIVED_COLUMNS, add_derived_features
from riskframe.operators.rollups import (
    BUREAU_ROLLUP,
    CREDIT_CARD_ROLLUP,
    HISTORY_ROLLUPS,
    INSTALLMENT_ROLLUP,
    POS_CASH_ROLLUP,
    PREVIOUS_APPLICATION_ROLLUP,
    ROLLUP_COLUMNS,
    applicant_history_rollup,
    attach_all_histories,
    history_features,
)
from riskframe.operators.selection import ColumnSelectModel, SparseColumnFilter
from riskframe.session import stored
from riskframe.sources.tables import KEY, LABEL, read_table

HISTORY_TABLES = [r.table for r in HISTORY_ROLLUPS]
SPARSE_THRESHOLD = 10.0


@dataclass(frozen=True)
class LendingTables:
    """The raw tables of one lending book; applications keep columns beyond the declared ones."""

    train: DataFrame
    test: DataFrame
    histories: dict[str, DataFrame]

    @classmethod
    def read(cls, spark: SparkSession, folder: str, with_test: bool = True) -> "LendingTables":
        return cls(
            train=read_table(spark, folder, "application_train", undeclared=True),
            test=read_table(spark, folder, "application_test", undeclared=True) if with_test else None,
            histories=read_histories(spark, folder),
        )


def read_histories(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, folder, t) for t in HISTORY_TABLES}


def derived_features(train: DataFrame) -> DataFrame:
    """SK_ID_CURR and the six derived columns."""
    return add_derived_features(train).select(KEY, *DERIVED_COLUMNS)


def application_features(applications: DataFrame, histories: dict[str, DataFrame]) -> DataFrame:
    """Every application column, the 6 derived and the 21 history columns."""
    return attach_all_histories(add_derived_features(applications), histories)


def unpruned_train_features(tables: LendingTables) -> DataFrame:
    return application_features(tables.train, tables.histories)


def all_applicant_rollup(tables: LendingTables) -> DataFrame:
    return applicant_history_rollup(tables.train, tables.test, tables.histories)


def with_rollup(applications: DataFrame, rollup: DataFrame) -> DataFrame:
    """Applications plus derived columns plus the shared rollup columns."""
    return add_derived_features(applications).join(rollup.select(KEY, *ROLLUP_COLUMNS), KEY, "left")


@dataclass
class FeatureTables:
    train: DataFrame
    test: DataFrame | None
    pruning: ColumnSelectModel

    @property
    def kept(self) -> list[str]:
        return self.pruning.getColumns()


def build_feature_tables(tables: LendingTables, with_test: bool = True) -> FeatureTables:
    """Train table pruned by the 10% missing rule, and the test table with the same columns minus the label.

    The rollup is computed once for both tables.  It and the unpruned
    training table are written as Parquet: the pruning fit and every later use
    read only the columns they need instead of recomputing five aggregations,
    no executor memory stays pinned, and a lost executor costs a re-read.
    """
    if with_test and tables.test is not None:
        rollup = stored(all_applicant_rollup(tables), "applicant-histories")
        unpruned = with_rollup(tables.train, rollup)
    else:
        rollup = None
        unpruned = unpruned_train_features(tables)
    unpruned = stored(unpruned, "applicant-features")
    pruning = SparseColumnFilter(threshold=SPARSE_THRESHOLD).fit(unpruned)
    train = pruning.transform(unpruned)
    test = None
    if rollup is not None:
        test_cols = [c for c in pruning.getColumns() if c != LABEL]
        test = with_rollup(tables.test, rollup).select(*test_cols)
    return FeatureTables(train=train, test=test, pruning=pruning)


ROLLUP_BY_QUERY = {
    "bureau": BUREAU_ROLLUP,
    "pos_cash_balance": POS_CASH_ROLLUP,
    "credit_card_balance": CREDIT_CARD_ROLLUP,
    "previous_application": PREVIOUS_APPLICATION_ROLLUP,
    "installments_payments": INSTALLMENT_ROLLUP,
}


def single_history_features(tables: LendingTables, table: str) -> DataFrame:
    """One history's rollup columns for every training application."""
    return history_features(tables.train, tables.histories[table], ROLLUP_BY_QUERY[table])

