"""Making the feature tables numeric for the models.

Training: single-valued columns are dropped and every text column is
replaced by its integer code.  Test: the training predictors are selected
by name (so both sides always have the same layout) and the text columns
are coded from the test table's own values.  SK_ID_CURR stays a predictor.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskframe.operators.encoding import CategoryEncoder, CategoryEncoderModel, category_code_table, text_columns
from riskframe.operators.selection import ColumnSelectModel, ConstantColumnFilter
from riskframe.sources.tables import LABEL


@dataclass
class PreparedTrain:
    table: DataFrame
    predictors: list[str]
    constant: ColumnSelectModel
    encoder: CategoryEncoderModel

    @property
    def reduced_columns(self) -> list[str]:
        return self.constant.getColumns()


def drop_single_valued(feature_train: DataFrame) -> ColumnSelectModel:
    return ConstantColumnFilter().fit(feature_train)


def predictors_of(columns: list[str]) -> list[str]:
    """All columns except the label, in table order."""
    return [c for c in columns if c != LABEL]


def prepare_train(feature_train: DataFrame) -> PreparedTrain:
    constant = drop_single_valued(feature_train)
    reduced = constant.transform(feature_train)
    encoder = CategoryEncoder().fit(reduced)
    return PreparedTrain(
        table=encoder.transform(reduced),
        predictors=predictors_of(reduced.columns),
        constant=constant,
        encoder=encoder,
    )


def prepare_test(feature_test: DataFrame, predictors: list[str]) -> DataFrame:
    """The training predictors of the test table, text coded from the test table's own values."""
    reduced = feature_test.select(*predictors)
    return CategoryEncoder().fit(reduced).transform(reduced)


def category_codes(feature_train: DataFrame) -> DataFrame:
    """The code list of each text column left after single-valued columns are dropped."""
    reduced = drop_single_valued(feature_train).transform(feature_train)
    return category_code_table(reduced, text_columns(reduced))
