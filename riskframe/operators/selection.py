"""Column selection learned from data: the sparse-column and single-value rules.

Both rules are `pyspark.ml` estimators.  Fitting runs one wide aggregate
(one pass, one small row to the driver: only column names come back), and
the fitted model is a plain `select`, saved with the rest of a pipeline.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.columns import is_missing
from riskframe.operators.profile import distinct_counts
from riskframe.operators.reshape import rows_from_structs
from riskframe.sources.tables import LABEL


def _missing(df: DataFrame, c: str):
    return is_missing(F.col(c), df.schema[c].dataType.simpleString())


# --- the sparse-column rule ---------------------------------------------------

def missing_counts(df: DataFrame) -> DataFrame:
    """One row: the table's row count and, per column, its NULL or NaN count (infinity is a value)."""
    return df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(_missing(df, c)).alias(f"_m{i}") for i, c in enumerate(df.columns)],
    )


def sparse_column_report(df: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Per column: row_count, null_count, null_ratio and kept (100 * nulls < threshold * rows).

    An empty table fails the query instead of keeping or dropping everything.
    """
    wide = missing_counts(df).withColumn(
        "_rows", F.when(F.col("_rows") == 0, F.raise_error(F.lit("the table has no rows"))).otherwise(F.col("_rows"))
    )
    structs = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(c).alias("column"),
            F.col("_rows").alias("row_count"),
            F.col(f"_m{i}").alias("null_count"),
            (F.col(f"_m{i}") / F.col("_rows")).alias("null_ratio"),
            (F.col(f"_m{i}") * 100 < F.col("_rows") * threshold).alias("kept"),
        )
        for i, c in enumerate(df.columns)
    ]
    return rows_from_structs(wide, structs)


def dropped_columns(df: DataFrame, threshold: float = 10.0) -> DataFrame:
    """The columns the sparse-column rule removes, with their 1-based position and how many there are."""
    report = sparse_column_report(df, threshold).where(~F.col("kept"))
    return report.select(
        "column",
        F.col("position").cast("int").alias("position"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("n_dropped"),
    )


class HasColumnList(Params):
    columns = Param(Params._dummy(), "columns", "column names, in table order", typeConverter=TypeConverters.toListString)

    def getColumns(self) -> list[str]:
        return self.getOrDefault(self.columns)


class ColumnSelectModel(Model, HasColumnList, DefaultParamsReadable, DefaultParamsWritable):
    """Keeps the fitted column list, by name and in order."""

    @keyword_only
    def __init__(self, columns: list[str] | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        # new applications have no label yet
        return dataset.select(*[c for c in self.getColumns() if c != LABEL or c in dataset.columns])


class SparseColumnFilter(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Drops columns with at least `threshold` percent missing values (NULL or NaN)."""

    threshold = Param(Params._dummy(), "threshold", "percent of missing values that drops a column",
                      typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, threshold: float = 10.0):
        super().__init__()
        self._setDefault(threshold=10.0)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> ColumnSelectModel:
        row = missing_counts(dataset).collect()[0]
        rows = row["_rows"]
        if rows == 0:
            raise ValueError("cannot decide which columns are sparse in an empty table")
        t = self.getOrDefault(self.threshold)
        kept = [c for i, c in enumerate(dataset.columns) if row[f"_m{i}"] * 100 < t * rows]
        return ColumnSelectModel(columns=kept)


# --- the single-value rule ----------------------------------------------------

def _single_valued(df: DataFrame, c: str):
    x = F.when(~_missing(df, c), F.col(c))
    return (F.count(x) > 0) & (F.min(x) == F.max(x))


def single_valued_columns(df: DataFrame, keep: tuple[str, ...] = ()) -> list[str]:
    """Columns with exactly one distinct present value, from one min/max pass.

    min = max decides the rule without counting distinct values; a column
    with only gaps has no value and stays.
    """
    candidates = [c for c in df.columns if c not in keep]
    if not candidates:
        return []
    row = df.agg(*[_single_valued(df, c).alias(f"_c{i}") for i, c in enumerate(candidates)]).collect()[0]
    return [c for i, c in enumerate(candidates) if row[f"_c{i}"]]


def constant_column_report(df: DataFrame) -> DataFrame:
    """Per column: its number of distinct present values and whether it is dropped (exactly one)."""
    counts = distinct_counts(df)
    return counts.select("_i", "column", "n_distinct", (F.col("n_distinct") == 1).alias("dropped"))


class ConstantColumnFilter(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Drops columns holding a single distinct present value; `keep` columns always stay."""

    keep = Param(Params._dummy(), "keep", "columns that are never dropped", typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, keep: list[str] | None = None):
        super().__init__()
        self._setDefault(keep=[])
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> ColumnSelectModel:
        dropped = set(single_valued_columns(dataset, tuple(self.getOrDefault(self.keep))))
        return ColumnSelectModel(columns=[c for c in dataset.columns if c not in dropped])

