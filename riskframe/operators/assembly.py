"""From a prepared table to the models' input: gap filling and the feature vector.

Spark's tree learners reject NaN and infinity, so every predictor gets a
fitted fill before it is assembled:

* strategy "low" (boosted trees): gaps go strictly below the column's
  smallest finite training value, -infinity just above the gaps, and
  +infinity above the largest value, so the trees can still isolate them;
* strategy "mean" (random forest): gaps and infinities take the mean of the
  column's finite values, or 0 when it has none.

Fitting is one aggregate over the table; only one number per column and
fill reaches the driver.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.columns import is_finite
from riskframe.operators.reshape import rows_from_structs

INF = float("inf")


class _AssemblerParams(Params):
    labelCol = Param(Params._dummy(), "labelCol", "label column, not a predictor", typeConverter=TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "feature vector column", typeConverter=TypeConverters.toString)
    strategy = Param(Params._dummy(), "strategy", "'low' or 'mean'", typeConverter=TypeConverters.toString)
    predictors = Param(Params._dummy(), "predictors", "predictor columns in order",
                       typeConverter=TypeConverters.toListString)

    def __init__(self):
        super().__init__()
        self._setDefault(labelCol="TARGET", outputCol="features", strategy="low", predictors=[])


def finite_value(c: str) -> Column:
    x = F.col(c).cast("double")
    return F.when(is_finite(x), x)


def fill_values(df: DataFrame, predictors: list[str], strategy: str) -> tuple[list[float], list[float], list[float]]:
    """Per predictor: the value for gaps, for -infinity and for +infinity."""
    aggs = []
    for i, c in enumerate(predictors):
        v = finite_value(c)
        aggs += [F.min(v).alias(f"_lo{i}"), F.max(v).alias(f"_hi{i}"), F.avg(v).alias(f"_mean{i}")]
    row = df.agg(*aggs).collect()[0] if aggs else {}
    gaps, neg, pos = [], [], []
    for i, _ in enumerate(predictors):
        lo, hi, mean = row[f"_lo{i}"], row[f"_hi{i}"], row[f"_mean{i}"]
        if strategy == "mean":
            m = 0.0 if mean is None else float(mean)
            gaps.append(m), neg.append(m), pos.append(m)
        else:
            lo = 0.0 if lo is None else float(lo)
            hi = lo if hi is None else float(hi)
            step = max(1.0, hi - lo)
            gaps.append(lo - 2 * step), neg.append(lo - step), pos.append(hi + step)
    return gaps, neg, pos


class PredictorAssemblerModel(Model, _AssemblerParams, DefaultParamsReadable, DefaultParamsWritable):
    gapFill = Param(Params._dummy(), "gapFill", "fill for NULL and NaN", typeConverter=TypeConverters.toListFloat)
    negFill = Param(Params._dummy(), "negFill", "fill for -infinity", typeConverter=TypeConverters.toListFloat)
    posFill = Param(Params._dummy(), "posFill", "fill for +infinity", typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, labelCol="TARGET", outputCol="features", strategy="low", predictors=None,
                 gapFill=None, negFill=None, posFill=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def filled_columns(self) -> dict[str, Column]:
        gaps, neg, pos = (self.getOrDefault(p) for p in (self.gapFill, self.negFill, self.posFill))
        out = {}
        for c, g, n, p in zip(self.getOrDefault(self.predictors), gaps, neg, pos):
            x = F.col(c).cast("double")
            out[c] = (
                F.when(x.isNull() | F.isnan(x), F.lit(g))
                .when(x == F.lit(-INF), F.lit(n))
                .when(x == F.lit(INF), F.lit(p))
                .otherwise(x)
            )
        return out

    def fill(self, dataset: DataFrame) -> DataFrame:
        """The table with every predictor filled, as DOUBLE, other columns unchanged."""
        return dataset.withColumns(self.filled_columns())

    def _transform(self, dataset: DataFrame) -> DataFrame:
        predictors = self.getOrDefault(self.predictors)
        tmp = {f"_p{i}": e for i, e in enumerate(self.filled_columns().values())}
        staged = dataset.withColumns(tmp)
        label = self.getOrDefault(self.labelCol)
        if label in dataset.columns:
            staged = staged.withColumn("label", F.col(label).cast("double"))
        out = VectorAssembler(inputCols=list(tmp), outputCol=self.getOrDefault(self.outputCol)).transform(staged)
        return out.drop(*tmp) if predictors else out


class PredictorAssembler(Estimator, _AssemblerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fits gap fills for all columns except the label and key-less extras, then assembles them."""

    exclude = Param(Params._dummy(), "exclude", "columns that are not predictors besides the label",
                    typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, labelCol="TARGET", outputCol="features", strategy="low", exclude=None):
        super().__init__()
        self._setDefault(exclude=[])
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> PredictorAssemblerModel:
        skip = {self.getOrDefault(self.labelCol), *self.getOrDefault(self.exclude)}
        predictors = [c for c in dataset.columns if c not in skip]
        strategy = self.getOrDefault(self.strategy)
        gaps, neg, pos = fill_values(dataset, predictors, strategy)
        return PredictorAssemblerModel(
            labelCol=self.getOrDefault(self.labelCol), outputCol=self.getOrDefault(self.outputCol),
            strategy=strategy, predictors=predictors, gapFill=gaps, negFill=neg, posFill=pos,
        )


def column_means(df: DataFrame, predictors: list[str]) -> DataFrame:
    """(column, mean) over finite values of each predictor; NULL when a column has none."""
    wide = df.agg(*[F.avg(finite_value(c)).alias(f"_m{i}") for i, c in enumerate(predictors)])
    return rows_from_structs(
        wide, [F.struct(F.lit(c).alias("column"), F.col(f"_m{i}").alias("mean")) for i, c in enumerate(predictors)]
    )


def training_matrix(df: DataFrame, predictors: list[str], key: str, label: str) -> DataFrame:
    """key, features (DOUBLE array in predictor order, gaps as NaN, infinity kept) and label as DOUBLE."""
    values = [F.coalesce(F.col(c).cast("double"), F.lit(float("nan"))) for c in predictors]
    return df.select(F.col(key), F.array(*values).alias("features"), F.col(label).cast("double").alias("label"))
