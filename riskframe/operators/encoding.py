"""Integer codes for text columns.

Each text column's distinct values, with NULL read as the text 'nan', are
sorted by Unicode code point (Spark's string order) and numbered 0, 1, 2...
So 'Z' < 'b' < 'nan' < 'z'.  Columns are not treated as categorical later:
the trees split the codes as ordered numbers.

The code lists are a DataFrame, never a driver-side dictionary, and codes
are attached with one join per text column.  A code list of at most
`BROADCAST_BYTES` of text is broadcast.  Of a larger one, only the frequent values are, missing text
among them if it is; all other rows find their codes in a shuffle join, which rows that have one already pass
spread over all tasks.  So no value's rows meet in one task.  The fitted model saves its code table
as Parquet next to its metadata, so it can travel inside a saved pipeline.
"""

from __future__ import annotations

import os

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.session import stored

MISSING_TEXT = "nan"
BROADCAST_BYTES = 32_000_000
FREQUENT = 1000  # a value is frequent if it has at least one in so many rows, so a column has no more frequent values than this
RANK_SLICE = 1_000_000


def text_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def category_code_table(df: DataFrame, columns: list[str], values_per_task: int = RANK_SLICE) -> DataFrame:
    """(column, value, code): every distinct value of each text column with its code.

    Codes are ranks among a column's distinct values.  The values are
    range-partitioned, each slice is ranked on its own, and the slice sizes
    (one row per column and slice) give the offsets; no task ever holds more
    than about `values_per_task` values.
    """
    return counted_code_table(df, columns, values_per_task).select("column", "value", "code")


def counted_code_table(df: DataFrame, columns: list[str], values_per_task: int = RANK_SLICE) -> DataFrame:
    """The code table with `rows`, the number of rows that hold each value."""
    if not columns:
        return df.sparkSession.createDataFrame([], "column string, value string, code bigint, rows bigint")
    entries = [
        F.struct(F.lit(c).alias("column"), F.coalesce(F.col(c), F.lit(MISSING_TEXT)).alias("value"))
        for c in columns
    ]
    distinct = df.select(F.inline(F.array(*entries))).groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))
    slices = max(1, -(-distinct.count() // values_per_task))
    # Range bounds come from a sample, so the slices are written once and read for both uses below.
    ranged = stored(distinct.repartitionByRange(slices, "column", "value").withColumn("_slice", F.spark_partition_id()), "category-slices")
    sizes = ranged.groupBy("column", "_slice").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("column").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    # One row per (column, slice): small, so broadcast to the values.
    offsets = sizes.select("column", "_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("column", "_slice").orderBy("value")
    return ranged.join(F.broadcast(offsets), ["column", "_slice"]).select(
        "column", "value", (F.col("_offset") + F.row_number().over(inside) - 1).cast("bigint").alias("code"), "rows"
    )


def apply_codes(df: DataFrame, codes: DataFrame, sizes: dict[str, int], long_lists: tuple[str, ...] = ()) -> DataFrame:
    """Replace each coded column by its code; a value missing from the list gets the list's size.

    `codes` holds `column`, `value`, `code` and `frequent`.  The lists of columns in `long_lists` are not broadcast whole.
    """
    out = df
    order = list(df.columns)
    for c, size in sizes.items():
        if c not in order:
            continue
        lookup = codes.where(F.col("column") == c).select(F.col("value").alias("_cv"), F.col("code").alias("_cc"), "frequent")
        known = lookup.where("frequent") if c in long_lists else lookup
        out = out.withColumn("_ck", F.coalesce(F.col(c), F.lit(MISSING_TEXT))).join(
            F.broadcast(known.drop("frequent")), F.col("_ck") == F.col("_cv"), "left"
        )
        code = F.col("_cc")
        if c in long_lists:
            # As one key: of two, Spark would drop the constant one and bring the rows of a value together again.
            spread = F.when(F.col("_cc").isNull(), 0).otherwise(1 + F.pmod(F.xxhash64(*order), F.lit(1 << 20)))
            rest = lookup.where("not frequent").select(F.struct(F.lit(0).cast("bigint").alias("spread"), F.col("_cv").alias("value")).alias("_rk"), F.col("_cc").alias("_rc"))
            out = out.withColumn("_ck", F.struct(spread.cast("bigint").alias("spread"), F.col("_ck").alias("value"))).join(rest, F.col("_ck") == F.col("_rk"), "left")
            code = F.coalesce("_cc", "_rc")
        out = out.withColumn(c, F.coalesce(code, F.lit(size).cast("bigint"))).select(*order)
    return out


class CategoryEncoderModel(Model, MLReadable, MLWritable):
    """Applies fitted code lists; see `apply_codes`."""

    sizes = Param(Params._dummy(), "sizes", "number of codes of each coded column")
    longLists = Param(Params._dummy(), "longLists", "columns whose code list is too long to broadcast",
                      typeConverter=TypeConverters.toListString)

    def __init__(self, codes: DataFrame | None = None, sizes: dict[str, int] | None = None, long_lists: list[str] | None = None):
        super().__init__()
        self.codes = codes
        self._setDefault(longLists=[])
        if sizes is not None:
            self._set(sizes=dict(sizes), longLists=list(long_lists or []))

    def getSizes(self) -> dict[str, int]:
        return dict(self.getOrDefault(self.sizes))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return apply_codes(dataset, self.codes, self.getSizes(), tuple(self.getOrDefault(self.longLists)))

    def write(self) -> MLWriter:
        return _EncoderWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _EncoderReader(cls)


class _EncoderWriter(MLWriter):
    def __init__(self, instance: CategoryEncoderModel):
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.instance, path, self.sparkSession)
        self.instance.codes.write.parquet(os.path.join(path, "data"))


class _EncoderReader(MLReader):
    def __init__(self, cls):
        super().__init__()
        self.cls = cls

    def load(self, path: str) -> CategoryEncoderModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        spark: SparkSession = self.sparkSession
        model = self.cls(codes=spark.read.parquet(os.path.join(path, "data")))
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model


class CategoryEncoder(Estimator):
    """Learns the code list of every text column (or of `inputCols` when given)."""

    inputCols = Param(Params._dummy(), "inputCols", "text columns to code; all text columns when empty",
                      typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, inputCols: list[str] | None = None):
        super().__init__()
        self._setDefault(inputCols=[])
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> CategoryEncoderModel:
        columns = self.getOrDefault(self.inputCols) or text_columns(dataset)
        counted = counted_code_table(dataset, columns)
        rows = F.sum("rows").over(Window.partitionBy("column"))
        codes = stored(counted.select("column", "value", "code", (F.col("rows") * FREQUENT >= rows).alias("frequent")), "category-codes")
        # Only two numbers per column reach the driver.
        lists = codes.groupBy("column").agg(F.count(F.lit(1)), F.sum(F.octet_length("value") + 16)).collect()
        sizes = {c: n for c, n, _ in lists}
        long_lists = [c for c, _, size in lists if size > BROADCAST_BYTES]
        return CategoryEncoderModel(codes, {c: sizes.get(c, 0) for c in columns}, long_lists)
