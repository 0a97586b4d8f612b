"""How far two tables with the same columns differ, column by column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.columns import nan_to_null
from riskframe.operators.encoding import text_columns
from riskframe.operators.ordered import running_totals


def _long(df: DataFrame, columns: list[str], dtype: str, is_train: bool) -> DataFrame:
    value = (lambda c: nan_to_null(F.col(c).cast("double"))) if dtype == "double" else (lambda c: F.col(c).cast(dtype))
    pairs = F.inline(F.array(*(F.struct(F.lit(c).alias("column"), value(c).alias("value")) for c in columns)))
    return df.select(F.lit(is_train).alias("is_train"), pairs)


def _value_counts(train: DataFrame, test: DataFrame, columns: list[str], dtype: str) -> DataFrame:
    """Rows of either table by column and value; a missing value counts too."""
    both = _long(train, columns, dtype, True).unionByName(_long(test, columns, dtype, False))
    return both.groupBy("column", "value").agg(F.count_if("is_train").alias("train"), F.count_if(~F.col("is_train")).alias("test"))


def column_drift(train: DataFrame, test: DataFrame) -> DataFrame:
    """Missing shares and the distance between the values of `train` and `test`, for every column of `test`.

    Numbers are compared by the largest gap between their cumulative shares, text by half the sum of
    the gaps between the shares of each value.  The distance is NULL if either table has no value.
    """
    texts = text_columns(test)
    numbers = [c for c in test.columns if c not in texts]
    parts = []
    for columns, dtype in ((numbers, "double"), (texts, "string")):
        if not columns:
            continue
        counts = _value_counts(train, test, columns, dtype)
        sizes = counts.groupBy("column").agg(*[
            F.sum(F.when(F.col("value").isNull() == missing, F.col(side))).alias(f"{side}_{name}")
            for side in ("train", "test") for name, missing in (("present", False), ("absent", True))
        ]).fillna(0)
        present = counts.where(F.col("value").isNotNull())
        if dtype == "double":
            present = running_totals(present, "value", ["train", "test"], ["column"]).select("column", F.col("cum_train").alias("train"), F.col("cum_test").alias("test"))
        # One row per column of the table: broadcast.
        gap = F.abs(F.col("train") / F.col("train_present") - F.col("test") / F.col("test_present"))
        both = sizes.where((F.col("train_present") > 0) & (F.col("test_present") > 0))
        distance = F.max(gap) if dtype == "double" else F.sum(gap) / 2
        parts.append(sizes.join(present.join(F.broadcast(both), "column").groupBy("column").agg(distance.alias("distance")), "column", "left"))
    found = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    share = {s: F.try_divide(f"{s}_absent", F.col(f"{s}_absent") + F.col(f"{s}_present")) for s in ("train", "test")}
    return found.select("column", share["train"].alias("train_missing"), share["test"].alias("test_missing"), "distance")
