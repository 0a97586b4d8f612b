"""Turning a one-row wide aggregate into a long table, inside Spark.

Profiles compute one wide aggregate row (one pass over the data, one
shuffle of a single buffer per task) and then need one row per column.  The
reshaping is an `inline` of an array of structs over that single row, so no
statistic is pulled to the driver just to be pivoted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rows_from_structs(df: DataFrame, structs: list[Column]) -> DataFrame:
    """Emit one output row per struct for every input row."""
    return df.select(F.inline(F.array(*structs)))

