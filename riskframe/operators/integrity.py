"""Checks of history tables before features are built from them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEASURES = ["rows", "repeated_rows", "missing_keys", "orphan_rows", "orphan_keys"]


def link_report(histories: dict[str, DataFrame], links: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """One row for each link (history, key column, table it leads to): rows, repeated rows, missing keys, and keys without a match.

    Rows are first counted by key, so a key with a large share of the rows is one row in the search for its match.
    """
    parts = []
    for history, key, target in links:
        keys = histories[history].groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        lost = keys.where(F.col(key).isNotNull()).join(target.select(key).distinct(), key, "left_anti")
        name = [F.lit(history).alias("history"), F.lit(key).alias("key_column")]
        parts.append(keys.select(*name, F.col("n").alias("rows"), F.when(F.col(key).isNull(), F.col("n")).alias("missing_keys")))
        parts.append(lost.select(*name, F.col("n").alias("orphan_rows"), F.lit(1).alias("orphan_keys")))
    for history, rows in histories.items():
        own = F.array(*[F.lit(key) for name, key, _ in links if name == history])
        repeated = rows.groupBy(*rows.columns).agg((F.count(F.lit(1)) - 1).alias("repeated_rows"))
        total = repeated.agg(F.sum("repeated_rows").alias("repeated_rows"))  # a row even if the history is empty
        parts.append(total.select(F.lit(history).alias("history"), F.explode(own).alias("key_column"), "repeated_rows"))
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return together.groupBy("history", "key_column").agg(*[F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias(m) for m in MEASURES])
