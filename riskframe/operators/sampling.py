"""Stratified holdout and fold assignment with exact class shares.

Rows are ordered within their label by a seeded hash of the key (ties by
key), and a row's rank in that order decides its side or fold.  Ranks come
from hash buckets: bucket sizes are totalled, offsets accumulated over the
small bucket table, and the ranking window runs inside one bucket at a
time.  The result depends only on the seed and the keys, not on how the
data is partitioned, and no label's rows are ever gathered in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 10_000


def stratified_rank(df: DataFrame, label: str, key: str, seed: int,
                    rows_per_bucket: int = ROWS_PER_BUCKET) -> tuple[DataFrame, dict]:
    """Add `_rank`, the 0-based position of each row within its label; also return label counts."""
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    largest = max(counts.values(), default=0)
    # The leading bits of the hash: buckets are runs in hash order, so their number does not change any rank.
    bits = math.ceil(math.log2(max(1, largest / rows_per_bucket)))
    h = F.xxhash64(F.lit(seed), F.col(key))
    hashed = df.withColumns({"_h": h, "_bucket": F.shiftright(h, 64 - bits) if bits else F.lit(0).cast("bigint")})
    totals = hashed.groupBy(label, "_bucket").agg(F.count(F.lit(1)).alias("_t"))
    before = Window.partitionBy(label).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # One row per (label, bucket): a small table, broadcast to the rows.
    offsets = totals.select(label, "_bucket", F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(label, "_bucket").orderBy("_h", key)
    ranked = (
        hashed.join(F.broadcast(offsets), [label, "_bucket"])
        .withColumn("_rank", F.col("_offset") + F.row_number().over(inside) - 1)
        .drop("_h", "_bucket", "_offset")
    )
    return ranked, counts


def holdout_quotas(counts: dict, fraction: float) -> dict:
    """Per label, how many rows go to the holdout: ceil(fraction * n) in all,
    each label getting the floor or ceiling of `fraction` of its rows."""
    total = math.ceil(round(fraction * sum(counts.values()), 9))
    exact = {lab: round(fraction * c, 9) for lab, c in counts.items()}
    quotas = {lab: math.floor(x) for lab, x in exact.items()}
    uneven = sorted((lab for lab in counts if exact[lab] > quotas[lab]), key=lambda lab: (quotas[lab] - exact[lab], str(lab)))
    for lab in uneven[: total - sum(quotas.values())]:
        quotas[lab] += 1
    return quotas


def _lookup(mapping: dict, column: str):
    expr = F.lit(None).cast("bigint")
    for k, v in mapping.items():
        cond = F.col(column).isNull() if k is None else F.col(column) == F.lit(k)
        expr = F.when(cond, F.lit(v)).otherwise(expr)
    return expr


def stratified_holdout(df: DataFrame, label: str, key: str, fraction: float = 0.2, seed: int = 2019) -> DataFrame:
    """Add boolean `holdout`: exactly ceil(fraction * n) rows, class shares kept."""
    ranked, counts = stratified_rank(df, label, key, seed)
    quotas = holdout_quotas(counts, fraction)
    flagged = ranked.withColumn("holdout", F.col("_rank") < _lookup(quotas, label)).drop("_rank")
    return flagged.select(*df.columns, "holdout")


def stratified_folds(df: DataFrame, label: str, key: str, k: int = 5, seed: int = 2019) -> DataFrame:
    """Add integer `fold` in [0, k): each label's rows spread over folds as evenly as possible."""
    ranked, _ = stratified_rank(df, label, key, seed)
    return ranked.select(*df.columns, (F.col("_rank") % k).cast("int").alias("fold"))
