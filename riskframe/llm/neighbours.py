"""Nearest vectors by cosine, found along several shifted Hilbert curves.

Each curve orders all vectors by the Hilbert index of a random projection of
their directions, with a random shift.  Spark cuts each order into ranges of about
equal size.  A query is compared with all vectors in the ranges around its own
place on every curve; the nearest from all curves are merged and ranked by the exact cosine.

How far to look along a curve depends on the data.  Vectors without much structure have their
nearest neighbours almost anywhere on a curve, so `reach`, the share of the
table seen on either side of a query, has to be large for them; clustered vectors need a small one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.session import stored


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of each row of unsigned cell coordinates below 2**bits."""
    x = cells.astype(np.uint64).T.copy()
    one = np.uint64(1)
    for level in range(bits - 1, 0, -1):  # undo the rotations and reflections of each level
        low = (one << np.uint64(level)) - one
        for i in range(len(x)):
            inverted = (x[i] >> np.uint64(level)) & one == one
            swap = np.where(inverted, 0, (x[0] ^ x[i]) & low).astype(np.uint64)
            x[0] = np.where(inverted, x[0] ^ low, x[0] ^ swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> np.uint64(level)) & one == one, (one << np.uint64(level)) - one, 0).astype(np.uint64)
    x ^= flip
    out = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for row in x:
            out = (out << one) | ((row >> np.uint64(level)) & one)
    return out


def curve_keys(vectors: np.ndarray, curve: int, axes: int, bits: int = 10, seed: int = 11) -> np.ndarray:
    """Hilbert keys of unit vectors on one curve."""
    rng = np.random.default_rng([seed, curve])
    turn = np.linalg.qr(rng.standard_normal((vectors.shape[1], vectors.shape[1])))[0][:, :axes]
    place = vectors @ turn * np.sqrt(vectors.shape[1]) / 8 + 0.5 + rng.uniform(-0.12, 0.12, turn.shape[1])
    return hilbert_index(np.clip(place * (1 << bits), 0, (1 << bits) - 1), bits).astype(np.int64)


def nearest_vectors(
    table: DataFrame,
    queries: DataFrame,
    k: int = 5,
    id_column: str = "vec_id",
    vector: str = "embedding",
    curves: int = 6,
    reach: float = 0.2,
    axes: int = 3,
    ranges: int = 32,
    block_rows: int = 8192,
) -> DataFrame:
    """The `k` nearest rows of `table` for each row of `queries`: `query_id`, `rank` (from 1), `id_column`, `score`.

    `score` is the cosine in double precision; ties go to the smaller id, and a row is
    never its own neighbour.  Rows with a null id take no part, nor do vectors that are null, empty,
    zero, or hold nulls or non-finite numbers.  A query meets vectors of its own length only.
    A query with fewer candidates gets them all; an empty table gives no rows.
    """
    number = F.col("v").cast("array<double>")
    whole = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)

    def usable(df):
        rows = df.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector).alias("v")).withColumn("v", number)
        return rows.where(F.col("id").isNotNull() & whole)

    # of equal vectors, only the k + 1 smallest ids can be among anybody's k nearest
    alike = Window.partitionBy("v").orderBy("id")
    distinct = usable(table).dropDuplicates(["id", "v"]).withColumn("n", F.row_number().over(alike)).where(F.col("n") <= k + 1).drop("n")

    def place(batches):
        for batch in batches:
            out: list = [None] * batch.num_rows
            vectors = batch.column("v").to_pylist()
            sizes = np.array([len(v) for v in vectors])
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                block = np.array([vectors[i] for i in at])
                block /= np.abs(block).max(1, keepdims=True)
                block /= np.linalg.norm(block, axis=1, keepdims=True)
                for i, keys in zip(at, np.stack([curve_keys(block, c, min(axes, size)) for c in range(curves)], axis=1).tolist()):
                    out[i] = keys
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.list_(pa.int64()))], names=["id", "v", "keys"])

    placed = "id bigint, v array<double>, keys array<bigint>"
    candidates = stored(distinct.mapInArrow(place, placed), "placed-vectors")
    asked = stored(usable(queries).mapInArrow(place, placed), "placed-queries")
    ranges = max(1, min(ranges, candidates.count() // max(64, 4 * k)))  # a small table is one range
    cuts = [i / ranges for i in range(1, ranges)] or [0.5]
    edges = candidates.agg(F.count("*"), *(F.percentile_approx(F.col("keys")[c], cuts, 10_000) for c in range(curves))).first()
    total, around = edges[0], max(1, round(reach * ranges))
    parts = max(1, -(-total // (ranges * block_rows)))
    query_parts = max(1, -(-asked.count() // (ranges * block_rows)))

    def spot(c):
        """The number of the range on curve c that holds a row's key."""
        return F.size(F.filter(F.array(*map(F.lit, edges[c + 1] or [0])), lambda e: e < F.col("keys")[c])) if ranges > 1 else F.lit(0)

    def on_curves(df):
        where = F.explode(F.array(*(F.struct(F.lit(c).alias("curve"), spot(c).alias("range")) for c in range(curves))))
        return df.select("id", "v", where.alias("at")).select("id", "v", F.size("v").alias("size"), "at.*")

    part, query_part = F.pmod(F.xxhash64("id"), F.lit(parts)), F.pmod(F.xxhash64("id"), F.lit(query_parts))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<bigint>"))
    key = ["curve", "range", "size", "part", "query_part"]
    left = on_curves(asked).withColumn("range", F.explode(F.sequence(F.greatest(F.col("range") - around, F.lit(0)), F.least(F.col("range") + around, F.lit(ranges - 1)))))
    left = left.withColumn("part", every(parts)).withColumn("query_part", query_part)
    right = on_curves(candidates).withColumn("part", part).withColumn("query_part", every(query_parts))

    def compare(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if queries.num_rows and rows.num_rows:
            ids, vectors = rows.column("id").to_numpy(), _matrix(rows)
            for at in range(0, queries.num_rows, 512):
                part = queries.slice(at, 512)
                found += _nearest(part.column("id").to_numpy(), _matrix(part), ids, vectors, k)
        query, row, score = zip(*found) if found else ([], [], [])
        return pa.table({"query_id": pa.array(query, pa.int64()), "id": pa.array(row, pa.int64()), "score": pa.array(score, pa.float64())})

    near = left.groupBy(key).cogroup(right.groupBy(key)).applyInArrow(compare, "query_id bigint, id bigint, score double").distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_column), "score")


def _matrix(rows: pa.Table) -> np.ndarray:
    vectors = rows.column("v").combine_chunks()
    return vectors.flatten().to_numpy().reshape(rows.num_rows, -1)


def _nearest(query_ids, queries, ids, vectors, k):
    """(query, row, cosine) of the k nearest for each query, the cosine summed alike for every pair."""
    lengths = np.sqrt((vectors * vectors).sum(1))
    own = np.sqrt((queries * queries).sum(1))
    rough = queries @ vectors.T / lengths / own[:, None]
    rough[query_ids[:, None] == ids] = -np.inf
    least = np.partition(rough, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
    for i, row in enumerate(rough):
        at = np.flatnonzero((row >= least[i] - 1e-9) & (row > -np.inf))
        score = (vectors[at] * queries[i]).sum(1) / (lengths[at] * own[i])
        for j in np.lexsort((ids[at], -score))[:k]:
            yield int(query_ids[i]), int(ids[at[j]]), float(score[j])
