"""Per-label distributions of amount columns: histograms and kernel densities.

The data behind the distribution charts of the profiling pass.  Statistics
per (column, label) pair form a tiny table that is broadcast to the value
rows; the counts and kernel sums are grouped aggregates, so the only data
that crosses the network is one partial sum per task and output cell.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.operators.quantiles import exact_quantiles

GRID_POINTS = 100
KERNEL_REACH = 39  # bandwidths; farther away exp(-z * z / 2) is zero in double precision
SQRT_2PI = math.sqrt(2 * math.pi)


def label_values(df: DataFrame, columns: list[str], label: str) -> DataFrame:
    """(column, label, value) for every present, non-NaN value of the listed columns."""
    entries = [F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns]
    long = df.select(F.col(label), F.inline(F.array(*entries)))
    return long.where(F.col("value").isNotNull() & ~F.isnan("value"))


def histogram_by_class(df: DataFrame, columns: list[str], label: str, max_bins: int = 50) -> DataFrame:
    """Density histogram per (column, label) with the Freedman-Diaconis bin count.

    k = min(max_bins, ceil(range / (2 IQR n^(-1/3)))) when IQR > 0, else
    min(max_bins, floor(sqrt(n))); at least 1, and 1 for a constant column.
    Bins are closed below and open above, except the last, which holds the
    maximum.  Empty bins are reported with 0.
    """
    spark = df.sparkSession
    long = label_values(df, columns, label)
    stats = long.groupBy("column", label).agg(
        F.count("value").alias("_n"), F.min("value").alias("_lo"), F.max("value").alias("_hi")
    )
    quart = exact_quantiles(long, ["column", label], "value", [0.25, 0.75])
    iqr = spark.createDataFrame(
        [(c, lab, q[1] - q[0]) for (c, lab), q in quart.items()],
        f"column string, {label} {df.schema[label].dataType.simpleString()}, _iqr double",
    )
    n, lo, hi = F.col("_n"), F.col("_lo"), F.col("_hi")
    fd = (hi - lo) / (2 * F.col("_iqr") * F.pow(n.cast("double"), F.lit(-1.0 / 3)))
    k = (
        F.when(hi == lo, F.lit(1))
        .when(F.col("_iqr") > 0, F.ceil(F.least(F.lit(float(max_bins)), fd)).cast("int"))
        .otherwise(F.least(F.lit(max_bins), F.floor(F.sqrt(n.cast("double"))).cast("int")))
    )
    # One row per (column, label) pair: safe to broadcast.
    pair_stats = stats.join(iqr, ["column", label]).withColumn("_k", F.greatest(k, F.lit(1)))
    pair_stats = pair_stats.withColumn("_w", (hi - lo) / F.col("_k"))

    w = F.col("_w")
    bin_of = F.when(w == 0, F.lit(0)).otherwise(
        F.least(F.floor((F.col("value") - lo) / w).cast("int"), F.col("_k") - 1)
    )
    counts = (
        long.join(F.broadcast(pair_stats), ["column", label])
        .groupBy("column", label, bin_of.alias("bin"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    grid = pair_stats.select(
        "column", label, "_n", "_lo", "_hi", "_w", "_k",
        F.explode(F.sequence(F.lit(0), F.col("_k") - 1)).alias("bin"),
    )
    b = F.col("bin")
    return (
        grid.join(counts, ["column", label, "bin"], "left")
        .select(
            "column",
            label,
            b.alias("bin"),
            (lo + b * w).alias("bin_lo"),
            F.when(b == F.col("_k") - 1, hi).otherwise(lo + (b + 1) * w).alias("bin_hi"),
            F.coalesce(F.col("n"), F.lit(0).cast("bigint")).alias("n"),
            F.when(w > 0, F.coalesce(F.col("n"), F.lit(0)) / (n * w)).alias("density"),
        )
    )


def _bandwidths(long: DataFrame, label: str) -> DataFrame:
    """Per (column, label): n, range and the rule-of-thumb bandwidth h = s * n^(-1/5)."""
    stats = long.groupBy("column", label).agg(
        F.count("value").alias("_n"),
        F.min("value").alias("_lo"),
        F.max("value").alias("_hi"),
        F.stddev_samp("value").alias("_s"),
    )
    stats = stats.where((F.col("_n") >= 2) & (F.col("_s") > 0))
    return stats.withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))


def _at_point() -> Column:
    """The position of a grid point: the grid reaches three bandwidths beyond the values on either side."""
    return F.col("_lo") - 3 * F.col("_h") + F.col("point") * (F.col("_hi") - F.col("_lo") + 6 * F.col("_h")) / (GRID_POINTS - 1)


def kernel_pairs(weighted: DataFrame, stats: DataFrame, label: str, at: str) -> DataFrame:
    """Each value with the grid points `x` near enough for a kernel that is not zero in double precision."""
    step = (F.col("_hi") - F.col("_lo") + 6 * F.col("_h")) / (GRID_POINTS - 1)
    place = lambda value: (value - F.col("_lo") + 3 * F.col("_h")) / step
    first = F.greatest(F.floor(place(F.col(at) - KERNEL_REACH * F.col("_h"))), F.lit(0))
    last = F.least(F.ceil(place(F.col(at) + KERNEL_REACH * F.col("_h"))), F.lit(GRID_POINTS - 1))
    near = weighted.join(F.broadcast(stats), ["column", label]).withColumn("point", F.explode(F.sequence(first.cast("int"), last.cast("int"))))
    return near.withColumn("x", _at_point())


def _kernel_sum(weighted: DataFrame, stats: DataFrame, label: str, at: str) -> DataFrame:
    """Sum of weight * phi((x - at) / h) per grid point, divided by n * h."""
    grid = stats.withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(GRID_POINTS - 1)))).withColumn("x", _at_point())
    z = (F.col("x") - F.col(at)) / F.col("_h")
    contrib = F.col("_wt") * F.exp(-0.5 * z * z) / SQRT_2PI
    sums = kernel_pairs(weighted, stats, label, at).groupBy("column", label, "point").agg(F.sum(contrib).alias("_sum"))
    return (
        grid.join(sums, ["column", label, "point"], "left")
        .select(
            "column", label, "point", "x",
            (F.coalesce(F.col("_sum"), F.lit(0.0)) / (F.col("_n") * F.col("_h"))).alias("density"),
        )
    )


def density_by_class(df: DataFrame, columns: list[str], label: str) -> DataFrame:
    """Exact Gaussian kernel density per (column, label) on a 100-point grid.

    Repeated values are merged first, so the kernel is evaluated once per
    distinct value and grid point rather than once per row.
    """
    long = label_values(df, columns, label)
    stats = _bandwidths(long, label)
    distinct = long.groupBy("column", label, "value").agg(F.count(F.lit(1)).cast("double").alias("_wt"))
    return _kernel_sum(distinct, stats, label, "value")


def density_by_class_approx(df: DataFrame, columns: list[str], label: str, nodes_per_bandwidth: int = 20) -> DataFrame:
    """Binned Gaussian kernel density for very large inputs.

    Each value's weight is split linearly between the two nearest nodes of
    a grid spaced h / nodes_per_bandwidth apart; the kernel is then
    evaluated per node.  The work after one aggregation grows with the
    spread of the data in bandwidths, not with the number of rows, and the
    error is second order in the node spacing.
    """
    long = label_values(df, columns, label)
    stats = _bandwidths(long, label)
    delta = F.col("_h") / nodes_per_bandwidth
    pos = (F.col("value") - F.col("_lo")) / delta
    j = F.floor(pos)
    t = pos - j
    split = F.array(
        F.struct(j.alias("_j"), (1 - t).alias("_wt")),
        F.struct((j + 1).alias("_j"), t.alias("_wt")),
    )
    nodes = (
        long.join(F.broadcast(stats.select("column", label, "_lo", "_h")), ["column", label])
        .select("column", label, "_lo", "_h", F.inline(split))
        .groupBy("column", label, "_j")
        .agg(F.sum("_wt").alias("_wt"), F.first("_lo").alias("_lo0"), F.first("_h").alias("_h0"))
        .select("column", label, "_wt", (F.col("_lo0") + F.col("_j") * F.col("_h0") / nodes_per_bandwidth).alias("_node"))
    )
    return _kernel_sum(nodes, stats, label, "_node")
