"""Profiling of a table: shape, statistics, gaps, label balance and categories.

Every statistic over many columns is one wide aggregate (one pass, partial
aggregation before the shuffle) reshaped into one row per column inside
Spark.  Shares over tiny grouped results use a window on that result only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.functions.columns import is_missing
from riskframe.operators.quantiles import exact_quantiles
from riskframe.operators.reshape import rows_from_structs

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude]


def type_name(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def missing(df: DataFrame, column: str):
    return is_missing(F.col(column), type_name(df, column))


def table_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows (repeats included) and columns of each named table."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "rows", F.lit(len(df.columns)).alias("columns")
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def preview_rows(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """The n rows with the smallest key: a top-k, never a full sort."""
    return df.orderBy(F.col(key).asc()).limit(n)


def null_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Present count, missing count and missing share per column (default: numeric columns).

    The share is NULL when the table has no rows.
    """
    columns = columns if columns is not None else numeric_columns(df)
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(missing(df, c)).alias(f"_m{i}") for i, c in enumerate(columns)
    ]
    wide = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("Features"),
            (F.col("_rows") - F.col(f"_m{i}")).alias("count"),
            F.col(f"_m{i}").alias("NullCount"),
            F.try_divide(F.col(f"_m{i}"), F.col("_rows")).alias("NullRatio"),
        )
        for i, c in enumerate(columns)
    ]
    return rows_from_structs(wide, structs)


def top_null_columns(profile: DataFrame, k: int = 10) -> DataFrame:
    """The k rows of a null profile with the largest missing share; ties by name."""
    return profile.orderBy(F.desc("NullRatio"), F.asc("Features")).limit(k)


def class_balance(df: DataFrame, label: str) -> DataFrame:
    """Count and share of each label value; shares sum to 1."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    # The window runs over the grouped result: one row per label value.
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy()))


def class_balance_by_segment(df: DataFrame, segment: str, values: list[str], label: str) -> DataFrame:
    """Label counts and shares within each listed segment value; other values are left out."""
    counts = df.where(F.col(segment).isin(values)).groupBy(segment, label).agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy(segment)))


def category_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Frequencies of each non-NULL value of the listed text columns, compared exactly."""
    entries = [F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns]
    long = df.select(F.inline(F.array(*entries)))
    return long.where(F.col("value").isNotNull()).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))


def mean_by_class(df: DataFrame, label: str, columns: dict[str, str]) -> DataFrame:
    """Per label value, the mean of each column over present values (output name -> column)."""
    return df.groupBy(label).agg(*[F.avg(F.col(c)).alias(name) for name, c in columns.items()])


def label_value_counts(df: DataFrame, label: str, column: str, out: str = "counts") -> DataFrame:
    """Rows per (label, value) pair, leaving out missing values."""
    return (
        df.where(~missing(df, column))
        .groupBy(label, column)
        .agg(F.count(F.lit(1)).alias(out))
    )


def band_counts(df: DataFrame, label: str, column: str, bounds: list[float], names: list[str],
                labels: list[int]) -> DataFrame:
    """Rows per label in half-open bands: below bounds[0], then [bounds[i-1], bounds[i]).

    Values at or above the last bound and missing values are left out.  Every
    (label, band) pair appears, empty ones with 0.
    """
    v = F.col(column)
    band = F.lit(None).cast("string")
    for bound, name in reversed(list(zip(bounds, names))):
        band = F.when(v < F.lit(bound), F.lit(name)).otherwise(band)
    counts = (
        df.where(~missing(df, column))
        .select(F.col(label), band.alias("band"))
        .where(F.col("band").isNotNull())
        .groupBy(label, "band")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    spark = df.sparkSession
    grid = spark.createDataFrame(
        [(lab, name, i) for lab in labels for i, name in enumerate(names)],
        T.StructType([
            T.StructField(label, df.schema[label].dataType),
            T.StructField("band", T.StringType()),
            T.StructField("_order", T.IntegerType()),
        ]),
    )
    return (
        grid.join(counts, [label, "band"], "left")
        .select(label, "band", "_order", F.coalesce(F.col("n"), F.lit(0).cast("bigint")).alias("n"))
    )


def running_band_totals(bands: DataFrame, label: str, bounds: list[float]) -> DataFrame:
    """Per label, the running total of band counts: rows below each band's upper bound."""
    bound_of = F.element_at(F.array(*[F.lit(int(b)) for b in bounds]), F.col("_order") + 1)
    order = Window.partitionBy(label).orderBy("_order").rowsBetween(Window.unboundedPreceding, 0)
    return bands.select(label, bound_of.alias("bound"), F.sum("n").over(order).cast("bigint").alias("total"))


def describe_numeric(df: DataFrame, columns: list[str], approximate: bool = False) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per column over present values.

    Quartiles are linearly interpolated at position p * (count - 1), found
    with the histogram search of `quantiles` so no column is gathered in one
    task.  With `approximate`, quartiles come from `percentile_approx` in the
    same single pass as the other statistics.
    """
    aggs = []
    for i, c in enumerate(columns):
        x = F.when(~missing(df, c), F.col(c).cast("double"))
        aggs += [
            F.count(x).alias(f"_n{i}"),
            F.avg(x).alias(f"_mean{i}"),
            F.stddev_samp(x).alias(f"_std{i}"),
            F.min(x).alias(f"_min{i}"),
            F.max(x).alias(f"_max{i}"),
        ]
        if approximate:
            aggs.append(F.percentile_approx(x, [0.25, 0.5, 0.75], 10000).alias(f"_q{i}"))
    wide = df.agg(*aggs)
    if approximate:
        quart = [[F.col(f"_q{i}")[j] for j in range(3)] for i in range(len(columns))]
    else:
        long = df.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("_col"), F.col(c).cast("double").alias("_v")) for c in columns
        ])))
        found = exact_quantiles(long, ["_col"], "_v", [0.25, 0.5, 0.75])
        quart = [
            [F.lit(q).cast("double") for q in found.get((c,), [None, None, None])] for c in columns
        ]
    structs = []
    for i, c in enumerate(columns):
        n = F.col(f"_n{i}")
        structs.append(F.struct(
            F.lit(c).alias("Features"),
            n.alias("count"),
            F.col(f"_mean{i}").alias("mean"),
            F.when(n >= 2, F.col(f"_std{i}")).alias("std"),
            F.col(f"_min{i}").alias("min"),
            quart[i][0].alias("q25"),
            quart[i][1].alias("q50"),
            quart[i][2].alias("q75"),
            F.col(f"_max{i}").alias("max"),
        ))
    return rows_from_structs(wide, structs)


def _typed_value(df: DataFrame, c: str):
    """A struct that keeps the value's own type apart: integral, floating or text."""
    dt = df.schema[c].dataType
    col = F.col(c)
    as_long = col.cast("bigint") if isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)) else F.lit(None).cast("bigint")
    as_double = F.when(~F.isnan(col), col.cast("double")) if isinstance(dt, (T.FloatType, T.DoubleType, T.DecimalType)) else F.lit(None).cast("double")
    as_text = col.cast("string") if not isinstance(dt, NUMERIC_TYPES) else F.lit(None).cast("string")
    return as_long, as_double, as_text


def _typed_entries(df: DataFrame, columns: list[str]):
    entries = []
    for i, c in enumerate(columns):
        lv, dv, sv = _typed_value(df, c)
        entries.append(F.struct(F.lit(i).alias("_i"), lv.alias("_l"), dv.alias("_d"), sv.alias("_s")))
    return entries


def _present_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Long form (_i, _l, _d, _s) of every present, non-NaN value, one typed slot set per row."""
    return (
        df.select(F.inline(F.array(*_typed_entries(df, columns))))
        .where(F.col("_l").isNotNull() | F.col("_d").isNotNull() | F.col("_s").isNotNull())
    )


def _with_names(df: DataFrame, columns: list[str], per_column: DataFrame) -> DataFrame:
    names = df.sparkSession.createDataFrame(list(enumerate(columns)), "_i int, column string")
    return (
        names.join(per_column, "_i", "left")
        .select("_i", "column", F.coalesce("n_distinct", F.lit(0).cast("bigint")).alias("n_distinct"))
    )


def distinct_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Exact number of distinct values per column, NULL and NaN excluded.

    The table is unpivoted to (column, value) pairs and deduplicated with a
    grouped aggregate; map-side combining removes most repeats before the
    shuffle.  This avoids one `count(DISTINCT)` per column, which Spark
    would run as an Expand of every row once per column.
    """
    columns = columns if columns is not None else list(df.columns)
    pairs = _present_values(df, columns).distinct()
    per_column = pairs.groupBy("_i").agg(F.count(F.lit(1)).alias("n_distinct"))
    return _with_names(df, columns, per_column)


def distinct_counts_approx(df: DataFrame, columns: list[str] | None = None, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct values per column in one pass (HyperLogLog++ per column).

    Values are unpivoted and sketched per column, so each task holds one
    sketch per column it has seen.  Exact for 0 and 1: a column with no
    value reports 0, and one whose smallest value equals its largest
    reports 1, so single-valued columns are still recognised.
    """
    columns = columns if columns is not None else list(df.columns)
    value = F.struct("_l", "_d", "_s")
    sketched = _present_values(df, columns).groupBy("_i").agg(
        F.min(value).alias("_lo"),
        F.max(value).alias("_hi"),
        F.approx_count_distinct(F.xxhash64("_l", "_d", "_s"), rsd).alias("_a"),
    )
    per_column = sketched.select(
        "_i",
        F.when(F.col("_lo") == F.col("_hi"), F.lit(1).cast("bigint"))
        .otherwise(F.greatest(F.col("_a"), F.lit(2).cast("bigint")))
        .alias("n_distinct"),
    )
    return _with_names(df, columns, per_column)
