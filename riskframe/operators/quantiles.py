"""Exact order statistics without gathering a column into one task.

`percentile` keeps every value of a group in one aggregation buffer, which
does not survive a column of billions of rows.  Here the value at a given
rank is found by bracketing it:

1. one aggregate gives, per group, the number of values and their range;
2. each pass takes a mergeable sketch of the still-open ranges, reads two values off it that lie just below and
   above the wanted rank, and counts exactly how many values are below, at, between and above them: what holds
   the rank is the next range.  The sketch's error is relative to the number of values, so a pass leaves
   about a fiftieth of them, however they are spread;
3. once a range holds few enough values, a window ranks just those values.

Only sketches, counts and the wanted values reach the driver.  A value with many ties is
met as a bracket and ends the search at once.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

WINDOW_LIMIT = 200_000
SKETCH_SIZE = 1024
GRID = 200  # values read off a sketch; the two around a rank are at least half a percent away, more than the sketch errs


class RankValues(defaultdict):
    """{group: {rank: value}}, plus `counts`: the number of values of each group."""

    def __init__(self):
        super().__init__(dict)
        self.counts: dict[tuple, int] = {}


def _finite_values(long: DataFrame, value: str) -> DataFrame:
    v = F.col(value)
    return long.where(v.isNotNull() & ~F.isnan(v))


def exact_ranks(long: DataFrame, groups: list[str], value: str,
                wanted) -> RankValues:
    """Values at 0-based ranks of the ascending order of `value` within each group.

    `long` holds (groups..., value) with `value` DOUBLE; NULL and NaN are ignored.
    `wanted` maps a group tuple to the ranks needed, or is a function from a
    group's number of values to its ranks; the result maps group tuples to
    {rank: value}.
    """
    spark = long.sparkSession
    vals = _finite_values(long, value)
    v = F.col(value)
    inf = float("inf")
    stats = vals.groupBy(*groups).agg(
        F.count_if(v == F.lit(-inf)).alias("_neg"),
        F.count_if(v == F.lit(inf)).alias("_pos"),
        F.count(v).alias("_n"),
        F.min(F.when(F.abs(v) != F.lit(inf), v)).alias("_lo"),
        F.max(F.when(F.abs(v) != F.lit(inf), v)).alias("_hi"),
    ).collect()

    result = RankValues()
    counts = result.counts
    # open targets: (group, rank) -> [lo, hi, rank among finite values in [lo, hi], size of range]
    open_targets: dict[tuple, list] = {}
    for row in stats:
        key = tuple(row[g] for g in groups)
        neg, pos, n = row["_neg"], row["_pos"], row["_n"]
        if callable(wanted):
            ranks = wanted(n)
        elif key in wanted:
            ranks = wanted[key]
        else:
            continue
        counts[key] = n
        for rank in ranks:
            if rank < 0 or rank >= n:
                continue
            if rank < neg:
                result[key][rank] = -inf
            elif rank >= n - pos:
                result[key][rank] = inf
            elif row["_lo"] == row["_hi"]:
                result[key][rank] = row["_lo"]
            else:
                open_targets[(key, rank)] = [row["_lo"], row["_hi"], rank - neg, n - neg - pos]

    group_fields = [long.schema[g] for g in groups]
    range_schema = T.StructType(
        [T.StructField("_rid", T.IntegerType())]
        + [T.StructField(f.name, f.dataType) for f in group_fields]
        + [T.StructField("_lo", T.DoubleType()), T.StructField("_hi", T.DoubleType())]
    )

    def ranges_frame(ranges: dict[tuple, int]):
        rows = [(rid, *key, lo, hi) for (key, lo, hi), rid in ranges.items()]
        return spark.createDataFrame(rows, range_schema)

    def in_range(ranges_df: DataFrame) -> DataFrame:
        # The range table has one row per open (group, interval): a few per
        # wanted rank, never per data row, so broadcasting it is safe.
        on = [vals[g].eqNullSafe(ranges_df[g]) for g in groups]
        joined = vals.join(F.broadcast(ranges_df), on).select(
            *[vals[g] for g in groups], vals[value], "_rid", "_lo", "_hi"
        )
        return joined.where((v >= F.col("_lo")) & (v <= F.col("_hi")))

    while open_targets:
        to_window = {t: s for t, s in open_targets.items() if s[3] <= WINDOW_LIMIT}
        to_bracket = {t: s for t, s in open_targets.items() if t not in to_window}

        if to_window:
            ranges: dict[tuple, int] = {}
            for (key, _), (lo, hi, _, _) in to_window.items():
                ranges.setdefault((key, lo, hi), len(ranges))
            order = Window.partitionBy("_rid").orderBy(v)
            ranked = in_range(ranges_frame(ranges)).select("_rid", v, (F.row_number().over(order) - 1).alias("_r"))
            wanted_rows = spark.createDataFrame(
                [(ranges[(key, s[0], s[1])], s[2]) for (key, _), s in to_window.items()],
                "_rid int, _r bigint",
            )
            found = ranked.join(F.broadcast(wanted_rows.distinct()), ["_rid", "_r"]).collect()
            by_rid_rank = {(r["_rid"], r["_r"]): r[value] for r in found}
            for (key, rank), s in to_window.items():
                result[key][rank] = by_rid_rank[(ranges[(key, s[0], s[1])], s[2])]
                del open_targets[(key, rank)]

        if not to_bracket:
            continue
        ranges = {}
        for (key, _), (lo, hi, _, _) in to_bracket.items():
            ranges.setdefault((key, lo, hi), len(ranges))
        targets = list(to_bracket)
        grid = F.array(*[F.lit(i / GRID) for i in range(GRID + 1)])
        sketch = F.kll_sketch_agg_double(v, SKETCH_SIZE)
        sketches = in_range(ranges_frame(ranges)).groupBy("_rid").agg(F.kll_sketch_get_quantile_double(sketch, grid))
        marks = dict(sketches.collect())
        brackets = []
        for number, (key, rank) in enumerate(targets):
            lo, hi, local, size = to_bracket[key, rank]
            at, rid = GRID * (local + 0.5) / size, ranges[(key, lo, hi)]
            brackets.append((number, rid, marks[rid][max(0, math.floor(at) - 1)], marks[rid][min(GRID, math.ceil(at) + 1)]))
        # One bracket for each wanted rank: a few rows.
        bracketed = in_range(ranges_frame(ranges)).join(F.broadcast(spark.createDataFrame(brackets, "_t int, _rid int, _a double, _b double")), "_rid")
        part = (v >= F.col("_a")).cast("int") + (v > F.col("_a")).cast("int") + (v >= F.col("_b")).cast("int") + (v > F.col("_b")).cast("int")
        counted = bracketed.groupBy("_t", part.alias("_part")).agg(F.count(v), F.min(v), F.max(v)).collect()
        parts: dict[int, list] = defaultdict(list)
        for number, *found in sorted(tuple(r) for r in counted):
            parts[number].append(found)
        for number, (key, rank) in enumerate(targets):
            local = to_bracket[key, rank][2]
            for _, count, lowest, highest in parts[number]:
                if local < count:
                    if lowest == highest:
                        result[key][rank] = lowest
                        del open_targets[(key, rank)]
                    else:
                        open_targets[(key, rank)] = [lowest, highest, local, count]
                    break
                local -= count
    return result


def interpolation_ranks(n: int, p: float) -> tuple[int, int, float]:
    """Lower and upper 0-based ranks and the weight for the p-quantile at position p * (n - 1)."""
    pos = p * (n - 1)
    lo = math.floor(pos)
    hi = min(math.ceil(pos), n - 1)
    return lo, hi, pos - lo


def interpolate(lo_value: float, hi_value: float, frac: float) -> float:
    if frac == 0 or lo_value == hi_value:
        return lo_value
    return lo_value + (hi_value - lo_value) * frac


def exact_quantiles(long: DataFrame, groups: list[str], value: str,
                    probs: list[float]) -> dict[tuple, list[float | None]]:
    """Linearly interpolated quantiles per group (position p * (count - 1) of the sorted values)."""

    def ranks_for(n: int) -> set[int]:
        ranks: set[int] = set()
        for p in probs:
            lo, hi, _ = interpolation_ranks(n, p)
            ranks.update((lo, hi))
        return ranks

    found = exact_ranks(long, groups, value, ranks_for)
    out: dict[tuple, list[float | None]] = {}
    for key, n in found.counts.items():
        values = []
        for p in probs:
            lo, hi, frac = interpolation_ranks(n, p)
            values.append(interpolate(found[key][lo], found[key][hi], frac))
        out[key] = values
    return out
