"""Column expressions shared by every job.

All of them are built-in Spark expressions, so they run inside whole-stage
generated code; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POS_INF = float("inf")
NEG_INF = float("-inf")


def nan_to_null(c: Column) -> Column:
    """NULL where the DOUBLE value is NaN, the value otherwise."""
    return F.nanvl(c, F.lit(None).cast("double"))


def is_missing(c: Column, dtype: str = "double") -> Column:
    """True for NULL, and for NaN in floating columns."""
    if dtype in ("double", "float"):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def is_finite(c: Column) -> Column:
    """True for a present, non-NaN, non-infinite number."""
    d = c.cast("double")
    return d.isNotNull() & ~F.isnan(d) & (F.abs(d) != F.lit(POS_INF))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Unguarded division with floating-point semantics.

    NULL when either side is missing; with a zero divisor +infinity for a
    positive numerator, -infinity for a negative one and NULL for zero.
    The zero branch is decided before dividing, so ANSI mode never raises.
    """
    n = nan_to_null(numerator.cast("double"))
    d = nan_to_null(denominator.cast("double"))
    return (
        F.when(n.isNull() | d.isNull(), F.lit(None).cast("double"))
        .when(
            d == 0,
            F.when(n > 0, F.lit(POS_INF)).when(n < 0, F.lit(NEG_INF)).otherwise(F.lit(None).cast("double")),
        )
        .otherwise(n / d)
    )


def greater_flag(a: Column, b: Column) -> Column:
    """1 when a > b with both present, else 0 (a comparison with a gap is false)."""
    return F.when(nan_to_null(a.cast("double")) > nan_to_null(b.cast("double")), F.lit(1)).otherwise(F.lit(0))


def count_equal(c: Column, literal: str) -> Column:
    """Aggregate: rows whose value equals `literal` exactly (case and white space count)."""
    return F.count_if(c == F.lit(literal))


def count_present(c: Column) -> Column:
    """Aggregate: rows with a non-NULL value."""
    return F.count(c)


def total(c: Column, dtype: str = "double") -> Column:
    """Aggregate: sum over present values; a group of only gaps sums to 0."""
    return F.coalesce(F.sum(c), F.lit(0).cast(dtype))


def mean(c: Column) -> Column:
    """Aggregate: mean over present values, NULL when there are none."""
    return F.avg(c)
