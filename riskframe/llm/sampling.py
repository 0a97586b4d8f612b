"""Bounded samples of labelled rows for fitting models."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS = 1 << 24


def sample_by_class(df: DataFrame, label: str, by: list[str], rows: int) -> DataFrame:
    """About `rows` rows of each class, or all of a smaller class; null labels are left out.

    A row is taken by a hash of the columns `by`, so the same rows are taken each time.
    """
    labelled = df.where(F.col(label).isNotNull())
    counts = {r[0]: r[1] for r in labelled.groupBy(label).count().collect()}
    if not counts:
        return labelled
    share = F.create_map(*chain(*((F.lit(k), F.lit(min(STEPS, STEPS * rows // n))) for k, n in counts.items())))
    return labelled.where(F.pmod(F.xxhash64(*by), F.lit(STEPS)) < share[F.col(label)])
