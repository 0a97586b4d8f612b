"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """`node`, `component` for each node that has a link; the component is its smallest node.

    `links` has the columns `src` and `dst`.  Each round points every node and its
    neighbours to the smallest of them (the large-star and small-star steps), which
    leaves at most one link for each node and ends after a few rounds.  Links are
    aggregated before they are shuffled, so a node with very many
    neighbours is one row for each task.
    """
    links = stored(_inward(links), "links")
    while True:
        # large star: the larger neighbours of a node go to the smallest node around it
        both = links.union(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        around = both.groupBy("src").agg(F.min("dst").alias("low")).select("src", F.least("src", "low").alias("low"))
        large = links.join(around, "src").select(F.col("low").alias("src"), "dst")
        # small star: the smaller neighbours of a node go to the smallest of them
        large = _inward(large)
        smallest = large.groupBy("dst").agg(F.min("src").alias("low"))
        joined = large.join(smallest, "dst")
        small = joined.select(F.col("low").alias("src"), "dst").union(joined.select(F.col("low").alias("src"), F.col("src").alias("dst")))
        following = stored(_inward(small), "links")
        if _same(links, following):
            return _stars(following)
        links = following


def _inward(links: DataFrame) -> DataFrame:
    """Distinct links from the smaller node to the larger."""
    return links.where("src <> dst").select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct()


def _same(one: DataFrame, other: DataFrame) -> bool:
    def digest(links):
        return links.agg(F.count("*"), F.expr("bit_xor(xxhash64(src, dst))"), F.sum(F.xxhash64("dst", "src").cast("decimal(38,0)"))).first()

    return digest(one) == digest(other)


def _stars(links: DataFrame) -> DataFrame:
    return links.select(F.col("dst").alias("node"), F.col("src").alias("component")).union(
        links.select(F.col("src").alias("node"), F.col("src").alias("component")).distinct()
    )
