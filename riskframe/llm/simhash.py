"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join.

A fingerprint has one bit for each bit position of the shingle hashes: set if
more than half of the hashes have it.  Documents are linked when their
fingerprints differ in at most `distance` bits, and linked documents form groups.

The join walks a binary trie of all fingerprints against itself.  It goes
down pairs of nodes together, counts the bits in which their paths differ,
and leaves a pair once the count exceeds its budget.  To keep the budget
small near the root, the 64 bits are read from `distance + 1` starting points:
by the pigeonhole principle on a circle, each close pair has one start from which
the first i of `distance + 1` blocks differ in fewer than i bits.  So the
first block is equal, and Spark deals the fingerprints to tasks by its leading bits.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.components import connected_components
from riskframe.session import stored
from riskframe.llm.words import offsets, sums, with_text_columns

BITS = 64
FRONTIER = 1 << 18  # node pairs or leaf pairs held at once


def fingerprints_of(texts: list[str | None], shingle: int) -> np.ndarray:
    """The unsigned 64-bit fingerprint of each text.

    Words are split at ASCII white space and A-Z lower-cased.  A text with
    fewer words than a shingle is one shingle; one without words gets zero.
    """
    hashes, counts = [], []
    hash_of = xxhash.xxh64_intdigest
    for text in texts:
        words = (text or "").encode("utf-8", "replace").lower().split()
        if not words:
            counts.append(0)
            continue
        line = b" ".join(words)
        ends = np.cumsum([len(w) + 1 for w in words]) - 1
        begins = [0, *(ends[: max(0, len(words) - shingle)] + 1).tolist()]
        hashes += [hash_of(line[a:b], 42) for a, b in zip(begins, ends[min(shingle, len(words)) - 1 :].tolist())]
        counts.append(len(begins))
    bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(-1, BITS)
    bounds = offsets(counts)
    majority = sums(bits, bounds) * 2 > np.diff(bounds)[:, None]
    return np.packbits(majority, axis=1).view(">u8").ravel().astype(np.uint64)


def with_fingerprints(docs: DataFrame, text: str = "text", shingle: int = 4, keep: list[str] | None = None) -> DataFrame:
    """Add `fingerprint`, the 64 bits as a signed BIGINT; null and empty texts get 0."""
    return with_text_columns(docs, text, "fingerprint bigint", lambda: lambda texts: [fingerprints_of(texts, shingle).view(np.int64)], keep)


def _leaf_pairs(low_a, high_a, low_b, high_b):
    """Every pair of positions from [low_a, high_a) x [low_b, high_b), for arrays of ranges."""
    width, size = high_b - low_b, (high_a - low_a) * (high_b - low_b)
    row = np.repeat(np.arange(len(size)), size)
    at = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
    return low_a[row] + at // width[row], low_b[row] + at % width[row]


def block_starts(distance: int) -> list[int]:
    """The first bit of each of `distance + 1` blocks, and the end of the last."""
    return [math.ceil(BITS * i / (distance + 1)) for i in range(distance + 2)]


def trie_links(values: np.ndarray, distance: int, start: int = 0):
    """Yield arrays (i, j) of positions in sorted distinct `values` that differ in at most `distance` bits.

    `values` are turned so that they begin with block `start`.  Only pairs within the growing budget
    of that start are sure to be found.  Blocks differ in length, so each start has its own edges.
    """
    lengths = np.roll(np.diff(block_starts(distance)), -start)
    edges = np.cumsum(lengths).tolist()
    n = np.int64(len(values))
    stack = [(0, *(np.array([x]) for x in (0, n, 0, n, 0)))]
    while stack:
        depth, low_a, high_a, low_b, high_b, differ = stack.pop()
        size = (high_a - low_a) * (high_b - low_b)
        small = size <= 64
        if small.any():
            leaves = [x[small] for x in (low_a, high_a, low_b, high_b)]
            for at in range(0, len(leaves[0]), FRONTIER // 64):
                i, j = _leaf_pairs(*(x[at : at + FRONTIER // 64] for x in leaves))
                near = (i < j) & (np.bitwise_count(values[i] ^ values[j]) <= distance)
                yield i[near], j[near]
            low_a, high_a, low_b, high_b, differ = (x[~small] for x in (low_a, high_a, low_b, high_b, differ))
        if not len(low_a):
            continue
        if len(low_a) > FRONTIER:
            for half in np.array_split(np.arange(len(low_a)), 2):
                stack.append((depth, *(x[half] for x in (low_a, high_a, low_b, high_b, differ))))
            continue
        # the first value of each node with a one at this depth splits the node's range
        bit = np.uint64(1) << np.uint64(BITS - 1 - depth)
        ones = [np.clip(np.searchsorted(values, (values[low] & ~(bit | (bit - np.uint64(1)))) | bit), low, high) for low, high in ((low_a, high_a), (low_b, high_b))]
        same = low_a == low_b
        children = [
            (low_a, ones[0], low_b, ones[1], differ),
            (ones[0], high_a, ones[1], high_b, differ),
            (low_a, ones[0], ones[1], high_b, differ + 1),
            (ones[0][~same], high_a[~same], low_b[~same], ones[1][~same], differ[~same] + 1),
        ]
        joined = [np.concatenate(x) for x in zip(*children)]
        budget = next(i for i, edge in enumerate(edges) if depth < edge)
        alive = (joined[0] < joined[1]) & (joined[2] < joined[3]) & (joined[4] <= budget)
        stack.append((depth + 1, *(x[alive] for x in joined)))


def _union(parent: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Merge the sets of i and j in `parent`, where each entry points straight to its smallest member."""
    while len(i):
        i, j = parent[i], parent[j]
        apart = i != j
        i, j = i[apart], j[apart]
        np.minimum.at(parent, np.maximum(i, j), np.minimum(i, j))
        while not np.array_equal(parent, up := parent[parent]):
            parent[:] = up


def similar_fingerprints(fingerprints: DataFrame, distance: int = 4, task_rows: int = 40_000) -> DataFrame:
    """Links (`src`, `dst`) that join all fingerprints within `distance` bits into the same groups.

    Takes distinct non-null `fingerprint` values.  Each task reports a tree for each
    group it finds, not all pairs.  A prefix with more than `task_rows`
    fingerprints is dealt to several tasks, one for each pair of its parts.
    """
    starts = block_starts(distance)[:-1]
    total = fingerprints.count()
    lead = min(min(np.diff([*starts, BITS])), max(0, math.ceil(math.log2(max(1, total) / task_rows * 4))))
    value = F.col("fingerprint")
    turned = F.explode(F.array(*(
        F.struct(F.lit(k).alias("start"), (F.shiftleft(value, s).bitwiseOR(F.shiftrightunsigned(value, BITS - s)) if s else value).alias("value"))
        for k, s in enumerate(starts)
    )))
    rows = fingerprints.select(turned.alias("t")).select("t.*").withColumn("lead", F.shiftrightunsigned("value", BITS - lead) if lead else F.lit(0).cast("bigint"))
    # at most (distance + 1) * 2 ** lead rows, fewer than 100,000
    parts = rows.groupBy("start", "lead").agg(F.ceil(F.count("*") / task_rows).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("value"), F.col("parts")).cast("int")
    dealt = rows.join(F.broadcast(parts), ["start", "lead"]).withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    dealt = dealt.select("start", "lead", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "value")

    def join(table: pa.Table) -> pa.Table:
        values = np.unique(table.column("value").to_numpy().view(np.uint64))
        parent = np.arange(len(values))
        start = table.column("start")[0].as_py()
        for i, j in trie_links(values, distance, start):
            _union(parent, i, j)
        linked = np.flatnonzero(parent != np.arange(len(values)))
        s = np.uint64(starts[start])
        back = (values >> s) | (values << (np.uint64(BITS) - s)) if s else values
        return pa.table({"src": back[linked].view(np.int64), "dst": back[parent[linked]].view(np.int64)})

    return dealt.groupBy("start", "lead", "a", "b").applyInArrow(join, "src bigint, dst bigint")


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text: str = "text", shingle: int = 4, distance: int = 4) -> DataFrame:
    """One row for each document: `id_column`, `fingerprint`, `component_id`, `copies`.

    `component_id` is the smallest id that can be reached over links, the document's own included;
    `copies` counts the documents with the same fingerprint.  Null and empty texts share fingerprint 0.
    Rows with a null id are members too and name a group only if it has no other ids.
    Repeated rows stay repeated.
    """
    marked = stored(with_fingerprints(docs.select(id_column, text), text, shingle, [id_column]), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min(id_column).alias("first_id"), F.count("*").alias("copies")), "distinct-fingerprints")
    groups = connected_components(similar_fingerprints(distinct.select("fingerprint"), distance))
    grouped = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "component").select("fingerprint", "component_id", "copies")
    return marked.join(named, "fingerprint").select(id_column, "fingerprint", "component_id", "copies")


def hexadecimal(fingerprint: str = "fingerprint"):
    """A signed BIGINT as 16 lowercase hex digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def without_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text", shingle: int = 4, distance: int = 4) -> DataFrame:
    """One document of each group of near-duplicates, with all its columns: that of the smallest id.

    Of rows that share that id one stays.  Rows with a null id stay only if no other row in their group has one.
    """
    row = "row hash"
    marked = docs.withColumn(row, F.struct(F.col(id_column).isNull().alias("last"), F.col(id_column).alias("id"), F.xxhash64(text).alias("text")))
    groups = near_duplicate_groups(marked, row, text, shingle, distance)
    kept = groups.select(F.col("component_id").alias(row)).distinct()
    return marked.join(kept, row, "left_semi").dropDuplicates([row]).drop(row)
