"""Removal of passages that occur more than once in a corpus.

Every window of `window` consecutive words gets a Rabin-Karp hash.  Spark
counts the hashes over all documents; words under a window that occurs twice
or more, in one document or in several, are cut.  Overlapping repeated windows merge
into the longest intervals.

Hashes travel in packed runs: one row holds those that a piece of the input has
in one part of the hash range, so a shuffled window costs eight bytes.  Windows that
repeat within a piece are counted there, so a passage that a third of all
documents share reaches its counting task once for each piece, not for each document.
Hashes have 64 bits: among n windows, one that is unique is cut by mistake with probability n / 2**64.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskframe.llm.words import WordTable, offsets, slices

BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
BACK = np.uint64(pow(int(BASE), -1, 1 << 64))
PIECE_WINDOWS = 1_000_000
OWNER, BUCKET = "document hash", "document bucket"
BUCKET_BYTES = 8_000_000


class WindowHashes:
    """Hashes of all word windows of a list of texts; keeps the hashes of words it has seen."""

    def __init__(self, window: int):
        self.window = window
        self.table = WordTable(lambda words: np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)))

    def __call__(self, words: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """The hashes in text order, and the bounds of each text's run of hashes."""
        counts = np.fromiter(map(len, words), np.int64, len(words))
        windows = np.maximum(counts - self.window + 1, 0)
        bounds = offsets(windows)
        if not bounds[-1]:
            return np.zeros(0, np.uint64), bounds
        numbers = self.table.numbers([w for text in words for w in text])
        powers = np.cumprod(np.full(len(numbers), BASE))
        before = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.table.rows[numbers] * powers)])
        begins = np.repeat(offsets(counts)[:-1] - bounds[:-1], windows) + np.arange(bounds[-1])
        back = np.cumprod(np.full(len(numbers), BACK))[begins]
        hashes = (before[begins + self.window] - before[begins]) * back
        return hashes ^ (hashes >> np.uint64(29)), bounds


def _words(text: str | None) -> list[bytes]:
    """Runs of characters other than ASCII white space."""
    return (text or "").encode("utf-8", "replace").split()


def _repeated(hashes: np.ndarray) -> np.ndarray:
    """The sorted distinct values that occur more than once."""
    ordered = np.sort(hashes)
    return np.unique(ordered[1:][ordered[1:] == ordered[:-1]])


def _among(hashes: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Which hashes are in the sorted array `chosen`."""
    if not len(chosen):
        return np.zeros(len(hashes), bool)
    return chosen[np.minimum(np.searchsorted(chosen, hashes), len(chosen) - 1)] == hashes


def _run_starts(values: np.ndarray) -> np.ndarray:
    """Where runs of equal neighbours begin."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])[: len(values)])


def _announce(window: int, parts: int):
    """Pack the window hashes of documents by part of the hash range."""
    schema = pa.schema([("part", pa.int64()), ("known", pa.bool_()), ("owners", pa.binary()), ("sizes", pa.binary()), ("hashes", pa.binary())])

    def rows(hashes, owners):
        def row(part, known, h, o):
            starts = _run_starts(o)
            sizes = np.diff(np.append(starts, len(o))).astype(np.uint32)
            return {"part": int(part), "known": known, "owners": o[starts].tobytes(), "sizes": sizes.tobytes(), "hashes": h.tobytes()}

        twice, none, out = _repeated(hashes), np.zeros(0, np.int64), []
        again = _among(hashes, twice)
        for known, h, o in ((False, hashes[~again], owners[~again]), (True, twice, None)):
            part = (h % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            starts = np.flatnonzero(np.diff(part[order], prepend=-1))
            for at in np.split(order, starts[1:]) if len(h) else []:
                out.append(row(part[at[0]], known, h[at], none if o is None else o[at]))
        if again.any():  # known to repeat already: only passed on to their documents, by any task
            out.append(row(int(hashes[0] % np.uint64(parts)), None, hashes[again], owners[again]))
        return pa.RecordBatch.from_pylist(out, schema)

    def run(batches):
        hashes_of = WindowHashes(window)
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for piece in slices(batches, "text"):
            hashes, bounds = hashes_of([_words(t) for t in piece.column("text").to_pylist()])
            owner = np.repeat(piece.column(OWNER).to_numpy(zero_copy_only=False), np.diff(bounds))
            held.append((hashes, owner))
            if sum(len(h) for h, _ in held) >= PIECE_WINDOWS:
                yield rows(*map(np.concatenate, zip(*held)))
                held = []
        if sum(len(h) for h, _ in held):
            yield rows(*map(np.concatenate, zip(*held)))

    return run


def _count(buckets: int):
    """Find the windows in one part of the hash range that occur more than once, packed by bucket of documents."""

    def run(table: pa.Table) -> pa.Table:
        known = table.column("known").to_pylist()
        hashes = [np.frombuffer(h, np.uint64) for h in table.column("hashes").to_pylist()]
        counted = [h for h, k in zip(hashes, known) if k is not None] + [h for h, k in zip(hashes, known) if k]
        repeated = _repeated(np.concatenate([*counted, np.zeros(0, np.uint64)]))
        found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
        for h, k, owners, sizes in zip(hashes, known, table.column("owners").to_pylist(), table.column("sizes").to_pylist()):
            if not k:
                owner = np.repeat(np.frombuffer(owners, np.int64), np.frombuffer(sizes, np.uint32))
                hit = _among(h, repeated) if k is False else slice(None)
                found.append((owner[hit], h[hit]))
        owner, told = map(np.concatenate, zip(*found))
        bucket = np.mod(owner, buckets)
        order = np.lexsort((owner, bucket))
        runs = np.split(order, _run_starts(bucket[order])[1:]) if len(order) else []
        return pa.table({
            BUCKET: pa.array([int(bucket[at[0]]) for at in runs], pa.int64()),
            "owners": pa.array([owner[at].tobytes() for at in runs], pa.binary()),
            "repeated": pa.array([told[at].tobytes() for at in runs], pa.binary()),
        })

    return run


def covered(repeated: np.ndarray, window: int) -> np.ndarray:
    """The words under any repeated window, as a mask; `repeated` has a flag for each window."""
    change = np.zeros(len(repeated) + window, np.int64)
    change[:-window][repeated] += 1
    change[window:][repeated] -= 1
    return np.cumsum(change)[:-1] > 0


def remove_repeated_passages(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text", window: int = 50, keep: list[str] | None = None, tidy: bool = False, part_windows: int = 2_000_000
) -> DataFrame:
    """The documents without words that lie in a passage of `window` or more words occurring elsewhere.

    Adds `n_words` and `removed`, the cut intervals as word positions
    (`start` included, `stop` not).  A cut text is its remaining words with single spaces;
    others stay as they are, unless `tidy` asks for single spaces everywhere.  A null text counts as
    no words and becomes empty if `tidy`.  Every row stays, also one that loses all its words.
    Rows that repeat, with or without an id, are separate documents and so cut each other.
    """
    kept = [c for c in (keep or docs.columns) if c not in (text, "n_words", "removed")]
    source = docs.select(*(F.col(f"`{c}`") for c in kept), F.col(f"`{text}`").alias("text"), F.xxhash64(F.col(f"`{id_column}`"), F.col(f"`{text}`")).alias(OWNER))
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(size / 6 / part_windows))  # a word and its space take six bytes or so
    packed = source.select(OWNER, "text").mapInArrow(_announce(window, parts), "part bigint, known boolean, owners binary, sizes binary, hashes binary")
    buckets = max(1, math.ceil(size / BUCKET_BYTES))
    told = packed.groupBy("part").applyInArrow(_count(buckets), f"`{BUCKET}` bigint, owners binary, repeated binary")

    schema = StructType([docs.schema[c] for c in kept]).add(text, "string")
    schema = StructType(schema.fields + StructType.fromDDL("n_words bigint, removed array<struct<start: int, stop: int>>").fields)
    arrow = to_arrow_schema(schema)

    def cut(docs: pa.Table, told: pa.Table) -> pa.Table:
        hashes_of = WindowHashes(window)
        owners = np.frombuffer(b"".join(told.column("owners").to_pylist()), np.int64)
        order = np.argsort(owners, kind="stable")
        owners, repeated = owners[order], np.frombuffer(b"".join(told.column("repeated").to_pylist()), np.uint64)[order]
        done = [arrow.empty_table()]
        for piece in slices(docs.to_batches(), "text"):
            texts, own = piece.column("text").to_pylist(), piece.column(OWNER).to_numpy()
            words = [_words(t) for t in texts]
            first, last = np.searchsorted(owners, own), np.searchsorted(owners, own, "right")
            some = np.flatnonzero(first < last).tolist()
            hashes, bounds = hashes_of([words[i] for i in some])
            removed: list[list] = [[] for _ in texts]
            for k, i in enumerate(some):
                mask = covered(_among(hashes[bounds[k] : bounds[k + 1]], np.sort(repeated[first[i] : last[i]])), window)
                edges = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
                removed[i] = [{"start": a, "stop": b} for a, b in zip(edges[::2], edges[1::2])]
                texts[i] = b" ".join([w for w, gone in zip(words[i], mask.tolist()) if not gone]).decode()
            if tidy:
                texts = [t if r else b" ".join(w).decode() for t, r, w in zip(texts, removed, words)]
            columns = [piece.column(j) for j in range(len(kept))] + [pa.array(texts, pa.string()), pa.array(map(len, words), pa.int64()), pa.array(removed, arrow.field("removed").type)]
            done.append(pa.Table.from_arrays([c.cast(f.type) for c, f in zip(columns, arrow)], schema=arrow))
        return pa.concat_tables(done)

    dealt = source.withColumn(BUCKET, F.pmod(OWNER, F.lit(buckets).cast("bigint")))
    return dealt.groupBy(BUCKET).cogroup(told.groupBy(BUCKET)).applyInArrow(cut, schema)
