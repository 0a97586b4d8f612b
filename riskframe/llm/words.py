"""Whole texts as arrays of word numbers, inside Spark tasks.

Most text models here need a few numbers for each word.  Words repeat, so
`WordTable` computes the numbers once for each distinct word and then works
on integer arrays.  `with_text_columns` runs such a model over every whole text of a
DataFrame in pieces of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 1_000_000


class WordTable:
    """Rows of numbers for distinct words; forgets all of them once there are more than `limit`."""

    def __init__(self, rows_of: Callable[[list], np.ndarray], limit: int = 250_000):
        self.rows_of, self.limit = rows_of, limit
        self.seen: dict = {}
        self.rows: np.ndarray | None = None

    def numbers(self, words: list) -> np.ndarray:
        """The position of each word in `rows`, valid until the next call."""
        if self.rows is None or len(self.seen) > self.limit:
            self.seen, self.rows = _Numbering(), None
        known = len(self.seen)
        found = np.fromiter(map(self.seen.__getitem__, words), np.int64, len(words))
        if len(self.seen) > known or self.rows is None:
            fresh = list(islice(reversed(self.seen), len(self.seen) - known))[::-1]
            rows = self.rows_of(fresh)
            self.rows = rows if self.rows is None else np.concatenate([self.rows, rows])
        return found


class _Numbering(dict):
    """Gives each new key the next number."""

    def __missing__(self, key):
        self[key] = number = len(self)
        return number


def slices(batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about `size` bytes of text; a longer text is a run of its own."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            read = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, read + size, "right")))
            yield batch.slice(at, stop - at)
            at = stop


def offsets(counts: Iterable[int]) -> np.ndarray:
    """Where each run of `counts` items begins, and the total at the end."""
    return np.concatenate([[0], np.cumsum(np.fromiter(counts, np.int64))])


def sums(rows: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of `rows` in each run between neighbouring `bounds`; an empty run gives zero."""
    out = np.zeros((len(bounds) - 1, *rows.shape[1:]), np.float64)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        out[full] = np.add.reduceat(rows, bounds[full], axis=0, dtype=np.float64)
    return out


def with_text_columns(df: DataFrame, text: str, added: str, make: Callable[[], Callable[[list], list]], keep: list[str] | None = None) -> DataFrame:
    """Add columns computed from whole texts.

    `make()` runs once in each task and returns a function from a list of
    texts (None where null) to one array for each column of the schema
    `added`.  `keep` names the columns to carry along, by default all; one
    that is named like an added column is replaced.
    """
    new = StructType.fromDDL(added)
    kept = [c for c in (df.columns if keep is None else keep) if c not in new.names]
    source = "text to read"
    schema = StructType([df.schema[c] for c in kept] + new.fields)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = make()
        for part in slices(batches, source):
            columns = model(part.column(source).to_pylist())
            arrays = [part.column(i) for i in range(len(kept))]
            arrays += [pa.array(c, arrow.field(len(kept) + i).type) for i, c in enumerate(columns)]
            yield pa.RecordBatch.from_arrays([a.cast(f.type) for a, f in zip(arrays, arrow)], schema=arrow)

    columns = [F.col(f"`{c}`") for c in kept]
    return df.select(*columns, F.col(f"`{text}`").cast("string").alias(source)).mapInArrow(run, schema)


def ngram_sums(words: list[str], weights: np.ndarray, sizes: tuple[int, ...], reduce=np.add) -> np.ndarray:
    """For each word, the reduced weight rows of its UTF-8 byte n-grams, one space on either side included."""
    out = np.zeros((len(words), weights.shape[1]), np.float32)
    for word, slot in ngram_slots(words, sizes, len(weights)):
        starts = np.flatnonzero(np.diff(word, prepend=-1))
        if len(starts):
            at = word[starts]
            out[at] = reduce(out[at], reduce.reduceat(weights[slot], starts, axis=0))
    return out


def ngram_slots(words: list[str], sizes: tuple[int, ...], slots: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, the word number and hashed slot of every n-gram, in word order.

    Words must not hold spaces.
    """
    data = np.frombuffer((" " + " ".join(words) + " ").encode("utf-8", "replace"), np.uint8)
    spaces = np.cumsum(data == 32)
    wide = data.astype(np.uint32)
    for n in sizes:
        count = len(data) - n + 1
        if count <= 0 or not words:
            continue
        inside = spaces[n - 2 : n - 2 + count] == spaces[:count]  # at most the last byte is a space
        code = np.full(count, n, np.uint32)
        for i in range(n):
            code = (code ^ wide[i : i + count]) * np.uint32(16777619)
        code ^= code >> np.uint32(15)
        yield spaces[:count][inside] - 1, (code[inside] % np.uint32(slots)).astype(np.int64)
