"""Which tokens of two tokenizers stand for the same text, and how often in a whole corpus.

Both encode every text.  Where a token of each ends at the same byte, the text is cut; the
tokens between two cuts are a group, and each pair of a first and a second token in a group is a link.
`count_links` counts for each pair of ids how many documents link it.  The distinct pairs get a minimal perfect hash, so a
task counts its documents in a plain vector, and Spark adds the vectors up in a tree.
`align_documents` then aligns the texts again and looks the counts up.

Both tokenizers always cut before a single space between two other characters, so a text is aligned in
parts: a space with what follows up to the next such space.  Parts repeat, and each is encoded once.
"""

from __future__ import annotations

import hashlib
import json
import math
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskframe.llm.perfect_hash import BUCKET_KEYS, PerfectHash, settle
from riskframe.llm.words import WordTable, offsets, slices, sums, with_text_columns
from riskframe.session import stored

PART = re.compile(r" (?<=\S )(?=\S)")
# A space at either end of a text or beside other white space, which does not separate parts.
WIDE_SPACE = r"(?:^|[\t-\r\x1c- \x{85}\p{Z}]) | (?:[\t-\r\x1c- \x{85}\p{Z}]|$)"
# How byte-level tokenizers split text before merging.
BYTE_LEVEL_PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KNOWN_PARTS = 700_000
BRANCH = 16


@dataclass
class Links:
    """The aligned tokens of a list of parts; `bounds` says where the links of each part begin."""

    numbers: np.ndarray  # for each part: first tokens, second tokens, groups, links, 1 if its bytes differ
    pairs: np.ndarray
    times: np.ndarray
    bounds: np.ndarray
    tokens: tuple  # (ids, group of each id) of the first and of the second tokenizer, and the first group of each part


class Aligner:
    """Aligns a byte-level `tokenizers` file with a `sentencepiece` model that puts a space before each text."""

    def __init__(self, first: str, second: str):
        file = Tokenizer.from_file(first)
        model = json.loads(file.to_str())["model"]
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
        self.first_bytes = {i: bytes(byte_of[c] for c in token) for token, i in model["vocab"].items() if all(c in byte_of for c in token)}
        merged = [model["vocab"]["".join(m) if isinstance(m, list) else m.replace(" ", "", 1)] for m in model["merges"]]
        if merged == sorted(merged):  # ids say which merge comes first, so the faster library gives the same tokens
            ranks = {token: i for i, token in self.first_bytes.items()}
            self.encode_first = tiktoken.Encoding("first", pat_str=BYTE_LEVEL_PIECES, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        else:
            file.encode_special_tokens = True
            self.encode_first = lambda text: file.encode(text, add_special_tokens=False).ids
        self.second = sentencepiece.SentencePieceProcessor(model_file=second)
        self.second_ids = self.second.get_piece_size()
        byte = lambda i: bytes([int(self.second.id_to_piece(i)[3:-1], 16)])
        self.second_bytes = {i: byte(i) if self.second.is_byte(i) else self.second.id_to_piece(i).replace("▁", " ").encode() for i in range(self.second_ids)}
        self.first_sizes, self.second_sizes = _sizes(self.first_bytes), _sizes(self.second_bytes)

    def __call__(self, parts: list[str]) -> Links:
        """Align each part with a space before it.  A part has no tokens if either tokenizer changes its bytes."""
        second = self.second.encode(parts, num_threads=1)
        changed = np.zeros(len(parts), bool)
        a = np.array(self._first_ids(parts), np.int64)
        if self._changed(" ".join(parts), a.tolist(), chain.from_iterable(second)):
            first = [self.encode_first(" " + p) for p in parts]
            changed[:] = [self._changed(*x) for x in zip(parts, first, second)]
            first, second = ([[] if bad else ids for bad, ids in zip(changed, side)] for side in (first, second))
            a = np.fromiter(chain.from_iterable(first), np.int64)
        b_bounds = offsets(map(len, second))
        b = np.fromiter(chain.from_iterable(second), np.int64, int(b_bounds[-1]))
        a_ends, b_ends = np.cumsum(self.first_sizes[a]), np.cumsum(self.second_sizes[b])
        a_bounds = np.searchsorted(a_ends, np.append(0, b_ends)[b_bounds], "right")
        ends_a, ends_b = (np.zeros(int(a_ends[-1]) + 1 if len(a) else 1, bool) for _ in range(2))
        ends_a[a_ends], ends_b[b_ends] = True, True
        a_cut, b_cut = ends_b[a_ends], ends_a[b_ends]
        a_group, b_group = np.cumsum(a_cut) - a_cut, np.cumsum(b_cut) - b_cut
        first_group = np.append(a_group, a_cut.sum())[a_bounds]
        pairs, times, group = self._pairs(a, a_group, b, b_group)
        bounds = np.searchsorted(group, first_group)
        numbers = np.column_stack([np.diff(a_bounds), np.diff(b_bounds), np.diff(first_group), sums(times, bounds), changed]).astype(np.int64)
        return Links(numbers, pairs, times, bounds, (a, a_group, b, b_group, first_group))

    def _first_ids(self, parts: list[str]) -> list[int]:
        """The first tokenizer's ids of all parts; those without white space at either end are encoded together."""
        ids = []
        for edged, run in groupby(parts, lambda p: not p or p[0].isspace() or p[-1].isspace()):
            for text in run if edged else [" ".join(run)]:
                ids += self.encode_first(" " + text)
        return ids

    def _changed(self, part: str, first: Iterable[int], second: Iterable[int]) -> bool:
        data = (" " + part).encode()
        return b"".join(map(self.first_bytes.__getitem__, first)) != data or b"".join(map(self.second_bytes.__getitem__, second)) != data

    def _pairs(self, a: np.ndarray, a_group: np.ndarray, b: np.ndarray, b_group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct pairs of ids in each group, how many links each stands for, and its group."""
        a_key, a_times = np.unique(a_group << 32 | a, return_counts=True)
        b_key, b_times = np.unique(b_group << 32 | b, return_counts=True)
        groups = int(a_group[-1]) + 1 if len(a) else 0
        b_count = np.bincount(b_key >> 32, minlength=groups)
        partners = b_count[a_key >> 32]
        at = offsets(partners)
        other = np.arange(at[-1]) + np.repeat(offsets(b_count)[:-1][a_key >> 32] - at[:-1], partners)
        one = np.repeat(np.arange(len(a_key)), partners)
        ids = np.int64(2**32 - 1)
        return (a_key[one] & ids) * self.second_ids + (b_key[other] & ids), a_times[one] * b_times[other], a_key[one] >> 32


def _sizes(tokens: dict[int, bytes]) -> np.ndarray:
    sizes = np.zeros(max(tokens) + 1, np.int64)
    sizes[list(tokens)] = [len(t) for t in tokens.values()]
    return sizes


class GroupWriter:
    """Writes the groups of aligned parts as text: `a1,a2|b1;a3|b2;`."""

    def __init__(self, align: Aligner):
        ids = [str(i) for i in range(max(len(align.first_sizes), align.second_ids))]
        self.ended = {sign: np.array([i + sign for i in ids], object) for sign in ",|;"}

    def __call__(self, links: Links) -> list[str]:
        a, a_group, b, b_group, first = links.tokens
        groups = int(first[-1])
        a_at, b_at = (offsets(np.bincount(g, minlength=groups)) for g in (a_group, b_group))
        written = np.empty(len(a) + len(b), object)
        for ids, last, place, end in ((a, a_at[1:] - 1, np.arange(len(a)) + b_at[a_group], "|"), (b, b_at[1:] - 1, np.arange(len(b)) + a_at[b_group + 1], ";")):
            signs = self.ended[","][ids]
            signs[last] = self.ended[end][ids[last]]
            written[place] = signs
        written, cuts = written.tolist(), (a_at + b_at)[first].tolist()
        return ["".join(written[i:j]) for i, j in zip(cuts, cuts[1:])]


def number_parts(table: WordTable, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of the parts of all texts in `table`, and where those of each text begin."""
    plain = pc.and_(pc.invert(pc.match_substring_regex(texts, WIDE_SPACE)), pc.not_equal(texts, "")).fill_null(False)
    rest = []
    if not pc.all(plain).as_py():
        each = list(zip(texts.to_pylist(), plain.to_pylist()))
        rest = [PART.split(t) if t and not p else [] for t, p in each]
        texts = pa.array([t if p else None for t, p in each], pa.string())
    split = pc.split_pattern(texts, " ")
    counts = pc.fill_null(pc.list_value_length(split), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    parts = pa.concat_arrays([split.flatten(), pa.array([p for text in rest for p in text], pa.string())]).dictionary_encode()
    numbers = table.numbers(parts.dictionary.to_numpy(zero_copy_only=False).tolist())[parts.indices.to_numpy()]
    if rest:
        more = np.array([len(text) for text in rest], np.int64)
        numbers = numbers[np.argsort(np.concatenate([np.repeat(np.arange(len(texts)), counts), np.repeat(np.arange(len(texts)), more)]), kind="stable")]
        counts = counts + more
    return numbers, offsets(counts)


_aligners: dict[tuple[str, str], Aligner] = {}


def aligner(first: str, second: str) -> Aligner:
    """One aligner for each Python worker."""
    if (first, second) not in _aligners:
        _aligners[first, second] = Aligner(first, second)
    return _aligners[first, second]


def _distinct_pairs(docs: DataFrame, text: str, make: Callable[[], Aligner]) -> DataFrame:
    """`pair`: first id x number of second ids + second id, for all that any text links."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align, met = make(), np.zeros(0, np.int64)

        def learn(parts: list[str]) -> np.ndarray:
            nonlocal met
            met = np.union1d(met, align(parts).pairs)
            return np.zeros((len(parts), 0))

        table = WordTable(learn, KNOWN_PARTS)
        for batch in slices(batches, "text"):
            number_parts(table, batch.column("text"))
            if len(met) > 4_000_000:
                yield pa.RecordBatch.from_pydict({"pair": met})
                met = np.zeros(0, np.int64)
        yield pa.RecordBatch.from_pydict({"pair": met})

    return docs.select(F.col(text).cast("string").alias("text")).mapInArrow(run, "pair bigint").distinct()


def _hashed(pairs: DataFrame, buckets: int) -> DataFrame:
    """Each bucket's keys in hash order and its bitmaps."""

    def build(key, table):
        keys, levels = settle(table.column("pair").to_numpy())
        return pa.table({"bucket": [key[0].as_py()], "keys": [keys.tobytes()], "levels": pa.array([[x.tobytes() for x in levels]], pa.list_(pa.binary()))})

    return pairs.groupBy((F.col("pair") % buckets).alias("bucket")).applyInArrow(build, "bucket bigint, keys binary, levels array<binary>")


def _collected(hashed: DataFrame, buckets: int) -> PerfectHash:
    rows = hashed.select("bucket", "keys", "levels").collect()
    return PerfectHash(buckets, [(r[0], np.frombuffer(r[1], np.int64), [np.frombuffer(x, np.uint64) for x in r[2]]) for r in rows])


def _counted(docs: DataFrame, text: str, make: Callable[[], Aligner], found: PerfectHash) -> DataFrame:
    """`bucket`, `counts`: for each pair of a bucket in hash order, the number of documents that link it."""
    shared = docs.sparkSession.sparkContext.broadcast(found)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align, index = make(), shared.value
        counts, last = np.zeros((2, len(index.keys)), np.int64)
        linked: list[np.ndarray] = []

        def learn(parts: list[str]) -> np.ndarray:
            """Where the pairs of each part lie in `linked`, and whether the part has changed bytes."""
            if table.rows is None:
                linked[:] = [np.zeros(0, np.int64)]
            links = align(parts)
            begin = len(linked[0]) + links.bounds
            linked[0] = np.concatenate([linked[0], index(links.pairs)])
            return np.column_stack([begin[:-1], np.diff(begin), links.numbers[:, 4]])

        table = WordTable(learn, KNOWN_PARTS)
        for batch in slices(batches, "text"):
            numbers, bounds = number_parts(table, batch.column("text"))
            if not len(numbers):
                continue
            start, size, changed = table.rows[numbers].T
            at = offsets(size)
            pairs = linked[0][np.arange(at[-1]) + np.repeat(start - at[:-1], size)]
            for first, stop, bad in zip(at[bounds], at[bounds[1:]], sums(changed, bounds)):
                if not bad:
                    own = pairs[first:stop]
                    own = own[own >= 0]
                    place = np.arange(len(own))
                    last[own] = place
                    counts[own[last[own] == place]] += 1  # each pair once
        task = TaskContext.get().partitionId()
        for bucket, (first, stop) in index.first.items():
            if counts[first:stop].any():
                yield pa.RecordBatch.from_pydict({"bucket": [bucket], "branch": [task // BRANCH], "counts": [counts[first:stop].tobytes()]})

    vectors = docs.select(F.col(text).cast("string").alias("text")).mapInArrow(run, "bucket bigint, branch bigint, counts binary")
    return _summed(_summed(vectors, ["bucket", "branch"]), ["bucket"])


def _summed(vectors: DataFrame, by: list[str]) -> DataFrame:
    """Add the vectors of each group up, one at a time."""

    def add(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for counts in batch.column("counts"):
                total = total + np.frombuffer(counts.as_buffer(), np.int64)
        yield pa.RecordBatch.from_pydict({c: [k.as_py()] for c, k in zip(by, key)} | {"counts": [total.tobytes()]})

    return vectors.groupBy(*by).applyInArrow(add, ", ".join(f"{c} bigint" for c in by) + ", counts binary")


@dataclass
class LinkCounts:
    """For each pair of linked ids, the number of documents that link it.

    `table` has a row for each bucket of the hash: `bucket`, `keys` (pairs in hash order), `levels`, and
    `counts`, null if no document links any of them.
    """

    table: DataFrame
    buckets: int
    first: str
    second: str
    block: int  # buckets that a task may hold at once

    def blocks(self) -> Iterator[DataFrame]:
        for start in range(0, self.buckets, self.block):
            yield self.table.where(F.col("bucket").between(start, start + self.block - 1))

    def rows(self) -> DataFrame:
        """`first_id`, `second_id`, `documents`: the counts as a plain table."""
        second_ids = aligner(self.first, self.second).second_ids

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for keys, counts in zip(batch.column("keys"), batch.column("counts")):
                    one, other = np.divmod(np.frombuffer(keys.as_buffer(), np.int64), second_ids)
                    yield pa.RecordBatch.from_pydict({"first_id": one, "second_id": other, "documents": np.frombuffer(counts.as_buffer(), np.int64)})

        return self.table.select("keys", "counts").where("counts is not null").mapInArrow(run, "first_id bigint, second_id bigint, documents bigint").where("documents > 0")


def count_links(docs: DataFrame, first: str, second: str, text: str = "text", most_pairs: int = 8_000_000) -> LinkCounts:
    """Count the documents that link each pair of token ids.

    `first` is the path of a byte-level `tokenizers` file, `second` that of a `sentencepiece` model; every
    executor must be able to read both.  A task holds the hash and counts of about `most_pairs` pairs, some 20 bytes each; if there are more,
    the texts are read again for each further block of pairs.  Null and empty texts link nothing, nor do texts whose
    bytes a tokenizer changes.  Repeated rows count each time.
    """
    make = lambda: aligner(first, second)
    pairs = stored(_distinct_pairs(docs, text, make), "linked-pairs")
    buckets, second_ids = max(1, -(-pairs.count() // BUCKET_KEYS)), make().second_ids
    while math.gcd(buckets, second_ids) > 1:  # else the second ids alone would choose the bucket
        buckets += 1
    hashed = stored(_hashed(pairs, buckets), "hashed-pairs")
    found = LinkCounts(hashed, buckets, first, second, max(1, most_pairs // BUCKET_KEYS))
    counted = [stored(_counted(docs, text, make, _collected(block, buckets)), "link-counts") for block in found.blocks()]
    counts = reduce(DataFrame.unionAll, counted)
    found.table = stored(hashed.join(counts, "bucket", "left"), "counted-pairs")
    return found


def align_documents(docs: DataFrame, counts: LinkCounts, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Align each text and describe its links by their counts in `counts`.

    Adds `first_tokens`, `second_tokens`, `groups`, `links`, `best_links` (links whose count is the highest of their
    first id), `count_sum` (the counts of all links added up) and `groups_sha256`, a digest of the
    groups written as `a1,a2|b1;a3|b2`.  A text without tokens, as `count_links` defines it, has zeros and an empty digest.
    `keep` names the columns to carry along, by default all; one that is named like an added column is replaced.
    """
    align = aligner(counts.first, counts.second)
    best = counts.rows().groupBy("first_id").agg(F.max("documents").alias("most")).collect()  # at most one row for each token
    top = np.zeros(len(align.first_sizes), np.int64)
    for r in best:
        top[r.first_id] = r.most
    names = ["first_tokens", "second_tokens", "groups", "links", "groups_sha256"]
    kept = [c for c in (docs.columns if keep is None else keep) if c not in [*names, "best_links", "count_sum"]]
    found = docs.select(*(F.col(f"`{c}`") for c in kept), F.col(f"`{text}`").cast("string").alias("text to align"))
    sums_of: list[tuple[str, str]] = []
    for block in counts.blocks():
        if sums_of:
            found = stored(found, "aligned-texts")
        number = len(sums_of)
        sums_of.append((f"best links {number}", f"count sum {number}"))
        added = ", ".join(f"{c} {'string' if c == 'groups_sha256' else 'bigint'}" for c in names) + f", `{sums_of[-1][0]}` bigint, `{sums_of[-1][1]}` bigint"
        found = with_text_columns(found, "text to align", added, _describer(block, counts, top, align.second_ids))
    totals = [reduce(lambda x, y: x + y, (F.col(f"`{c}`") for c in columns)) for columns in zip(*sums_of)]
    return found.select(*(F.col(f"`{c}`") for c in kept), *names[:4], totals[0].alias("best_links"), totals[1].alias("count_sum"), names[4])


def _describer(block: DataFrame, counts: LinkCounts, top: np.ndarray, second_ids: int) -> Callable:
    """Makes the function that describes texts by the counts of one block of pairs."""
    index = _collected(block, counts.buckets)
    documents = np.zeros(len(index.keys) + 1, np.int64)  # the last is for pairs that have no index
    for bucket, found in block.select("bucket", "counts").where("counts is not null").collect():
        documents[slice(*index.first[bucket])] = np.frombuffer(found, np.int64)
    shared = block.sparkSession.sparkContext.broadcast((index, documents, top))
    first, second = counts.first, counts.second

    def make():
        align, (index, documents, top), shown = aligner(first, second), shared.value, []
        write = GroupWriter(align)

        def learn(parts: list[str]) -> np.ndarray:
            if table.rows is None:
                shown.clear()
            links = align(parts)
            shown.extend(write(links))
            at = index(links.pairs)
            count = documents[at]
            highest = (at >= 0) & (count == top[links.pairs // second_ids])
            return np.column_stack([links.numbers, sums(highest * links.times, links.bounds), sums(count * links.times, links.bounds)]).astype(np.int64)

        table = WordTable(learn, KNOWN_PARTS)

        def describe(texts: list[str | None]) -> list:
            numbers, bounds = number_parts(table, pa.array(texts, pa.string()))
            totals = sums(table.rows[numbers], bounds).astype(np.int64)
            totals[totals[:, 4] > 0] = 0
            tokens, numbers = totals[:, 0] > 0, numbers.tolist()
            digests = [hashlib.sha256("".join([shown[i] for i in numbers[a:b]])[:-1].encode()).hexdigest() if any_ else "" for a, b, any_ in zip(bounds, bounds[1:], tokens)]
            return [*totals[:, :4].T, digests, totals[:, 5], totals[:, 6]]

        return describe

    return make
