"""Packing of tokenized documents into training sequences of a fixed length.

Documents are dealt at random to groups, and each group is packed in one
task: first-fit decreasing, where a tournament tree over the free room of all open
sequences finds the first that still fits a piece.  Longer documents are cut at the
sequence length first.  Then the emptiest sequences are cut up to fill the gaps that are left in the
others, and the last one is split into lengths that are powers of two, which need no padding.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskframe.llm.words import SLICE_BYTES, WordTable, offsets

# Characters that change their meaning next to white space or as part of a special token: such texts are encoded whole.
SPECIAL = ("\x1c", "\x1d", "\x1e", "\x1f", "Σ", "<|")
LATIN = re.compile("[!-~\xa1-\xff]+")


class TextEncoder:
    """Token ids of whole texts.

    Tokenizers that lower-case text and split it at white space, letters, digits and signs
    before their byte-level merges (`word_bpe_49k.json`) give each word the same
    ids anywhere, so words are encoded once and looked up.  Any other tokenizer encodes each text whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        parts = json.loads(self.tokenizer.to_str())
        steps = (parts["pre_tokenizer"] or {}).get("pretokenizers") or []
        cleaning = (parts["normalizer"] or {}).get("normalizers") or []
        self.by_word = [s["type"] for s in steps] == ["Split", "ByteLevel"] and [s["type"] for s in cleaning] == ["NFC", "Replace", "Lowercase"] and steps[0]["invert"]
        self.merge = self.tokenizer.model.tokenize
        if self.by_word:
            self.pieces = regex.compile(steps[0]["pattern"]["Regex"]).findall
            self.ends = {sign for sign in ",.;:!?" if self.pieces(f"a{sign}") == ["a", sign]}  # most words that are not plain letters end with one
            shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
            hidden = [b for b in range(256) if b not in shown]
            self.as_sign = {b: 256 + i for i, b in enumerate(hidden)}
        self.table, self.known, self.ids = WordTable(self._rows, 400_000), {}, []

    def _piece(self, piece: str) -> list[int]:
        signs = piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.as_sign)
        self.known[piece] = ids = [t.id for t in self.merge(signs)]
        return ids

    def _rows(self, words: list[str]) -> np.ndarray:
        """Where each word's ids begin in `ids`, and how many they are."""
        if self.table.rows is None:
            self.known, self.ids = {}, np.zeros(0, np.uint32)
        fresh, counts, known = [], [], self.known
        for word in words:
            if word.isascii() and word.isalpha():
                ids = known.get(word) or self._piece(word)
            elif LATIN.fullmatch(word):
                start, end = word[:-1], word[-1]
                parts = (word,) if word.isalpha() else (start, end) if end in self.ends and start.isalpha() else self.pieces(word)
                ids = [i for p in parts for i in (known.get(p) or self._piece(p))]
            else:
                ids = self.tokenizer.encode(word, add_special_tokens=False).ids
            fresh += ids
            counts.append(len(ids))
        starts = offsets(counts)[:-1] + len(self.ids)
        self.ids = np.concatenate([self.ids, np.array(fresh, np.uint32)])
        return np.column_stack([starts, counts]).astype(np.int64).reshape(-1, 2)

    def __call__(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text; null counts as empty.  The words of about `SLICE_BYTES` of text are looked up together."""
        out: list[np.ndarray] = []
        for first, stop in _runs(texts):
            part = [t or "" for t in texts[first:stop]]
            alone = {i for i, t in enumerate(part) if not self.by_word or any(s in t for s in SPECIAL)}
            words = [[] if i in alone else t.lower().split() for i, t in enumerate(part)]
            numbers = self.table.numbers([w for text in words for w in text])
            starts, counts = self.table.rows[numbers].T
            bounds = offsets(counts)
            ids = self.ids[np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])]
            cuts = bounds[offsets(map(len, words))]
            for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                out.append(np.array(self.tokenizer.encode(part[i], add_special_tokens=False).ids, np.uint32) if i in alone else ids[a:b])
        return out


def _runs(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Neighbouring texts of about `SLICE_BYTES` characters together."""
    first = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= SLICE_BYTES:
            yield first, i + 1
            first, size = i + 1, 0
    if first < len(texts):
        yield first, len(texts)


class RoomTree:
    """A tournament tree over the free room of sequences; finds the first with enough."""

    def __init__(self, sequences: int, room: int):
        self.leaves = 1 << max(0, sequences - 1).bit_length()
        self.most = [room] * (2 * self.leaves)

    def place(self, size: int) -> int:
        """Take `size` from the first sequence that has it, and return its number."""
        most, at = self.most, 1
        while at < self.leaves:
            at *= 2
            if most[at] < size:
                at += 1
        most[at] -= size
        sequence = at - self.leaves
        while at > 1:
            at //= 2
            most[at] = max(most[2 * at], most[2 * at + 1])
        return sequence


def pack(lengths: list[int], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of pieces (document, start, length) that hold every token of every document once."""
    full = [[(d, start, capacity)] for d, n in enumerate(lengths) for start in range(0, n - capacity + 1, capacity)]
    rest = sorted(((n % capacity, d) for d, n in enumerate(lengths) if n % capacity), key=lambda x: (-x[0], x[1]))
    tree = RoomTree(len(rest), capacity)
    open_: dict[int, list] = {}
    for size, d in rest:
        open_.setdefault(tree.place(size), []).append((d, lengths[d] - size, size))
    by_room = sorted(open_.values(), key=lambda s: -sum(p[2] for p in s))
    first = 0
    while first < len(by_room) - 1:
        room = capacity - sum(p[2] for p in by_room[first])
        while room and len(by_room) - 1 > first:
            d, start, size = by_room[-1].pop()
            taken = min(size, room)
            by_room[first].append((d, start, taken))
            room -= taken
            if taken < size:
                by_room[-1].append((d, start + taken, size - taken))
            if not by_room[-1]:
                by_room.pop()
        first += 1
    last = by_room.pop() if by_room and sum(p[2] for p in by_room[-1]) < capacity else []
    left = sum(p[2] for p in last)
    while left:  # the largest power of two first
        room = 1 << (left.bit_length() - 1)
        left -= room
        by_room.append([])
        while room:
            d, start, size = last.pop(0)
            taken = min(size, room)
            by_room[-1].append((d, start, taken))
            room -= taken
            if taken < size:
                last.insert(0, (d, start + taken, size - taken))
    return full + by_room


def pack_documents(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text: str = "text", capacity: int = 2048, end_id: int = 1, group_rows: int = 2048) -> DataFrame:
    """One row for each piece of a document in a sequence of at most `capacity` tokens.

    Columns: `id_column`, `start` and `length` of the piece among the document's tokens, `doc_tokens`,
    `sequence_id`, `offset` in the sequence, and `ids`, the piece's tokens as little-endian unsigned 32-bit numbers.
    `tokenizer` is the path of a `tokenizers` file that every executor can read.  Each document ends with `end_id`;
    a null or empty text is that id alone.  Repeated rows are packed each on their own, and
    rows without an id too.
    """
    groups = max(1, -(-docs.count() // group_rows))
    dealt = docs.select(F.col(id_column), F.col(text).cast("string").alias("text"), F.pmod(F.xxhash64(id_column, text), F.lit(groups)).alias("group"))
    kind = docs.schema[id_column].dataType.simpleString()

    def run(key, table):
        tokens = [np.append(ids, np.uint32(end_id)).astype("<u4") for ids in _encoder(tokenizer)(table.column("text").to_pylist())]
        rows = [(d, start, size, number, at) for number, sequence in enumerate(pack([len(t) for t in tokens], capacity)) for (d, start, size), at in zip(sequence, offsets(p[2] for p in sequence))]
        document, start, length, sequence, offset = np.array(rows, np.int64).reshape(-1, 5).T
        return pa.table({
            id_column: table.column(id_column).take(pa.array(document)),
            "start": start,
            "length": length,
            "doc_tokens": np.array([len(t) for t in tokens], np.int64)[document],
            "sequence_id": (np.int64(key[0].as_py()) << 32) + sequence,
            "offset": offset,
            "ids": pa.array([tokens[d][s : s + n].tobytes() for d, s, n in zip(document, start, length)], pa.binary()),
        })

    return dealt.groupBy("group").applyInArrow(run, f"`{id_column}` {kind}, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary")


_encoders: dict[str, TextEncoder] = {}


def _encoder(path: str) -> TextEncoder:
    """One encoder for each Python worker, so that its words outlive a group."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]
