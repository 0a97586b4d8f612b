"""Aligned tokens against whole texts encoded and compared pair by pair."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from riskframe.llm.alignment import align_documents, count_links
from riskframe.llm.perfect_hash import PerfectHash, settle

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def groups_of(text, first, second):
    """The groups of ids that two tokenizers give a whole text; none if its bytes are changed."""
    if not text:
        return []
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    one = first.encode(" " + text, add_special_tokens=False)
    tokens_a = [(i, bytes(byte_of[c] for c in t)) for i, t in zip(one.ids, one.tokens)]
    tokens_b = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()) for i in second.encode(text)]
    if any(b"".join(t for _, t in side) != (" " + text).encode() for side in (tokens_a, tokens_b)):
        return []
    groups, a, b, at, bt = [], [], [], 0, 0
    while tokens_a or tokens_b:
        if at <= bt and tokens_a:
            i, t = tokens_a.pop(0)
            a, at = a + [i], at + len(t)
        else:
            i, t = tokens_b.pop(0)
            b, bt = b + [i], bt + len(t)
        if at == bt:
            groups.append((a, b))
            a, b = [], []
    return groups


def expected(texts):
    first, second = Tokenizer.from_file(PATHS[0]), sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    first.encode_special_tokens = True
    grouped = [groups_of(t, first, second) for t in texts]
    links = [[(x, y) for a, b in groups for x in a for y in b] for groups in grouped]
    counts = Counter(pair for each in links for pair in set(each))
    top = Counter()
    for (x, _), n in counts.items():
        top[x] = max(top[x], n)
    rows = []
    for groups, pairs in zip(grouped, links):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        rows.append((sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(pairs), sum(counts[p] == top[p[0]] for p in pairs), sum(counts[p] for p in pairs), hashlib.sha256(text.encode()).hexdigest() if groups else ""))
    return rows, counts


TEXTS = [
    "The cat sat on the mat.\nThe dog didn't!", "The cat sat on the mat.\nThe dog didn't!", "the  cat   sat \n on\n\n a mat ", " leading", "trailing \n", "\n", " ", "", None,
    "naïve café — 東京 タワー 😀", "tab\tand\r\nreturn no　wide \x1c x\x85y ​ z", "a ▁ b", "plain <|endoftext|> <s> </s> <0x41>", "x" * 3000, "é ﬁ ½", "def f(x):\n    return  x+1\n\n\n", "\x00 null",
    "antidisestablishmentarianism Donaudampfschifffahrt 12345 1,234.5 it's we'll",
]


@pytest.mark.parametrize("most_pairs", [8_000_000, 1])
def test_links_equal_whole_texts_compared_by_hand(spark, monkeypatch, most_pairs):
    monkeypatch.setattr("riskframe.llm.alignment.BUCKET_KEYS", 150)  # several buckets, and with one pair at once several blocks
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id bigint, text string, links string").repartition(3)
    rows, counts = expected(TEXTS)
    counted = count_links(docs, *PATHS, most_pairs=most_pairs)
    assert {(r[0], r[1]): r[2] for r in counted.rows().collect()} == dict(counts)
    found = {r[0]: tuple(r[1:]) for r in align_documents(docs, counted, keep=["doc_id"]).collect()}
    assert found == dict(enumerate(rows))


def test_odd_and_no_documents(spark, odd_docs, no_docs):
    assert align_documents(odd_docs, count_links(odd_docs, *PATHS)).count() == odd_docs.count()
    assert align_documents(no_docs, count_links(no_docs, *PATHS)).collect() == []
    assert {r.count_sum for r in align_documents(odd_docs, count_links(no_docs, *PATHS)).collect()} == {0}


def test_perfect_hash_gives_each_key_its_own_index():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**40, 20_000))
    parts = [(b, *settle(keys[keys % 7 == b])) for b in range(7)]
    found = PerfectHash(7, parts)
    assert sorted(found(keys)) == list(range(len(keys)))
    others = np.setdiff1d(np.arange(100_000), keys)
    assert (found(others) == -1).all()
    some = PerfectHash(7, parts[:3])
    assert ((some(keys) >= 0) == (keys % 7 < 3)).all()
