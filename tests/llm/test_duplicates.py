"""SimHash groups, connected components and repeated passages against brute force."""

import random
from collections import Counter

import numpy as np
import xxhash

from riskframe.llm.components import connected_components
from riskframe.llm.simhash import fingerprints_of, near_duplicate_groups, similar_fingerprints, without_near_duplicates
from riskframe.llm.substrings import covered, remove_repeated_passages


def groups_of(links, nodes):
    """Smallest member of the group of each node, by plain search."""
    near = {n: {n} for n in nodes}
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    found = {}
    for start in sorted(nodes):
        todo = [start] if start not in found else []
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = start
                todo += near[node]
    return found


def test_fingerprint_is_the_majority_of_shingle_bits():
    text = "The quick Brown fox\njumps over"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(3)]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 1)
    one = xxhash.xxh64_intdigest("one two", 42)
    assert fingerprints_of([text, None, "", "one  Two"], 4).tolist() == [expected, 0, 0, one]


def test_components_match_a_plain_search(spark):
    rng = random.Random(4)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(180)] + [(1000, i) for i in range(1001, 1040)] + [(i, i + 1) for i in range(2000, 2030)]
    found = {r[0]: r[1] for r in connected_components(spark.createDataFrame(links, "src bigint, dst bigint")).collect()}
    linked = [x for x in links if x[0] != x[1]]
    assert found == groups_of(linked, {n for x in linked for n in x})


def test_trie_join_finds_every_group_also_in_split_prefixes(spark):
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**63, 60, dtype=np.uint64)
    near = [int(v) ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 7), replace=False)) for v in np.repeat(base, 12)]
    values = sorted({v - 2**64 if v >= 2**63 else v for v in near})
    links = [(a, b) for i, a in enumerate(values) for b in values[i + 1 :] if bin((a ^ b) & (2**64 - 1)).count("1") <= 4]
    expected = groups_of(links, values)
    for task_rows in (40_000, 50):
        joined = similar_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint bigint"), 4, task_rows)
        assert groups_of([tuple(r) for r in joined.collect()], values) == expected


def test_trie_join_finds_every_pair_among_many_fingerprints(spark):
    rng = np.random.default_rng(2)
    first = np.unique(rng.integers(0, 2**64, 30_000, dtype=np.uint64))
    bits = np.argsort(rng.random((len(first), 64)), axis=1)[:, :4]
    bits[:64] = (np.array([0, 1, 2, 13]) + np.arange(64)[:, None]) % 64
    second = first ^ (np.uint64(1) << bits.astype(np.uint64)).sum(1, dtype=np.uint64)
    values = np.concatenate([first, second]).view(np.int64).tolist()
    joined = similar_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint bigint"), 4)
    found = {frozenset(r) for r in joined.collect()}
    assert found == {frozenset(p) for p in zip(first.view(np.int64).tolist(), second.view(np.int64).tolist())}


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    rows = near_duplicate_groups(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    group = {(r["doc_id"], r["fingerprint"]): r["component_id"] for r in rows}
    by_id = {k[0]: v for k, v in group.items()}
    assert by_id[1] == by_id[2] == 1 and by_id[3] == by_id[4] == by_id[5] == 3
    kept = without_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["1", "3", "6", "7", "8", "9", "None"]
    assert near_duplicate_groups(no_docs).count() == without_near_duplicates(no_docs).count() == 0


def test_repeated_passages_match_brute_force(spark):
    rng = random.Random(2)
    shared = [f"s{i}" for i in range(12)]
    texts = []
    for _ in range(60):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.randrange(0, 40))]
        at = rng.randrange(len(words) + 1)
        cut = rng.randrange(0, 12)
        texts.append("  ".join(words[:at] + shared[cut:] + words[at:]))
    window = 5
    split = [t.split() for t in texts]
    counts = Counter(tuple(w[i : i + window]) for w in split for i in range(len(w) - window + 1))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    found = {r["doc_id"]: r for r in remove_repeated_passages(docs, window=window, tidy=True, part_windows=100).collect()}
    for i, words in enumerate(split):
        gone = {k for s in range(len(words) - window + 1) if counts[tuple(words[s : s + window])] > 1 for k in range(s, s + window)}
        assert found[i]["text"] == " ".join(w for k, w in enumerate(words) if k not in gone)
        assert found[i]["n_words"] == len(words) and sum(s["stop"] - s["start"] for s in found[i]["removed"]) == len(gone)


def test_repeated_passages_of_odd_rows(odd_docs, no_docs):
    rows = remove_repeated_passages(odd_docs, window=50).collect()
    texts = {r["doc_id"]: r["text"] for r in rows}
    original = {r["doc_id"]: r["text"] for r in odd_docs.collect()}
    assert len(rows) == odd_docs.count()
    assert texts[1] == texts[2] == texts[7] == "" and all(texts[i] == original[i] for i in (None, 3, 4, 5, 6, 8, 9))
    assert remove_repeated_passages(no_docs).count() == 0
    assert covered(np.array([False, True, False]), 2).tolist() == [False, True, True, False]
