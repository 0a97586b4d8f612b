"""Near words and their groups against a comparison of every pair."""

import random

from riskframe.llm.spelling import count_words, group_spellings


def near(a, b):
    """Whether one letter was inserted, deleted or replaced."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def expected(counts):
    forms, out = {}, {}
    for word, n in counts.items():
        others = sorted((-counts[o], o) for o in counts if near(word, o))
        forms[word] = others[0][1] if others and -others[0][0] >= 10 * n else None
        out[word] = [n, len(others), forms[word], counts.get(forms[word])]
    for word in out:
        root = word
        while forms[root]:
            root = forms[root]
        out[word].append(root)
    return out


def grouped(df):
    return {r.word: [r.n, r.n_near, r.form, r.form_n, r.root] for r in df.collect()}


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rng, counts = random.Random(3), {}
    for _ in range(300):
        word = "".join(rng.choice(["ab", "ba", "é", "c", "ÿz"]) for _ in range(rng.randrange(4, 9)))
        for _ in range(3):
            counts[word] = rng.choice([2, 3, 20, 30, 200, 5000, 10**7])
            at = rng.randrange(len(word) + 1)
            word = word[:at] + rng.choice(["", "a", "b"]) + word[at + rng.randrange(2) :]
    counts = {w: n for w, n in counts.items() if len(w) >= 2}
    found = grouped(group_spellings(spark.createDataFrame(list(counts.items()), "word string, n bigint")))
    assert found == expected(counts)
    assert sum(f[2] is not None for f in found.values()) > 50


def test_long_chain_of_forms_ends_at_its_root(spark):
    counts = {"abcdefgh" + "x" * i: 3 * 10 ** (9 - i) for i in range(10)}
    assert {r[4] for r in grouped(group_spellings(spark.createDataFrame(list(counts.items()), "word string, n bigint"))).values()} == {"abcdefgh"}


def test_words_of_odd_texts(spark, odd_docs, no_docs):
    texts = [(1, "Eleventh ELEVENTH eleventh,eleventh eleven"), (2, None), (3, ""), (4, "ÉCOLIÈRE ÉCOLIÈRE écolière"), (5, "a" * 200_000 + " " + "a" * 200_000)]
    found = {r.word: r.n for r in count_words(spark.createDataFrame(texts, "word bigint, text string")).collect()}
    assert found == {"eleventh": 4, "ÉcoliÈre": 2, "a" * 200_000: 2}
    assert group_spellings(count_words(no_docs)).collect() == []
    assert group_spellings(count_words(odd_docs)).count() == count_words(odd_docs).count()
