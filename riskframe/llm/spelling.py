"""Spelling variants: rare words that are one typing error away from a common one.

One inserted, deleted or replaced letter changes the letters of a word, counted as a multiset,
by two at most.  As binary vectors, near words thus have a Hamming distance of at most two, and
partition-and-enumerate signatures find them by equality: the alphabet is split into
`PARTS` parts, of which two differences spoil at most two, so near words agree on the letters of some
choice of the remaining parts.  Syllables make anagrams common, which would crowd the signatures, so each also
holds the half of the word that the error did not touch.  Spark joins equal signatures and
compares the words themselves.
"""

from __future__ import annotations

import math
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.session import stored

LETTERS = "[A-Za-zÀ-ÿ]+"
PARTS = 3


def count_words(docs: DataFrame, text: str = "text", shortest: int = 7, least: int = 2) -> DataFrame:
    """`word` and `n`, its number of occurrences, for words of at least `shortest` letters that occur `least` times.

    Words are runs of Latin letters, of which only A-Z are lower-cased.  Null and empty texts have none.
    """
    words = docs.select(F.explode(F.regexp_extract_all(lower_ascii(F.col(text)), F.lit(LETTERS), F.lit(0))).alias("word"))
    return words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)


def lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of different words that differ by one letter inserted, deleted or replaced, in both directions.

    Expects `word`, without repeats, and `n`; returns `word`, `n`, `near`, `near_n`.
    """
    letters = F.array_sort(F.split("word", ""))
    vector = F.aggregate(letters, F.lit(0).cast("bigint"), lambda bits, c: bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.ascii(c) % 64))))
    parts = [_part(letters, i) for i in range(PARTS)]
    spelled = words.select("word", "n", F.length("word").alias("size"), vector.alias("vector"), F.array(*parts).alias("parts"))
    # A pair is compared at the length of its shorter word, so each word also stands for one letter less.
    first = _signatures(spelled, [0])
    second = _signatures(spelled, [0, 1]).select("signature", *(F.col(c).alias(f"near_{c}" if c != "word" else "near") for c in ("word", "n", "size", "vector")))
    close = (
        (F.col("size") < F.col("near_size")) | (F.col("word") < F.col("near"))
    ) & (F.bit_count(F.col("vector").bitwiseXOR(F.col("near_vector"))) <= 2) & (F.levenshtein("word", "near", 1) == 1)
    pairs = first.join(second, "signature").where(close).select("word", "n", "near", "near_n").distinct()
    ways = F.array(F.struct("word", "n", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(ways))


def _part(letters: Column, number: int) -> Column:
    """The letters that belong to one part of the alphabet."""
    return F.array_join(F.filter(letters, lambda letter: F.ascii(letter) % PARTS == number), "")


def _signatures(spelled: DataFrame, shorter: list[int]) -> DataFrame:
    """A row for each signature of each word, compared at its own length less `shorter` letters."""
    keys = []
    for less in shorter:
        size = F.col("size") - less
        half = F.floor(size / 2).cast("int")
        for side, kept in enumerate((F.left("word", half), F.right("word", size - half))):
            for chosen in combinations(range(PARTS), PARTS - 2):
                keys.append(F.xxhash64(size, F.lit(side), kept, F.lit(str(chosen)), *(F.col("parts")[i] for i in chosen)))
    return spelled.select(F.explode(F.array(*keys)).alias("signature"), "word", "n", "size", "vector")


def group_spellings(words: DataFrame, times: int = 10) -> DataFrame:
    """The likely intended form of each word, from a table of distinct `word` and count `n`.

    Adds `n_near`, the number of near words; `form`, the most frequent of them (the first in
    code-point order if several are) where it occurs at least `times` as often as the word, else null; `form_n`, its count; and
    `root`, where following the forms ends, the word itself if it has none.
    """
    words = stored(words.select("word", "n"), "words")
    best = near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form"))).alias("best"))
    trusted = -F.col("best.rank") >= times * F.col("n")
    near = stored(best.select("word", "n_near", F.when(trusted, F.col("best.form")).alias("form"), F.when(trusted, -F.col("best.rank")).alias("form_n")), "near-words")
    roots = near.where("form is not null").select("word", F.col("form").alias("root"))
    most = words.agg(F.max("n")).first()[0] or 1
    longest = max(1, math.ceil(math.log(most, times)))  # each form is `times` as frequent as the last
    for _ in range(math.ceil(math.log2(longest))):  # each round doubles how far every word has followed its forms
        roots = stored(roots, "roots")
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root"))
    found = words.join(near, "word", "left").join(roots, "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), "form_n")
