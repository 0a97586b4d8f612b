"""Document scores from a masked language model.

A small network looks at the words on both sides of a position and predicts which one is
in it (pseudo-likelihood).  It predicts one of `SYMBOLS` symbols: the most frequent
words have their own, the others share one with all words of the same ending.  Word counts over the whole
corpus give the probability of a word within its symbol.  The sum of the
logarithms over a text is its score; its mean per word compares texts of different length.

The network learns from every position of every text.  Tasks train copies of it on their own
texts, and the driver averages the weights of the copies after each of a few rounds.
The counts of frequent words travel with the model; those of all others stay in a table that is joined.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.recurrent import Adam
from riskframe.llm.words import SLICE_BYTES, WordTable, offsets, slices, sums, with_text_columns
from riskframe.session import stored

OWN, ENDINGS = 63, 64
SYMBOLS = OWN + ENDINGS
BORDER = SYMBOLS  # the symbol beyond either end of a text
SIDES = (-3, -2, -1, 1, 2, 3)
ROUNDS = 4
STEP_WORDS = 1024
LEAST_WORDS = 2_000_000  # a smaller corpus is read several times
TASK_WORDS = 200_000  # fewer words are no work for a task of their own


@dataclass
class MaskedModel:
    """Frequent words with symbol and logarithm of their share in it, that of a word seen once, the network's weights, and the counts of all other words."""

    known: dict[str, tuple[int, float]]
    once: np.ndarray
    params: dict[str, np.ndarray]
    others: DataFrame


def _ending(word: str) -> int:
    return OWN + zlib.crc32(word[-2:].encode("utf-8", "replace")) % ENDINGS


def coded_words(texts: list[str | None]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of the texts in order, each different one held once, and where those of each text begin."""
    split = [(t or "").lower().split() for t in texts]
    return pa.array([w for words in split for w in words], pa.string()).dictionary_encode(), offsets(map(len, split))


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """`word`, `n` over all whole texts; words are lower-cased and split at white space."""

    def count(batches):
        for part in slices(batches, "text", 4 * SLICE_BYTES):
            words, _ = coded_words(part.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([words.dictionary, pa.array(np.bincount(words.indices, minlength=len(words.dictionary)))], names=["word", "n"])

    counted = docs.select(F.col(text).cast("string").alias("text")).mapInArrow(count, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _rows_of(known: dict[str, tuple[int, float]], once: np.ndarray):
    """Symbol of each word, the logarithm of its share in the symbol, and whether that share is yet to be multiplied by the word's count."""
    def rows(words):
        out = np.zeros((len(words), 3), np.float32)
        for i, word in enumerate(words):
            if found := known.get(word):
                out[i, :2] = found
            else:
                s = _ending(word)
                out[i] = s, once[s], 1
        return out

    return rows


def _rows(table: WordTable, words: pa.DictionaryArray) -> np.ndarray:
    """The row of each word in `table`, where each different word is looked up once."""
    numbers = table.numbers(words.dictionary.to_numpy(zero_copy_only=False).tolist())
    return table.rows[numbers[words.indices.to_numpy()]]


def _around(symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each position the symbols at `SIDES`, with a border beyond the ends of each text."""
    reach = max(SIDES)
    sizes = np.diff(bounds)
    at = np.arange(len(symbols)) + np.repeat(np.arange(1, len(sizes) + 1) * reach, sizes)
    padded = np.full(len(symbols) + (len(sizes) + 1) * reach, BORDER)
    padded[at] = symbols
    return np.stack([padded[at + s] for s in SIDES])


def _hidden(params: dict, around: np.ndarray) -> np.ndarray:
    hidden = params["side 0"].take(around[0], axis=0)
    hidden += params["bias"]
    for k in range(1, len(SIDES)):
        hidden += params[f"side {k}"].take(around[k], axis=0)
    return np.tanh(hidden, out=hidden)


def _log_probability(params: dict, around: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Of each symbol, given those on both sides."""
    out, ones = np.empty(len(symbols), np.float32), np.ones(SYMBOLS, np.float32)
    for i in range(0, len(symbols), 512):
        scores = _hidden(params, around[:, i : i + 512]) @ params["out"]
        scores += params["prior"]
        own = scores[np.arange(len(scores)), symbols[i : i + 512]]
        out[i : i + 512] = own - np.log(np.exp(scores, out=scores) @ ones)
    return out


def _gradients(params: dict, around: np.ndarray, symbols: np.ndarray) -> dict[str, np.ndarray]:
    """Of the mean cross-entropy of `symbols`, given those on both sides."""
    hidden = _hidden(params, around)
    error = hidden @ params["out"]
    error += params["prior"]
    np.exp(error, out=error)
    error *= (1 / (error @ np.ones(SYMBOLS, np.float32)))[:, None]
    error[np.arange(len(symbols)), symbols] -= 1
    back = (error @ params["out"].T) * (1 - hidden * hidden)
    found = {"out": (error.T @ hidden).T, "prior": error.sum(0), "bias": back.sum(0)}
    units = back.shape[1]
    cells, weights = np.arange((SYMBOLS + 1) * units).reshape(-1, units), back.astype(np.float64).ravel()
    for k, side in enumerate(around):
        found[f"side {k}"] = np.bincount(cells.take(side, axis=0).ravel(), weights, cells.size).reshape(cells.shape)
    return {k: (g / len(symbols)).astype(np.float32) for k, g in found.items()}


def train_network(docs: DataFrame, text: str, known: dict, once: np.ndarray, total: np.ndarray, units: int = 24, seed: int = 9) -> dict[str, np.ndarray]:
    """Fit the network to predict every symbol of every text from those around it; `total` counts the symbols.

    A large corpus is dealt to the rounds, so that each text is read once; a small one is read whole in each.
    """
    rng = np.random.default_rng(seed)
    params = {f"side {k}": rng.normal(0, 0.3, (SYMBOLS + 1, units)).astype(np.float32) for k in range(len(SIDES))}
    params |= {"bias": np.zeros(units, np.float32), "out": np.zeros((units, SYMBOLS), np.float32), "prior": np.log(total / total.sum()).astype(np.float32)}
    words = int(total.sum()) - SYMBOLS
    if not words:
        return params
    small = words < LEAST_WORDS
    passes = -(-LEAST_WORDS // (words * ROUNDS)) if small else 1
    texts = docs.select(F.col(text).alias("text")).where(F.length("text") > 0)

    def train(start: dict, rate: float):
        def run(batches):
            table, own, seen, rng = WordTable(_rows_of(known, once)), {k: v.copy() for k, v in start.items()}, 0, np.random.default_rng(seed)
            adam = Adam(own, rate)
            for part in slices(batches, "text"):
                words, bounds = coded_words(part.column("text").to_pylist())
                if not len(words):
                    continue
                symbols = _rows(table, words)[:, 0].astype(np.int64)
                around = _around(symbols, bounds)
                for _ in range(passes):
                    for at in np.array_split(rng.permutation(len(symbols)), -(-len(symbols) // STEP_WORDS)):
                        adam.step(_gradients(own, around[:, at], symbols[at]))
                seen += len(symbols)
            if seen:
                yield pa.RecordBatch.from_pydict({"words": [seen], "weights": [np.concatenate([own[k].ravel() for k in start]).tobytes()]})

        return run

    for i in range(ROUNDS):
        dealt = texts if small else texts.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == i)
        copies = dealt.coalesce(max(1, words // TASK_WORDS)).mapInArrow(train(params, 0.01 * (1 - i / ROUNDS)), "words bigint, weights binary")
        seen, mean = 0, 0.0
        # written first, as the iterator alone would run one task after another
        for n, weights in stored(copies, "trained-networks").toLocalIterator():
            seen += n
            mean += (np.frombuffer(weights, np.float32) - mean) * (n / seen)
        if seen:
            ends = np.cumsum([v.size for v in params.values()])[:-1]
            params = {k: w.reshape(v.shape).astype(np.float32) for (k, v), w in zip(params.items(), np.split(mean, ends))}
    return params


def fit_masked_model(docs: DataFrame, text: str = "text", frequent: int = 50_000) -> MaskedModel:
    """Count the words of all documents, and train the network on all of them.

    The counts of the `frequent` most frequent words (at least those with a symbol of their own) are held in memory.
    """
    counts = stored(word_counts(docs, text), "word-counts")
    top = counts.orderBy(F.desc("n"), "word").limit(max(OWN, frequent)).collect()
    last = top[-1] if top else {"n": 0, "word": ""}
    ending = F.pmod(F.crc32(F.encode(F.substring("word", -2, 2), "UTF-8")), F.lit(ENDINGS)) + OWN
    others = counts.where((F.col("n") < last["n"]) | ((F.col("n") == last["n"]) & (F.col("word") > last["word"])))
    symbol = {r["word"]: i if i < OWN else _ending(r["word"]) for i, r in enumerate(top)}
    total = np.ones(SYMBOLS)  # one more occurrence for words that were never seen
    for r in top:
        total[symbol[r["word"]]] += r["n"]
    for s, n in others.groupBy(ending.alias("ending")).agg(F.sum("n")).collect():
        total[s] += n
    known = {r["word"]: (symbol[r["word"]], float(np.log(r["n"] / total[symbol[r["word"]]]))) for r in top}
    once = -np.log(total)
    return MaskedModel(known, once, train_network(docs, text, known, once, total), others)


def score_likelihood(docs: DataFrame, model: MaskedModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add `scored_words`, `log_likelihood` (the sum over the whole text) and `mean_log_likelihood`.

    Null and empty texts have no words, a sum of 0 and a null mean.  Columns of these names are replaced.
    A word that the model has never seen counts as seen once.
    """
    known, once, params = model.known, model.once, model.params

    def make():
        table = WordTable(_rows_of(known, once))

        def score(texts):
            words, bounds = coded_words(texts)
            rows = _rows(table, words)
            symbols = rows[:, 0].astype(np.int64)
            each = _log_probability(params, _around(symbols, bounds), symbols) + rows[:, 1]
            other = np.flatnonzero(rows[:, 2])
            ends, other = np.searchsorted(other, bounds), words.take(pa.array(other)).cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
            return [np.diff(bounds), sums(each, bounds), [other[a:b] for a, b in zip(ends[:-1], ends[1:])]]

        return score

    names = ("scored_words", "log_likelihood", "mean_log_likelihood")
    kept = [c for c in (docs.columns if keep is None else keep) if c not in names]
    row, rest = "row number", "other words"
    scored = with_text_columns(docs, text, f"scored_words bigint, log_likelihood double, `{rest}` array<string>", make, kept)
    scored = stored(scored.withColumn(row, F.monotonically_increasing_id()), "scored-texts")
    # a count of one adds nothing
    found = scored.select(row, F.explode(rest).alias("word")).join(model.others.where("n > 1"), "word").groupBy(row).agg(F.sum(F.log("n")).alias("counted"))
    total = F.col("log_likelihood") + F.coalesce("counted", F.lit(0.0))
    mean = F.when(F.col("scored_words") > 0, total / F.col("scored_words"))
    return scored.join(found, row, "left").select(*(F.col(f"`{c}`") for c in kept), "scored_words", total.alias("log_likelihood"), mean.alias("mean_log_likelihood"))
