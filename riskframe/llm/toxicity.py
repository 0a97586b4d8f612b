"""Toxicity of documents: a bidirectional recurrent network over all overlapping windows.

Each word enters the network as a few numbers that say how much more often toxic
documents hold it: the whole word, and its most telling character n-grams, which
also know inflected and misspelt words.  The network reads windows of words in both
directions and pools them by attention.  A document is as toxic as its worst window.
"""

from __future__ import annotations

import string
import zlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.recurrent import Adam, AttentiveNetwork
from riskframe.llm.sampling import sample_by_class
from riskframe.llm.words import WordTable, ngram_slots, ngram_sums, offsets, with_text_columns
from riskframe.session import stored

WINDOW, STEP = 48, 36
SLOTS = 1 << 17
CHARACTERS = ((3, 4), (5, 6))


@dataclass
class ToxicityModel:
    """Log-odds of words and of n-grams, the network, and the line that turns its output into a probability."""

    word_odds: np.ndarray
    ngram_odds: list[np.ndarray]
    network: AttentiveNetwork | None
    slope: float
    shift: float


def _split(text: str | None) -> list[str]:
    return (text or "").lower().split()


def _word_slots(words: list[str]) -> np.ndarray:
    return np.fromiter((zlib.crc32(w.strip(string.punctuation).encode("utf-8", "replace")) % SLOTS for w in words), np.int64, len(words))


def _features(model: ToxicityModel, words: list[str]) -> np.ndarray:
    """One row for each word."""
    by_ngram = [ngram_sums(words, odds[:, None], sizes, np.maximum) for odds, sizes in zip(model.ngram_odds, CHARACTERS)]
    return np.column_stack([model.word_odds[_word_slots(words)], *by_ngram]).astype(np.float32) / 4


def _windows(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word positions (time, window), which of them exist, and the bounds of each text's run of windows."""
    each = np.maximum(1, -(-(counts - (WINDOW - STEP)) // STEP))
    bounds, begin = offsets(each), offsets(counts)
    start = (np.arange(bounds[-1]) - np.repeat(bounds[:-1], each)) * STEP
    inside = start + np.arange(WINDOW)[:, None]
    present = inside < np.repeat(counts, each)
    return np.where(present, inside + np.repeat(begin[:-1], each), -1), present, bounds


def _worst(model: ToxicityModel, rows: np.ndarray, numbers: np.ndarray, counts: np.ndarray, at_once: int = 4096) -> tuple[np.ndarray, np.ndarray]:
    """The largest network output of each text, and the window that gave it."""
    places, present, bounds = _windows(counts)
    numbers = np.append(numbers, len(rows))  # place -1: no word
    rows = np.concatenate([rows, np.zeros((1, rows.shape[1]), np.float32)])
    logits = np.concatenate([model.network.logits(rows[numbers[places[:, i : i + at_once]]], present[:, i : i + at_once]) for i in range(0, places.shape[1], at_once)])
    most = np.maximum.reduceat(logits, bounds[:-1])
    first = np.flatnonzero(logits == np.repeat(most, np.diff(bounds)))
    return most, first[np.searchsorted(first, bounds[:-1])]


def _log_odds(slots_by_text: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """How much more often toxic texts hold something of each slot; one text alone says little."""
    held = [np.bincount(np.concatenate([s for s, y in zip(slots_by_text, labels) if y == k]), minlength=SLOTS) for k in (0, 1)]
    clean, toxic = ((h + 1.0) / ((labels == k).sum() + 2.0) for k, h in enumerate(held))
    return np.log(toxic / clean).astype(np.float32)


def train_toxicity(texts: list[str], labels: np.ndarray, toxic_share: float, steps: int = 400, seed: int = 5) -> ToxicityModel:
    """Fit a model; word statistics come from one half of the texts and the network from the other.

    `toxic_share` is the share of toxic documents to expect outside the sample.  With fewer than four
    texts of either class the score is that share for every text.
    """
    share = min(max(toxic_share, 1e-3), 1 - 1e-3)
    model = ToxicityModel(np.zeros(SLOTS, np.float32), [np.zeros(SLOTS, np.float32) for _ in CHARACTERS], None, 0.0, float(np.log(share / (1 - share))))
    labels = np.asarray(labels, np.int64)
    if min((labels == 0).sum(), (labels == 1).sum()) < 4:
        return model
    rng = np.random.default_rng(seed)
    order = np.concatenate([rng.permutation(np.flatnonzero(labels == k)) for k in (0, 1)])
    words = [_split(t) for t in texts]
    counted, fitted = order[::2], order[1::2]
    model.word_odds = _log_odds([np.unique(_word_slots(words[i])) for i in counted], labels[counted])
    for odds, sizes in zip(model.ngram_odds, CHARACTERS):
        slots = [np.unique(np.concatenate([s for _, s in ngram_slots(words[i], sizes, SLOTS)] or [np.zeros(0, np.int64)])) for i in counted]
        odds[:] = _log_odds(slots, labels[counted])

    model.network = network = AttentiveNetwork(1 + len(CHARACTERS))
    table = WordTable(lambda w: _features(model, w), limit=1 << 60)
    numbers = table.numbers([w for i in fitted for w in words[i]])
    counts, y = np.array([len(words[i]) for i in fitted]), labels[fitted].astype(np.float32)
    places, present, bounds = _windows(counts)
    x = np.concatenate([table.rows, np.zeros((1, table.rows.shape[1]), np.float32)])[np.append(numbers, len(table.rows))[places]]
    # a toxic text has a toxic window somewhere: at first the one with the most telling words
    telling = x.max(0).sum(1)
    chosen = np.array([a + int(telling[a:b].argmax()) for a, b in zip(bounds[:-1], bounds[1:])])
    adam = Adam(network.params, 0.02)
    for step in range(steps):
        if step and step % 100 == 0:
            chosen = _worst(model, table.rows, numbers, counts)[1]
            adam.rate *= 0.6
        pick = np.concatenate([rng.choice(np.flatnonzero(y == k), 64) for k in (0, 1)])
        plain = rng.choice(np.flatnonzero(np.repeat(y, np.diff(bounds)) == 0), 64)  # any window of a clean text is clean
        at = np.concatenate([chosen[pick], plain])
        adam.step(network.gradients(x[:, at], present[:, at], np.concatenate([y[pick], np.zeros(64, np.float32)])))

    # logistic fit of the worst window's output, classes weighted as outside the sample
    worst = _worst(model, table.rows, numbers, counts)[0].astype(np.float64)
    weight = np.where(y == 1, share / (y == 1).mean(), (1 - share) / (y == 0).mean())
    line, target = np.zeros(2), np.where(y == 1, 0.99, 0.01)
    design = np.column_stack([worst, np.ones(len(worst))])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ line, -30, 30)))
        curve = (design * (weight * p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        line += np.clip(np.linalg.solve(curve, design.T @ (weight * (target - p)) - 1e-3 * line), -1, 1)
    model.slope, model.shift = float(max(line[0], 1e-3)), float(line[1])
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text", label: str = "toxic", rows: int = 2500, most_characters: int = 20_000) -> ToxicityModel:
    """Learn from about `rows` labelled documents of each class, of up to `most_characters` characters."""
    known = labels.where(F.col(label).isin(0, 1)).select(id_column, F.col(label).cast("int").alias("toxic label"))
    counts = {r[0]: r[1] for r in known.groupBy("toxic label").count().collect()}
    sample = sample_by_class(known, "toxic label", [id_column], rows)  # at most about 2 x `rows` short rows
    read = docs.where(F.length(text) <= most_characters).join(F.broadcast(sample), id_column).select(text, "toxic label", id_column)
    # written first, as collecting from an iterator would read the documents one task after another
    found = sorted(stored(read, "labelled-texts").collect(), key=lambda r: (str(r[2]), r[0]))
    return train_toxicity([r[0] for r in found], np.array([r[1] for r in found], np.int64), counts.get(1, 0) / max(1, sum(counts.values())))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add `toxicity` (0 to 1) from all overlapping windows of each whole text.

    Null and empty texts are one window without words and get its score.  A column of that name is replaced.
    """

    def make():
        table = WordTable(lambda words: _features(model, words))

        def score(texts):
            if model.network is None:
                return [np.full(len(texts), 1 / (1 + np.exp(-model.shift)))]
            words = [_split(t) for t in texts]
            numbers = table.numbers([w for text in words for w in text])
            worst = _worst(model, table.rows, numbers, np.fromiter(map(len, words), np.int64, len(words)))[0].astype(np.float64)
            return [1 / (1 + np.exp(-np.clip(model.slope * worst + model.shift, -30, 30)))]

        return score

    return with_text_columns(docs, text, "toxicity double", make, keep)
