"""Language identification with error-correcting output codes.

Every language gets a codeword of bits.  For each bit a binary classifier over
hashed byte n-grams (naive Bayes log-odds) tells the languages with a one from
those with a zero.  A text is given the language whose codeword has the
smallest loss against all bit margins, bits weighted by how well they did on
the training rows; a small gap to the runner-up marks the text as ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.sampling import sample_by_class
from riskframe.llm.words import WordTable, ngram_slots, ngram_sums, offsets, slices, sums, with_text_columns
from riskframe.session import stored

UNDETERMINED = "und"
SIZES = (2, 3, 4)
SLOTS = 1 << 14


@dataclass(frozen=True)
class LanguageModel:
    """languages x bits codewords of +1/-1, n-gram log-odds for each bit, and the weight of each bit."""

    languages: list[str]
    code: np.ndarray
    odds: np.ndarray
    weights: np.ndarray


def codewords(languages: int, most_bits: int = 31, seed: int = 7) -> np.ndarray:
    """One row of +1/-1 for each language.

    Up to six languages get every way to split them in two (the exhaustive code);
    more get `most_bits` random even splits, the best separated of 50 draws.
    """
    if languages < 2:
        return np.ones((languages, 1), np.float32)
    if languages <= 6:
        rest = range(1, languages)
        sides = [set(s) for n in range(languages - 1) for s in combinations(rest, n)]
        return np.array([[1 if k == 0 or k in s else -1 for s in sides] for k in range(languages)], np.float32)
    rng = np.random.default_rng(seed)
    half = np.where(np.arange(languages) < languages // 2, 1, -1)
    draws = [np.stack([rng.permutation(half) for _ in range(most_bits)], axis=1) for _ in range(50)]
    closest = [(d @ d.T - 2 * most_bits * np.eye(languages)).max() for d in draws]
    return draws[int(np.argmin(closest))].astype(np.float32)


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang", by: str = "doc_id", rows: int = 1500) -> LanguageModel:
    """Learn from about `rows` rows of each language.

    The n-grams are counted in Spark tasks; one vector of counts for each
    language and task reaches the driver, no text.
    """
    sample = sample_by_class(docs.where(F.col(text).isNotNull()), lang, [by, text], rows)

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for part in slices(batches, text):
            for name, words in zip(part.column(lang).to_pylist(), part.column(text).to_pylist()):
                seen = totals.setdefault(name, np.zeros(SLOTS))
                for _, slot in ngram_slots(words.lower().split(), SIZES, SLOTS):
                    seen += np.bincount(slot, minlength=SLOTS)
        if totals:
            yield pa.RecordBatch.from_pydict({"lang": list(totals), "counts": [v.tobytes() for v in totals.values()]})

    totals: dict[str, np.ndarray] = {}
    # written first, so that the documents are searched in parallel; the sample itself is small
    chosen = stored(sample.select(F.col(lang).cast("string").alias(lang), text), "labelled-texts")
    for name, counts in chosen.coalesce(8).mapInArrow(count, "lang string, counts binary").toLocalIterator():
        totals[name] = totals.get(name, 0) + np.frombuffer(counts)
    languages = sorted(totals)
    if not languages:
        return LanguageModel([], np.ones((0, 1), np.float32), np.zeros((SLOTS, 1), np.float32), np.ones(1))
    shares = np.stack([(totals[k] + 0.5) / (totals[k].sum() + 0.5 * SLOTS) for k in languages])
    code = codewords(len(languages))
    odds = np.stack([np.log(shares[bit > 0].mean(0)) - np.log(shares[bit < 0].mean(0)) if (bit < 0).any() else np.zeros(SLOTS) for bit in code.T], axis=1)
    # how far each bit's classifier separates its two sides on the training counts
    weights = np.maximum((shares @ odds * code).min(0), 1e-3)
    return LanguageModel(languages, code, odds.astype(np.float32), weights / weights.sum())


def _decoder(model: LanguageModel, gap: float):
    table = WordTable(lambda words: np.column_stack([
        ngram_sums(words, model.odds, SIZES),
        [any(map(str.isalpha, w)) for w in words],
        [len(w.encode("utf-8", "replace")) for w in words],
    ]).astype(np.float32))

    def decode(texts):
        words = [(t or "").lower().split() for t in texts]
        numbers = table.numbers([w for text in words for w in text])
        found = sums(table.rows[numbers], offsets(map(len, words))) if len(numbers) else np.zeros((len(texts), model.odds.shape[1] + 2))
        letters, size = found[:, -2] > 0, np.maximum(found[:, -1:], 1)
        margins = found[:, :-2] / np.sqrt(size)
        if not model.languages:
            return [[UNDETERMINED] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)]
        loss = np.logaddexp(0, -margins[:, None, :] * model.code[None]) @ model.weights
        likely = np.exp(-8 * (loss - loss.min(1, keepdims=True)))
        likely /= likely.sum(1, keepdims=True)
        best = likely.argmax(1)
        score = np.where(letters, likely.max(1), 0.0)
        second = np.sort(likely, axis=1)[:, -2] if len(model.languages) > 1 else np.zeros(len(texts))
        names = np.where(letters, np.array(model.languages, object)[best], UNDETERMINED)
        return [names, score, ~letters | (score - second < gap)]

    return decode


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text", keep: list[str] | None = None, gap: float = 0.1) -> DataFrame:
    """Add `lang_pred`, `lang_score` (0 to 1) and `lang_ambiguous` to each row, from its whole text.

    Null and empty texts and texts without a letter get `und`, score 0 and
    are ambiguous.  `lang_ambiguous` also marks texts whose best two languages
    are less than `gap` apart.  Columns of these names are replaced.
    """
    return with_text_columns(docs, text, "lang_pred string, lang_score double, lang_ambiguous boolean", lambda: _decoder(model, gap), keep)
