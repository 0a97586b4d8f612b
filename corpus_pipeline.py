"""From raw documents to packed training sequences.

`STAGES` lists the steps in order.  Each takes what the one before kept, as
`documents` with all its columns; the last returns packed pieces with their token ids.
`run` writes every step's result to the session's checkpoint folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.decontamination import without_benchmark
from riskframe.llm.language import UNDETERMINED, fit_languages, identify_languages
from riskframe.llm.packing import pack_documents
from riskframe.llm.queries import fold, read, tokenizer_path
from riskframe.llm.simhash import without_near_duplicates
from riskframe.llm.substrings import remove_repeated_passages
from riskframe.session import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without any text in a language: null, empty, or no letter at all."""
    model = fit_languages(docs.where(fold(5) != 0))
    if not model.languages:  # no labels to learn from
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return identify_languages(docs, model).where(F.col("lang_pred") != UNDETERMINED).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return without_near_duplicates(docs, shingle=4, distance=4)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 35 or more words that occur more than once; every document stays."""
    return remove_repeated_passages(docs, window=35).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that quote a benchmark item."""
    return without_benchmark(docs, read(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack all tokens into sequences of at most 2048."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated passage removal", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to `documents` in `folder`."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
