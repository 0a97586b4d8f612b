"""The training-data operators on the standard tables.

Each function takes a session and the folder that holds `documents.parquet`, `pages.parquet`,
`embeddings.parquet`, `labels.parquet` and `benchmark.parquet`, and returns a row for every document,
page or query vector.  They reduce what the operators return to short, comparable columns.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.alignment import align_documents, count_links
from riskframe.llm.chat import fold_events, format_turns, read_turns, training_text, turn_events, unescape
from riskframe.llm.decontamination import benchmark_overlaps
from riskframe.llm.extraction import extract_main_text
from riskframe.llm.language import fit_languages, identify_languages
from riskframe.llm.neighbours import nearest_vectors
from riskframe.llm.packing import pack_documents
from riskframe.llm.reputation import judge_urls
from riskframe.llm.scoring import fit_masked_model, score_likelihood
from riskframe.llm.simhash import hexadecimal, near_duplicate_groups
from riskframe.llm.spelling import count_words, group_spellings
from riskframe.llm.substrings import remove_repeated_passages
from riskframe.llm.toxicity import fit_toxicity, score_toxicity

# (verdict, host, path)
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
TOXIC_FROM = 0.3


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def fold(folds: int, id_column: str = "doc_id") -> Column:
    """The fold of a row, from a checksum of its id; rows without an id are in fold 0."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % folds, F.lit(0))


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of each document and the smallest id in its group of near-duplicates."""
    groups = near_duplicate_groups(read(spark, folder, "documents"), shingle=4, distance=4)
    return groups.select("doc_id", hexadecimal().alias("fingerprint"), "component_id", "copies")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from four fifths of them."""
    docs = read(spark, folder, "documents")
    model = fit_languages(docs.where(fold(5) != 0))
    found = identify_languages(docs, model, keep=["doc_id"])
    return found.select("doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), F.col("lang_ambiguous").alias("ambiguous"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors for each fiftieth embedding."""
    table = read(spark, folder, "embeddings")
    return nearest_vectors(table, table.where("vec_id % 50 = 0"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    found = extract_main_text(read(spark, folder, "pages"), keep=["page_id", "url"])
    return found.withColumn("n_chars", F.length("text").cast("bigint"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under a masked language model of the whole collection."""
    docs = read(spark, folder, "documents")
    return score_likelihood(docs, fit_masked_model(docs), keep=["doc_id"])


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each page by its URL.

    A page is bad if the document of the same number is labelled toxic or of low quality.
    """
    pages, labels = read(spark, folder, "pages").select("page_id", "url"), read(spark, folder, "labels")
    bad = ((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int")
    host = F.lower(F.regexp_extract("url", "://([^/?#]*)", 1))
    outcomes = pages.join(labels.withColumnRenamed("doc_id", "page_id"), "page_id").select(host.alias("host"), bad.alias("bad"))
    return judge_urls(pages, outcomes, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "bad_share", "bad_share_low")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that quote a benchmark item, with the item and the number of words they share."""
    return benchmark_overlaps(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of each document, learned from three quarters of the labelled ones."""
    docs = read(spark, folder, "documents")
    model = fit_toxicity(docs, read(spark, folder, "labels").where(fold(4) != 2))
    scored = score_toxicity(docs, model, keep=["doc_id"])
    return scored.select("doc_id", (fold(4) == 2).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens, with a checksum of its ids."""
    pieces = pack_documents(read(spark, folder, "documents"), tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of 35 or more words that occur elsewhere, and a digest of the rest."""
    kept = remove_repeated_passages(read(spark, folder, "documents"), window=35, keep=["doc_id"], tidy=True)
    cut = F.aggregate("removed", F.lit(0).cast("bigint"), lambda total, span: total + span["stop"] - span["start"])
    return kept.select("doc_id", "n_words", cut.alias("n_removed"), F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Render each conversation for training, read it back and describe what was read: its turns, and the text that is learned."""
    formatted = format_turns(fold_events(turn_events(turns))).withColumn("formatted", training_text())
    said = F.array_join(F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["learn"]), lambda s: unescape(s["text"])), "")
    read_back = formatted.select("conversation", "formatted", F.size(read_turns(F.col("formatted"))).alias("turns"), said.alias("said"), learned.alias("learned"))
    return read_back.select(
        F.col("conversation").alias("conv_id"),
        F.col("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.col("said").cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )


def spelling_groups(docs: DataFrame) -> DataFrame:
    """The likely intended form of each word of seven or more letters that occurs at least twice."""
    return group_spellings(count_words(docs))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how common their links are in all of them."""
    docs = read(spark, folder, "documents")
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    found = align_documents(docs, count_links(docs, *paths), keep=["doc_id"])
    return found.toDF("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
