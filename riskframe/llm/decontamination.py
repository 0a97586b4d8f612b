"""Documents that quote benchmark items, found with spaced seeds.

A spaced seed is a mask over neighbouring words: the marked positions are hashed, the
others may differ.  Masks of different shape catch a quoted passage even when single words were
replaced.  Hashes of all positions in the documents are joined with those of the benchmark;
each hit is checked by counting equal words on both sides of it.  Everything runs as built-in Spark functions.

Short items need short masks.  Whichever fifth of the words of an item of 4 to 30 words is replaced, one of
`SHORT_MASKS` still fits between the replacements somewhere.  Longer items have room for the more selective
`LONG_MASKS`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.session import stored

SHORT_MASKS = ("1111", "11101", "11011", "10111")
LONG_MASKS = ("1110110101", "1101001111")
SHORT_ITEM = 40  # words; shorter items are searched with the short masks too
BROADCAST_BYTES = 64_000_000


def words_of(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _seeds(table: DataFrame, short: Column | bool = True) -> DataFrame:
    """A row with `at` and `seed` for each position of `words` and each mask that fits there; short masks only where `short` holds."""
    def seed(mask: str) -> Column:
        fits = F.size("words") >= F.col("at") + len(mask)
        wanted = fits & short if mask in SHORT_MASKS else fits
        return F.when(wanted, F.xxhash64(F.lit(mask), *(F.get("words", F.col("at") + i) for i, m in enumerate(mask) if m == "1")))

    least = min(map(len, SHORT_MASKS))
    positions = table.where(F.size("words") >= least).withColumn("at", F.explode(F.sequence(F.lit(0), F.size("words") - least)))
    return positions.withColumn("seed", F.explode(F.array(*map(seed, SHORT_MASKS + LONG_MASKS)))).where("seed is not null")


def benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text: str = "text", item: str = "item_id",
    passage: int = 25, similarity: float = 0.8,
) -> DataFrame:
    """One row for each document and benchmark item that share a passage: `id_column`, `item`, `matched_words`.

    Words are compared at equal distance from a hit, up to `passage` words to
    either side.  An overlap counts from `similarity` x `passage` equal words on, or that share of a shorter item.
    So a phrase that is merely common to both is no overlap.  Items of fewer than four words, which
    any text may hold, match nothing, nor do empty or null texts.  Repeated rows give one result row.
    """
    items = stored(benchmark.select(F.col(item).alias("item"), words_of(F.col("text")).alias("item_words")).distinct(), "benchmark-words")
    keyed = items.select("item", F.xxhash64("item_words").alias("version"), "item_words")  # an item's number may have several texts
    found = _seeds(keyed.withColumnRenamed("item_words", "words"), F.size("words") < SHORT_ITEM)
    seeds = stored(found.select("seed", "item", "version", F.col("at").alias("item_at")), "benchmark-seeds")
    size = seeds.count() * 40 + (items.agg(F.sum(F.octet_length(F.array_join("item_words", " ")) + 16 * F.size("item_words"))).first()[0] or 0)
    own = docs.select(F.col(id_column).alias("id"), words_of(F.col(text)).alias("words"))
    if size <= BROADCAST_BYTES:
        hits = _seeds(own).join(F.broadcast(seeds), "seed").join(F.broadcast(keyed.drop("item")), "version")
    else:  # positions travel without the words, which join only the hits
        own = stored(own.distinct().withColumn("text", F.xxhash64("id", "words")), "document-words")
        placed = _seeds(own).select("text", "at", "seed")
        hits = placed.join(seeds, "seed").join(keyed.drop("item"), "version").join(own, "text")
    reach = max(map(len, LONG_MASKS)) + passage
    first = F.greatest(F.col("item_at") - passage, F.lit(0), F.col("item_at") - F.col("at"))
    last = F.least(F.col("item_at") + reach, F.size("item_words")) - 1

    def near(words: str, start: Column) -> Column:
        return F.slice(words, start + 1, last - first + 1).alias(words)

    # A long text may have many hits, and Spark holds all of them at once: each takes only the words around it along.
    around = hits.select("id", "item", "version", F.size("item_words").alias("size"), near("words", first + F.col("at") - F.col("item_at")), near("item_words", first))
    equal = F.size(F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: F.get("item_words", i) == F.get("words", i)))
    compared = around.select("id", "item", "version", "size", equal.alias("matched"))
    # compared after the aggregation: as a condition of the join it would make Spark copy all words for each position
    best = compared.groupBy("id", "item", "version").agg(F.max("matched").alias("matched_words"), F.max("size").alias("size"))
    enough = F.col("matched_words") >= similarity * F.least(F.col("size"), F.lit(passage))
    return best.where(enough).groupBy(F.col("id").alias(id_column), F.col("item").alias(item)).agg(F.max("matched_words").alias("matched_words"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The documents that share no passage with a benchmark item, unchanged; null and empty texts stay."""
    own = "row hash"
    marked = docs.withColumn(own, F.xxhash64(id_column, text))
    found = benchmark_overlaps(marked, benchmark, own, text, **options).select(own)
    return marked.join(found, own, "left_anti").drop(own)
