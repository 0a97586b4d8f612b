"""Languages, toxicity, likelihood, packing and benchmark overlaps on made-up rows."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import keep_known_languages
from riskframe.llm.decontamination import benchmark_overlaps, without_benchmark
from riskframe.llm.language import codewords, fit_languages, identify_languages
from riskframe.llm.packing import TextEncoder, pack, pack_documents
from riskframe.llm.queries import document_languages, document_toxicity
from riskframe.llm.recurrent import AttentiveNetwork
from riskframe.llm.scoring import fit_masked_model, score_likelihood
from riskframe.llm.toxicity import score_toxicity, train_toxicity
from tests.conftest import data_folder

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_codewords_differ_in_at_least_half_of_the_exhaustive_code():
    for n in (2, 4, 6, 20):
        code = codewords(n)
        apart = [(a != b).sum() for i, a in enumerate(code) for b in code[i + 1 :]]
        assert min(apart) >= code.shape[1] // 4 + 1 - (n == 2)


def test_languages_of_held_out_documents(spark):
    found = document_languages(spark, data_folder("sf0.01")).where("held_out")
    truth = spark.read.parquet(data_folder("sf0.01/documents.parquet")).select("doc_id", "lang")
    assert found.join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_pipeline_keeps_texts_when_no_language_is_labelled(spark, odd_docs):
    unlabelled = odd_docs.withColumn("lang", F.lit(None).cast("string"))
    kept = keep_known_languages(spark, unlabelled, "")
    assert kept.columns == odd_docs.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["1", "2", "2", "7", "8", "9", "None"]


def test_languages_of_odd_rows(odd_docs, no_docs):
    docs = odd_docs.withColumn("lang_pred", F.lit(1))
    rows = identify_languages(docs, fit_languages(odd_docs)).collect()
    found = {r["doc_id"]: (r["lang_pred"], r["lang_ambiguous"]) for r in rows}
    assert len(rows) == odd_docs.count() and all(0 <= r["lang_score"] <= 1 for r in rows)
    assert all(found[i] == ("und", True) for i in (3, 4, 5, 6)) and found[None][0] == "fr" and found[1][0] == "en"
    assert identify_languages(no_docs, fit_languages(no_docs)).count() == 0
    assert {r["lang_pred"] for r in identify_languages(odd_docs, fit_languages(no_docs)).collect()} == {"und"}


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = AttentiveNetwork(3, 4)
    network.params = {k: v.astype(np.float64) for k, v in network.params.items()}
    x, present, y = rng.standard_normal((5, 6, 3)), np.ones((5, 6), bool), np.array([0, 1, 0, 1, 1, 0.0])
    present[3:, 2] = False

    def loss():
        z = network.logits(x, present)
        return np.mean(np.logaddexp(0, z) - y * z)

    found = network.gradients(x, present, y)
    for name, value in network.params.items():
        at = tuple(rng.integers(0, s) for s in value.shape)
        before = value[at]
        value[at] = before + 1e-2
        high = loss()
        value[at] = before - 1e-2
        low = loss()
        value[at] = before
        assert abs((high - low) / 2e-2 - found[name][at]) < 2e-3, name


def test_toxic_words_are_found_in_any_window_and_form(spark, odd_docs, no_docs):
    rng = random.Random(3)
    stems = ["grumfle", "snarkov"]  # made-up insults

    def text(toxic, size):
        words = ["".join(rng.choice("abcdeilmnorst") for _ in range(6)) for _ in range(size)]
        if toxic:
            words[rng.randrange(size)] = rng.choice(stems) + rng.choice(["", "s", "ish", "er,"])
        return " ".join(words)

    labels = np.array([i % 2 for i in range(600)])
    model = train_toxicity([text(y, rng.randrange(10, 120)) for y in labels], labels, 0.2)
    fresh = [(i, text(i % 2, 400)) for i in range(60)]
    scored = score_toxicity(spark.createDataFrame(fresh, "doc_id int, text string"), model).collect()
    assert np.mean([(r["toxicity"] >= 0.3) == bool(r["doc_id"] % 2) for r in scored]) > 0.95
    odd = score_toxicity(odd_docs, model).collect()
    assert len(odd) == odd_docs.count() and all(0 <= r["toxicity"] <= 1 for r in odd)
    assert score_toxicity(no_docs, train_toxicity([], np.zeros(0), 0.0)).count() == 0


def test_toxicity_query_flags_labelled_documents(spark):
    found = document_toxicity(spark, data_folder("sf0.1")).where("held_out")
    labels = spark.read.parquet(data_folder("sf0.1/labels.parquet"))
    right = found.join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).first()[0]
    assert right > 0.95


def test_likelihood_prefers_the_order_of_the_corpus(spark, odd_docs, no_docs):
    rng = random.Random(5)
    line = "the cat sat on the mat and saw a dog run over the hill".split()
    docs = spark.createDataFrame([(i, " ".join(line * rng.randrange(2, 6))) for i in range(200)], "doc_id bigint, text string")
    model = fit_masked_model(docs)
    mixed = line * 4
    rng.shuffle(mixed)
    tests = spark.createDataFrame([(0, " ".join(line * 4)), (1, " ".join(mixed)), (2, "zz yy xx"), (3, None)], "doc_id bigint, text string")
    mean = {r["doc_id"]: r["mean_log_likelihood"] for r in score_likelihood(tests, model).collect()}
    assert mean[0] > mean[1] + 0.5 > mean[2] and mean[3] is None
    assert score_likelihood(odd_docs, fit_masked_model(odd_docs)).where("log_likelihood <= 0").count() == odd_docs.count()
    assert score_likelihood(no_docs, fit_masked_model(no_docs)).count() == 0


def test_likelihood_learns_from_long_texts(spark):
    rng = random.Random(8)
    line = "the cat sat on the mat and saw a dog run over the hill".split()
    docs = spark.createDataFrame([(i, " ".join(line * 500)) for i in range(20)], "doc_id bigint, text string")
    mixed = line * 4
    rng.shuffle(mixed)
    tests = spark.createDataFrame([(0, " ".join(line * 4)), (1, " ".join(mixed))], "doc_id bigint, text string")
    mean = {r["doc_id"]: r["mean_log_likelihood"] for r in score_likelihood(tests, fit_masked_model(docs)).collect()}
    assert mean[0] > mean[1] + 0.5


def test_likelihood_counts_every_word_on_its_own(spark):
    # made-up words of one ending: `often-ab` occurs 40 times, the others once
    common = " ".join(f"common{i} " * 50 for i in range(63))
    docs = spark.createDataFrame([(0, common), (1, "often-ab\u00a0" * 40 + " ".join(f"w{i}-ab" for i in range(200)))], "doc_id bigint, text string")
    tests = spark.createDataFrame([(0, "often-ab"), (1, "w7-ab"), (2, "new-ab"), (3, "w7-ab often-ab w8-ab")], "doc_id bigint, text string")
    few, all_ = fit_masked_model(docs, frequent=63), fit_masked_model(docs)
    all_.params = few.params
    by_join, by_memory = ({r["doc_id"]: r["log_likelihood"] for r in score_likelihood(tests, m).collect()} for m in (few, all_))
    assert np.isclose(by_join[0] - by_join[1], np.log(40), atol=1e-4) and by_join[1] == by_join[2]
    assert all(np.isclose(by_join[i], by_memory[i], atol=1e-4) for i in range(4))


def test_word_ids_equal_the_tokenizers_own(odd_docs):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    texts = [r["text"] for r in odd_docs.collect()] + ["Don't STOP, it's 1st²!", "a\xa0b\x1cc ª µ", "x́ é é", "<|startoftext|>hi", "ΑΣ ΣΑΣ", "👍🏽 ok​ay"]
    for text, ids in zip(texts, TextEncoder(TOKENIZER)(texts)):
        assert ids.tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids, (text or "")[:50]


def test_packing_holds_every_token_once_without_padding():
    rng = random.Random(6)
    for lengths in ([], [1], [2048], [5000, 3], [rng.randrange(1, 3000) for _ in range(300)]):
        sequences = pack(lengths, 2048)
        sizes = [sum(p[2] for p in s) for s in sequences]
        assert all(n == 2048 or n & (n - 1) == 0 for n in sizes)
        seen = sorted(p for s in sequences for p in s)
        for document, length in enumerate(lengths):
            at = 0
            for _, start, size in (p for p in seen if p[0] == document):
                assert start == at
                at += size
            assert at == length


def test_packed_pieces_restore_documents(odd_docs, no_docs):
    assert pack_documents(odd_docs, TOKENIZER, group_rows=4).where("start = 0").count() == odd_docs.count()
    rows = pack_documents(odd_docs.dropDuplicates(), TOKENIZER, group_rows=4).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    expected = sorted(zlib.crc32(np.array([*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 1], "<u4").tobytes()) for r in odd_docs.dropDuplicates().collect())
    pieces: dict = {}
    for r in sorted(rows, key=lambda r: r["start"]):
        pieces.setdefault(r["doc_id"], {}).setdefault(r["start"], r["ids"])
    assert sorted(zlib.crc32(b"".join(p.values())) for p in pieces.values()) == expected
    assert pack_documents(no_docs, TOKENIZER).count() == 0


def test_benchmark_passages_are_found_with_replaced_words(spark, odd_docs, no_docs):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    items = [[word() for _ in range(n)] for n in (15, 30, 56, 5)]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(9, None), (10, "")], "item_id bigint, text string")
    filler = lambda: [word() for _ in range(40)]
    changed = [w if i % 9 != 4 else "new" for i, w in enumerate(items[1])]
    texts = [filler() + items[0], [w.upper() + "," for w in items[2]] + filler(), filler() + changed + filler(), filler() + items[1][:9] + filler(), filler()]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    assert {(r["doc_id"], r["item_id"]) for r in benchmark_overlaps(docs, benchmark).collect()} == {(0, 0), (1, 2), (2, 1)}
    assert sorted(r["doc_id"] for r in without_benchmark(docs, benchmark).collect()) == [3, 4]
    assert without_benchmark(odd_docs, benchmark).count() == odd_docs.count() and without_benchmark(no_docs, benchmark).count() == 0
    assert without_benchmark(odd_docs, benchmark.where("false")).count() == odd_docs.count()


@pytest.mark.parametrize("limit", [64_000_000, 0])
def test_short_items_are_found_with_any_fifth_of_their_words_replaced(spark, monkeypatch, limit):
    monkeypatch.setattr("riskframe.llm.decontamination.BROADCAST_BYTES", limit)
    rng, items, docs = random.Random(8), [], []
    for size in [*range(3, 31), 40, 60]:  # made-up words, so that only quotes can match
        words = [f"q{size}x{i}" for i in range(size)]
        items.append((size, " ".join(words)))
        for _ in range(12):
            for replaced in (size // 5, size // 2 + 1):
                quoted = list(words)
                for i in rng.sample(range(size), replaced):
                    quoted[i] = "other"
                docs.append((len(docs), size, replaced, " ".join(["before"] * rng.randrange(3) + quoted + ["after"] * rng.randrange(3))))
    table = spark.createDataFrame([(d, t) for d, _, _, t in docs], "doc_id int, text string")
    found = {tuple(r[:2]) for r in benchmark_overlaps(table, spark.createDataFrame(items, "item_id int, text string")).collect()}
    quoted = {(d, size) for d, size, replaced, _ in docs if size >= 4 and replaced == size // 5}
    assert quoted <= found
    assert all(size - replaced >= 0.8 * min(size, 25) for d, size, replaced, _ in docs if (d, size) in found)


def test_hits_in_long_texts_take_only_nearby_words_along(spark, capsys):
    """Each hit is a row of its own, so with the whole text in it, memory would grow with the square of the text's length."""
    item = " ".join(f"w{i}" for i in range(25))
    docs = spark.createDataFrame([(1, f"{item} " * 40), (2, "before " * 500 + item)], "doc_id int, text string")
    found = benchmark_overlaps(docs, spark.createDataFrame([(7, item)], "item_id int, text string"))
    found.explain()
    comparisons = [line for line in capsys.readouterr().out.splitlines() if "lambdafunction" in line]
    assert comparisons and not any("item_at" in line for line in comparisons)
    assert {tuple(r) for r in found.collect()} == {(1, 7, 25), (2, 7, 25)}


def test_words_with_signs_around_them_get_the_ids_of_the_whole_text():
    words = ["word", "Élan", "12", "x1", "ª", "", "\x7f", "\x00a", "don't", "日本"]
    signs = ["", *",.;:!?", "?!", ").", "¿", "\x1c", "…"]
    texts = [f"{before}{word}{after}" for word in words for before in signs for after in signs]
    encoded = TextEncoder(TOKENIZER)([*texts, " ".join(texts)])
    tokenizer = Tokenizer.from_file(TOKENIZER)
    assert [list(ids) for ids in encoded] == [tokenizer.encode(t, add_special_tokens=False).ids for t in [*texts, " ".join(texts)]]
