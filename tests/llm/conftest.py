"""Small made-up tables with the odd rows that every operator has to take."""

import pytest


@pytest.fixture()
def odd_docs(spark):
    """Made-up documents: null, empty, blank, repeated and very long texts, a null id, and columns that clash with added ones."""
    words = [f"w{i}" for i in range(3000)]
    rows = [
        (1, " ".join(words[:60]), "en", "x"),
        (2, " ".join(words[:60]), "en", None),
        (2, " ".join(words[:60]), "en", None),
        (3, None, None, "x"),
        (4, "", "en", "x"),
        (5, " \n\t ", "fr", "x"),
        (None, "le chat est là", "fr", "x"),
        (6, "12 34 !!", "fr", "x"),
        (7, " ".join(words * 40), "en", "x"),
        (8, "x" * 300_000, None, "x"),
        (9, "The cat is here\nİstanbul Σας <|endoftext|> 東京", "en", "x"),
    ]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, fingerprint string")


@pytest.fixture()
def no_docs(odd_docs):
    return odd_docs.where("false")
