"""Column pruning rules, integer codes and their saved form."""

from __future__ import annotations

import os
import random
import tempfile

from pyspark.sql import functions as F

from riskframe.operators.encoding import CategoryEncoder, CategoryEncoderModel, category_code_table
from riskframe.operators.selection import (
    ConstantColumnFilter,
    SparseColumnFilter,
    constant_column_report,
    sparse_column_report,
)


def test_sparse_rule_drops_at_the_threshold(spark):
    rows = [(i, None if i < 1 else 1.0, None if i < 2 else 1.0, None if i < 3 else 1.0) for i in range(20)]
    df = spark.createDataFrame(rows, "id long, one double, two double, three double")
    model = SparseColumnFilter(threshold=10.0).fit(df)
    assert model.getColumns() == ["id", "one"]
    kept = {r["column"]: r["kept"] for r in sparse_column_report(df).collect()}
    assert kept == {"id": True, "one": True, "two": False, "three": False}


def test_single_value_rule(spark):
    df = spark.createDataFrame(
        [(7, 7, None, 7, "a"), (7, None, None, 8, "a ")], "a int, b int, c int, d int, s string"
    )
    assert ConstantColumnFilter().fit(df).getColumns() == ["c", "d", "s"]
    report = {r["column"]: (r["n_distinct"], r["dropped"]) for r in constant_column_report(df).collect()}
    assert report == {"a": (1, True), "b": (1, True), "c": (0, False), "d": (2, False), "s": (2, False)}


def test_codes_follow_code_point_order_with_nan_for_gaps(spark):
    df = spark.createDataFrame([("b",), ("Z",), (None,), ("z",)], "c string")
    model = CategoryEncoder().fit(df)
    assert [r[0] for r in model.transform(df).collect()] == [1, 0, 2, 3]
    unseen = spark.createDataFrame([("new",)], "c string")
    assert model.transform(unseen).collect()[0][0] == 4


def test_encoder_survives_save_and_load(spark):
    df = spark.createDataFrame([("b", 1), ("Z", 2), (None, 3)], "c string, k int")
    model = CategoryEncoder().fit(df)
    path = os.path.join(tempfile.mkdtemp(prefix="riskframe-encoder-"), "model")
    model.write().save(path)
    loaded = CategoryEncoderModel.load(path)
    assert sorted(loaded.transform(df).collect()) == sorted(model.transform(df).collect())


def test_sliced_ranking_gives_the_same_codes(spark):
    rng = random.Random(5)
    words = ["".join(rng.choice("aAbB zé") for _ in range(rng.randint(0, 6))) for _ in range(400)]
    df = spark.createDataFrame([(w if w else None, w[::-1]) for w in words], "x string, y string")
    whole = sorted(tuple(r) for r in category_code_table(df, ["x", "y"]).collect())
    sliced = sorted(tuple(r) for r in category_code_table(df, ["x", "y"], values_per_task=7).collect())
    assert whole == sliced
    xs = sorted({w if w else "nan" for w in words}, key=lambda v: v.encode("utf-8"))
    assert [v for c, v, _ in sorted(whole, key=lambda t: (t[0], t[2])) if c == "x"] == xs


def test_long_code_lists_give_the_same_codes_and_spread_frequent_values(spark, monkeypatch):
    rows = [(i, None if i % 2 else f"v{i % 5000}", "x" if i % 3 else f"w{i}") for i in range(40_000)]
    df = spark.createDataFrame(rows, "id long, a string, b string")
    short = CategoryEncoder().fit(df)
    monkeypatch.setattr("riskframe.operators.encoding.BROADCAST_BYTES", 1000)
    long = CategoryEncoder().fit(df)
    assert (short.getOrDefault("longLists"), sorted(long.getOrDefault("longLists"))) == ([], ["a", "b"])
    new = df.union(spark.createDataFrame([(-1, "unseen", "unseen"), (-2, "v0", None)], df.schema))
    assert sorted(long.transform(new).collect()) == sorted(short.transform(new).collect())
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        dealt = [r["count"] for r in long.transform(df).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert len(dealt) == 8 and max(dealt) < 1.5 * len(rows) / 8  # although half of `a` is missing and most of `b` is one value
