"""Typed readers and the file sinks: round trips lose nothing."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from riskframe.operators.assembly import PredictorAssembler
from riskframe.operators.encoding import CategoryEncoder
from riskframe.sources.sinks import load_model, read_submission, save_model, write_submission
from riskframe.sources.tables import read_csv_table, read_table
from tests.conftest import data_folder


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="riskframe-sinks-")


def test_parquet_scan_reads_nan_as_null(spark):
    df = read_table(spark, data_folder("odd"), "application_train")
    assert df.columns[:2] == ["SK_ID_CURR", "TARGET"] and len(df.columns) == 44
    assert df.where(F.isnan("EXT_SOURCE_3") | F.isnan("AMT_REQ_CREDIT_BUREAU_YEAR")).count() == 0
    assert dict(df.dtypes)["DAYS_BIRTH"] == "bigint" and dict(df.dtypes)["FLAG_MOBIL"] == "int"


def test_csv_scan_binds_by_header_and_maps_missing_tokens(spark):
    path = os.path.join(_scratch(), "bureau.csv")
    # Columns deliberately out of order, with the usual missing-value spellings; rows made up for the test.
    with open(path, "w") as f:
        f.write("AMT_CREDIT_SUM,SK_ID_BUREAU,SK_ID_CURR,CREDIT_ACTIVE\n")
        f.write("10.5,7,1,Active\n")
        f.write("NA,8,1,XNA\n")
        f.write("NaN,9,,null\n")
    df = read_csv_table(spark, path, "bureau").select("SK_ID_CURR", "SK_ID_BUREAU", "CREDIT_ACTIVE", "AMT_CREDIT_SUM")
    rows = sorted(df.collect(), key=lambda r: r["SK_ID_BUREAU"])
    assert [tuple(r) for r in rows] == [(1, 7, "Active", 10.5), (1, 8, "XNA", None), (None, 9, None, None)]


def test_csv_scan_keeps_undeclared_columns_and_odd_text(spark):
    path = os.path.join(_scratch(), "bureau.csv")
    # Rows made up for the test.
    with open(path, "w") as f:
        f.write('SK_ID_CURR,EXTRA,CREDIT_TYPE,EXTRA_TEXT\n100001.0,1.5,"#N/A"," NA "\n100002,<NA>,"a ""b"", c\\d","x\ny"\n')
    df = read_csv_table(spark, path, "bureau")
    assert df.dtypes == [("SK_ID_CURR", "bigint"), ("CREDIT_TYPE", "string"), ("EXTRA", "double"), ("EXTRA_TEXT", "string")]
    assert [tuple(r) for r in df.orderBy("SK_ID_CURR").collect()] == [(100001, None, 1.5, " NA "), (100002, 'a "b", c\\d', None, "x\ny")]


def test_one_large_csv_file_is_shared_by_tasks_unless_a_field_breaks_a_line(spark):
    plain, broken = (os.path.join(_scratch(), "bureau.csv") for _ in range(2))
    rows = [f'{i},"type ""{i}"", x",{i / 4}\n' for i in range(20_000)]  # rows made up for the test
    for path, last in ((plain, '20000,"a b",1\n'), (broken, '20000,"a\nb",1\n')):
        with open(path, "w") as f:
            f.writelines(["SK_ID_CURR,CREDIT_TYPE,AMT_CREDIT_SUM\n", *rows, last])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        one, other = (read_csv_table(spark, path, "bureau") for path in (plain, broken))
        assert one.rdd.getNumPartitions() > 3 and other.rdd.getNumPartitions() == 1
        found = [{r["SK_ID_CURR"]: tuple(r) for r in df.collect()} for df in (one, other)]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found[0].pop(20_000)[2] == "a b" and found[1].pop(20_000)[2] == "a\nb"
    assert found[0] == found[1] and len(found[0]) == 20_000 and found[0][7] == (7, 1.75, 'type "7", x')


@pytest.mark.parametrize("field", ["12x", "1.5", "1e400"])
def test_csv_scan_stops_on_a_malformed_number(spark, field):
    path = os.path.join(_scratch(), "bureau.csv")
    with open(path, "w") as f:  # deliberately corrupted for the test
        f.write(f"SK_ID_CURR\n{field}\n")
    with pytest.raises(Exception, match="holds a value that is no bigint"):
        read_csv_table(spark, path, "bureau").collect()


def test_submission_round_trip(spark):
    path = os.path.join(_scratch(), "submission")
    filled = spark.createDataFrame([(1, 0.25), (2, 1e-12)], "SK_ID_CURR long, TARGET double")
    write_submission(filled, path)
    assert sorted(read_submission(spark, path).collect()) == sorted(filled.collect())
    with open([os.path.join(path, p) for p in os.listdir(path) if p.endswith(".csv")][0]) as f:
        assert f.readline().strip() == "SK_ID_CURR,TARGET"


def test_saved_pipeline_scores_the_same(spark):
    rows = [(i, "a" if i % 3 else "b", float(i % 5) if i % 4 else None, 1 if i % 5 > 2 else 0) for i in range(120)]
    df = spark.createDataFrame(rows, "SK_ID_CURR long, kind string, x double, TARGET int")
    encoder = CategoryEncoder().fit(df)
    coded = encoder.transform(df)
    assembler = PredictorAssembler(strategy="low").fit(coded)
    gbt = GBTClassifier(maxIter=3, maxDepth=2, seed=1).fit(assembler.transform(coded))
    pipeline = PipelineModel([encoder, assembler, gbt])
    path = save_model(pipeline, _scratch(), "model")
    again = load_model(path)

    def scores(model):
        out = model.transform(df).select("SK_ID_CURR", vector_to_array("probability")[1].alias("p"))
        return dict(out.collect())

    before, after = scores(pipeline), scores(again)
    assert before.keys() == after.keys()
    assert all(math.isclose(before[k], after[k], abs_tol=0.0) for k in before)
