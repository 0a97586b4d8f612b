"""Hand-worked results for inputs that once went wrong."""

from pyspark.sql import functions as F

from riskframe.operators.distributions import histogram_by_class
from riskframe.operators.encoding import category_code_table
from riskframe.operators.profile import null_profile
from riskframe.operators.sampling import holdout_quotas
from riskframe.operators.selection import ColumnSelectModel


def test_codes_do_not_depend_on_reused_exchanges(spark):
    table = spark.range(5000).select(F.format_string("v%05d", "id").alias("a"), (F.col("id") % 7).cast("string").alias("b"))
    before = spark.conf.get("spark.sql.exchange.reuse", "true")
    try:
        spark.conf.set("spark.sql.exchange.reuse", "false")
        codes = {(r["column"], r["value"]): r["code"] for r in category_code_table(table, ["a", "b"], values_per_task=300).collect()}
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)
    assert codes == {("a", f"v{i:05d}"): i for i in range(5000)} | {("b", str(i)): i for i in range(7)}


def test_holdout_takes_a_fifth_of_each_label():
    assert holdout_quotas({0: 920, 1: 81}, 0.2) == {0: 184, 1: 17}
    assert holdout_quotas({0: 5, 1: 5}, 0.2) == {0: 1, 1: 1} and holdout_quotas({}, 0.2) == {}


def test_histogram_takes_a_far_outlier(spark):
    rows = spark.createDataFrame([(0, float(v)) for v in (*range(1, 8), 10**13)], "label int, x double")
    assert histogram_by_class(rows, ["x"], "label").count() > 0


def test_empty_table_has_no_missing_share(spark):
    row = null_profile(spark.createDataFrame([], "x double")).first()
    assert (row["count"], row["NullCount"], row["NullRatio"]) == (0, 0, None)


def test_saved_column_choice_works_without_the_label(spark):
    table = spark.createDataFrame([(1, 2.0)], "SK_ID_CURR bigint, x double")
    assert ColumnSelectModel(columns=["SK_ID_CURR", "TARGET", "x"]).transform(table).columns == ["SK_ID_CURR", "x"]
