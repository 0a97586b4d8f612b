"""Feature-table queries: each takes (spark, folder of the lending tables) and returns a DataFrame.

Jobs that write (the feature tables) put their files in a fresh folder under
the session's checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.operators import repayment
from riskframe.operators.arrears import roll_rates
from riskframe.operators.assembly import PredictorAssembler, column_means, training_matrix
from riskframe.operators.drift import column_drift
from riskframe.operators.integrity import link_report
from riskframe.operators.metrics import roc_auc
from riskframe.operators.sampling import stratified_folds, stratified_holdout
from riskframe.operators.selection import constant_column_report, dropped_columns, sparse_column_report
from riskframe.plans.features import (
    LendingTables,
    all_applicant_rollup,
    build_feature_tables,
    derived_features,
    read_histories,
    single_history_features,
    unpruned_train_features,
)
from riskframe.plans import prepare as prep
from riskframe.session import job_folder, stored
from riskframe.sources.sinks import read_feature_table, write_feature_table
from riskframe.sources.tables import KEY, LABEL, read_table
from riskframe.sources.tables import application_scan as scan_applications

SPLIT_SEED = 2019


def application_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Training applications with declared types, NaN read as NULL."""
    return scan_applications(spark, folder)


def application_derived_features(spark: SparkSession, folder: str) -> DataFrame:
    """The income flag and five affordability ratios per training application."""
    return derived_features(read_table(spark, folder, "application_train"))


def _tables(spark: SparkSession, folder: str, with_test: bool = False) -> LendingTables:
    return LendingTables.read(spark, folder, with_test=with_test)


def bureau_features(spark: SparkSession, folder: str) -> DataFrame:
    """Exposure at other lenders per training application."""
    return single_history_features(_tables(spark, folder), "bureau")


def pos_cash_features(spark: SparkSession, folder: str) -> DataFrame:
    """Point-of-sale and cash loan history per training application."""
    return single_history_features(_tables(spark, folder), "pos_cash_balance")


def credit_card_features(spark: SparkSession, folder: str) -> DataFrame:
    """Card history per training application; NULL without card rows."""
    return single_history_features(_tables(spark, folder), "credit_card_balance")


def previous_application_features(spark: SparkSession, folder: str) -> DataFrame:
    """Earlier applications at this lender per training application."""
    return single_history_features(_tables(spark, folder), "previous_application")


def installment_features(spark: SparkSession, folder: str) -> DataFrame:
    """Mean instalment sequence number per training application."""
    return single_history_features(_tables(spark, folder), "installments_payments")


def applicant_history_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """The 21 rollup columns for every applicant, training and test alike."""
    return all_applicant_rollup(_tables(spark, folder, with_test=True))


def train_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build, prune and write the training feature table; returns the written table."""
    features = build_feature_tables(_tables(spark, folder), with_test=False)
    out = f"{job_folder(spark, 'train_feature_table')}/train_features"
    write_feature_table(features.train, out)
    return read_feature_table(spark, out)


def test_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build and write the test feature table with the training table's kept columns minus the label."""
    features = build_feature_tables(_tables(spark, folder, with_test=True))
    out = f"{job_folder(spark, 'test_feature_table')}/test_features"
    write_feature_table(features.test, out)
    return read_feature_table(spark, out)


def sparse_column_report_query(spark: SparkSession, folder: str) -> DataFrame:
    """Missing count and share of every unpruned training column, and whether the 10% rule keeps it."""
    report = sparse_column_report(unpruned_train_features(_tables(spark, folder)))
    return report.select("column", "row_count", "null_count", "null_ratio", "kept")


def dropped_columns_query(spark: SparkSession, folder: str) -> DataFrame:
    """Columns removed by the 10% missing rule, with position and count."""
    return dropped_columns(unpruned_train_features(_tables(spark, folder)))


def _train_features(spark: SparkSession, folder: str) -> DataFrame:
    return build_feature_tables(_tables(spark, folder), with_test=False).train


def constant_column_report_query(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct present values per training feature column and whether it is single-valued."""
    return constant_column_report(_train_features(spark, folder)).select("column", "n_distinct", "dropped")


def predictor_list(spark: SparkSession, folder: str) -> DataFrame:
    """The ordered model predictors: feature columns minus single-valued ones and the label."""
    report = constant_column_report(_train_features(spark, folder))
    kept = report.where(~F.col("dropped") & (F.col("column") != LABEL))
    # One row per column of the feature table.
    order = Window.orderBy("_i")
    return kept.select(F.row_number().over(order).cast("int").alias("position"), "column")


def category_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct value of each text column of the training table with its integer code."""
    return prep.category_codes(_train_features(spark, folder))


def prepare_train(spark: SparkSession, folder: str) -> DataFrame:
    """The training feature table without single-valued columns, text replaced by codes."""
    return prep.prepare_train(_train_features(spark, folder)).table


def prepare_test(spark: SparkSession, folder: str) -> DataFrame:
    """The test feature table on the training predictors, text coded from the test table itself."""
    features = build_feature_tables(_tables(spark, folder, with_test=True))
    predictors = prep.predictors_of(prep.drop_single_valued(features.train).getColumns())
    return prep.prepare_test(features.test, predictors)


def column_means_query(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of each predictor over its finite values in the prepared training table."""
    prepared = prep.prepare_train(_train_features(spark, folder))
    return column_means(prepared.table, prepared.predictors)


def mean_imputed_train(spark: SparkSession, folder: str) -> DataFrame:
    """The prepared training table with gaps and infinities replaced by training means."""
    prepared = prep.prepare_train(_train_features(spark, folder))
    return PredictorAssembler(strategy="mean").fit(prepared.table).fill(prepared.table).withColumn(KEY, F.col(KEY).cast("bigint"))


def mean_imputed_test(spark: SparkSession, folder: str) -> DataFrame:
    """The prepared test table with gaps and infinities replaced by test means."""
    test = prepare_test(spark, folder)
    return PredictorAssembler(strategy="mean", labelCol=LABEL).fit(test).fill(test).withColumn(KEY, F.col(KEY).cast("bigint"))


def single_predictor_auc(spark: SparkSession, folder: str) -> DataFrame:
    """How well each predictor alone ranks unpaid over repaid loans: the yardstick for a trained model.

    Rows without a value are left out for that predictor only; `strength` is the AUC of the better direction.
    """
    prepared = prep.prepare_train(_train_features(spark, folder))
    values = F.inline(F.array(*(F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in prepared.predictors)))
    found = roc_auc(prepared.table.select(LABEL, values), LABEL, "value", ["column"])
    columns = spark.createDataFrame([(c,) for c in prepared.predictors], "column string")
    counted = {"positives": F.coalesce("positives", F.lit(0).cast("bigint")), "negatives": F.coalesce("negatives", F.lit(0).cast("bigint"))}
    return columns.join(found, "column", "left").withColumns(counted).withColumn("strength", F.greatest("auc", 1 - F.col("auc")))


def repayment_behaviour(spark: SparkSession, folder: str) -> DataFrame:
    """How reliably the applicants of both application tables repaid the instalments of earlier loans."""
    applicants = read_table(spark, folder, "application_train").select(KEY).unionByName(read_table(spark, folder, "application_test").select(KEY))
    return repayment.repayment_behaviour(applicants, read_table(spark, folder, "installments_payments"))


def delinquency_roll_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How earlier loans and cards move between stages of arrears from one month to the next."""
    return roll_rates({product: read_table(spark, folder, f"{product}_balance") for product in ("pos_cash", "credit_card")})


def history_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated rows, missing keys and keys without a match in the five history tables."""
    histories = read_histories(spark, folder)
    applications = read_table(spark, folder, "application_train").select(KEY).union(read_table(spark, folder, "application_test").select(KEY))
    loans = ["pos_cash_balance", "credit_card_balance", "installments_payments"]
    links = [(history, KEY, applications) for history in histories] + [(history, "SK_ID_PREV", histories["previous_application"]) for history in loans]
    return link_report(histories, links)


def train_test_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each feature of the applications to be scored differs from the training applications."""
    features = build_feature_tables(_tables(spark, folder, with_test=True))
    return column_drift(features.train, stored(features.test, "test-features"))


def training_matrix_query(spark: SparkSession, folder: str) -> DataFrame:
    """Predictor values as one DOUBLE array per application, with the label."""
    prepared = prep.prepare_train(_train_features(spark, folder))
    return training_matrix(prepared.table, prepared.predictors, KEY, LABEL)


def stratified_holdout_query(spark: SparkSession, folder: str) -> DataFrame:
    """An exact 80/20 split of training applications that keeps label shares."""
    train = read_table(spark, folder, "application_train").select(KEY, LABEL)
    return stratified_holdout(train, LABEL, KEY, 0.2, SPLIT_SEED)


def stratified_folds_query(spark: SparkSession, folder: str) -> DataFrame:
    """Five cross-validation folds of training applications that keep label shares."""
    train = read_table(spark, folder, "application_train").select(KEY, LABEL)
    return stratified_folds(train, LABEL, KEY, 5, SPLIT_SEED)
