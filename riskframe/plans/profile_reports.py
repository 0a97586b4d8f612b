"""Profiling queries over the application tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.columns import ratio
from riskframe.operators import distributions, metrics, profile
from riskframe.session import job_folder
from riskframe.sources.tables import KEY, LABEL, read_table, table_path

AMOUNT_COLUMNS = ["AMT_CREDIT", "AMT_GOODS_PRICE", "AMT_ANNUITY"]
CATEGORY_COLUMNS = ["NAME_FAMILY_STATUS", "NAME_CONTRACT_TYPE", "NAME_EDUCATION_TYPE", "OCCUPATION_TYPE"]
ENQUIRIES = "AMT_REQ_CREDIT_BUREAU_YEAR"
# Yearly enquiry bands: below 2, [2, 4), [4, 6) and [6, 50); 50 or more is left out.
BAND_BOUNDS = [2, 4, 6, 50]
BAND_NAMES = ["0-2", "2-4", "4-6", "6+"]
LABEL_VALUES = [0, 1]
GENDERS = ["M", "F"]


def _train(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "application_train")


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Row and column counts of both application tables, undeclared columns included."""
    names = ("application_train", "application_test")
    return profile.table_shape({name: spark.read.parquet(table_path(folder, name)) for name in names})


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The five training applications with the smallest key."""
    return profile.preview_rows(_train(spark, folder), KEY, 5)


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, deviation, min, exact quartiles and max of each numeric column but key and label."""
    train = _train(spark, folder)
    return profile.describe_numeric(train, profile.numeric_columns(train, (KEY, LABEL)))


def describe_numeric_approx(spark: SparkSession, folder: str) -> DataFrame:
    """The same summary with approximate quartiles, in a single pass."""
    train = _train(spark, folder)
    return profile.describe_numeric(train, profile.numeric_columns(train, (KEY, LABEL)), approximate=True)


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Present and missing counts and the missing share of every numeric column, key and label included."""
    return profile.null_profile(_train(spark, folder))


def top_null_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The ten numeric columns with the largest missing share."""
    return profile.top_null_columns(null_profile(spark, folder), 10)


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Count and share of each label value."""
    return profile.class_balance(_train(spark, folder), LABEL)


def class_balance_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Label counts and shares among men and among women."""
    return profile.class_balance_by_segment(_train(spark, folder), "CODE_GENDER", GENDERS, LABEL)


def category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frequencies of family status, contract type, education and occupation."""
    return profile.category_counts(_train(spark, folder), CATEGORY_COLUMNS)


def mean_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Mean credit and mean goods price per label."""
    return profile.mean_by_class(
        _train(spark, folder), LABEL, {"mean_credit": "AMT_CREDIT", "mean_goods_price": "AMT_GOODS_PRICE"}
    )


def histogram_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Density histograms of credit, goods price and annuity per label."""
    return distributions.histogram_by_class(_train(spark, folder), AMOUNT_COLUMNS, LABEL)


def density_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Exact Gaussian kernel densities of credit, goods price and annuity per label."""
    return distributions.density_by_class(_train(spark, folder), AMOUNT_COLUMNS, LABEL)


def density_by_class_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Binned kernel densities of the same columns, for very large inputs."""
    return distributions.density_by_class_approx(_train(spark, folder), AMOUNT_COLUMNS, LABEL)


def _bands(spark: SparkSession, folder: str) -> DataFrame:
    return profile.band_counts(_train(spark, folder), LABEL, ENQUIRIES, BAND_BOUNDS, BAND_NAMES, LABEL_VALUES)


def enquiry_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Training applicants per label in four bands of yearly bureau enquiries."""
    return _bands(spark, folder).select(LABEL, "band", "n")


def enquiry_band_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per label, applicants with fewer yearly enquiries than each band bound."""
    return profile.running_band_totals(_bands(spark, folder), LABEL, BAND_BOUNDS)


def label_enquiry_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Training applicants per label and exact number of yearly enquiries."""
    return profile.label_value_counts(_train(spark, folder), LABEL, ENQUIRIES, "counts")


def distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct present values of every application column."""
    return profile.distinct_counts(_train(spark, folder)).select("column", "n_distinct")


def distinct_counts_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct present values of every application column, exact for 0 and 1."""
    return profile.distinct_counts_approx(_train(spark, folder)).select("column", "n_distinct")


def _credit_income_scores(spark: SparkSession, folder: str) -> DataFrame:
    train = _train(spark, folder)
    return train.select(LABEL, ratio(F.col("AMT_CREDIT"), F.col("AMT_INCOME_TOTAL")).alias("score"))


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact AUC of the credit-to-income ratio as a default score."""
    return metrics.roc_auc(_credit_income_scores(spark, folder), LABEL, "score")


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """ROC curve of the credit-to-income ratio at every score threshold."""
    return metrics.roc_curve(_credit_income_scores(spark, folder), LABEL, "score")


PROFILE_REPORTS = {
    "table_shape": table_shape,
    "preview_rows": preview_rows,
    "describe_numeric": describe_numeric,
    "null_profile": null_profile,
    "top_null_columns": top_null_columns,
    "class_balance": class_balance,
    "class_balance_by_gender": class_balance_by_gender,
    "category_counts": category_counts,
    "mean_by_class": mean_by_class,
    "histogram_by_class": histogram_by_class,
    "density_by_class": density_by_class,
    "enquiry_bands": enquiry_bands,
    "enquiry_band_running_totals": enquiry_band_running_totals,
    "label_enquiry_counts": label_enquiry_counts,
}


def application_profiling(spark: SparkSession, folder: str) -> DataFrame:
    """Run every profiling report, write each as Parquet, and list what was written.

    Returns one row per report: its name, where it was written and its row count.
    """
    out = job_folder(spark, "application_profiling")
    rows = []
    for name, report in PROFILE_REPORTS.items():
        path = f"{out}/{name}"
        report(spark, folder).write.parquet(path)
        rows.append((name, path))
    written = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), F.lit(path).alias("path"), "rows"
        )
        for name, path in rows
    ]
    result = written[0]
    for part in written[1:]:
        result = result.unionByName(part)
    return result
