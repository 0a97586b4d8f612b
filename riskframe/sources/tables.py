"""Declared schemas and typed readers for the lending tables.

Every job starts here.  Types are declared, never inferred from the values,
and NaN in a DOUBLE column is turned into NULL on input so that "missing"
has one meaning everywhere downstream.  Readers only project and cast, so
Catalyst still prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.columns import nan_to_null

KEY = "SK_ID_CURR"
LABEL = "TARGET"

# Column names and types of the application tables, in table order.
APPLICATION_TRAIN_COLUMNS: list[tuple[str, str]] = [
    ("SK_ID_CURR", "bigint"),
    ("TARGET", "int"),
    ("NAME_CONTRACT_TYPE", "string"),
    ("CODE_GENDER", "string"),
    ("FLAG_OWN_CAR", "string"),
    ("FLAG_OWN_REALTY", "string"),
    ("CNT_CHILDREN", "bigint"),
    ("AMT_INCOME_TOTAL", "double"),
    ("AMT_CREDIT", "double"),
    ("AMT_ANNUITY", "double"),
    ("AMT_GOODS_PRICE", "double"),
    ("NAME_TYPE_SUITE", "string"),
    ("NAME_INCOME_TYPE", "string"),
    ("NAME_EDUCATION_TYPE", "string"),
    ("NAME_FAMILY_STATUS", "string"),
    ("NAME_HOUSING_TYPE", "string"),
    ("REGION_POPULATION_RELATIVE", "double"),
    ("DAYS_BIRTH", "bigint"),
    ("DAYS_EMPLOYED", "bigint"),
    ("DAYS_REGISTRATION", "double"),
    ("DAYS_ID_PUBLISH", "bigint"),
    ("OWN_CAR_AGE", "double"),
    ("FLAG_MOBIL", "int"),
    ("FLAG_EMAIL", "int"),
    ("OCCUPATION_TYPE", "string"),
    ("CNT_FAM_MEMBERS", "double"),
    ("REGION_RATING_CLIENT", "bigint"),
    ("WEEKDAY_APPR_PROCESS_START", "string"),
    ("HOUR_APPR_PROCESS_START", "bigint"),
    ("ORGANIZATION_TYPE", "string"),
    ("EXT_SOURCE_1", "double"),
    ("EXT_SOURCE_2", "double"),
    ("EXT_SOURCE_3", "double"),
    ("APARTMENTS_AVG", "double"),
    ("FLOORSMAX_AVG", "double"),
    ("TOTALAREA_MODE", "double"),
    ("DAYS_LAST_PHONE_CHANGE", "double"),
    ("FLAG_DOCUMENT_3", "int"),
    ("AMT_REQ_CREDIT_BUREAU_HOUR", "double"),
    ("AMT_REQ_CREDIT_BUREAU_DAY", "double"),
    ("AMT_REQ_CREDIT_BUREAU_WEEK", "double"),
    ("AMT_REQ_CREDIT_BUREAU_MON", "double"),
    ("AMT_REQ_CREDIT_BUREAU_QRT", "double"),
    ("AMT_REQ_CREDIT_BUREAU_YEAR", "double"),
]

APPLICATION_TEST_COLUMNS = [c for c in APPLICATION_TRAIN_COLUMNS if c[0] != LABEL]

SAMPLE_SUBMISSION_COLUMNS = [("SK_ID_CURR", "bigint"), ("TARGET", "double")]

BUREAU_COLUMNS = [
    ("SK_ID_CURR", "bigint"),
    ("SK_ID_BUREAU", "bigint"),
    ("CREDIT_ACTIVE", "string"),
    ("CREDIT_CURRENCY", "string"),
    ("DAYS_CREDIT", "bigint"),
    ("CREDIT_DAY_OVERDUE", "bigint"),
    ("DAYS_CREDIT_ENDDATE", "double"),
    ("DAYS_ENDDATE_FACT", "double"),
    ("AMT_CREDIT_MAX_OVERDUE", "double"),
    ("CNT_CREDIT_PROLONG", "bigint"),
    ("AMT_CREDIT_SUM", "double"),
    ("AMT_CREDIT_SUM_DEBT", "double"),
    ("AMT_CREDIT_SUM_LIMIT", "double"),
    ("AMT_CREDIT_SUM_OVERDUE", "double"),
    ("CREDIT_TYPE", "string"),
    ("DAYS_CREDIT_UPDATE", "bigint"),
    ("AMT_ANNUITY", "double"),
]

PREVIOUS_APPLICATION_COLUMNS = [
    ("SK_ID_PREV", "bigint"),
    ("SK_ID_CURR", "bigint"),
    ("NAME_CONTRACT_TYPE", "string"),
    ("AMT_ANNUITY", "double"),
    ("AMT_APPLICATION", "double"),
    ("AMT_CREDIT", "double"),
    ("AMT_DOWN_PAYMENT", "double"),
    ("AMT_GOODS_PRICE", "double"),
    ("WEEKDAY_APPR_PROCESS_START", "string"),
    ("NAME_CONTRACT_STATUS", "string"),
    ("DAYS_DECISION", "bigint"),
    ("NAME_PAYMENT_TYPE", "string"),
    ("CODE_REJECT_REASON", "string"),
    ("NAME_CLIENT_TYPE", "string"),
    ("NAME_GOODS_CATEGORY", "string"),
    ("NAME_PORTFOLIO", "string"),
    ("CHANNEL_TYPE", "string"),
    ("SELLERPLACE_AREA", "bigint"),
    ("CNT_PAYMENT", "double"),
    ("NAME_YIELD_GROUP", "string"),
    ("DAYS_FIRST_DUE", "double"),
    ("DAYS_TERMINATION", "double"),
    ("NFLAG_INSURED_ON_APPROVAL", "double"),
]

POS_CASH_BALANCE_COLUMNS = [
    ("SK_ID_PREV", "bigint"),
    ("SK_ID_CURR", "bigint"),
    ("MONTHS_BALANCE", "bigint"),
    ("CNT_INSTALMENT", "double"),
    ("CNT_INSTALMENT_FUTURE", "double"),
    ("NAME_CONTRACT_STATUS", "string"),
    ("SK_DPD", "bigint"),
    ("SK_DPD_DEF", "bigint"),
]

CREDIT_CARD_BALANCE_COLUMNS = [
    ("SK_ID_PREV", "bigint"),
    ("SK_ID_CURR", "bigint"),
    ("MONTHS_BALANCE", "bigint"),
    ("AMT_BALANCE", "double"),
    ("AMT_CREDIT_LIMIT_ACTUAL", "double"),
    ("AMT_DRAWINGS_ATM_CURRENT", "double"),
    ("AMT_DRAWINGS_CURRENT", "double"),
    ("AMT_INST_MIN_REGULARITY", "double"),
    ("AMT_PAYMENT_CURRENT", "double"),
    ("AMT_RECEIVABLE_PRINCIPAL", "double"),
    ("AMT_TOTAL_RECEIVABLE", "double"),
    ("CNT_DRAWINGS_ATM_CURRENT", "double"),
    ("CNT_DRAWINGS_CURRENT", "bigint"),
    ("NAME_CONTRACT_STATUS", "string"),
    ("SK_DPD", "bigint"),
    ("SK_DPD_DEF", "bigint"),
]

INSTALLMENTS_PAYMENTS_COLUMNS = [
    ("SK_ID_PREV", "bigint"),
    ("SK_ID_CURR", "bigint"),
    ("NUM_INSTALMENT_VERSION", "double"),
    ("NUM_INSTALMENT_NUMBER", "int"),
    ("DAYS_INSTALMENT", "double"),
    ("DAYS_ENTRY_PAYMENT", "double"),
    ("AMT_INSTALMENT", "double"),
    ("AMT_PAYMENT", "double"),
]

SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "application_train": APPLICATION_TRAIN_COLUMNS,
    "application_test": APPLICATION_TEST_COLUMNS,
    "sample_submission": SAMPLE_SUBMISSION_COLUMNS,
    "bureau": BUREAU_COLUMNS,
    "previous_application": PREVIOUS_APPLICATION_COLUMNS,
    "pos_cash_balance": POS_CASH_BALANCE_COLUMNS,
    "credit_card_balance": CREDIT_CARD_BALANCE_COLUMNS,
    "installments_payments": INSTALLMENTS_PAYMENTS_COLUMNS,
}

# Fields of a delimited file that stand for a missing value.
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]


def _quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _typed_column(name: str, dtype: str) -> Column:
    c = _quoted(name).cast(dtype)
    if dtype == "double":
        c = nan_to_null(c)
    return c.alias(name)


def apply_schema(df: DataFrame, columns: list[tuple[str, str]], undeclared: bool = False) -> DataFrame:
    """Select the declared columns by name, cast them, and turn NaN into NULL; `undeclared` appends all others."""
    declared = {name for name, _ in columns}
    others = [(f.name, f.dataType.simpleString()) for f in df.schema if f.name not in declared] if undeclared else []
    return df.select(*[_typed_column(name, dtype) for name, dtype in [*columns, *others]])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, undeclared: bool = False) -> DataFrame:
    """Read one lending table from `folder/<name>.parquet` with its declared schema."""
    return apply_schema(spark.read.parquet(table_path(folder, name)), SCHEMAS[name], undeclared)


def _number(text: Column) -> Column:
    """A DOUBLE, or NULL if the text is no decimal number; a type letter as in `1.5f` is not part of one."""
    return F.when(~text.rlike("[0-9.][dDfF]\\s*$"), text.try_cast("double"))


def _whole_number(text: Column) -> Column:
    """A BIGINT, also where it is written with decimals (`100001.0`); NULL for anything else."""
    exact = text.try_cast("decimal(38,10)")
    return F.when(exact == F.floor(exact), exact.try_cast("bigint"))


def _parsed(name: str, dtype: str) -> Column:
    """A text field as its declared type; text that is no such value stops the read."""
    text = _quoted(name)
    if dtype == "string":
        return text.alias(name)
    value = _number(text) if dtype == "double" else _whole_number(text).try_cast(dtype)
    message = F.concat(F.lit(f"column {name} holds a value that is no {dtype}: "), text)
    return F.when(text.isNotNull() & value.isNull(), F.raise_error(message).cast(dtype)).otherwise(value).alias(name)


def has_broken_lines(spark: SparkSession, path: str) -> bool:
    """Whether a field of a CSV file may hold a line break.

    A quote inside a field is written twice, so at a break within a field the line has an odd number of quotes.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read headed CSV exports of a lending table, one file or a folder of them.

    Columns bind by header name, not position.  A field that is exactly a missing-value
    token is NULL, quoted or not; other text stays as it is, line breaks included.  Where no field holds
    a line break, many tasks share each file; otherwise one task reads it.  The declared columns that the file
    has come first, in declared order.  All others follow as DOUBLE if every value
    is a number, else as text.
    """
    raw = spark.read.csv(path, header=True, inferSchema=False, multiLine=has_broken_lines(spark, path), escape='"', mode="FAILFAST")
    cleaned = raw.select(*[F.when(~_quoted(c).isin(MISSING_TOKENS), _quoted(c)).alias(c) for c in raw.columns])
    declared = [(c, t) for c, t in SCHEMAS[name] if c in raw.columns]
    others = [c for c in raw.columns if c not in dict(declared)]
    if others:
        numeric = cleaned.agg(*[F.bool_and(_number(_quoted(c)).isNotNull() | _quoted(c).isNull()).alias(c) for c in others]).first()
        declared += [(c, "string" if is_number is False else "double") for c, is_number in zip(others, numeric)]
    return cleaned.select(*[_parsed(c, t) for c, t in declared])


def application_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The training applications with declared types and NaN read as NULL."""
    return read_table(spark, folder, "application_train")
