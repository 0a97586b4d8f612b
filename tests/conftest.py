"""Shared fixtures: one local Spark session, the test-table folders and a DuckDB reader."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = [
    "application_train", "application_test", "sample_submission", "bureau", "previous_application",
    "pos_cash_balance", "credit_card_balance", "installments_payments",
]


def data_folder(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("riskframe-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="riskframe-test-checkpoints-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_folder() -> str:
    return data_folder("sf0.01")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(type(v).__name__), v if not isinstance(v, float) or not math.isnan(v) else 0) for v in row)


def values_match(a, b, rel: float = 1e-9, abs_tol: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(spark_rows: list[tuple], sql_rows: list[tuple], rel: float = 1e-9) -> None:
    assert len(spark_rows) == len(sql_rows), f"{len(spark_rows)} rows from Spark, {len(sql_rows)} from SQL"
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in sql_rows), key=_key)
    for x, y in zip(left, right):
        assert len(x) == len(y)
        assert all(values_match(a, b, rel) for a, b in zip(x, y)), f"{x} != {y}"
