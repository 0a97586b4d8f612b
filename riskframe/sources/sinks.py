"""Writing and reading back the jobs' outputs.

Writes never overwrite: a job writes into a folder it was given or made,
and a path that already exists is an error rather than something to delete.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.sources.tables import KEY, LABEL


def write_feature_table(df: DataFrame, path: str) -> None:
    """Save a feature table as Parquet; the key column replaces any row index."""
    df.write.parquet(path)


def read_feature_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_headed_csv(df: DataFrame, path: str) -> None:
    """Save as headed CSV part files, without a row index."""
    df.write.option("header", True).csv(path)


def write_submission(df: DataFrame, path: str) -> None:
    """Save the filled template (key and score) as headed CSV."""
    write_headed_csv(df.select(KEY, LABEL), path)


def read_submission(spark: SparkSession, path: str) -> DataFrame:
    raw = spark.read.option("header", True).csv(path)
    return raw.select(F.col(KEY).cast("bigint"), F.col(LABEL).cast("double"))


def write_importances(df: DataFrame, folder: str, name: str) -> str:
    """Save ranked importances under the model's name; returns the path."""
    path = f"{folder.rstrip('/')}/{name}_importances"
    write_headed_csv(df.select("Feature", "importance", "rank").orderBy("rank"), path)
    return path


def save_model(model: PipelineModel, folder: str, name: str) -> str:
    """Persist a fitted pipeline, preparation stages included; returns the path."""
    path = f"{folder.rstrip('/')}/{name}"
    model.write().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
