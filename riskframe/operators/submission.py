"""Filling the submission template with scores, matched by key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.session import stored
from riskframe.sources.sinks import write_submission
from riskframe.sources.tables import KEY, LABEL


class TemplateError(ValueError):
    """The template repeats a key or names a key that has no score."""


def check_template(template: DataFrame, scores: DataFrame, score_col: str = "score") -> None:
    """Fail when the template repeats a key or holds a key without a score.

    One aggregate job: the template keys are counted and left-joined to the
    scored keys; only two numbers come back.
    """
    per_key = template.groupBy(KEY).agg(F.count(F.lit(1)).alias("_n"))
    scored = scores.select(KEY, F.col(score_col).isNotNull().alias("_scored"))
    row = (
        per_key.join(scored, KEY, "left")
        .agg(
            F.count_if(F.col("_n") > 1).alias("repeated"),
            F.count_if(F.col("_scored").isNull() | ~F.col("_scored")).alias("unscored"),
        )
        .collect()[0]
    )
    if row["repeated"]:
        raise TemplateError(f"the template repeats {row['repeated']} key(s)")
    if row["unscored"]:
        raise TemplateError(f"{row['unscored']} template key(s) have no score")


def attach_scores(template: DataFrame, scores: DataFrame, score_col: str = "score") -> DataFrame:
    """The template with TARGET replaced by each key's score; template values are discarded."""
    return template.select(KEY).join(
        scores.select(KEY, F.col(score_col).cast("double").alias(LABEL)), KEY, "left"
    )


def assemble_submission(template: DataFrame, scores: DataFrame, path: str | None = None,
                        score_col: str = "score") -> DataFrame:
    """Validate, fill and (when a path is given) write the template as headed CSV.

    The scores are computed once and stored: they are read for the check, the file and the result.
    """
    scores = stored(scores.select(KEY, score_col), "scores")
    check_template(template, scores, score_col)
    filled = attach_scores(template, scores, score_col)
    if path is not None:
        write_submission(filled, path)
    return filled
