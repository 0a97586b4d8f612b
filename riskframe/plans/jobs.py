"""The model jobs: tuned boosting, holdout validation, scoring runs and the forest.

Every job reads the raw tables, builds the feature tables, fits its models
with `pyspark.ml`, and writes what it produces (submissions, importances,
saved models) into a folder it is given.  Only model metadata, round
histories and single statistics reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators.assembly import PredictorAssembler, PredictorAssemblerModel
from riskframe.operators.boosting import (
    SCORING,
    VALIDATION,
    BoostingSettings,
    grid_frame,
    history_frame,
    importance_table,
    probability_of_default,
    tune_and_fit,
    tune_grid,
)
from riskframe.operators.explanations import explain_scores, explained_importance, prediction_changes, tree_nodes
from riskframe.operators.metrics import roc_auc, roc_curve
from riskframe.operators.repayment import repayment_behaviour
from riskframe.operators.sampling import stratified_folds, stratified_holdout
from riskframe.operators.submission import assemble_submission
from riskframe.plans.features import LendingTables, application_features, build_feature_tables
from riskframe.plans.prepare import PreparedTrain, prepare_test, prepare_train
from riskframe.session import stored
from riskframe.sources.sinks import load_model, save_model, write_headed_csv, write_importances
from riskframe.sources.tables import KEY, LABEL, read_table

HOLDOUT_FRACTION = 0.2
SPLIT_SEED = 2019


@dataclass
class BoostingRun:
    prepared: PreparedTrain
    assembler: PredictorAssemblerModel
    pipeline: PipelineModel
    history: DataFrame
    final_trees: int
    best_round: int
    importances: DataFrame
    grid: DataFrame | None = None


def fit_boosting(prepared: PreparedTrain, settings: BoostingSettings, rows: DataFrame | None = None,
                 grid: tuple[list[int], list[float]] | None = None) -> BoostingRun:
    """Tune and fit boosted trees on the prepared table (or on `rows` of it).

    `grid` holds tree depths and step sizes to choose from by cross-validation; without it those of
    `settings` are used.

    The returned pipeline holds every preparation stage, so it scores a
    feature table directly.
    """
    spark = prepared.table.sparkSession
    table = prepared.table if rows is None else rows
    assembler = PredictorAssembler(strategy="low").fit(table)
    folded = stratified_folds(table, LABEL, KEY, k=settings.folds, seed=settings.fold_seed)
    # Written once: the many plans built during tuning stay small, and a lost
    # executor re-reads the matrix instead of rebuilding the feature table.
    matrix = stored(assembler.transform(folded).select("features", "label", "fold"), "training-matrix")
    if grid is None:
        tuned, pairs = tune_and_fit(matrix, settings), None
    else:
        found = tune_grid(matrix, settings, *grid)
        tuned, pairs = found.tuned, grid_frame(spark, found)
    pipeline = PipelineModel([prepared.constant, prepared.encoder, assembler, tuned.model])
    predictors = assembler.getOrDefault("predictors")
    return BoostingRun(
        prepared=prepared,
        assembler=assembler,
        pipeline=pipeline,
        history=history_frame(spark, tuned.history),
        final_trees=tuned.final_trees,
        best_round=tuned.best_round,
        importances=importance_table(spark, prediction_changes(tree_nodes(spark, tuned.model), len(predictors)), predictors),
        grid=pairs,
    )


def publish_model(run: BoostingRun, folder: str, name: str) -> str:
    """Save the pipeline and its ranked importances under `name`."""
    write_importances(run.importances, folder, name)
    return save_model(run.pipeline, folder, name)


def tuned_boosting(tables: LendingTables, folder: str, settings: BoostingSettings = VALIDATION,
                   name: str = "boosted_model", grid: tuple[list[int], list[float]] | None = None) -> BoostingRun:
    """Cross-validate the round count (and a grid, if given), refit on all training rows, save model and importances."""
    features = build_feature_tables(tables, with_test=False)
    run = fit_boosting(prepare_train(features.train), settings, grid=grid)
    publish_model(run, folder, name)
    return run


@dataclass
class HoldoutRun:
    """A model fitted on four fifths of the applications, and the other fifth scored by it.

    `fitting` and `held_out` are the two parts of the prepared table; `holdout_features` are the held-out rows before preparation.
    """

    run: BoostingRun
    fitting: DataFrame
    held_out: DataFrame
    holdout_features: DataFrame
    scores: DataFrame
    auc: float | None


def holdout_validation(tables: LendingTables, folder: str, settings: BoostingSettings = VALIDATION,
                       name: str = "boosted_model") -> HoldoutRun:
    """Hold out a stratified fifth, tune and fit on the rest, score and evaluate the holdout.

    Writes the model, importances, the holdout scores and the holdout ROC curve.
    """
    features = build_feature_tables(tables, with_test=False)
    prepared = prepare_train(features.train)
    split = stratified_holdout(
        prepared.table.select(KEY, LABEL), LABEL, KEY, HOLDOUT_FRACTION, SPLIT_SEED
    ).select(KEY, "holdout").persist(StorageLevel.MEMORY_AND_DISK)
    fitting = prepared.table.join(split.where(~F.col("holdout")).select(KEY), KEY, "left_semi")
    run = fit_boosting(prepared, settings, rows=fitting)
    publish_model(run, folder, name)
    holdout_features = features.train.join(split.where(F.col("holdout")).select(KEY), KEY, "left_semi")
    scores = probability_of_default(run.pipeline.transform(holdout_features)).select(
        KEY, F.col(LABEL).cast("int").alias(LABEL), "score"
    )
    scores.write.parquet(f"{folder}/holdout_scores")
    scores = scores.sparkSession.read.parquet(f"{folder}/holdout_scores")
    auc = write_auc(scores, "score", f"{folder}/holdout_auc")
    write_headed_csv(roc_curve(scores, LABEL, "score"), f"{folder}/holdout_roc_curve")
    held_out = prepared.table.join(split.where("holdout").select(KEY), KEY, "left_semi")
    return HoldoutRun(run=run, fitting=fitting, held_out=held_out, holdout_features=holdout_features, scores=scores, auc=auc)


def write_auc(scores: DataFrame, score: str, path: str) -> float | None:
    """Write the exact AUC of a score column as one row, so that the figure outlives the run, and return it."""
    roc_auc(scores, LABEL, score).coalesce(1).write.parquet(path)
    return scores.sparkSession.read.parquet(path).first()["auc"]


def rescore_saved_model(holdout: HoldoutRun, folder: str, name: str = "reloaded_model") -> DataFrame:
    """Save the fitted pipeline, load it back, and score the holdout feature rows again.

    Writes both scores of each application, and the AUC of the new ones to `reloaded_auc`.
    """
    path = save_model(holdout.run.pipeline, folder, name)
    again = score_with_saved_model(path, holdout.holdout_features).withColumnRenamed("score", "score_loaded")
    both = holdout.scores.select(KEY, LABEL, F.col("score").alias("score_saved")).join(again, KEY, "left")
    both.write.parquet(f"{folder}/reloaded_scores")
    both = both.sparkSession.read.parquet(f"{folder}/reloaded_scores")
    write_auc(both, "score_loaded", f"{folder}/reloaded_auc")
    return both


def score_with_saved_model(model_path: str, features: DataFrame) -> DataFrame:
    """Load a pipeline that an earlier run saved, and score feature rows with or without a label; nothing is fitted."""
    return probability_of_default(load_model(model_path).transform(features)).select(KEY, "score")


def score_new_applications(model_path: str, applications: DataFrame, histories: dict[str, DataFrame]) -> DataFrame:
    """Score applications by a saved model's path alone: training tables are neither needed nor read.

    Columns, codes and fill values come from the saved pipeline, so the score of an application depends on its own rows only.
    """
    return score_with_saved_model(model_path, application_features(applications, histories))


def explain_new_applications(model_path: str, applications: DataFrame, histories: dict[str, DataFrame], folder: str) -> DataFrame:
    """How far each predictor moved the score of each application, by a saved model.

    Writes the explanations, and to `explained_importances` how much each predictor counts over all applications.
    """
    pipeline = load_model(model_path)
    assembler, trees = pipeline.stages[-2:]
    scored = pipeline.transform(application_features(applications, histories))
    explain_scores(scored, trees, assembler.getOrDefault("predictors"), KEY).write.parquet(f"{folder}/explanations")
    explained = applications.sparkSession.read.parquet(f"{folder}/explanations")
    write_headed_csv(explained_importance(explained), f"{folder}/explained_importances")
    return explained


def score_test(run: BoostingRun, feature_test: DataFrame) -> DataFrame:
    """Probability of default per test application, on the training predictors selected by name."""
    prepared_test = prepare_test(feature_test, run.prepared.predictors)
    scored = run.pipeline.stages[-1].transform(run.assembler.transform(prepared_test))
    return probability_of_default(scored).select(KEY, "score")


def boosting_submission(tables: LendingTables, template: DataFrame, folder: str,
                        settings: BoostingSettings = SCORING, name: str = "boosted_model_all") -> DataFrame:
    """Fit on all training applications, score every test application, fill and write the template."""
    features = build_feature_tables(tables)
    run = fit_boosting(prepare_train(features.train), settings)
    publish_model(run, folder, name)
    scores = score_test(run, features.test)
    return assemble_submission(template, scores, f"{folder}/submission")


@dataclass(frozen=True)
class ForestSettings:
    trees: int = 100
    seed: int = 0
    max_depth: int = 10
    max_bins: int = 32
    # Memory for split statistics per pass: more nodes are split per pass
    # over the data, so a deep forest needs fewer passes.
    max_memory_mb: int = 1024


def fit_forest(table: DataFrame, settings: ForestSettings = ForestSettings()) -> RandomForestRegressionModel:
    """A random forest regressor on the 0/1 label that considers every predictor at each split; gaps take the table's means."""
    forest = RandomForestRegressor(
        featuresCol="features", labelCol="label", numTrees=settings.trees, seed=settings.seed,
        featureSubsetStrategy="all", maxDepth=settings.max_depth, maxBins=settings.max_bins,
        maxMemoryInMB=settings.max_memory_mb, cacheNodeIds=True, checkpointInterval=10,
    )
    return forest.fit(PredictorAssembler(strategy="mean").fit(table).transform(table))


def forest_scores(forest: RandomForestRegressionModel, table: DataFrame) -> DataFrame:
    """The mean output of the trees for each row of a prepared table, whose gaps take its own means."""
    filled = PredictorAssembler(strategy="mean").fit(table).transform(table)
    return forest.transform(filled).select(KEY, F.col("prediction").alias("score"))


def forest_submission(tables: LendingTables, template: DataFrame, folder: str,
                      settings: ForestSettings = ForestSettings()) -> DataFrame:
    """Fit a forest on all training applications, score every test application, fill and write the template."""
    features = build_feature_tables(tables)
    prepared = prepare_train(features.train)
    forest = fit_forest(prepared.table, settings)
    return assemble_submission(template, forest_scores(forest, prepare_test(features.test, prepared.predictors)), f"{folder}/submission")


def compare_on_holdout(tables: LendingTables, folder: str, settings: BoostingSettings = VALIDATION,
                       forest: ForestSettings = ForestSettings()) -> DataFrame:
    """Fit boosted trees and a forest on the same rows and score the same holdout with both.

    Writes the scores, and each model's exact AUC to `boosting_auc` and `forest_auc`.
    """
    holdout = holdout_validation(tables, folder, settings)
    by_forest = forest_scores(fit_forest(holdout.fitting, forest), holdout.held_out).withColumnRenamed("score", "forest_score")
    both = holdout.scores.withColumnRenamed("score", "boosting_score").join(by_forest, KEY, "left")
    both.select(KEY, LABEL, "forest_score", "boosting_score").write.parquet(f"{folder}/compared_scores")
    both = both.sparkSession.read.parquet(f"{folder}/compared_scores")
    for model in ("forest", "boosting"):
        write_auc(both, f"{model}_score", f"{folder}/{model}_auc")
    return both


def compare_with_behaviour(tables: LendingTables, folder: str, settings: BoostingSettings = VALIDATION) -> DataFrame:
    """Fit boosted trees with and without `repayment_behaviour` on the same rows and score the same holdout with both.

    Writes the scores, and each model's exact AUC to `base_auc` and `extended_auc`.
    """
    holdout = holdout_validation(tables, folder, settings)
    behaviour = stored(repayment_behaviour(tables.train, tables.histories["installments_payments"]), "repayment-behaviour")
    extended = fit_boosting(holdout.run.prepared, settings, rows=holdout.fitting.join(behaviour, KEY, "left"))
    write_importances(extended.importances, folder, "extended_model")
    rows = extended.assembler.transform(holdout.held_out.join(behaviour, KEY, "left"))
    scores = probability_of_default(extended.pipeline.stages[-1].transform(rows)).select(KEY, F.col("score").alias("extended_score"))
    both = holdout.scores.withColumnRenamed("score", "base_score").join(scores, KEY, "left")
    both.write.parquet(f"{folder}/compared_scores")
    both = both.sparkSession.read.parquet(f"{folder}/compared_scores")
    for model in ("base", "extended"):
        write_auc(both, f"{model}_score", f"{folder}/{model}_auc")
    return both


def read_template(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sample_submission")
