"""Model queries: each takes (spark, folder of the lending tables) and returns a DataFrame.

Models, importances, submissions and curves are written to a fresh folder
under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators.boosting import SCORING, VALIDATION, round_selection
from riskframe.operators.metrics import approval_table, group_report, roc_auc, roc_curve
from riskframe.plans import jobs
from riskframe.plans.features import LendingTables, build_feature_tables, read_histories
from riskframe.plans.prepare import prepare_train
from riskframe.session import job_folder
from riskframe.sources.sinks import save_model
from riskframe.sources.tables import KEY, LABEL, read_table

GROUP_COLUMNS = ["CODE_GENDER", "NAME_FAMILY_STATUS", "NAME_CONTRACT_TYPE", "NAME_EDUCATION_TYPE", "OCCUPATION_TYPE"]
DEPTHS, STEP_SIZES = [2, 4], [0.05, 0.1]


def tuned_boosting(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validated AUC per boosting round (at most 500, patience 25); the refit model is saved."""
    run = jobs.tuned_boosting(LendingTables.read(spark, folder, with_test=False), job_folder(spark, "tuned_boosting"))
    return run.history


def tuned_boosting_with_feature_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validated AUC per tree depth, step size and round; the best pair is refitted and saved."""
    out = job_folder(spark, "tuned_boosting_with_feature_grid")
    return jobs.tuned_boosting(LendingTables.read(spark, folder, with_test=False), out, grid=(DEPTHS, STEP_SIZES)).grid


def boosting_round_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Rounds recorded, best round and final tree count of the validation history."""
    return round_selection(tuned_boosting(spark, folder), VALIDATION.patience)


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Ranked importances of the boosted model fitted on all training applications."""
    tables = LendingTables.read(spark, folder, with_test=False)
    run = jobs.fit_boosting(prepare_train(build_feature_tables(tables, with_test=False).train), SCORING)
    jobs.publish_model(run, job_folder(spark, "feature_importance"), "boosted_model_all")
    return run.importances


def boosting_holdout_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout scores of boosted trees tuned and fitted on the other four fifths."""
    holdout = jobs.holdout_validation(
        LendingTables.read(spark, folder, with_test=False), job_folder(spark, "boosting_holdout_validation")
    )
    return holdout.scores


def holdout_roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """ROC curve of the boosted model's holdout scores."""
    return roc_curve(boosting_holdout_validation(spark, folder), LABEL, "score")


def holdout_auc_report(spark: SparkSession, folder: str) -> DataFrame:
    """The exact AUC of the boosted model on the holdout, with the numbers of unpaid and repaid loans."""
    return roc_auc(boosting_holdout_validation(spark, folder), LABEL, "score")


def holdout_approval_table(spark: SparkSession, folder: str) -> DataFrame:
    """The share of unpaid loans if only the safest 10, 20, up to 100 percent of the holdout were approved."""
    return approval_table(boosting_holdout_validation(spark, folder), LABEL, "score")


def holdout_group_report(spark: SparkSession, folder: str) -> DataFrame:
    """How the boosted model treats groups of applicants: their unpaid share, mean score and AUC on the holdout."""
    groups = read_table(spark, folder, "application_train").select(KEY, *GROUP_COLUMNS)
    return group_report(boosting_holdout_validation(spark, folder).join(groups, KEY), GROUP_COLUMNS, LABEL, "score")


def behaviour_boosting_validation(spark: SparkSession, folder: str) -> DataFrame:
    """The same holdout scored with and without features of how applicants repaid earlier instalments."""
    return jobs.compare_with_behaviour(LendingTables.read(spark, folder, with_test=False), job_folder(spark, "behaviour_boosting_validation"))


def saved_model_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save the boosted model, then score the unlabelled applications from its path alone."""
    out = job_folder(spark, "saved_model_scoring")
    path = save_model(jobs.tuned_boosting(LendingTables.read(spark, folder, with_test=False), out).pipeline, out, "model_to_load")
    applications = read_table(spark, folder, "application_test", undeclared=True)
    return jobs.score_new_applications(path, applications, read_histories(spark, folder))


def score_explanations(spark: SparkSession, folder: str) -> DataFrame:
    """How far each predictor moved the score of each unlabelled application away from the model's base."""
    out = job_folder(spark, "score_explanations")
    path = save_model(jobs.tuned_boosting(LendingTables.read(spark, folder, with_test=False), out).pipeline, out, "model_to_load")
    applications = read_table(spark, folder, "application_test", undeclared=True)
    return jobs.explain_new_applications(path, applications, read_histories(spark, folder), out)


def forest_holdout_validation(spark: SparkSession, folder: str) -> DataFrame:
    """The same holdout scored by the random forest and by boosted trees."""
    return jobs.compare_on_holdout(LendingTables.read(spark, folder, with_test=False), job_folder(spark, "forest_holdout_validation"))


def saved_model_rescore(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout scores before saving the pipeline and after loading it back."""
    out = job_folder(spark, "saved_model_rescore")
    holdout = jobs.holdout_validation(LendingTables.read(spark, folder, with_test=False), out)
    return jobs.rescore_saved_model(holdout, out)


def boosting_submission(spark: SparkSession, folder: str) -> DataFrame:
    """Boosted-tree default probabilities for every test application, filled into the template."""
    return jobs.boosting_submission(
        LendingTables.read(spark, folder), jobs.read_template(spark, folder), job_folder(spark, "boosting_submission")
    )


def forest_submission(spark: SparkSession, folder: str) -> DataFrame:
    """Random forest scores for every test application, filled into the template."""
    return jobs.forest_submission(
        LendingTables.read(spark, folder), jobs.read_template(spark, folder), job_folder(spark, "forest_submission")
    )
