"""Jobs over the model-run log, holdout predictions, importance tables and the published store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inplay.functions import features as feat
from inplay.operators import metrics, scoring, selection
from inplay.operators.joins import lookup_join
from inplay.sources.tables import read_table


def _labelled_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions joined to their run's label order, with the decoded predicted label."""
    preds = read_table(spark, folder, "predictions")
    runs = read_table(spark, folder, "model_runs").select("run_id", "class_labels")
    joined = lookup_join(preds, runs, ["run_id"], how="left")
    return joined.withColumn("predicted_label",
                             feat.decode_label(F.col("class_labels"), F.col("predicted_index")))


def _cells(spark: SparkSession, folder: str) -> DataFrame:
    rows = _labelled_predictions(spark, folder).filter(F.col("true_label").isNotNull())
    return metrics.confusion_cells(rows, "true_label", "predicted_label", keys=["run_id"])


def decode_labels(spark: SparkSession, folder: str) -> DataFrame:
    return _labelled_predictions(spark, folder).select("prediction_id", "predicted_label")


def accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.accuracy_table(_cells(spark, folder), ["run_id"])


def weighted_prf(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.weighted_prf(_cells(spark, folder), ["run_id"])


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.classification_report(_cells(spark, folder), ["run_id"])


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    cells = _cells(spark, folder)
    runs = read_table(spark, folder, "model_runs").select(
        "run_id", F.explode("class_labels").alias("class"))
    present = cells.select("run_id").distinct()
    classes = runs.join(present, "run_id", "left_semi")
    return metrics.confusion_matrix(cells, classes, ["run_id"])


def rank_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    preds = read_table(spark, folder, "predictions").select("prediction_id", "run_id", "probabilities")
    runs = read_table(spark, folder, "model_runs").select("run_id", "class_labels")
    return scoring.rank_probabilities(lookup_join(preds, runs, ["run_id"], how="left"))


def best_model(spark: SparkSession, folder: str) -> DataFrame:
    return selection.best_trial_per_date(read_table(spark, folder, "model_runs"))


def model_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    return selection.model_leaderboard(read_table(spark, folder, "model_runs"))


def best_params_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return selection.best_params(read_table(spark, folder, "model_runs"), spark)


def cumulative_selection(spark: SparkSession, folder: str) -> DataFrame:
    return selection.cumulative_selection(read_table(spark, folder, "feature_importances"))


def top_features(spark: SparkSession, folder: str) -> DataFrame:
    return selection.top_features(read_table(spark, folder, "feature_importances"))


def latest_snapshot(spark: SparkSession, folder: str, layer: str = "processed") -> DataFrame:
    return selection.latest_snapshot(read_table(spark, folder, "snapshot_files"), layer)
