"""Watching the final model in use and the data it is trained on and asked about."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inplay import presets
from inplay.functions import features as feat
from inplay.functions.text import has_value
from inplay.operators import cleaning, drift, scoring
from inplay.plans import models, raw
from inplay.sources.tables import read_table


def observed_classes(outcomes: DataFrame) -> DataFrame:
    """The outcome class of each request that has a play: the one recorded last, however late, ties to the
    greater ``outcome_id``. Null and blank results don't replace an earlier one."""
    latest = F.max_by("result", F.struct("recorded_at", "outcome_id"))
    return (outcomes.filter(has_value(F.col("result"))).groupBy("request_id").agg(latest.alias("result"))
            .select("request_id", feat.grouped_outcome(F.col("result")).alias("observed_class")))


def accuracy_by_month(requests: DataFrame, predicted: DataFrame, ruled: DataFrame, observed: DataFrame) -> DataFrame:
    """How often the predicted class and the fixed rules were right, per channel and month of the request.

    All frames are keyed by ``request_id``; outcomes of unknown requests are ignored."""
    joined = (requests.select("request_id", "channel", F.trunc("requested_at", "month").alias("month"))
              .join(predicted.select("request_id", "predicted_class"), "request_id")
              .join(ruled.select("request_id", F.col("predicted_class").alias("rule_class")), "request_id")
              .join(observed, "request_id", "left"))

    def right(c: str) -> Column:
        return F.count_if(F.col(c) == F.col("observed_class"))

    counts = joined.groupBy("channel", "month").agg(
        F.count("*").alias("requests"), F.count("observed_class").alias("observed"),
        right("predicted_class").alias("correct"), right("rule_class").alias("ruled"))
    return counts.select("channel", "month", "requests", "observed", "correct",
                         F.try_divide("correct", "observed").alias("accuracy"),
                         F.try_divide("ruled", "observed").alias("rule_accuracy"))


def monitor_request_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """The final model's accuracy on the requests it has scored, beside that of the fixed rules."""
    requests = read_table(spark, folder, "scoring_requests")
    predicted = models.score_requests(models.load_final_model(spark, folder), requests)
    return accuracy_by_month(requests, predicted, scoring.rule_scores(requests),
                             observed_classes(read_table(spark, folder, "request_outcomes")))


def serving_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per feature, how far the values of the scoring requests lie from those of the training data."""
    requests = scoring.with_request_features(read_table(spark, folder, "scoring_requests"))
    found = drift.distribution_distances(raw.processed_rows(spark, folder), requests, presets.NUMERIC_FEATURES, ["pitch_type"])
    return found.withColumnsRenamed({"old_missing_share": "training_missing_share", "new_missing_share": "request_missing_share"})


def season_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per season and feature, how measurements moved since the season before."""
    return drift.season_shifts(cleaning.prepare_features(raw.raw_rows(spark, folder), keep=("season",)))
