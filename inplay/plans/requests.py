"""Jobs over scoring requests: derived inputs, rule-based scores and input validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inplay.functions import features as feat
from inplay.operators import scoring
from inplay.session import job_dir
from inplay.sources.tables import read_table

REQUESTS = "scoring_requests"


def requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, REQUESTS)


def location_flags(spark: SparkSession, folder: str) -> DataFrame:
    r = requests(spark, folder)
    return r.select("request_id", feat.inside_pitch(F.col("px")).alias("inside_pitch"),
                    feat.high_pitch(F.col("pz")).alias("high_pitch"),
                    feat.low_pitch(F.col("pz")).alias("low_pitch"))


def pitch_category(spark: SparkSession, folder: str) -> DataFrame:
    r = requests(spark, folder)
    return r.select("request_id", "pitch_type",
                    feat.pitch_category(F.col("pitch_type")).alias("pitch_category"))


def swing_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    r = requests(spark, folder)
    return r.select("request_id", feat.swing_efficiency_ratio(
        F.col("bat_speed"), F.col("swing_length")).alias("swing_efficiency_ratio"))


def speed_differential(spark: SparkSession, folder: str) -> DataFrame:
    r = requests(spark, folder)
    return r.select("request_id", feat.speed_differential(
        F.col("bat_speed"), F.col("pitch_velocity")).alias("speed_differential"))


def rule_based_score(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.rule_scores(requests(spark, folder))


def score_and_rank_requests(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.rank_chosen_first(scoring.rule_scores(requests(spark, folder)))


def publish_checked_requests(raw: DataFrame, folder: str) -> None:
    """Write the requests that pass to ``valid`` in ``folder``, unchanged, and the others with their
    reasons to ``quarantine``, replacing both tables. Each row is judged by itself, so requests that
    share an id or have none are kept too."""
    checked = raw.withColumn("reasons", scoring.validation_reasons(raw))
    checked.where(F.size("reasons") > 0).write.mode("overwrite").parquet(f"{folder}/quarantine")
    checked.where(F.size("reasons") == 0).drop("reasons").write.mode("overwrite").parquet(f"{folder}/valid")


def validate_scoring_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Validation verdict per request; valid and invalid requests are also written to a table each."""
    raw = requests(spark, folder)
    publish_checked_requests(raw, job_dir(spark, "validate_scoring_requests"))
    return scoring.validate_requests(raw)
