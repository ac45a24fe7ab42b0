"""Scoring helpers: derived request features, rule scores, label decoding, probability ranking and
input validation. All are row-local column expressions, so they run inside one codegen stage."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inplay import presets
from inplay.functions import features as feat
from inplay.functions.text import nan_to_null


def with_request_features(df: DataFrame) -> DataFrame:
    """Add the six derived features to rows carrying the twelve scoring inputs."""
    return df.withColumns({
        "inside_pitch": feat.inside_pitch(F.col("px")),
        "high_pitch": feat.high_pitch(F.col("pz")),
        "low_pitch": feat.low_pitch(F.col("pz")),
        "pitch_category": feat.pitch_category(F.col("pitch_type")),
        "swing_efficiency_ratio": feat.swing_efficiency_ratio(F.col("bat_speed"), F.col("swing_length")),
        "speed_differential": feat.speed_differential(F.col("bat_speed"), F.col("pitch_velocity")),
    })


def rule_scores(df: DataFrame, key: str = "request_id") -> DataFrame:
    """The fixed baseline rules: predicted class and one probability per class in label order."""
    derived = with_request_features(df)
    chosen = feat.rule_class(F.col("pitch_velocity"), F.col("swing_length"), F.col("bat_speed"),
                             F.col("inside_pitch"), F.col("high_pitch"), F.col("low_pitch"),
                             F.col("swing_efficiency_ratio"))
    return derived.select(key, chosen.alias("predicted_class")).withColumn(
        "probabilities", feat.rule_probabilities(F.col("predicted_class")))


def rank_chosen_first(scores: DataFrame, key: str = "request_id",
                      labels: Sequence[str] = presets.CLASS_LABELS) -> DataFrame:
    """One row per class: the chosen class ranks 1, the others follow in label order."""
    label_arr = F.array(*[F.lit(x) for x in labels])
    exploded = scores.select(key, "predicted_class", F.posexplode("probabilities").alias("pos", "probability"))
    chosen_pos = F.array_position(label_arr, F.col("predicted_class")) - 1
    rank = (F.when(F.col("pos") == chosen_pos, F.lit(1))
            .when(F.col("pos") < chosen_pos, F.col("pos") + 2)
            .otherwise(F.col("pos") + 1))
    return exploded.select(
        key, rank.cast("int").alias("rank"), F.get(label_arr, F.col("pos")).alias("class_label"),
        "probability", feat.percent_text(F.col("probability")).alias("percent"))


def rank_probabilities(df: DataFrame, key: str = "prediction_id", labels: str = "class_labels",
                       probabilities: str = "probabilities") -> DataFrame:
    """Pair each probability with its class name and rank them within the row.

    The ranking sorts a per-row array, so no shuffle or window is needed; ties go to the earlier
    position.
    """
    rows = df.filter(F.col(probabilities).isNotNull())
    indexed = F.transform(F.col(probabilities),
                          lambda p, i: F.struct((-p).alias("neg"), i.alias("pos"), p.alias("p")))
    ranked = rows.select(key, labels, F.posexplode(F.array_sort(indexed)).alias("r", "e"))
    return ranked.select(
        key, (F.col("r") + 1).cast("int").alias("rank"),
        feat.decode_label(F.col(labels), F.col("e.pos")).alias("class_label"),
        F.col("e.p").alias("probability"), feat.percent_text(F.col("e.p")).alias("percent"))


def validation_reasons(df: DataFrame) -> Column:
    """Names of inputs outside the scoring form's ranges, in check order (pitch type last)."""
    checks = []
    for name, low, high in presets.REQUEST_RANGES:
        v = nan_to_null(F.col(name))
        ok = F.coalesce((v >= F.lit(low)) & (v <= F.lit(high)), F.lit(False))
        checks.append(F.when(~ok, F.lit(name)))
    ok_type = F.coalesce(F.col("pitch_type").isin(list(presets.REQUEST_PITCH_TYPES)), F.lit(False))
    checks.append(F.when(~ok_type, F.lit("pitch_type")))
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def validate_requests(df: DataFrame, key: str = "request_id") -> DataFrame:
    reasons = validation_reasons(df)
    return df.select(key, reasons.alias("reasons")).select(
        key, (F.size("reasons") == 0).alias("valid"), "reasons")
