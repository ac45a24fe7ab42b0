"""Jobs over the raw batted-ball table: cleaning steps, the processed feature table and profiles.

Each job takes a session and the folder holding the Parquet tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inplay import presets
from inplay.functions import features as feat
from inplay.functions.text import has_value
from inplay.operators import cleaning, metrics, stats
from inplay.sources.tables import read_table

RAW = "batted_balls_raw"

# Encoded slot names a feature selection may request (the numeric slots of a published selection).
DEFAULT_SELECTION = (
    "num__bat_speed", "num__swing_length", "num__pz", "num__px", "num__horizontal_release",
    "num__spin_rate", "num__swing_efficiency_ratio", "num__arm_angle", "num__speed_differential",
    "num__vertical_release", "num__extension", "num__perceived_velocity", "num__pitch_velocity",
)


def raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, RAW)


def processed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The processed feature table derived from the raw rows."""
    return cleaning.prepare_features(raw_rows(spark, folder))


def trainable_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Processed rows of classes large enough to split stratified."""
    return cleaning.filter_rare_classes(processed_rows(spark, folder))


def blank_to_null(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.blank_to_null(raw_rows(spark, folder))


def drop_empty_rows(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.drop_empty_rows(raw_rows(spark, folder))


def drop_empty_columns(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.drop_empty_columns(raw_rows(spark, folder))


def drop_sparse_columns(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.drop_sparse_columns(raw_rows(spark, folder))


def drop_listed_columns(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.drop_listed_columns(raw_rows(spark, folder))


def drop_sentinel_rows(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.drop_sentinel_rows(raw_rows(spark, folder))


def rename_columns(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.rename_columns(raw_rows(spark, folder))


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.coerce_numeric(cleaning.rename_columns(raw_rows(spark, folder)))


def drop_missing_label(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.drop_missing_label(raw_rows(spark, folder))


def prepare_features(spark: SparkSession, folder: str) -> DataFrame:
    return processed_rows(spark, folder)


def clean_table(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_table(raw_rows(spark, folder))


def group_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    raw = cleaning.drop_missing_label(raw_rows(spark, folder))
    return raw.select(F.col("result").alias("result_original"),
                      feat.grouped_outcome(F.col("result")).alias("result"))


def filter_rare_classes(spark: SparkSession, folder: str) -> DataFrame:
    return trainable_rows(spark, folder)


def select_features(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.select_features(processed_rows(spark, folder), DEFAULT_SELECTION)


def class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return stats.class_distribution(processed_rows(spark, folder))


def distinct_labels(spark: SparkSession, folder: str) -> DataFrame:
    return stats.distinct_values(raw_rows(spark, folder), "result")


def missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    return stats.missing_profile(raw_rows(spark, folder))


def season_missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.season_profile(raw_rows(spark, folder))


def outcome_feature_stats(spark: SparkSession, folder: str) -> DataFrame:
    return stats.outcome_feature_stats(processed_rows(spark, folder))


def outcome_stats_by_season(spark: SparkSession, folder: str) -> DataFrame:
    rows = cleaning.prepare_features(raw_rows(spark, folder), keep=("season",))
    out = stats.describe_by_group(rows, ["season", "result"], presets.DESCRIBED_FEATURES,
                                  with_count=True)
    return out.withColumnRenamed("result", "outcome")


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return stats.correlation_matrix(processed_rows(spark, folder))


def pitch_category_outcome_mix(spark: SparkSession, folder: str) -> DataFrame:
    return stats.category_outcome_mix(processed_rows(spark, folder))


def approx_outcome_medians(spark: SparkSession, folder: str) -> DataFrame:
    return stats.approx_medians(processed_rows(spark, folder))


def impute_category(spark: SparkSession, folder: str) -> DataFrame:
    rows = processed_rows(spark, folder)
    return rows.select(F.coalesce("pitch_type", F.lit(presets.MISSING_CATEGORY)).alias("pitch_type"))


def row_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row accounted for: input, placeholder losses by first column, missing labels,
    rare classes and output. One aggregate over the raw rows; the rest works on its small result."""
    raw = raw_rows(spark, folder)
    blanked = cleaning.blank_to_null(raw)
    checked = [c for c in cleaning.string_columns(blanked) if c not in presets.IDENTITY_COLUMNS]
    first = None
    for c in checked:
        cond = F.col(f"`{c}`") == F.lit("--")
        first = F.when(cond, F.lit(c)) if first is None else first.when(cond, F.lit(c))
    result = F.col("result") if "result" in blanked.columns else F.lit(None).cast("string")
    fate = (F.when(first.isNotNull(), F.lit("sentinel"))
            .when(result.isNull(), F.lit("missing_label"))
            .otherwise(F.lit("kept")))
    cells = (blanked.groupBy(fate.alias("fate"), first.alias("column_name"),
                             F.when(fate == "kept", feat.grouped_outcome(result)).alias("klass"))
             .agg(F.count(F.lit(1)).alias("rows"))).cache()
    kept = cells.filter("fate = 'kept'").groupBy("klass").agg(F.sum("rows").alias("rows"))
    one = cells.agg(F.sum("rows").alias("rows"))
    parts = [
        one.select(F.lit("input").alias("stage"), F.lit(None).cast("string").alias("column_name"),
                   F.coalesce("rows", F.lit(0)).alias("rows")),
        cells.filter("fate = 'sentinel'").groupBy("column_name").agg(F.sum("rows").alias("rows"))
        .select(F.lit("sentinel").alias("stage"), "column_name", "rows"),
        cells.filter("fate = 'missing_label'").agg(F.sum("rows").alias("rows"))
        .select(F.lit("missing_label").alias("stage"), F.lit(None).cast("string").alias("column_name"),
                F.coalesce("rows", F.lit(0)).alias("rows")),
        kept.agg(F.sum(F.when(F.col("rows") < presets.MIN_ROWS_PER_CLASS, F.col("rows"))).alias("rows"))
        .select(F.lit("rare_class").alias("stage"), F.lit(None).cast("string").alias("column_name"),
                F.coalesce("rows", F.lit(0)).alias("rows")),
        kept.agg(F.sum(F.when(F.col("rows") >= presets.MIN_ROWS_PER_CLASS, F.col("rows"))).alias("rows"))
        .select(F.lit("output").alias("stage"), F.lit(None).cast("string").alias("column_name"),
                F.coalesce("rows", F.lit(0)).alias("rows")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("stage", "column_name", F.col("rows").cast("bigint").alias("rows"))


def rule_baseline_report(spark: SparkSession, folder: str) -> DataFrame:
    """The fixed baseline rules scored against the processed outcome classes."""
    rows = processed_rows(spark, folder).filter(F.col("result").isNotNull())
    scored = rows.select(
        F.col("result").alias("truth"),
        feat.rule_class(F.col("pitch_velocity"), F.col("swing_length"), F.col("bat_speed"),
                        F.col("inside_pitch"), F.col("high_pitch"), F.col("low_pitch"),
                        F.col("swing_efficiency_ratio")).alias("pred"))
    cells = metrics.confusion_cells(scored, "truth", "pred")
    return metrics.classification_report(cells)


def has_result(df: DataFrame) -> DataFrame:
    return df.filter(has_value(F.col("result")))
