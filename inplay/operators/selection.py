"""Ranking and selection over importance tables and the model-run log.

Windows here partition by run (and importance kind); a partition holds one row per encoded slot,
so its size is set by the model's feature count, never by the data volume. Per-date picks use
``min_by`` aggregates, which combine map-side and need no sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructField, StructType, LongType

from inplay import presets


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def cumulative_selection(importances: DataFrame, threshold: float = presets.SELECTION_THRESHOLD,
                         keys=("run_id", "kind"), feature: str = "feature",
                         value: str = "importance") -> DataFrame:
    """Top features whose running share of the group total stays within ``threshold``.

    The feature that crosses the threshold is excluded. When nothing qualifies, or the total is
    not positive, only rank 1 is kept (with null shares when the total is not positive).
    """
    keys = list(keys)
    rows = importances.filter(F.col(value).isNotNull())
    order = Window.partitionBy(*keys).orderBy(F.desc(value), F.asc(feature))
    whole = Window.partitionBy(*keys)
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = rows.select(*keys, feature, value,
                         F.row_number().over(order).alias("rank"),
                         F.sum(value).over(whole).alias("__total"))
    ranked = ranked.withColumn(
        "share", F.when(F.col("__total") > 0, F.col(value) / F.col("__total")))
    ranked = ranked.withColumn("cumulative", F.sum("share").over(running))
    ranked = ranked.withColumn(
        "__any", F.max(F.coalesce(F.col("cumulative") <= threshold, F.lit(False)).cast("int")).over(whole))
    keep = F.when((F.col("__total") > 0) & (F.col("__any") == 1), F.col("cumulative") <= threshold) \
        .otherwise(F.col("rank") == 1)
    return ranked.filter(keep).select(*keys, feature, F.col("rank").cast("int").alias("rank"),
                                      "share", "cumulative")


def top_features(importances: DataFrame, k: int = 10) -> DataFrame:
    """Per run, the top ``k`` slots by built-in importance, or by permutation importance when the
    run has no built-in value."""
    rows = importances.filter(F.col("importance").isNotNull())
    has_builtin = rows.groupBy("run_id").agg(
        F.max((F.col("kind") == "builtin").cast("int")).alias("__b"))
    chosen = rows.join(has_builtin, "run_id").filter(
        F.col("kind") == F.when(F.col("__b") == 1, F.lit("builtin")).otherwise(F.lit("permutation")))
    order = Window.partitionBy("run_id").orderBy(F.desc("importance"), F.asc("feature"))
    return (chosen.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("run_id", F.col("rank").cast("int").alias("rank"), "kind", "feature", "importance"))


def _ok(runs: DataFrame) -> DataFrame:
    return runs.filter((F.col("status") == "ok") & F.col("accuracy").isNotNull())


def best_trial_per_date(runs: DataFrame) -> DataFrame:
    """Per UTC run date, the most accurate ok trial; ties to the earlier start, then smaller id."""
    trials = _ok(runs).filter(F.col("stage") == "trial")
    order = F.struct(-F.col("accuracy"), F.col("started_at"), F.col("run_id"))
    best = trials.groupBy(utc_date(F.col("started_at")).alias("run_date")).agg(
        F.min_by(F.struct("run_id", "model_family", "accuracy"), order).alias("b"))
    return best.select("run_date", "b.run_id", "b.model_family", "b.accuracy")


def normalized_family(family: Column) -> Column:
    lowered = F.lower(family)
    expr = lowered
    for alias, name in presets.FAMILY_ALIASES.items():
        expr = F.when(lowered == alias, F.lit(name)).otherwise(expr)
    return expr


def model_leaderboard(runs: DataFrame) -> DataFrame:
    """Per run date and normalised family: ok and failed trial counts and the best accuracy."""
    trials = runs.filter(F.col("stage") == "trial")
    ok = (F.col("status") == "ok") & F.col("accuracy").isNotNull()
    return trials.groupBy(utc_date(F.col("started_at")).alias("run_date"),
                          normalized_family(F.col("model_family")).alias("model_family")).agg(
        F.count_if(ok).cast("bigint").alias("trials_ok"),
        F.count_if(~ok).cast("bigint").alias("trials_failed"),
        F.max(F.when(ok, F.col("accuracy"))).alias("best_accuracy"))


def best_params(runs: DataFrame, spark: SparkSession) -> DataFrame:
    """One row: the best ok trial of the newest run date, else the newest ok run, else defaults."""
    ok = _ok(runs)
    trials = ok.filter(F.col("stage") == "trial").withColumn("__d", utc_date(F.col("started_at")))
    newest = trials.agg(F.max("__d").alias("__d"))
    on_newest = trials.join(newest, "__d")
    value = F.struct("run_id", "model_family", "params")
    from_trials = on_newest.agg(
        F.min_by(value, F.struct(-F.col("accuracy"), F.col("started_at"), F.col("run_id"))).alias("v")
    ).select(F.lit(0).alias("priority"), "v")
    from_latest = ok.agg(
        F.max_by(value, F.struct(F.col("started_at"), -F.col("run_id"))).alias("v")
    ).select(F.lit(1).alias("priority"), "v")
    schema = StructType([StructField("run_id", LongType()), StructField("model_family", StringType()),
                         StructField("params", MapType(StringType(), StringType()))])
    default = spark.createDataFrame([(None, "xgboost", {})], schema).select(
        F.lit(2).alias("priority"), F.struct("run_id", "model_family", "params").alias("v"))
    candidates = (from_trials.unionByName(from_latest).unionByName(default)
                  .filter(F.col("v").isNotNull()))
    picked = candidates.agg(F.min_by("v", "priority").alias("v"))
    return picked.select("v.run_id", "v.model_family", "v.params")


def latest_snapshot(files: DataFrame, layer: str = "processed") -> DataFrame:
    """The newest published file of a layer: its ``latest/`` copy if present, else the newest
    date in its file name (a real calendar date), else its modification time. No candidate is an
    error."""
    cands = files.filter(F.col("layer") == layer)
    name = F.regexp_extract(F.col("path"), r"([^/]*)$", 1)
    found = F.regexp_extract_all(name, F.lit(r"(\d{4}-\d{2}-\d{2})"), 1)
    real = F.filter(found, lambda s: F.try_to_date(s, "yyyy-MM-dd").isNotNull())
    name_date = F.try_to_date(F.try_element_at(real, F.lit(-1)), "yyyy-MM-dd")
    cands = cands.withColumn("name_date", name_date)
    version = F.coalesce(F.timestamp_seconds(F.unix_date("name_date").cast("bigint") * 86400),
                         F.col("modified_at"))
    is_latest = F.col("path").startswith("latest/")
    order = F.struct(is_latest.cast("int"),
                     F.when(is_latest, F.col("modified_at")).otherwise(version),
                     F.col("modified_at"), F.col("path"))
    picked = cands.agg(F.count(F.lit(1)).alias("n"),
                       F.max_by(F.struct("path", "layer", "name_date", "modified_at"), order).alias("v"))
    checked = picked.select(
        F.when(F.col("n") > 0, F.col("v")).otherwise(
            F.raise_error(F.lit(f"no published file in layer {layer}")).cast(picked.schema["v"].dataType)
        ).alias("v"))
    return checked.select("v.path", "v.layer", "v.name_date", "v.modified_at")
