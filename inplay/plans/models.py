"""Model jobs: encoding statistics, splits and samples, the four classifier families, model
comparison and tuning, explanation, the final model, its store and batch scoring.

Training rows are the processed rows of the classes large enough to split. Every fit uses
statistics from training rows only. Fitted models are kept per session so that jobs asked in one
application (for example the importance reports after a fit) reuse them instead of refitting.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from typing import Any

import numpy as np
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, LongType, MapType, StringType,
                               StructField, StructType)

from inplay import presets
from inplay.functions.text import nan_to_null
from inplay.operators import cleaning, encoding, explain, metrics, models, sampling, scoring, selection, stats, tuning
from inplay.operators.medians import exact_medians
from inplay.operators.models import ModelBundle
from inplay.plans import raw
from inplay.session import cut_lineage, folder_tag, job_dir, work_dir
from inplay.sources import releases, run_log
from inplay.sources.snapshots import publish, read_csv, write_csv
from inplay.sources.tables import read_table, table_version


@dataclass
class Split:
    train: DataFrame
    test: DataFrame
    labels: list[str]
    info: dict

    @property
    def n_train(self) -> int:
        return sum(v["rows"] - v["test_rows"] for v in self.info.values())

    @property
    def n_test(self) -> int:
        return sum(v["test_rows"] for v in self.info.values())


# A fit may end when a batch of rounds lowers the held-out loss by less.
PATIENCE = 1e-4
TRIAL_PATIENCE = 1e-3
TRIAL_BATCH = 8

_KEPT: dict = {}


def _kept(spark: SparkSession, folder: str, what: str, make: Callable[[], Any]) -> Any:
    """What ``make`` returns, kept in this session until the raw table of the folder changes."""
    key = (spark.sparkContext.applicationId, folder, what)
    version = table_version(spark, folder, "batted_balls_raw")
    if _KEPT.get(key, (None,))[0] != version:
        _KEPT[key] = (version, make())
    return _KEPT[key][1]


def split_rows(rows: DataFrame, label: str = "result", seed: int = presets.SEED) -> Split:
    train, test, info = sampling.stratified_split(rows, label, presets.TEST_SHARE, seed)
    return Split(train, test, encoding.label_order(info), info)


def training_split(spark: SparkSession, folder: str) -> Split:
    return _kept(spark, folder, "split", lambda: split_rows(raw.trainable_rows(spark, folder)))


def fitted_family(spark: SparkSession, folder: str, family: str, params: dict | None = None) -> tuple[ModelBundle, Split]:
    """The family fitted on the training split (baseline parameters unless given)."""
    split = training_split(spark, folder)
    prepared = _kept(spark, folder, "prepared", lambda: models.prepare_training(split.train, split.labels))
    bundle = _kept(spark, folder, f"{family} {json.dumps(params or {}, sort_keys=True)}",
                   lambda: models.fit_bundle(split.train, family, params, split.labels, prepared=prepared))
    return bundle, split


def _evaluate(bundle: ModelBundle, rows: DataFrame, label: str = "result") -> DataFrame:
    """Confusion cells of a bundle on labelled rows."""
    scored = bundle.score(rows)
    return metrics.confusion_cells(scored, label, "predicted_class")


MODEL_REPORT_SCHEMA = StructType([
    StructField("model", StringType()), StructField("num_trees", IntegerType()),
    StructField("num_classes", IntegerType()), StructField("num_features", IntegerType()),
    StructField("test_accuracy", DoubleType()),
])


def _family_report(spark: SparkSession, folder: str, family: str) -> DataFrame:
    bundle, split = fitted_family(spark, folder, family)
    acc = models.test_accuracy(bundle, split.test)
    return spark.createDataFrame(
        [(family, int(bundle.classifier.num_trees), len(split.labels), len(bundle.slot_names), float(acc))],
        MODEL_REPORT_SCHEMA)


def train_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    return _family_report(spark, folder, "random_forest")


def train_boosted_xgb(spark: SparkSession, folder: str) -> DataFrame:
    return _family_report(spark, folder, "xgboost")


def train_boosted_lgbm(spark: SparkSession, folder: str) -> DataFrame:
    return _family_report(spark, folder, "lightgbm")


def train_boosted_cat(spark: SparkSession, folder: str) -> DataFrame:
    return _family_report(spark, folder, "catboost")


# ---------------------------------------------------------------- encoding statistics and splits

def _encoder_on_all(spark: SparkSession, folder: str) -> encoding.FeatureEncoderModel:
    return encoding.FeatureEncoder().fit(raw.trainable_rows(spark, folder))


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    """Median of each numeric feature over the trainable rows."""
    return exact_medians(raw.trainable_rows(spark, folder), presets.NUMERIC_FEATURES)


def standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    state = _encoder_on_all(spark, folder).fitted()
    return spark.createDataFrame([(n["feature"], n["mean"], n["std"]) for n in state["numeric"]],
                                 "feature string, mean double, std double")


def one_hot_encode(spark: SparkSession, folder: str) -> DataFrame:
    state = _encoder_on_all(spark, folder).fitted()
    rows = [(c["feature"], v, i) for c in state["categorical"] for i, v in enumerate(c["categories"])]
    return spark.createDataFrame(rows, "feature string, category string, slot int")


def feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    rows = raw.trainable_rows(spark, folder)
    encoder = encoding.FeatureEncoder().fit(rows)
    return rows.select(encoder.encoded_array(rows).alias("features"), "result")


def feature_slot_names(spark: SparkSession, folder: str) -> list[str]:
    return _encoder_on_all(spark, folder).slot_names()


def encode_labels(spark: SparkSession, folder: str) -> DataFrame:
    return encoding.encode_labels(raw.trainable_rows(spark, folder))


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    return sampling.split_summary(raw.trainable_rows(spark, folder))


def balanced_class_weights(spark: SparkSession, folder: str) -> DataFrame:
    return sampling.balanced_class_weights(raw.trainable_rows(spark, folder))


def fixed_size_sample(spark: SparkSession, folder: str) -> DataFrame:
    return sampling.fixed_size_sample(raw.processed_rows(spark, folder), 1000)


# ---------------------------------------------------------------- CSV round trip and snapshots

def csv_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write the processed rows as CSV (replacing the target) and read them back typed."""
    target = f"{job_dir(spark, 'csv_sink')}/processed_csv"
    rows = raw.processed_rows(spark, folder)
    write_csv(rows, target)
    return (spark.read.schema(rows.schema).option("header", True).option("escape", "\"")
            .option("multiLine", True).csv(target))


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read a CSV folder of processed rows with inferred types."""
    target = f"{job_dir(spark, 'csv_scan')}/processed_csv"
    write_csv(raw.processed_rows(spark, folder), target)
    return read_csv(spark, target)


def process_raw_snapshot(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """Clean the landed raw table season by season, derive the processed table and publish it
    under the run date and as latest; returns the published rows."""
    run_date = run_date or dt.date.today()
    clean = cleaning.clean_table(raw.raw_rows(spark, folder))
    processed = cleaning.prepare_features(clean)
    paths = publish(processed, job_dir(spark, "process_raw_snapshot"), "processed",
                    f"batted_balls_processed_{run_date.isoformat()}")
    return spark.read.parquet(paths["dated"])


# ---------------------------------------------------------------- comparison and tuning

COMPARE_SCHEMA = StructType([
    StructField("model", StringType()), StructField("accuracy", DoubleType()),
    StructField("precision", DoubleType()), StructField("recall", DoubleType()),
    StructField("f1", DoubleType()),
])


def _metrics_of(bundle: ModelBundle, test: DataFrame) -> dict:
    cells = _evaluate(bundle, test).cache()
    acc = metrics.accuracy_table(cells).first()["accuracy"]
    prf = metrics.weighted_prf(cells).first()
    cells.unpersist()
    return {"accuracy": float(acc), "precision": float(prf["precision"]), "recall": float(prf["recall"]),
            "f1": float(prf["f1"])}


def compare_baseline_models(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the four baseline families on one split, save each, log each, report each."""
    split = training_split(spark, folder)
    root = job_dir(spark, "compare_baseline_models")
    today = dt.date.today().isoformat()

    def run(family: str):
        try:
            bundle, _ = fitted_family(spark, folder, family)
            m = _metrics_of(bundle, split.test)
            bundle.save(f"{root}/models/{family}/{today}")
            bundle.save(f"{root}/models/{family}/latest")
            rec = run_log.run_record("baseline", family, "ok", bundle.params, n_train=split.n_train,
                                     n_test=split.n_test, n_features=len(bundle.slot_names),
                                     labels=split.labels, **{"accuracy": m["accuracy"], "precision": m["precision"],
                                                              "recall": m["recall"], "f1": m["f1"]})
            return (family, m, rec)
        except Exception as err:
            params = dict(presets.BASELINE_PARAMS[family], error=str(err))
            rec = run_log.run_record("baseline", family, "failed", params,
                                     n_train=split.n_train, n_test=split.n_test, labels=split.labels)
            return (family, None, rec)

    with ThreadPoolExecutor(max_workers=len(presets.MODEL_FAMILIES)) as pool:
        results = list(pool.map(run, presets.MODEL_FAMILIES))
    run_log.append_runs(spark, f"{work_dir(spark)}/run_log", [r for _, _, r in results])
    rows = [(f, m["accuracy"], m["precision"], m["recall"], m["f1"]) for f, m, _ in results if m is not None]
    report = spark.createDataFrame(rows, COMPARE_SCHEMA)
    write_csv(report.coalesce(1), f"{root}/reports/model_comparison_{today}")
    return report


TUNE_SCHEMA = StructType([
    StructField("model", StringType()), StructField("accuracy", DoubleType()),
    StructField("params", MapType(StringType(), StringType())),
])


CONTINUED_SCHEMA = StructType([
    StructField("model", StringType()), StructField("trial", IntegerType()),
    StructField("params", MapType(StringType(), StringType())), StructField("accuracy", DoubleType()),
    StructField("best_accuracy", DoubleType()),
])

Trial = tuple[dict, float | None]


def _as_text(params: dict) -> dict[str, str]:
    return {k: str(v) for k, v in params.items()}


def _search(spark: SparkSession, folder: str, known: dict[str, list[Trial]], trials: int) -> dict[str, list[Trial]]:
    """New trials of each family, in order, each chosen from the ``known`` ones and those before it.

    A trial is scored on a fifth of the training rows, which it doesn't learn from, and ends early once
    more trees hardly help. The families search at the same time; every trial is logged."""
    split = training_split(spark, folder)
    held_out = F.pmod(F.xxhash64(F.lit(presets.SEED), F.col(sampling.KEY)), F.lit(5)) == 0
    encoder, committee = models.prepare_training(split.train, split.labels, held_out=held_out)

    def run(family: str) -> list[Trial]:
        rng = np.random.default_rng([presets.SEED, presets.MODEL_FAMILIES.index(family)])
        done: list[Trial] = []
        for _ in range(trials):
            params = tuning.next_setting(presets.SEARCH_SPACES[family], known.get(family, []) + done, rng)
            settings, _ = models.tree_params(family, params, len(encoder.slot_names()), presets.SEED)
            try:
                done.append((params, committee.fit(settings, TRIAL_PATIENCE, TRIAL_BATCH)[1]))
            except PySparkException as error:
                done.append((dict(params, error=str(error)), None))
        return done

    with ThreadPoolExecutor(max_workers=len(presets.MODEL_FAMILIES)) as pool:
        found = dict(zip(presets.MODEL_FAMILIES, pool.map(run, presets.MODEL_FAMILIES)))
    run_log.append_runs(spark, f"{work_dir(spark)}/run_log", [
        run_log.run_record("trial", family, "failed" if accuracy is None else "ok", params, trial=i,
                           accuracy=accuracy, n_train=split.n_train, n_test=split.n_test, labels=split.labels)
        for family, done in found.items() for i, (params, accuracy) in enumerate(done, start=1)])
    return found


def _refit_best(spark: SparkSession, folder: str, found: dict[str, list[Trial]], root: str) -> dict[str, Trial]:
    """Refit each family's best trial (ties to the earlier one) on all training rows and save it; the
    best of all is saved as the folder's tuned model."""
    split = training_split(spark, folder)
    best = {family: max(ok, key=lambda t: t[1]) for family, done in found.items()
            if (ok := [t for t in done if t[1] is not None])}
    prepared = _kept(spark, folder, "prepared", lambda: models.prepare_training(split.train, split.labels))
    winner = max(best, key=lambda family: best[family][1], default=None)

    def refit(family: str) -> None:
        bundle = models.fit_bundle(split.train, family, best[family][0], split.labels, patience=PATIENCE, prepared=prepared)
        bundle.save(f"{root}/models/{family}/latest")
        if family == winner:
            bundle.save(f"{_best_model_dir(spark, folder)}/latest")

    with ThreadPoolExecutor(max_workers=len(presets.MODEL_FAMILIES)) as pool:
        list(pool.map(refit, best))
    return best


def tune_hyperparameters(spark: SparkSession, folder: str, trials: int = 10) -> DataFrame:
    """The best of ``trials`` settings of each family, found by a search that learns from its trials."""
    found = _search(spark, folder, {}, trials)
    best = _refit_best(spark, folder, found, job_dir(spark, "tune_hyperparameters"))
    return spark.createDataFrame([(f, accuracy, _as_text(params)) for f, (params, accuracy) in best.items()], TUNE_SCHEMA)


def continue_tuning(spark: SparkSession, folder: str, trials: int = 10) -> DataFrame:
    """New trials of each family that go on from the logged ones of ``model_runs``, with the best so far.

    Logged accuracies guide the search but never count as results. ``accuracy`` is null if a trial failed."""
    runs = read_table(spark, folder, "model_runs").filter("stage = 'trial' AND status = 'ok' AND accuracy IS NOT NULL")
    known: dict[str, list[Trial]] = {}
    for run in runs.select("model_family", "params", "accuracy").orderBy("started_at", "run_id").collect():
        known.setdefault(models.canonical_family(run["model_family"]), []).append((run["params"], run["accuracy"]))
    found = _search(spark, folder, known, trials)
    _refit_best(spark, folder, found, job_dir(spark, "continue_tuning"))
    rows = []
    for family, done in found.items():
        for i, (params, accuracy) in enumerate(done, start=1):
            so_far = [a for _, a in done[:i] if a is not None]
            rows.append((family, i, _as_text(params), accuracy, max(so_far, default=None)))
    return spark.createDataFrame(rows, CONTINUED_SCHEMA)


# ---------------------------------------------------------------- explanation

def _best_model_dir(spark: SparkSession, folder: str) -> str:
    return f"{work_dir(spark)}/models/best/{folder_tag(folder)}"


def _explained_model(spark: SparkSession, folder: str) -> tuple[ModelBundle, Split]:
    """The tuned best model when the store holds one, else the catboost preset (the published
    winner) fitted on the training split."""
    split = training_split(spark, folder)
    path = f"{_best_model_dir(spark, folder)}/latest"
    try:
        return ModelBundle.load(spark, path), split
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return fitted_family(spark, folder, "catboost")


def builtin_importance(spark: SparkSession, folder: str) -> DataFrame:
    bundle, _ = fitted_family(spark, folder, "catboost")
    pairs = explain.builtin_importance(bundle)
    df = spark.createDataFrame(pairs, "feature string, importance double")
    order = Window.orderBy(F.desc("importance"), F.asc("feature"))
    return df.withColumn("rank", F.row_number().over(order).cast("int"))


def permutation_importance(spark: SparkSession, folder: str) -> DataFrame:
    bundle, split = fitted_family(spark, folder, "catboost")
    return explain.permutation_importance(bundle, split.test.drop(sampling.KEY))


def shapley_values(spark: SparkSession, folder: str) -> DataFrame:
    bundle, _ = fitted_family(spark, folder, "catboost")
    sample = sampling.fixed_size_sample(raw.trainable_rows(spark, folder), 1000)
    return explain.shapley_values(bundle, sample)


def shapley_summary(spark: SparkSession, folder: str) -> DataFrame:
    return explain.shapley_summary(shapley_values(spark, folder))


def explain_best_model(spark: SparkSession, folder: str) -> DataFrame:
    """Importance reports, Shapley summary and outcome statistics of the best model; returns the
    slots carrying 90% of the built-in importance."""
    bundle, split = _explained_model(spark, folder)
    root = job_dir(spark, "explain_best_model")
    today = dt.date.today().isoformat()
    builtin = spark.createDataFrame(explain.builtin_importance(bundle), "feature string, importance double")
    write_csv(builtin.coalesce(1), f"{root}/reports/feature_importance_{today}")
    perm = explain.permutation_importance(bundle, split.test.drop(sampling.KEY))
    write_csv(perm.coalesce(1), f"{root}/reports/permutation_importance_{today}")
    sample = sampling.fixed_size_sample(raw.trainable_rows(spark, folder), 1000)
    write_csv(explain.shapley_summary(explain.shapley_values(bundle, sample)).coalesce(1),
              f"{root}/reports/shapley_summary_{today}")
    write_csv(stats.outcome_feature_stats(raw.processed_rows(spark, folder)).coalesce(1),
              f"{root}/reports/outcome_feature_analysis_{today}")
    chosen = selection.cumulative_selection(builtin.withColumn("run", F.lit(0)), keys=("run",))
    chosen = chosen.select("feature", F.col("share").alias("importance"),
                           F.col("cumulative").alias("cumulative_importance"), "rank")
    names = [r["feature"] for r in chosen.orderBy("rank").collect()]
    record = spark.createDataFrame([(names, presets.SELECTION_THRESHOLD, len(names), today)],
                                   "selected_features array<string>, importance_threshold double, "
                                   "feature_count int, date string")
    record.coalesce(1).write.mode("overwrite").json(f"{root}/reports/selected_features_{today}")
    return chosen


# ---------------------------------------------------------------- final model, store, scoring

def final_settings(runs: DataFrame) -> tuple[str, dict, list[str]]:
    """Family, parameters and selected features for the final model, from the run log table.

    An unknown family falls back to xgboost with its defaults; ``light_gbm`` means lightgbm.
    """
    best = selection.best_params(runs, runs.sparkSession).first()
    family = models.canonical_family(best["model_family"])
    params = dict(best["params"] or {})
    if family is None:
        family, params = "xgboost", {}
    final = (runs.filter((F.col("stage") == "final") & F.col("selected_features").isNotNull())
             .agg(F.max_by("selected_features", F.struct("started_at", "run_id")).alias("s")).first())
    selected = list(final["s"]) if final and final["s"] else []
    return family, params, selected


def fit_final(whole: Split, settings: tuple[str, dict, list[str]]) -> tuple[ModelBundle, Split, list[str]]:
    """The final model fitted on the selected features of a split, with that narrower split."""
    family, params, selected = settings
    split = replace(whole, train=cleaning.select_features(whole.train, selected),
                    test=cleaning.select_features(whole.test, selected))
    return models.fit_bundle(split.train, family, params, split.labels, patience=PATIENCE), split, selected


def _final_fit(spark: SparkSession, folder: str) -> tuple[ModelBundle, Split, list[str]]:
    settings = final_settings(read_table(spark, folder, "model_runs"))
    # Rows that tuning has seen stay out of the test, as both use the same split.
    return _kept(spark, folder, f"final {json.dumps(settings, sort_keys=True)}",
                 lambda: fit_final(training_split(spark, folder), settings))


def write_final_model(fitted: tuple[ModelBundle, Split, list[str]], place: str, date: dt.date) -> tuple[DataFrame, float]:
    """Evaluate a final model and write it as ``model``, ``metadata`` and ``report`` under ``place``; logs the run.

    Returns the classification report of the holdout and the accuracy."""
    bundle, split, selected = fitted
    spark = split.test.sparkSession
    cells = _evaluate(bundle, split.test).cache()
    report = metrics.classification_report(cells).select(
        "class", "precision", "recall", "f1", F.col("support").cast("bigint").alias("support"))
    accuracy = float(metrics.accuracy_table(cells).first()["accuracy"])
    bundle.save(f"{place}/model")
    meta = {"model_name": bundle.family, "accuracy": accuracy, "date_trained": date.isoformat(),
            "num_features": len(bundle.slot_names), "num_samples": split.n_train,
            "params": bundle.params, "selected_features": selected}
    spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1).write.text(f"{place}/metadata")
    write_csv(report.coalesce(1), f"{place}/report")
    run_log.append_runs(spark, f"{work_dir(spark)}/run_log", [run_log.run_record(
        "final", bundle.family, "ok", bundle.params, accuracy=accuracy, n_train=split.n_train,
        n_test=split.n_test, n_features=len(bundle.slot_names), labels=split.labels, selected=selected)])
    return report, accuracy


def final_model_dir(spark: SparkSession, folder: str) -> str:
    return f"{work_dir(spark)}/models/final/{folder_tag(folder)}"


def train_final_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, evaluate and release the final model; returns the holdout classification report."""
    root, today = final_model_dir(spark, folder), dt.date.today()
    place = releases.new_folder(root, today)
    report, _ = write_final_model(_final_fit(spark, folder), place, today)
    releases.announce(spark, root, today, place)
    return report


def load_final_model(spark: SparkSession, folder: str) -> ModelBundle:
    """The current final model, trained and released first when the store has none."""
    root = final_model_dir(spark, folder)
    if releases.current(spark, root) is None:
        train_final_model(spark, folder)
    return ModelBundle.load(spark, f"{releases.current(spark, root)}/model")


STORE_SCHEMA = StructType([
    StructField("rows_scored", LongType()), StructField("rows_differing", LongType()),
    StructField("labels", ArrayType(StringType())),
])


def model_store(spark: SparkSession, folder: str) -> DataFrame:
    """Save the final bundle dated and as latest, reload latest, and compare the two scorings."""
    bundle, _, _ = _final_fit(spark, folder)
    root = f"{job_dir(spark, 'model_store')}/models"
    bundle.save(f"{root}/{dt.date.today().isoformat()}")
    bundle.save(f"{root}/latest")
    loaded = ModelBundle.load(spark, f"{root}/latest")
    rows = raw.processed_rows(spark, folder)
    rows = rows.withColumn("__id", sampling.row_key(rows)).withColumn("__n", F.monotonically_increasing_id())
    rows = cut_lineage(rows)
    a = bundle.score(rows).select("__n", F.col("prediction").alias("p1"), F.col("probabilities").alias("q1"))
    b = loaded.score(rows).select("__n", F.col("prediction").alias("p2"), F.col("probabilities").alias("q2"))
    joined = a.join(b, "__n")
    differs = (F.col("p1") != F.col("p2")) | (F.col("q1") != F.col("q2"))
    out = joined.agg(F.count(F.lit(1)).alias("rows_scored"), F.count_if(differs).alias("rows_differing"))
    return out.select(F.col("rows_scored").cast("bigint"), F.col("rows_differing").cast("bigint"),
                      F.array(*[F.lit(x) for x in loaded.labels]).alias("labels"))


def request_features(requests: DataFrame) -> DataFrame:
    """Scoring inputs with NaN as missing, plus the six derived features."""
    inputs = [c for c, _, _ in presets.REQUEST_RANGES]
    cleaned = requests.withColumns({c: nan_to_null(F.col(c)) for c in inputs})
    return scoring.with_request_features(cleaned)


def score_requests(bundle: ModelBundle, requests: DataFrame) -> DataFrame:
    return bundle.score(request_features(requests)).select("request_id", "predicted_class", "probabilities")


def score_requests_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Score every request with the saved final model and publish the scored table."""
    bundle = load_final_model(spark, folder)
    scored = score_requests(bundle, read_table(spark, folder, "scoring_requests"))
    target = f"{job_dir(spark, 'score_requests_batch')}/scored"
    scored.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
