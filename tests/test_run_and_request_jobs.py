import pytest

from comparing import assert_same_rows, duck
from inplay.plans import requests, requests_sql, runs, runs_sql
from inplay.session import job_dir

ORACLED = [
    ("decode_labels", runs.decode_labels, runs_sql.DECODE_LABELS_SQL),
    ("accuracy", runs.accuracy, runs_sql.ACCURACY_SQL),
    ("weighted_prf", runs.weighted_prf, runs_sql.WEIGHTED_PRF_SQL),
    ("classification_report", runs.classification_report, runs_sql.CLASSIFICATION_REPORT_SQL),
    ("confusion_matrix", runs.confusion_matrix, runs_sql.CONFUSION_MATRIX_SQL),
    ("rank_probabilities", runs.rank_probabilities, runs_sql.RANK_PROBABILITIES_SQL),
    ("best_model", runs.best_model, runs_sql.BEST_MODEL_SQL),
    ("model_leaderboard", runs.model_leaderboard, runs_sql.MODEL_LEADERBOARD_SQL),
    ("best_params_lookup", runs.best_params_lookup, runs_sql.BEST_PARAMS_LOOKUP_SQL),
    ("cumulative_selection", runs.cumulative_selection, runs_sql.CUMULATIVE_SELECTION_SQL),
    ("top_features", runs.top_features, runs_sql.TOP_FEATURES_SQL),
    ("latest_snapshot", runs.latest_snapshot, runs_sql.LATEST_SNAPSHOT_SQL),
    ("location_flags", requests.location_flags, requests_sql.LOCATION_FLAGS_SQL),
    ("pitch_category", requests.pitch_category, requests_sql.PITCH_CATEGORY_SQL),
    ("swing_efficiency", requests.swing_efficiency, requests_sql.SWING_EFFICIENCY_SQL),
    ("speed_differential", requests.speed_differential, requests_sql.SPEED_DIFFERENTIAL_SQL),
    ("rule_based_score", requests.rule_based_score, requests_sql.RULE_BASED_SCORE_SQL),
    ("score_and_rank_requests", requests.score_and_rank_requests, requests_sql.SCORE_AND_RANK_REQUESTS_SQL),
    ("validate_scoring_requests", requests.validate_scoring_requests, requests_sql.VALIDATE_SCORING_REQUESTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", ORACLED, ids=[o[0] for o in ORACLED])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, name, job, sql, scale):
    folder = f"{data_root}/{scale}"
    assert_same_rows(job(spark, folder), duck(folder), sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_valid_requests_are_passed_on_unchanged(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    verdicts = requests.validate_scoring_requests(spark, folder)
    out = job_dir(spark, "validate_scoring_requests")
    valid, quarantine = spark.read.parquet(f"{out}/valid"), spark.read.parquet(f"{out}/quarantine")
    raw = requests.requests(spark, folder)
    assert valid.columns == raw.columns
    assert valid.count() == verdicts.where("valid").count()
    both = valid.unionByName(quarantine.drop("reasons"))
    assert both.exceptAll(raw).count() == raw.exceptAll(both).count() == 0
