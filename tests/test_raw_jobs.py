import pytest

from comparing import assert_same_rows, duck
from inplay.plans import raw, raw_sql

ORACLED = [
    ("blank_to_null", raw.blank_to_null, raw_sql.BLANK_TO_NULL_SQL),
    ("drop_empty_rows", raw.drop_empty_rows, raw_sql.DROP_EMPTY_ROWS_SQL),
    ("drop_listed_columns", raw.drop_listed_columns, raw_sql.DROP_LISTED_COLUMNS_SQL),
    ("drop_sentinel_rows", raw.drop_sentinel_rows, raw_sql.DROP_SENTINEL_ROWS_SQL),
    ("rename_columns", raw.rename_columns, raw_sql.RENAME_COLUMNS_SQL),
    ("coerce_numeric", raw.coerce_numeric, raw_sql.COERCE_NUMERIC_SQL),
    ("drop_missing_label", raw.drop_missing_label, raw_sql.DROP_MISSING_LABEL_SQL),
    ("group_outcomes", raw.group_outcomes, raw_sql.GROUP_OUTCOMES_SQL),
    ("prepare_features", raw.prepare_features, raw_sql.PREPARE_FEATURES_SQL),
    ("class_distribution", raw.class_distribution, raw_sql.CLASS_DISTRIBUTION_SQL),
    ("distinct_labels", raw.distinct_labels, raw_sql.DISTINCT_LABELS_SQL),
    ("missing_profile", raw.missing_profile, raw_sql.MISSING_PROFILE_SQL),
    ("filter_rare_classes", raw.filter_rare_classes, raw_sql.FILTER_RARE_CLASSES_SQL),
    ("select_features", raw.select_features, raw_sql.SELECT_FEATURES_SQL),
    ("outcome_feature_stats", raw.outcome_feature_stats, raw_sql.OUTCOME_FEATURE_STATS_SQL),
    ("outcome_stats_by_season", raw.outcome_stats_by_season, raw_sql.OUTCOME_STATS_BY_SEASON_SQL),
    ("correlation_matrix", raw.correlation_matrix, raw_sql.CORRELATION_MATRIX_SQL),
    ("pitch_category_outcome_mix", raw.pitch_category_outcome_mix, raw_sql.PITCH_CATEGORY_OUTCOME_MIX_SQL),
    ("impute_category", raw.impute_category, raw_sql.IMPUTE_CATEGORY_SQL),
    ("row_audit", raw.row_audit, raw_sql.ROW_AUDIT_SQL),
    ("season_missing_profile", raw.season_missing_profile, raw_sql.SEASON_MISSING_PROFILE_SQL),
    ("rule_baseline_report", raw.rule_baseline_report, raw_sql.RULE_BASELINE_REPORT_SQL),
]


@pytest.mark.parametrize("name,job,sql", ORACLED, ids=[o[0] for o in ORACLED])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_raw_job_matches_sql(spark, data_root, name, job, sql, scale):
    folder = f"{data_root}/{scale}"
    assert_same_rows(job(spark, folder), duck(folder), sql)
