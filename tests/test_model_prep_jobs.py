import pytest

from comparing import assert_same_rows, duck
from inplay.plans import models, raw_sql

ORACLED = [
    ("encode_labels", models.encode_labels, raw_sql.ENCODE_LABELS_SQL),
    ("stratified_split", models.stratified_split, raw_sql.STRATIFIED_SPLIT_SQL),
    ("balanced_class_weights", models.balanced_class_weights, raw_sql.BALANCED_CLASS_WEIGHTS_SQL),
    ("impute_median", models.impute_median, raw_sql.IMPUTE_MEDIAN_SQL),
    ("standard_scale", models.standard_scale, raw_sql.STANDARD_SCALE_SQL),
    ("one_hot_encode", models.one_hot_encode, raw_sql.ONE_HOT_ENCODE_SQL),
]


@pytest.mark.parametrize("name,job,sql", ORACLED, ids=[o[0] for o in ORACLED])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, name, job, sql, scale):
    folder = f"{data_root}/{scale}"
    assert_same_rows(job(spark, folder), duck(folder), sql)
