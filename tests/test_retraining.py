import datetime as dt

import pytest
from pyspark.sql import functions as F

from inplay.operators.models import ModelBundle
from inplay.plans import pages, retraining
from inplay.sources import releases


def test_releases_appear_when_announced(spark, tmp_path):
    root, early, late = str(tmp_path), dt.date(2025, 1, 1), dt.date(2025, 2, 1)
    assert releases.current(spark, root) is None
    folders = [releases.new_folder(root, d) for d in (late, early, early)]
    assert len(set(folders)) == 3
    for date, folder in zip((late, early, early), folders):
        releases.announce(spark, root, date, folder)
        assert releases.current(spark, root) == folder
    assert releases.current(spark, root, before=late) == folders[2]
    assert releases.current(spark, root, before=early) is None


def test_refresh_without_rows_leaves_the_former_release(spark, sf001, tmp_path):
    stored, root = pages.pages(spark, sf001), str(tmp_path)
    first = pages.refresh(stored, root, dt.date(2025, 12, 31)).first()
    place = releases.current(spark, root)
    assert spark.read.parquet(f"{place}/raw").count() == first.rows_scraped
    assert spark.read.parquet(f"{place}/processed").count() == first.rows_processed
    with pytest.raises(ValueError):
        pages.refresh(stored, root, dt.date(1990, 1, 1))
    assert releases.current(spark, root) == place
    assert pages.refresh(stored, root, dt.date(2025, 12, 31)).first() == first


def test_failed_retraining_leaves_data_and_model_in_force(spark, sf01, tmp_path, monkeypatch):
    stored, root = pages.pages(spark, sf01), str(tmp_path)
    small = F.create_map(F.lit("n_estimators"), F.lit("5"), F.lit("max_depth"), F.lit("3"))
    runs = spark.read.parquet(f"{sf01}/model_runs.parquet").withColumn("params", small)
    first = retraining.retrain(stored, runs, root, dt.date(2025, 12, 24)).first()
    assert first.previous_accuracy is None and 0 < first.accuracy <= 1
    place = releases.current(spark, root)

    def full_disk(*_):
        raise OSError("made up for the test")

    with monkeypatch.context() as broken:
        broken.setattr(ModelBundle, "save", full_disk)
        with pytest.raises(OSError):
            retraining.retrain(stored, runs, root, dt.date(2025, 12, 31))
    assert releases.current(spark, root) == place
    assert spark.read.parquet(f"{place}/processed").count() == first.rows_processed
    assert ModelBundle.load(spark, f"{place}/model").labels

    second = retraining.retrain(stored, runs, root, dt.date(2025, 12, 31)).first()
    assert second.previous_accuracy == first.accuracy
    assert retraining.retrain(stored, runs, root, dt.date(2025, 12, 31)).first() == second
