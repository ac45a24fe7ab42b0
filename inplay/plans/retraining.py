"""Refreshing the data and the final model together."""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession

from inplay.operators import cleaning
from inplay.operators.models import ModelBundle, test_accuracy
from inplay.plans import models, pages
from inplay.session import folder_tag, job_dir
from inplay.sources import releases
from inplay.sources.tables import read_table

RETRAINED = ("run_date date, rows_processed bigint, train_rows bigint, test_rows bigint, accuracy double, "
             "previous_accuracy double")


def retrain(all_pages: DataFrame, runs: DataFrame, root: str, run_date: dt.date,
            seasons: Sequence[int] | None = None) -> DataFrame:
    """Refresh the layers from the stored pages, train the final model on them and release both at once.

    ``previous_accuracy`` is that of the newest model of an earlier date on the same holdout, null without one.
    If any step fails, the data and the model released before stay in force. A rerun replaces its date's release."""
    spark = all_pages.sparkSession
    place = releases.new_folder(root, run_date)
    _, _, rows_processed = pages.write_layers(all_pages, place, run_date, seasons)
    whole = models.split_rows(cleaning.filter_rare_classes(spark.read.parquet(f"{place}/processed")))
    fitted = models.fit_final(whole, models.final_settings(runs))
    _, accuracy = models.write_final_model(fitted, place, run_date)
    previous = releases.current(spark, root, before=run_date)
    # The earlier model may have been trained on other features, so it gets all columns.
    before = previous and test_accuracy(ModelBundle.load(spark, f"{previous}/model"), whole.test)
    releases.announce(spark, root, run_date, place)
    return spark.createDataFrame([(run_date, rows_processed, whole.n_train, whole.n_test, accuracy, before)], RETRAINED)


def retrain_after_refresh(spark: SparkSession, folder: str, run_date: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """The weekly refresh followed by training, compared with the model of the week before."""
    return retrain(pages.pages(spark, folder), read_table(spark, folder, "model_runs"),
                   f"{job_dir(spark, 'retrain_after_refresh')}/{folder_tag(folder)}", run_date)
