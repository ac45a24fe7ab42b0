"""Streaming jobs over a data folder, writing under the session's work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inplay.plans import models
from inplay.session import folder_tag, job_dir
from inplay.streaming import jobs


def _stream_dir(spark: SparkSession, name: str, folder: str) -> str:
    """One progress folder per (job, input folder), so a rerun resumes its own stream."""
    return f"{job_dir(spark, name)}/{folder_tag(folder)}"


def stream_score_requests(spark: SparkSession, folder: str) -> DataFrame:
    bundle = models.load_final_model(spark, folder)
    root = _stream_dir(spark, "stream_score_requests", folder)
    return jobs.score_requests_stream(spark, folder, lambda b: models.score_requests(bundle, b),
                                      f"{root}/scored", f"{root}/checkpoint")


def stream_class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    root = _stream_dir(spark, "stream_class_distribution", folder)
    return jobs.class_counts_stream(spark, folder, f"{root}/counts", f"{root}/checkpoint")


def stream_prepare_pages(spark: SparkSession, folder: str) -> DataFrame:
    root = _stream_dir(spark, "stream_prepare_pages", folder)
    return jobs.prepare_pages_stream(spark, folder, f"{root}/state", f"{root}/checkpoint")
