"""Releases: tables and models that belong together and that readers see all at once or not at all.

A job writes everything into a new folder and announces it at the end with one small record. Readers follow the
records, so a job that fails on the way leaves the former release in force, and one that runs while others read never
pulls files from under them. Superseded folders stay until whoever owns the store removes them."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

RECORD = "release_date date, announced_at timestamp, folder string"


def new_folder(root: str, date: dt.date) -> str:
    """A folder of its own for one release, not yet visible to readers."""
    return f"{root}/{date.isoformat()}-{uuid.uuid4().hex[:12]}"


def announce(spark: SparkSession, root: str, date: dt.date, folder: str) -> None:
    """Make a finished folder the release of its date and the current one. The record is a single file, which
    appears whole."""
    record = (date, dt.datetime.now(dt.timezone.utc), folder.rsplit("/", 1)[-1])
    spark.createDataFrame([record], RECORD).coalesce(1).write.mode("append").parquet(f"{root}/releases")


def current(spark: SparkSession, root: str, before: dt.date | None = None) -> str | None:
    """The folder announced last or, with ``before``, the last one of the newest earlier date; None without any."""
    try:
        records = spark.read.schema(RECORD).parquet(f"{root}/releases")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    order = F.struct("announced_at", "folder")
    if before is not None:
        records, order = records.where(F.col("release_date") < F.lit(before)), F.struct("release_date", order)
    name = records.agg(F.max_by("folder", order)).first()[0]
    return name and f"{root}/{name}"
