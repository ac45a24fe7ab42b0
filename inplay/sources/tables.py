"""Reading the Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def table_version(spark: SparkSession, folder: str, name: str) -> str:
    """A text that changes whenever files of the table are added, replaced or removed."""
    files = read_table(spark, folder, name).select("_metadata.file_path", "_metadata.file_modification_time").distinct()
    digest = F.sum(F.xxhash64("file_path", "file_modification_time").cast("decimal(38,0)"))
    return "{0} files, {1}".format(*files.agg(F.count("*"), digest).first())
