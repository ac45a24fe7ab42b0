"""Jobs from stored search pages to raw, clean and processed tables, and the store they publish.

The page parse runs once per job: its output is written as the raw layer (or a checkpoint) and
every later step reads that written table, so lineage back to the HTML is cut.
"""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, IntegerType, LongType, StringType, StructField, StructType

from inplay.operators import cleaning
from inplay.operators.selection import utc_date
from inplay.session import cut_lineage, job_dir
from inplay.sources import html_tables as ht
from inplay.sources import releases
from inplay.sources.snapshots import publish
from inplay.sources.tables import read_table

PAGES = "search_pages"
TABLE_NAME = "batted_balls"


def pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PAGES)


def html_table_extract(spark: SparkSession, folder: str) -> DataFrame:
    return ht.extract_tables(pages(spark, folder))


def html_rows_conform(spark: SparkSession, folder: str) -> DataFrame:
    return ht.conform_rows(ht.extract_tables(pages(spark, folder)))


def page_audit(all_pages: DataFrame) -> DataFrame:
    """Per page: outcome, row counts by fate, and whether it is the latest fetch of its page."""
    extracted = ht.extract_tables(all_pages)
    errors = extracted.filter(F.col("error").isNotNull()).select("page_id", F.col("error").alias("outcome"))
    fates = ht.classify_rows(extracted).groupBy("page_id").agg(
        F.count(F.lit(1)).alias("rows_extracted"),
        F.count_if(F.col("fate") == "kept").alias("rows_kept"),
        F.count_if(F.col("fate") == "blank").alias("rows_blank"),
        F.count_if(F.col("fate") == "misfit").alias("rows_misfit"),
    ).withColumn("outcome", F.lit("ok"))
    counts = fates.unionByName(errors, allowMissingColumns=True)
    latest = ht.latest_fetches(all_pages).select("page_id", F.lit(True).alias("is_latest"))
    meta = all_pages.select("page_id", "season", "page_no")
    out = meta.join(counts, "page_id", "left").join(latest, "page_id", "left")
    return out.select(
        "page_id", "season", "page_no", "outcome",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("rows_extracted", "rows_kept", "rows_blank", "rows_misfit")],
        F.coalesce("is_latest", F.lit(False)).alias("is_latest"))


def page_extraction_audit(spark: SparkSession, folder: str) -> DataFrame:
    return page_audit(pages(spark, folder))


def season_rows(all_pages: DataFrame, seasons: Sequence[int] | None = None) -> DataFrame:
    """The raw wide table from the latest fetch of every page of the chosen seasons.

    Unchosen pages are removed before parsing; the header lists that name the columns are the
    one small collect.
    """
    chosen = ht.latest_fetches(all_pages)
    if seasons is not None:
        chosen = chosen.filter(F.col("season").isin(list(seasons)))
    picked = all_pages.join(chosen.select("page_id"), "page_id", "left_semi")
    extracted = ht.extract_tables(picked)
    spark = all_pages.sparkSession
    extracted = cut_lineage(extracted)
    lists = ht.header_lists(extracted)
    if not lists:
        schema = StructType([StructField("season", IntegerType())])
        return spark.createDataFrame([], schema)
    conformed = ht.conform_rows(extracted)
    return ht.wide_table(conformed, chosen, lists)


def union_seasons(spark: SparkSession, folder: str) -> DataFrame:
    return season_rows(pages(spark, folder))


def default_run_date(all_pages: DataFrame) -> dt.date:
    """The UTC date of the newest fetch: a refresh runs after the last page was stored."""
    row = all_pages.agg(F.max(utc_date(F.col("fetched_at"))).alias("d")).first()
    return row["d"] or dt.date.today()


def season_label(seasons: Sequence[int]) -> str:
    ordered = sorted(seasons)
    return str(ordered[0]) if ordered[0] == ordered[-1] else f"{ordered[0]}-{ordered[-1]}"


def scrape_and_clean_pages(all_pages: DataFrame, root: str, run_date: dt.date,
                           seasons: Sequence[int] = (2025,)) -> DataFrame:
    """Raw and clean snapshots of the chosen seasons, named by season range and run date.

    Each season is cleaned on its own, then the seasons are unioned by name. Raises when the pages
    give no rows at all.
    """
    spark = all_pages.sparkSession
    raw = season_rows(all_pages, seasons)
    if raw.limit(1).count() == 0:
        raise ValueError(f"no rows in the pages of seasons {sorted(seasons)}")
    name = f"{TABLE_NAME}_{season_label(seasons)}_{run_date.isoformat()}"
    raw_paths = publish(raw, root, "raw", name)
    landed = spark.read.parquet(raw_paths["dated"])
    clean = cleaning.clean_table(landed)
    clean_paths = publish(clean, root, "clean", name)
    return spark.read.parquet(clean_paths["dated"])


def scrape_and_clean(spark: SparkSession, folder: str) -> DataFrame:
    all_pages = pages(spark, folder)
    return scrape_and_clean_pages(all_pages, job_dir(spark, "scrape_and_clean"),
                                  default_run_date(all_pages))


REFRESH_SCHEMA = StructType([
    StructField("status", StringType()), StructField("run_date", DateType()),
    StructField("seasons_loaded", ArrayType(IntegerType())),
    StructField("rows_scraped", LongType()), StructField("rows_processed", LongType()),
])


def write_layers(all_pages: DataFrame, place: str, run_date: dt.date,
                 seasons: Sequence[int] | None = None) -> tuple[list[int], int, int]:
    """Write the pages of the chosen seasons as ``raw``, ``clean`` and ``processed`` under ``place``.

    The default seasons are the year of ``run_date`` and the two before. Returns the seasons that gave rows
    and the row counts of the first and the last layer. Fails without writing when no season gives rows."""
    spark = all_pages.sparkSession
    if seasons is None:
        seasons = [run_date.year - 2, run_date.year - 1, run_date.year]
    raw = season_rows(all_pages, seasons)
    loaded = sorted(r["season"] for r in raw.select("season").distinct().collect())
    if not loaded:
        raise ValueError(f"no rows for seasons {sorted(seasons)}")
    raw.write.parquet(f"{place}/raw")
    landed = spark.read.parquet(f"{place}/raw")
    cleaning.clean_table(landed).write.parquet(f"{place}/clean")
    cleaning.prepare_features(spark.read.parquet(f"{place}/clean")).write.parquet(f"{place}/processed")
    return loaded, landed.count(), spark.read.parquet(f"{place}/processed").count()


def refresh(all_pages: DataFrame, root: str, run_date: dt.date,
            seasons: Sequence[int] | None = None) -> DataFrame:
    """Weekly refresh: release raw, clean and processed layers for the run date, all three at once.

    A rerun replaces the date's release; a failed one leaves it in force."""
    spark = all_pages.sparkSession
    place = releases.new_folder(root, run_date)
    counts = write_layers(all_pages, place, run_date, seasons)
    releases.announce(spark, root, run_date, place)
    return spark.createDataFrame([("success", run_date, *counts)], REFRESH_SCHEMA)


def refresh_seasons(spark: SparkSession, folder: str) -> DataFrame:
    all_pages = pages(spark, folder)
    return refresh(all_pages, job_dir(spark, "refresh_seasons"), default_run_date(all_pages))
