"""Structured Streaming jobs over tables that arrive as files.

Each job reads one table of a folder as a file stream, keeps its progress in a checkpoint, and
writes through ``foreachBatch`` into a folder per micro-batch id. A batch that is replayed after a
restart overwrites its own folder, so the sink never loses or repeats rows; the checkpoint stops
a committed batch from running again.

* ``score_requests_stream``: scores requests with a saved model as they arrive.
* ``class_counts_stream``: a running count of outcome classes; the count is stateful and written
  whole (complete mode) to one table each batch.
* ``prepare_pages_stream``: pages to processed feature rows; rows are stored per fetch and merged on
  read so that the latest fetch of a (season, page) replaces older ones. Pages without a usable
  table are recorded with their error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inplay.operators import cleaning
from inplay.sources import html_tables as ht


def table_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream over ``<folder>/<name>.parquet``, one file or a folder of part files, and over later
    ones whose names begin alike."""
    schema = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet").schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def _run(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append") -> None:
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def score_requests_stream(spark: SparkSession, folder: str, scorer, out: str, checkpoint: str) -> DataFrame:
    """Score requests as they arrive; returns the scored table."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        scored = scorer(batch)
        scored.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    _run(table_stream(spark, folder, "scoring_requests"), handle, checkpoint)
    return spark.read.parquet(out).drop("batch_id")


def class_counts_stream(spark: SparkSession, folder: str, out: str, checkpoint: str) -> DataFrame:
    """Running rows per outcome class of the raw rows, each row derived on its own."""
    rows = cleaning.prepare_features(table_stream(spark, folder, "batted_balls_raw"))
    counts = rows.filter(F.col("result").isNotNull()).groupBy("result").agg(F.count(F.lit(1)).alias("rows"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    _run(counts, handle, checkpoint, output_mode="complete")
    return spark.read.parquet(out).orderBy(F.desc("rows"), F.asc("result"))


PAGE_KEYS = ("season", "page_no", "row_no")


def page_rows(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Processed rows of a batch of pages (with page id and fetch time) and its unusable pages."""
    extracted = ht.extract_tables(pages)
    meta = pages.select("page_id", "season", "page_no", "fetched_at")
    errors = extracted.filter(F.col("error").isNotNull()).select("page_id", "error").join(meta, "page_id")
    lists = ht.header_lists(extracted)
    conformed = ht.conform_rows(extracted).join(meta, "page_id")
    exprs = []
    for name, headers in ht.ordered_columns(lists):
        values = [F.try_element_at(F.col("row"), F.lit(h)) for h in headers]
        exprs.append((values[0] if len(values) == 1 else F.coalesce(*values)).alias(name))
    if not lists:  # no usable table, so no rows, but the same columns as ever
        exprs = [F.lit(None).cast("string").alias("result")]
    wide = conformed.select(*exprs, F.col("season").cast("int").alias("season"), "page_no", "row_no",
                            "page_id", "fetched_at")
    keep = PAGE_KEYS + ("page_id", "fetched_at")
    return cleaning.prepare_features(wide, keep=keep), errors


def latest_page_rows(rows: DataFrame, fetches: DataFrame) -> DataFrame:
    """Rows of the latest fetch of each (season, page_no); a page whose latest fetch had no usable
    table has no rows. Each window partition holds the fetches of one page."""
    order = Window.partitionBy("season", "page_no").orderBy(F.desc("fetched_at"), F.desc("page_id"))
    winners = fetches.withColumn("__r", F.row_number().over(order)).filter("__r = 1").select("page_id")
    return rows.join(winners, "page_id", "left_semi").drop("page_id", "fetched_at")


def prepare_pages_stream(spark: SparkSession, folder: str, out: str, checkpoint: str) -> DataFrame:
    """Pages to processed rows as a stream; returns the merged table of latest fetches."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.select("page_id", "season", "page_no", "fetched_at").write.mode("overwrite") \
            .parquet(f"{out}/fetches/batch_id={batch_id}")
        rows, errors = page_rows(batch)
        errors.write.mode("overwrite").parquet(f"{out}/unusable/batch_id={batch_id}")
        rows.write.mode("overwrite").parquet(f"{out}/rows/batch_id={batch_id}")

    _run(table_stream(spark, folder, "search_pages"), handle, checkpoint)
    fetches = spark.read.parquet(f"{out}/fetches").drop("batch_id")
    return latest_page_rows(spark.read.parquet(f"{out}/rows").drop("batch_id"), fetches)
