"""From raw documents to training shards, stage by stage.

Every stage takes the session, the documents that the stage before it kept and the folder of the
other tables, and returns documents again; the last one adds their places in the shards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inplay.llm import contamination, mixture, near_duplicates, quality, shards
from inplay.session import fresh_dir
from inplay.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without what the quality classifier rejects."""
    return quality.keep_good(docs, read_table(spark, folder, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without documents that hold benchmark passages."""
    return contamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """As much of each source as its weight asks for."""
    return mixture.mix_documents(docs)


def sharded_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """With the shard and the slot of each document."""
    return shards.shard_documents(docs)


STAGES = [
    ("quality", good_documents),
    ("near duplicates", distinct_documents),
    ("decontamination", clean_documents),
    ("mixture", mixed_documents),
    ("shards", sharded_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written as Parquet and read again."""
    docs = read_table(spark, folder, "documents")
    place = fresh_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{place}/{i}")
        docs = spark.read.parquet(f"{place}/{i}")
    return docs
