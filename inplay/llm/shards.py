"""Sharding: cut ordered groups of rows into contiguous shards of nearly equal size.

Rows that must stay together hash to one of many atoms; the ordered atom sizes, a bounded list, are
cut where the largest shard becomes as small as it can be."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inplay.operators.joins import checked_broadcast
from inplay.session import cut_lineage
from inplay.sources.tables import read_table


def _greedy(ends: np.ndarray, capacity: float, n: int) -> np.ndarray:
    """Where each of ``n`` shards ends when every one is filled up to the capacity in turn."""
    cuts, at = np.zeros(n + 1, np.int64), 0
    for i in range(n):
        at = int(np.searchsorted(ends, ends[at] + capacity, side="right")) - 1
        cuts[i + 1] = at
    return cuts


def minimax_cuts(sizes: np.ndarray, n: int) -> np.ndarray:
    """The n + 1 bounds of contiguous shards over ordered sizes, with the smallest largest shard.

    The capacity is found by binary search. Among the cuts that keep to it, each is the one nearest
    to an equal share, so that the last shards aren't left short."""
    ends = np.concatenate([[0], np.cumsum(np.asarray(sizes, dtype=np.int64))])
    total, low = int(ends[-1]), int(max(sizes, default=0))
    high = max(total, low)
    low = max(low, -(-total // n))
    while low < high:
        middle = (low + high) // 2
        if _greedy(ends, middle, n)[-1] == len(sizes):
            high = middle
        else:
            low = middle + 1
    latest = _greedy(ends, low, n)
    earliest = len(sizes) - _greedy(total - ends[::-1], low, n)[::-1]
    cuts = np.zeros(n + 1, np.int64)
    cuts[-1] = len(sizes)
    for i in range(1, n):
        reach = int(np.searchsorted(ends, ends[cuts[i - 1]] + low, side="right")) - 1
        ideal = int(np.searchsorted(ends, total * i / n))
        if ideal and total * i / n - ends[ideal - 1] < ends[ideal] - total * i / n:
            ideal -= 1
        cuts[i] = min(max(ideal, earliest[i], cuts[i - 1]), reach, latest[i])
    return cuts


def shard_rows(rows: DataFrame, size: Column, group: Column, order: Column, n_shards: int = 40,
               n_atoms: int = 1 << 16, n_cells: int = 1 << 10) -> DataFrame:
    """Put each row into one of ``n_shards`` shards of nearly equal size and number it there.

    Returns ``row`` (the row as it came), ``size``, ``shard`` and ``slot``, gapless from 0 in each
    shard. Rows with equal ``group`` share a shard, so one group beyond a shard's share makes that
    shard larger. ``order`` tells rows apart: slots are dealt by its hash, in cells that a hot group
    fills evenly. Null sizes count as 0, null groups form one group, rows that are equal throughout
    each get a slot of their own, and an empty table gives an empty result."""
    spark = rows.sparkSession
    measured = rows.select(
        F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"),
        F.coalesce(size, F.lit(0)).cast("long").alias("size"),
        F.pmod(F.xxhash64(group), F.lit(n_atoms)).cast("int").alias("atom"),
        F.pmod(F.xxhash64(order), F.lit(n_cells)).cast("int").alias("cell"),
        order.alias("order"))
    sizes = np.zeros(n_atoms, np.int64)
    for atom, total in measured.groupBy("atom").agg(F.sum("size")).collect():
        sizes[atom] = total
    cuts = minimax_cuts(sizes, n_shards)
    places = pd.DataFrame({"atom": np.arange(n_atoms, dtype=np.int32),
                           "shard": np.repeat(np.arange(n_shards, dtype=np.int32), np.diff(cuts))})
    placed = measured.join(F.broadcast(spark.createDataFrame(places, "atom int, shard int")), "atom")
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = cut_lineage(placed.groupBy("shard", "cell").count().select(
        "shard", "cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first")))
    turn = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("order"))
    return (placed.withColumn("turn", turn).join(checked_broadcast(cells), ["shard", "cell"])
            .select("row", "size", "shard", (F.col("first") + F.col("turn") - 1).alias("slot")))


def _bytes(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 16


def shard_documents(docs: DataFrame, n_shards: int = 40) -> DataFrame:
    """The documents with their ``shard`` and ``slot``; documents with equal texts share a shard.

    Columns of the input that already have these names are replaced."""
    kept = [F.col(f"row.`{c}`") for c in docs.columns if c not in ("shard", "slot")]
    order = F.struct(F.col("doc_id"), F.xxhash64("text"))
    return shard_rows(docs, _bytes(F.col("text")), F.col("text"), order, n_shards).select(
        *kept, "shard", "slot")


def shard_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Where each row of ``documents`` goes among 40 shards, with its size and text checksum.

    A null text has no bytes: size 16, checksum 0. ``law`` names what the shards promise: sizes in
    bytes near equal. ``grown_shard``, where a row would go with one shard more, is null under it."""
    docs = read_table(spark, folder, "documents")
    rows = cut_lineage(docs.select(
        "doc_id", _bytes(F.col("text")).alias("size"), F.xxhash64("text").alias("text_key"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")))
    order = F.struct("doc_id", "text_key")
    return shard_rows(rows, F.col("size"), F.col("text_key"), order).select(
        "row.doc_id", "size", "row.text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
