"""Seeded, partition-independent splits and samples.

Every row gets a key: a seeded 64-bit hash of all its columns. Identical rows share a key, and
since they are interchangeable any choice among them gives the same multiset of rows, so the
outcome depends only on the rows and the seed, never on partitioning or order.

The stratified split is exact without sorting a class: keys fall into 2^16 buckets by their top
bits; bucket counts per class (a small table) locate the bucket where each class's test quota
ends, and only that bucket's rows are ranked. Copies of one row inside that bucket are ranked by
counting them per input partition, so even a group of copies holding a third of all rows is
split without gathering it into one task.
"""

from __future__ import annotations

import math
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inplay import presets
from inplay.session import cut_lineage

KEY = "__key"
BUCKET_BITS = 16
_KEY_MASK = (1 << 63) - 1


def row_key(df: DataFrame, seed: int = presets.SEED, columns: Sequence[str] | None = None) -> Column:
    """A non-negative 63-bit seeded hash of the row's columns."""
    cols = [F.col(f"`{c}`") for c in (columns or df.columns)]
    return F.xxhash64(F.lit(seed), *cols).bitwiseAND(F.lit(_KEY_MASK))


def with_key(df: DataFrame, seed: int = presets.SEED) -> DataFrame:
    return df.withColumn(KEY, row_key(df, seed))


def class_quotas(counts: dict, test_share: float = presets.TEST_SHARE) -> dict:
    """Test rows per class: t = ceil(share * n); class c gets floor(n_c t / n), and the rows still
    missing go one each to the largest fractional remainders, ties to the smaller label."""
    n = sum(counts.values())
    if n == 0:
        return {c: 0 for c in counts}
    t = math.ceil(round(test_share * n, 9))
    base = {c: (k * t) // n for c, k in counts.items()}
    rem = {c: (k * t) % n for c, k in counts.items()}
    missing = t - sum(base.values())
    for c in sorted(counts, key=lambda c: (-rem[c], c))[:missing]:
        base[c] += 1
    return base


def _bucket(key: Column) -> Column:
    return F.shiftright(key, 63 - BUCKET_BITS)


def take_lowest_keys(keyed: DataFrame, label: str, quotas: dict) -> DataFrame:
    """Mark, per class, the ``quotas[class]`` rows with the lowest keys as test rows.

    Returns ``keyed`` with a boolean ``is_test`` column. ``keyed`` should be materialised (its
    rows are read several times).
    """
    spark = keyed.sparkSession
    quota_df = spark.createDataFrame([(c, int(q)) for c, q in quotas.items()],
                                     f"`{label}` string, __quota long")
    buckets = keyed.groupBy(label, _bucket(F.col(KEY)).alias("__b")).agg(F.count(F.lit(1)).alias("__n"))
    order = Window.partitionBy(label).orderBy("__b")
    cum = buckets.withColumn("__upto", F.sum("__n").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    cum = cum.join(F.broadcast(quota_df), label)
    # The boundary bucket is the first whose running count reaches the quota.
    boundary = (cum.filter(F.col("__upto") >= F.col("__quota"))
                .groupBy(label).agg(F.min_by(F.struct("__b", (F.col("__upto") - F.col("__n")).alias("__before")),
                                             F.col("__b")).alias("s"))
                .select(label, F.col("s.__b").alias("__bb"), F.col("s.__before").alias("__before")))
    boundary = boundary.join(F.broadcast(quota_df), label)
    rows = keyed.join(F.broadcast(boundary), label, "left").withColumn("__b", _bucket(F.col(KEY)))
    decided = rows.filter(F.col("__bb").isNull() | (F.col("__b") != F.col("__bb"))).withColumn(
        "is_test", F.coalesce(F.col("__b") < F.col("__bb"), F.lit(False)))
    edge = rows.filter(F.col("__b") == F.col("__bb")).withColumn(
        "__need", F.col("__quota") - F.col("__before"))
    # Rank boundary rows: distinct keys in key order, copies of a key by input partition, then
    # by position inside the partition; each window holds one class's boundary keys, one key's
    # partitions, or one partition's copies of one key.
    edge = cut_lineage(edge.withColumn("__pid", F.spark_partition_id())
                       .withColumn("__mono", F.monotonically_increasing_id()))
    local = Window.partitionBy(label, KEY, "__pid").orderBy("__mono")
    edge = edge.withColumn("__local", F.row_number().over(local) - 1)
    per_part = edge.groupBy(label, KEY, "__pid").agg(F.count(F.lit(1)).alias("__c"))
    part_order = Window.partitionBy(label, KEY).orderBy("__pid")
    per_part = per_part.withColumn(
        "__part_before",
        F.coalesce(F.sum("__c").over(part_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    per_key = per_part.groupBy(label, KEY).agg(F.sum("__c").alias("__copies"))
    key_order = Window.partitionBy(label).orderBy(KEY)
    per_key = per_key.withColumn(
        "__key_before",
        F.coalesce(F.sum("__copies").over(key_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    ranked = (edge.join(per_part.select(label, KEY, "__pid", "__part_before"), [label, KEY, "__pid"])
              .join(per_key.select(label, KEY, "__key_before"), [label, KEY]))
    position = F.col("__key_before") + F.col("__part_before") + F.col("__local")
    edge_decided = ranked.withColumn("is_test", position < F.col("__need"))
    cols = keyed.columns + ["is_test"]
    return decided.select(*cols).unionByName(edge_decided.select(*cols))


def stratified_split(df: DataFrame, label: str = "result", test_share: float = presets.TEST_SHARE,
                     seed: int = presets.SEED) -> tuple[DataFrame, DataFrame, dict]:
    """Exact seeded stratified split. Returns (train, test, per-class counts and quotas)."""
    keyed = cut_lineage(with_key(df, seed))
    counts = {r[label]: int(r["n"]) for r in keyed.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = class_quotas(counts, test_share)
    marked = cut_lineage(take_lowest_keys(keyed, label, quotas))
    train = marked.filter(~F.col("is_test")).drop("is_test")
    test = marked.filter(F.col("is_test")).drop("is_test")
    info = {c: {"rows": counts[c], "test_rows": quotas[c]} for c in counts}
    return train, test, info


def split_summary(df: DataFrame, label: str = "result", test_share: float = presets.TEST_SHARE,
                  seed: int = presets.SEED) -> DataFrame:
    """Rows, test rows and train rows per class, counted from the split itself."""
    train, test, _ = stratified_split(df, label, test_share, seed)
    marked = train.withColumn("__t", F.lit(0)).unionByName(test.withColumn("__t", F.lit(1)))
    return marked.groupBy(F.col(label).alias("class")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("__t").cast("bigint").alias("test_rows"),
        F.sum(1 - F.col("__t")).cast("bigint").alias("train_rows"))


def fixed_size_sample(df: DataFrame, size: int = 1000, seed: int = presets.SEED) -> DataFrame:
    """``min(size, n)`` rows without replacement: those with the lowest seeded keys.

    A top-k by key; each task keeps at most ``size`` candidates, so memory is bounded by ``size``.
    """
    keyed = with_key(df, seed)
    return keyed.orderBy(KEY).limit(size).drop(KEY)


def balanced_class_weights(df: DataFrame, label: str = "result") -> DataFrame:
    """Per class: rows and weight n / (k * rows), so every class weighs the same in total."""
    counts = df.groupBy(F.col(label).alias("class")).agg(F.count(F.lit(1)).alias("rows"))
    # One row per class, so a window over the whole (tiny) count table is cheap.
    every = Window.partitionBy()
    n = F.sum("rows").over(every)
    k = F.count(F.lit(1)).over(every)
    return counts.select("class", "rows", (n / (k * F.col("rows"))).alias("weight"))
