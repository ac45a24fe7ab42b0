"""Merkle manifest of a dataset: one digest for each row, one root for the whole, and for each row the
proof that ties it to the root.

The rows of a group form a tree in which every three neighbours have one parent; the tops of the groups
form another such tree. Aligned blocks of neighbours are worked on as one value: a level of a block is
the text of its digests, 64 characters each, so a parent is the hash of a substring of three, and what
stands beside a digest in that substring is its part of the proof. The tops of the blocks are the leaves
of the next, 243 times smaller round."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inplay.operators.joins import checked_broadcast
from inplay.session import cut_lineage
from inplay.sources.tables import read_table

ARITY = 3
DIGEST = 64  # hexadecimal characters of a SHA-256 digest
# How many digests of a block one digest stands for, level by level from the bottom.
SPANS = [1, 3, 9, 27, 81]
BLOCK = 243


def row_digest(*columns: Column) -> Column:
    """SHA-256 over the columns' texts, each led by its length in bytes; ``-`` stands for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a row's digest and its proof lead to."""
    return F.aggregate(proof, leaf, lambda digest, s: F.sha2(F.concat(s["left"], digest, s["right"]), 256))


def _parents(level: Column) -> Column:
    """The level above: the hash of each run of three digests, as one text."""
    width = ARITY * DIGEST
    runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / width).cast("int"))
    return F.array_join(F.transform(
        runs, lambda i: F.sha2(F.substring(level, i * width + 1, F.lit(width)), 256)), "").cast("binary")


def _levels(leaves: Column, n: Column) -> Column:
    """All levels of a block, from its digests to its top, if its tree has ``n`` nodes at this height."""
    height = F.size(F.filter(F.array(*map(F.lit, SPANS)), lambda span: span < n))
    steps = F.when(height > 0, F.sequence(F.lit(1), height)).otherwise(F.array().cast("array<int>"))
    return F.aggregate(steps, F.array(leaves.cast("binary")),
                       lambda done, _: F.concat(done, F.array(_parents(F.element_at(done, -1)))))


def _siblings(levels: Column, at: Column) -> Column:
    """What stands left and right of the digest at place ``at``, and of each one above it, in its run."""
    def beside(level: Column, k: Column) -> Column:
        place = F.floor(at / F.get(F.array(*map(F.lit, SPANS)), k)).cast("int")
        turn = place % ARITY
        return F.struct(
            F.substring(level, (place - turn) * DIGEST + 1, turn * DIGEST).cast("string").alias("left"),
            F.substring(level, (place + 1) * DIGEST + 1, (ARITY - 1 - turn) * DIGEST).cast("string").alias("right"))
    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), beside)


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their place ``at`` in their ``tree`` by ``order``, and the size ``n`` of the tree.

    The rows are sorted over the cluster by ranges, so a tree of any size may span many tasks; only
    one count for each range and tree is summed up afterwards."""
    ranged = cut_lineage(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                         .withColumn("turn", F.monotonically_increasing_id())
                         .withColumn("range", F.spark_partition_id()))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranged.groupBy("tree", "range").agg(F.min("turn").alias("first"), F.count("*").alias("count"))
    starts = counts.select("tree", "range", F.sum("count").over(tree).alias("n"),
                           (F.coalesce(F.sum("count").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    return (ranged.join(checked_broadcast(cut_lineage(starts)), ["tree", "range"])
            .withColumn("at", F.col("turn") + F.col("shift")).drop("turn", "shift", "range"))


def _blocks(nodes: DataFrame) -> DataFrame:
    """The nodes of each tree in blocks of neighbours, with all levels of each block.

    ``nodes`` has ``tree``, ``at``, ``n``, ``digest`` and ``item``, which goes along."""
    rows = nodes.groupBy("tree", "n", F.floor(F.col("at") / BLOCK).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("at", "digest", "item"))).alias("nodes"))
    return rows.withColumn("levels", _levels(F.array_join("nodes.digest", ""), F.col("n")))


def _proved(nodes: DataFrame, most: int) -> DataFrame:
    """Each node's ``tree``, ``at``, ``digest`` and ``item`` with its ``proof`` up to the ``top`` of the tree.

    ``most`` is the size of the largest tree."""
    blocks = cut_lineage(_blocks(nodes))
    top = F.element_at("levels", -1).cast("string")
    if most > BLOCK:
        upper = _proved(blocks.select(
            "tree", F.col("block").alias("at"), F.ceil(F.col("n") / BLOCK).alias("n"), top.alias("digest"),
            F.lit(None).cast("string").alias("item")), -(-most // BLOCK))
        upper = upper.select("tree", F.col("at").alias("block"), "top", F.col("proof").alias("above"))
        blocks = blocks.join(upper, ["tree", "block"])
    else:
        blocks = blocks.withColumns({"top": top, "above": F.array().cast("array<struct<left:string,right:string>>")})
    return blocks.select("tree", "top", "above", "levels", F.posexplode("nodes").alias("place", "node")).select(
        "tree", "top", "node.at", "node.digest", "node.item",
        F.concat(_siblings(F.col("levels"), F.col("place")), F.col("above")).alias("proof"))


def _largest(nodes: DataFrame) -> int:
    return nodes.agg(F.max("n")).first()[0] or 0


def merkle_proofs(rows: DataFrame, digest: Column, group: Column, order: Column, item: Column) -> DataFrame:
    """The place of every row in the Merkle tree of the whole table.

    Rows of one ``group`` are neighbours by ``order``, groups by their own order, null first. Returns
    ``item`` (what the caller keeps of the row), ``leaf`` (its digest), ``subroot`` (the top of its
    group), ``root`` and ``proof``: from the row up to the root, the digests ``left`` and ``right`` of
    it in its run. Rows that tie are ordered by digest, so the root depends on the rows alone. A table
    of one row has that row's digest as root and an empty proof; an empty table gives an empty result."""
    # "=" keeps the order of the groups and leaves the empty text to null.
    tree = F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit(""))
    leaves = _numbered(cut_lineage(rows.select(
        tree.alias("tree"), order.alias("order"), digest.alias("digest"), item.alias("item"))), "order", "digest")
    proved = _proved(leaves.drop("order"), _largest(leaves))

    # The groups' tops are the leaves of one more tree.
    tops = cut_lineage(proved.filter("at = 0").select("tree", F.col("top").alias("digest")))
    crown = _numbered(tops.select(F.lit("").alias("tree"), F.col("tree").alias("item"), "digest"), "item")
    crown = cut_lineage(_proved(crown, _largest(crown)).select(
        F.col("item").alias("tree"), F.col("top").alias("root"), F.col("proof").alias("rest")))
    return proved.join(checked_broadcast(crown, 10_000), "tree").select(
        "item", F.col("digest").alias("leaf"), F.col("top").alias("subroot"), "root",
        F.concat("proof", "rest").alias("proof"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of ``documents`` by source, and an audit of it against a damaged copy.

    In the copy, half of the texts have lost their line breaks. ``folded_root`` is where a row of the copy
    leads with the proof of the original; ``verified`` says whether that is still the root, so it is false
    for just the rows whose text has changed. ``proof_sha256`` is the digest of a row's whole proof."""
    docs = read_table(spark, folder, "documents")
    damaged = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit("")))
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    copy = F.when(F.contains("text", F.lit("\n")) & damaged.isNotNull(), row_digest(*fields, damaged))
    proofs = merkle_proofs(docs, row_digest(*fields, F.col("text")), F.col("source"), F.col("doc_id"),
                           F.struct("doc_id", copy.alias("copy")))
    beside = F.transform("proof", lambda s: F.concat(s["left"], s["right"]))
    return proofs.select(
        "item.doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(beside, ""), 256).alias("proof_sha256"),
        fold(F.coalesce("item.copy", "leaf"), F.col("proof")).alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
