"""Mixing sources to target weights, in fixed-length blocks of words.

The words of each source are packed into blocks. How many blocks an output shard takes from each source is a
multinomial draw, conditioned on the sources' totals, so the whole mix keeps to its targets. A source's slots pass
through pseudorandom permutations of its block numbers, one for each time round, and a join turns the numbers into
blocks: no block comes again before all others have come."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inplay.operators.joins import checked_broadcast, shuffled
from inplay.session import cut_lineage
from inplay.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
PIECE = r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"
CELLS = 1024
RUN = 4096
SWAPS = 32


def source_targets(sizes: DataFrame, share: float = 1.5, weights: tuple[int, ...] = (5, 2, 1),
                   most_repeats: int = 2) -> DataFrame:
    """Add to each source's ``source_size`` its ``target`` in words.

    The sources, by code point with null last, weigh ``weights`` in turn and share ``share`` times
    the sum of all sizes. No target exceeds ``most_repeats`` times its source's size; the excess goes
    to the other sources by weight. The level at which the capped and the free targets add up is the
    highest that any number of capped sources gives."""
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighted = sizes.withColumns({
        "weight": F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("double"),
        "cap": (F.col("source_size") * most_repeats).cast("double")})
    filled = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    capped = filled.rowsBetween(Window.unboundedPreceding, -1)
    free = filled.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * share
              - F.coalesce(F.sum("cap").over(capped), F.lit(0.0))) / F.sum("weight").over(free))
    return (weighted.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .select("source", "source_size",
                    F.least("cap", F.col("level") * F.col("weight")).alias("target")))


def _same(*names: str) -> Column:
    both = F.lit(True)
    for name in names:
        both = both & F.col(f"a.{name}").eqNullSafe(F.col(f"b.{name}"))
    return both


def permuted(slot: Column, blocks: Column, key: Column) -> Column:
    """Where a pseudorandom permutation of 0 to ``blocks`` - 1, chosen by ``key``, takes ``slot``.

    A swap-or-not shuffle: each round pairs every number with another one, and a hash of the pair decides whether the
    two change places. So each number is found on its own, without sorting or keeping the whole order."""
    def swap(x: Column, turn: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(key, turn), blocks) - x, blocks)
        return F.when(F.xxhash64(key, turn, F.greatest(x, other)) < 0, other).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(SWAPS)), slot.cast("long"), swap)


def draw_blocks(sources: DataFrame, block: int, shard_blocks: int) -> DataFrame:
    """The mix as slots: ``source``, ``number`` of the block and the output ``shard`` that takes it.

    Each slot of a source falls to any shard alike, so a shard's counts by source are a multinomial draw."""
    blocks = F.ceil(F.col("source_size") / block)
    slots = F.round(F.col("target") * blocks / F.col("source_size")).cast("long")
    drawn = (sources.where("source_size > 0").select("source", blocks.alias("blocks"), slots.alias("slots"))
             .withColumn("shards", F.ceil(F.sum("slots").over(Window.partitionBy()) / shard_blocks))
             .where("slots > 0")
             .withColumn("run", F.explode(F.expr(f"sequence(0, (slots - 1) div {RUN})"))))
    width = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slot = (drawn.repartition(width, "source", "run")
            .withColumn("slot", F.explode(F.expr(
                f"sequence(run * {RUN}, least(run * {RUN} + {RUN - 1}, slots - 1))"))))
    time_round = F.xxhash64("source", F.expr("slot div blocks"))
    return slot.select(
        "source", permuted(F.col("slot") % F.col("blocks"), F.col("blocks"), time_round).alias("number"),
        F.pmod(F.xxhash64("source", "slot"), F.col("shards")).alias("shard"))


def plan_mix(rows: DataFrame, block: int = 128, shard_blocks: int = 8192) -> DataFrame:
    """Mix rows of (doc_id, source, text_key, size in words).

    Returns each row with its ``source_size``, ``target`` and ``parts``: its stretches of words from
    ``start`` (0-based) to ``end`` (exclusive) with the output ``shards`` that take them, one for each copy."""
    rows = cut_lineage(rows.withColumn("cell", F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(CELLS))))
    cells = cut_lineage(rows.groupBy("source", "cell").agg(F.sum("size").alias("words")))
    sources = cut_lineage(source_targets(cells.groupBy("source").agg(F.sum("words").alias("source_size"))))
    earlier = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    firsts = cells.select("source", "cell", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("first"))
    inside = Window.partitionBy("source", "cell").orderBy("doc_id", "text_key")
    laid = (rows.withColumns({"turn": F.row_number().over(inside),
                              "upto": F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0))})
            .alias("a").join(checked_broadcast(firsts).alias("b"), _same("source", "cell"))
            .select("a.*", (F.col("b.first") + F.col("upto") - F.col("size")).alias("at")))
    pieces = laid.where("size > 0").withColumn(
        "number", F.explode(F.expr(f"sequence(at div {block}, (at + size - 1) div {block})")))
    taken = draw_blocks(sources, block, shard_blocks).groupBy("source", "number").agg(
        F.array_sort(F.collect_list("shard")).alias("shards"))
    parts = (pieces.alias("a").join(shuffled(taken).alias("b"), _same("source", "number"))
             .select("a.*", "shards",
                     F.greatest(F.col("a.number") * block - F.col("at"), F.lit(0)).alias("start"),
                     F.least((F.col("a.number") + 1) * block - F.col("at"), F.col("size")).alias("end"))
             .groupBy("source", "cell", "turn")
             .agg(F.array_sort(F.collect_list(F.struct("start", "end", "shards"))).alias("parts")))
    return (laid.alias("a").join(shuffled(parts).alias("b"), _same("source", "cell", "turn"), "left")
            .select("a.*", "b.parts").alias("a")
            .join(checked_broadcast(sources).alias("b"), _same("source"))
            .select("a.doc_id", "a.source", "a.text_key", "a.size", "b.source_size", "b.target",
                    F.coalesce("a.parts", F.array().cast(
                        "array<struct<start:bigint,end:bigint,shards:array<bigint>>>")).alias("parts")))


def _measured(docs: DataFrame) -> DataFrame:
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select("doc_id", "source", F.xxhash64("text").alias("text_key"), size.alias("size"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mix as documents: the rows that it takes, once for each time, with the words it takes.

    A document taken whole keeps its text as it is; else its text is the taken stretches in order,
    each with the white space behind it. ``n_chars``, if there, follows the text. Rows that repeat
    verbatim are one document. Documents without words are in no block and go."""
    plan = plan_mix(_measured(docs).distinct()).where("size(parts) > 0")
    again = F.explode(F.expr("sequence(1, array_max(transform(parts, p -> size(p.shards))))"))
    plan = cut_lineage(plan.withColumn("again", again).select(
        "doc_id", "source", "text_key", "size",
        F.expr("transform(filter(parts, p -> size(p.shards) >= again), p -> struct(p.start, p.end))").alias("parts")))
    key = "k" * (1 + max(map(len, docs.columns)))  # longer than any column's name, so never one of them
    one = docs.withColumn(key, F.xxhash64("text")).alias("a")
    words = F.regexp_extract_all("a.text", F.lit(PIECE), F.lit(0))
    cut = F.transform(F.array(words), lambda w: F.array_join(F.flatten(F.transform(
        F.col("b.parts"), lambda p: F.slice(w, p["start"] + 1, p["end"] - p["start"]))), ""))[0]
    kept = F.aggregate("b.parts", F.lit(0).cast("long"), lambda n, p: n + p["end"] - p["start"])
    mixed = one.join(shuffled(plan).alias("b"),
                     _same("doc_id", "source") & (F.col(f"a.{key}") == F.col("b.text_key"))).select(
        *[F.col(f"a.`{c}`") for c in docs.columns if c != "text"],
        F.when(kept == F.col("b.size"), F.col("a.text")).otherwise(cut).alias("text"))
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return mixed.select(*[f"`{c}`" for c in docs.columns])


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix of all ``documents`` takes of each: its size in words, its source's size and
    target, the words taken, repeats counted, and the output shards that take them. A null text has no words."""
    taken = F.aggregate("parts", F.lit(0).cast("long"),
                        lambda n, p: n + (p["end"] - p["start"]) * F.size(p["shards"]))
    shards = F.array_sort(F.array_distinct(F.flatten("parts.shards")))
    return plan_mix(_measured(read_table(spark, folder, "documents"))).select(
        "doc_id", "size", "source_size", F.col("target"), taken.alias("taken"), shards.alias("shards"))
