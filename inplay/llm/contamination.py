"""Benchmark decontamination by winnowing.

Of the word 8-grams in every 6 consecutive positions the one with the smallest hash is a fingerprint.
Two texts that share 13 words in a row share all 6 of some window, so they share a fingerprint there:
no shared passage of that length is missed. Fingerprints only propose where a benchmark item may
lie in a document; words are then compared one by one."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inplay.operators.joins import checked_broadcast
from inplay.session import cut_lineage
from inplay.sources.tables import read_table

PASSAGE = 13
GRAM = 8
SPAN = PASSAGE - GRAM + 1
# Letters, digits and everything beyond ASCII. The other characters are named one by one, as Java looks those up
# in a table but tries ranges in turn, which takes over ten times as long.
WORD = "[^" + "".join(f"\\x{c:02X}" for c in range(128) if not chr(c).isalnum()) + "]+"
PLACE_BITS = 31


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once a row, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _words(text: Column) -> Column:
    return F.coalesce(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def _grams(hashes: Column, width: int) -> Column:
    """For each run of ``width`` words its hash in the upper bits and its position in the lower."""
    places = F.sequence(F.lit(0), F.size(hashes) - width)
    grams = F.transform(places, lambda i: F.shiftleft(
        F.shiftright(F.xxhash64(F.slice(hashes, i + 1, width), F.lit(width)), PLACE_BITS), PLACE_BITS) + i)
    return F.when(F.size(hashes) >= width, grams).otherwise(F.array().cast("array<bigint>"))


def _winnowed(hashes: Column) -> Column:
    """The smallest gram of each window, the leftmost on a tie, each once."""
    return _let(_grams(hashes, GRAM), lambda grams: F.when(
        F.size(grams) >= SPAN,
        F.array_distinct(F.transform(F.sequence(F.lit(1), F.size(grams) - (SPAN - 1)),
                                     lambda i: F.array_min(F.slice(grams, i, SPAN)))),
    ).otherwise(F.array().cast("array<bigint>")))


def _hashes(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(F.lower(w)))


def _located(grams: Column) -> list[Column]:
    return [F.shiftright(grams, PLACE_BITS).alias("gram"),
            grams.bitwiseAND((1 << PLACE_BITS) - 1).alias("place")]


def item_fingerprints(items: DataFrame) -> DataFrame:
    """Fingerprints of benchmark items: ``gram``, ``place``, ``item_id`` and the item's ``words``.
    An item of fewer than 13 words has one, of all its words; one without words has none."""
    whole = F.when(F.size("words") < PASSAGE, F.array(F.shiftleft(F.shiftright(
        F.xxhash64(_hashes(F.col("words")), F.size("words")), PLACE_BITS), PLACE_BITS)))
    return (items.select("item_id", _words(_lowered(F.col("text"))).alias("words")).distinct()
            .where("size(words) > 0")
            .select("item_id", "words",
                    F.explode(F.coalesce(whole, _winnowed(_hashes(F.col("words"))))).alias("found"))
            .select(*_located(F.col("found")), "item_id", "words"))


def _lowered(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def find_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold benchmark passages: ``doc_id``, ``text_key`` (a hash of the text),
    ``n_hit`` words inside passages and the ``items``, as sorted texts, that they come from.

    A passage is any 13 consecutive words of an item, or all words of a shorter one, in words of
    letters and digits with A-Z lowered. Null and wordless texts hold none; rows with equal doc_id
    and text count once; items repeated under one id count once."""
    prints = cut_lineage(item_fingerprints(items))
    short = [r[0] for r in prints.where(F.size("words") < PASSAGE).select(F.size("words")).distinct().collect()]
    text = docs.select("doc_id", "text").where("text is not null")
    marks = text.select("doc_id", "text", F.explode(_let(_hashes(_words(F.col("text"))), lambda h: F.concat(
        _winnowed(h), *[_grams(h, n) for n in sorted(short)]))).alias("found"))
    met = marks.select("doc_id", "text", *_located(F.col("found"))).join(
        checked_broadcast(prints.withColumnRenamed("place", "item_place")), "gram")
    held = (met.withColumn("text_key", F.xxhash64("text")).groupBy("doc_id", "text_key")
            .agg(F.first("text").alias("text"),
                 F.collect_set(F.struct("item_id", "words", (F.col("place") - F.col("item_place"))
                                        .cast("int").alias("shift"))).alias("maybe"))
            .withColumn("said", _words(_lowered(F.col("text")))))

    def starts(item: Column, said: Column) -> Column:
        """Where passages of the item begin in the document, given how far it is shifted."""
        width = F.least(F.lit(PASSAGE), F.size(item["words"]))
        low = F.greatest(F.lit(0), -item["shift"])
        high = F.least(F.size(item["words"]), F.size(said) - item["shift"]) - width
        at = F.filter(F.sequence(low, F.greatest(low, high)), lambda i: (i <= high) & (
            F.slice(item["words"], i + 1, width) == F.slice(said, i + item["shift"] + 1, width)))
        return F.flatten(F.transform(at, lambda i: F.sequence(
            i + item["shift"], i + item["shift"] + width - 1)))

    found = _let(F.col("said"), lambda said: F.transform("maybe", lambda item: F.struct(
        item["item_id"].cast("string").alias("item_id"), F.array_distinct(starts(item, said)).alias("hit"))))
    return (held.select("doc_id", "text_key", F.filter(found, lambda f: F.size(f["hit"]) > 0).alias("found"))
            .where("size(found) > 0")
            .select("doc_id", "text_key", F.size(F.array_distinct(F.flatten("found.hit"))).cast("long").alias("n_hit"),
                    F.array_sort(F.array_distinct(F.array_compact("found.item_id"))).alias("items")))


def judge(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Every document's ``n_words``, ``n_hit``, ``items`` and whether it is ``contaminated``: at least
    a twentieth of its words, and one at least, lie in benchmark passages."""
    hits = find_passages(docs, items).alias("h")
    every = docs.select("doc_id", F.xxhash64("text").alias("text_key"),
                        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"))
    same = F.col("d.doc_id").eqNullSafe(F.col("h.doc_id")) & (F.col("d.text_key") == F.col("h.text_key"))
    n_hit = F.coalesce("h.n_hit", F.lit(0).cast("long"))
    return every.alias("d").join(hits, same, "left").select(
        "d.doc_id", "d.text_key", "d.n_words", n_hit.alias("n_hit"),
        F.coalesce("h.items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (n_hit * 20 >= F.col("d.n_words"))).alias("contaminated"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents without those that are contaminated, with their columns unchanged."""
    bad = cut_lineage(judge(docs, items).where("contaminated").select("doc_id", "text_key").distinct())
    same = (F.col("d.doc_id").eqNullSafe(F.col("b.doc_id"))
            & (F.xxhash64("d.text") == F.col("b.text_key")))
    return docs.alias("d").join(checked_broadcast(bad).alias("b"), same, "left_anti")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each row of ``documents`` lies in passages of ``benchmark``, and of which items."""
    found = judge(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
