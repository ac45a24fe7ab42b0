"""Spelling variants: words that one edit turns into each other, and the common form of each rare one.

Every word, closed by a terminator, is written in all its rotations and these are sorted. The rotation
that begins behind a character ends with that character, so words that differ only there share all but
the last character of a rotation, and a word that lacks it is that shared part itself. One scan of the
groups thus meets each pair of neighbours once; a group has at most one member for each letter of the
alphabet, however large the vocabulary."""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inplay.session import cut_lineage
from inplay.sources.tables import read_table

TERMINATOR = "\0"  # sorts before every letter and occurs in no word
WORD = r"[A-Za-zÀ-ÿ]+"


def _rotations(words: DataFrame) -> DataFrame:
    """``key`` and ``edited`` of each word's rotations: all behind a character and up to it, and the
    character; and the whole word, with none edited.

    ``once`` tells the first of several equal characters in a row: dropping any of them gives the same
    word, which must count only once."""
    word, at = F.col("word"), F.sequence(F.lit(1), F.char_length("word"))

    def turned(before: Column, after: Column) -> Column:
        return F.concat(F.substring(word, after, F.char_length(word)), F.lit(TERMINATOR),
                        F.substring(word, F.lit(1), before))

    def skipping(i: Column) -> Column:
        letter = F.substring(word, i, F.lit(1))
        repeated = (i > 1) & (letter == F.substring(word, i - 1, F.lit(1)))
        return F.struct(turned(i - 1, i + 1).alias("key"), letter.alias("edited"), (~repeated).alias("once"))

    def whole(i: Column) -> Column:
        return F.struct(turned(i - 1, i).alias("key"), F.lit("").alias("edited"), F.lit(True).alias("once"))

    ends = F.array(whole(F.char_length("word") + 1))
    return words.select("n", F.inline(F.concat(F.transform(at, skipping), F.transform(at, whole), ends)))


def near_words(words: DataFrame) -> DataFrame:
    """For each ``word`` with neighbours their number ``n_near`` and the most frequent one, ``nearest``.

    ``words`` holds distinct words and how often each occurs, ``n``. Neighbours differ by exactly one
    inserted, deleted or replaced code point; of equally frequent ones the first in code-point order is
    the nearest, a struct of ``n`` and ``word``. Null and empty words have no neighbours."""
    rotations = _rotations(words.filter("word != ''"))
    shared = rotations.withColumn("members", F.count("*").over(Window.partitionBy("key"))).filter("members > 1")
    word = F.concat(F.substring_index("key", TERMINATOR, -1), "edited", F.substring_index("key", TERMINATOR, 1))
    groups = shared.groupBy("key").agg(F.array_sort(F.collect_list(
        F.struct((-F.col("n")).alias("rank"), word.alias("word"), "edited", "once"))).alias("members"))

    def beside(m: Column) -> Column:
        others = F.filter("members", lambda o: (o["word"] != m["word"]) & (
            ((o["edited"] != "") & (m["edited"] != "")) | (o["once"] & m["once"])))
        return F.struct(m["word"].alias("word"), F.size(others).alias("near"), F.get(others, F.lit(0)).alias("best"))

    found = groups.select(F.inline(F.transform("members", beside))).filter("near > 0")
    return found.groupBy("word").agg(
        F.sum("near").alias("n_near"), F.min(F.struct("best.rank", "best.word")).alias("best")).select(
        "word", "n_near", F.struct((-F.col("best.rank")).alias("n"), F.col("best.word").alias("word")).alias("nearest"))


def spelling_forms(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Each word with its common ``form``: the nearest neighbour, if it is ``ratio`` times as frequent.

    ``words`` holds distinct words and their counts ``n``. ``root`` is where following the forms ends, the
    word itself if it has none; ``n_near`` is its number of neighbours and ``form_n`` the form's count."""
    near = near_words(words).select(F.col("word").alias("near_word"), "n_near", "nearest")
    known = F.col("nearest.n") >= ratio * F.col("n")
    forms = cut_lineage(words.join(near, F.col("word") == F.col("near_word"), "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(known, F.col("nearest.word")).alias("form"), F.when(known, F.col("nearest.n")).alias("form_n")))

    # Each step multiplies the count, so chains are short; every round doubles the steps that are done.
    links = forms.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    most = words.agg(F.max("n")).first()[0] or 1
    for _ in range(math.ceil(math.log2(math.log(most, ratio) + 1))):
        further = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        links = cut_lineage(links.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root")))
    return forms.join(links, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _lowered(word: Column) -> Column:
    """With A-Z lowered and accented capitals left as they are."""
    return F.when(word.rlike("[À-Þ]"), F.translate(word, string.ascii_uppercase, string.ascii_lowercase)) \
        .otherwise(F.lower(word))


def document_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among the words of ``documents`` that have 7 letters and occur twice at least.

    One occurrence in 31, chosen by checksum, has lost a letter, as if by a typing error; so the forms of
    the damaged words are known. Null texts have no words."""
    runs = read_table(spark, folder, "documents").select(
        "doc_id", F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("run"))
    run = _lowered(F.col("run"))
    hashed = runs.select(run.alias("run"), F.crc32(F.concat(F.col("doc_id").cast("string"), F.lit(":"), run)).alias("h"))
    lost = (F.col("h") % F.char_length("run")).cast("int")
    damaged = F.concat(F.substring("run", F.lit(1), lost), F.substring("run", lost + 2, F.char_length("run")))
    words = hashed.select(F.when(F.col("h") % 31 == 0, damaged).otherwise(F.col("run")).alias("word"))
    counted = words.filter(F.char_length("word") >= 7).groupBy("word").agg(F.count("*").alias("n")).filter("n > 1")
    return spelling_forms(cut_lineage(counted))
