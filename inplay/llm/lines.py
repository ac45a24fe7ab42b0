"""Line deduplication over overlapping windows of three lines.

A line of more than ``MOST_WORDS`` words counts as several pieces: its sentences, short ones together
and long ones in parts, of ``LEAST_WORDS`` to ``MOST_WORDS`` words. So repeated lines of more than twice
``MOST_WORDS`` words are found even if there are only one or two of them. Every three consecutive pieces are hashed. A window that occurs more than once in the whole
corpus stays where it comes first; the pieces that its later occurrences cover, merged, are removed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inplay.operators.joins import checked_broadcast
from inplay.session import cut_lineage
from inplay.sources.tables import read_table

WINDOW = 3
LEAST_WORDS, MOST_WORDS = 8, 16
LONG = rf"^\s*+(?:\S++\s++){{{MOST_WORDS}}}\S"
# Words up to the end of a sentence, with the white space around them. Without a least number of words
# "Mr. J. R." would be three pieces, which repeat without being a passage.
PIECE = (rf"\s*+(?:\S++\s++){{0,{LEAST_WORDS - 1}}}(?:\S++(?<![.!?])\s++){{0,{MOST_WORDS - LEAST_WORDS}}}"
         r"\S++\s*+")


def _pieces(line: Column) -> Column:
    """The pieces of a line, which joined give the line."""
    return F.when(line.rlike(LONG), F.regexp_extract_all(line, F.lit(PIECE), F.lit(0))).otherwise(F.array(line))


def line_windows(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, place, window) for every window of pieces; a shorter text has one window."""
    pieces = F.transform(F.flatten(F.transform(F.split("text", "\n"), _pieces)),
                         lambda piece: F.trim(F.regexp_replace(piece, r"\s+", " ")))
    windows = F.transform(F.array(pieces), lambda held: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(held) - WINDOW, F.lit(0))),
        lambda i: F.struct(i.alias("place"), F.when(
            F.exists(F.slice(held, i + 1, WINDOW), lambda line: line != ""),
            F.xxhash64(F.slice(held, i + 1, WINDOW))).alias("window"))))[0]
    # The key is taken before the windows part ways; else each of them would hash the whole text. An
    # outer explode, as the planner tests the input of an inner one by computing it again.
    return (docs.where("text is not null")
            .select("doc_id", F.xxhash64("text").alias("text_key"), windows.alias("all"))
            .select("doc_id", "text_key", F.explode_outer("all").alias("w"))
            .select("doc_id", "text_key", "w.place", "w.window").where("window is not null"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Remove passages of three pieces or more that occurred before, in order of doc_id and place.

    Returns the rows as ``row``, ``kept_text``, ``n_lines`` and ``n_removed``, the lines of which
    nothing is left. Pieces are compared without outer white space and with inner runs of it as one
    space; windows of blank lines never repeat. A text of one or two pieces is one window. Null texts
    stay null, with no lines. Rows that repeat under one doc_id are one occurrence and keep the same
    lines."""
    windows = cut_lineage(line_windows(docs))
    place = F.struct("doc_id", "text_key", "place")
    firsts = windows.groupBy("window").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last")
    later = (windows.join(firsts.select("window", "first"), "window").where(place != F.col("first"))
             .groupBy("doc_id", "text_key").agg(F.collect_set("place").alias("places")))
    later = cut_lineage(later)
    same = (F.col("row.doc_id").eqNullSafe(F.col("l.doc_id"))) & (F.xxhash64("row.text") == F.col("l.text_key"))
    lines = F.split("row.text", "\n")
    pieces = F.flatten(F.transform(lines, lambda line, i: F.transform(
        _pieces(line), lambda piece: F.struct(i.alias("line"), piece.alias("said")))))
    covered = F.flatten(F.transform("l.places", lambda p: F.sequence(p, p + (WINDOW - 1))))
    left = F.transform(F.array(pieces), lambda held: F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(held) - 1), covered), lambda i: held[i]))[0]
    # A piece that begins another line than the one before it follows a line break.
    text = F.transform(F.array(left), lambda held: F.array_join(F.transform(held, lambda piece, i: F.concat(
        F.when((i > 0) & (piece["line"] != held[F.greatest(i - 1, F.lit(0))]["line"]), "\n").otherwise(""),
        piece["said"])), ""))[0]
    n_lines = F.when(F.col("row.text").isNull(), 0).otherwise(F.size(lines))
    n_left = F.size(F.array_distinct(F.transform(left, lambda piece: piece["line"])))
    return (docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
            .join(checked_broadcast(later).alias("l"), same, "left")
            .select("row", F.when(F.col("l.places").isNull(), F.col("row.text")).otherwise(text).alias("kept_text"),
                    n_lines.cast("long").alias("n_lines"),
                    F.when(F.col("l.places").isNull(), 0).otherwise(n_lines - n_left).cast("long").alias("n_removed")))


def unrepeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The whole text of each row of ``documents`` without the passages that came before."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("row.doc_id", F.col("kept_text").alias("text"), "n_lines", "n_removed")
