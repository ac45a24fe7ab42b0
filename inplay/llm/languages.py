"""Language identification of whole texts, span by span.

The letters' script narrows the languages that a word may belong to. Each word is scored for those by
runs of its letters, and the best path through the words of a text, where every change of language
costs a penalty, cuts the text into spans of one language each."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inplay.llm import words
from inplay.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Where writing systems begin in Unicode. A word never runs over such a border.
SCRIPTS = {
    "Latin": 0x0000, "Greek": 0x0370, "Cyrillic": 0x0400, "Armenian": 0x0530, "Hebrew": 0x0590,
    "Arabic": 0x0600, "Syriac": 0x0700, "Arabic supplement": 0x0750, "Thaana": 0x0780, "Devanagari": 0x0900,
    "Bengali": 0x0980, "Gurmukhi": 0x0A00, "Gujarati": 0x0A80, "Oriya": 0x0B00, "Tamil": 0x0B80,
    "Telugu": 0x0C00, "Kannada": 0x0C80, "Malayalam": 0x0D00, "Sinhala": 0x0D80, "Thai": 0x0E00,
    "Lao": 0x0E80, "Tibetan": 0x0F00, "Myanmar": 0x1000, "Georgian": 0x10A0, "Hangul letters": 0x1100,
    "Ethiopic": 0x1200, "Cherokee": 0x13A0, "Other syllabic": 0x1400, "Khmer": 0x1780, "Mongolian": 0x1800,
    "Latin additional": 0x1E00, "Greek extended": 0x1F00, "Symbols": 0x2000, "Kana": 0x3040,
    "Han": 0x3400, "Hangul": 0xAC00, "Compatibility": 0xD7B0, "Supplementary": 0x10000,
}
STARTS = np.array(list(SCRIPTS.values()), np.uint32)
ORDERS = (2, 3, 4)  # lengths of the runs of letters that are counted
BUCKETS = 1 << 16   # the runs are hashed into so many counters for each language
MOST_LANGUAGES = 1000
# A language is a candidate for a script that holds at least this share of its letters.
SCRIPT_SHARE = 0.01
PENALTY = 12.0      # what a change of language costs, in units of log probability
PIECE = 256         # words of a text that are decoded as one piece
UNKNOWN = "und"


@cache
def _kinds() -> np.ndarray:
    """Of each code point: 1 for a letter, 2 for a mark that belongs to the letter before it, else 0."""
    kinds = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        category = unicodedata.category(chr(code))
        if category[0] in "LM":
            kinds[code] = 1 if category[0] == "L" else 2
    return kinds


def _letters(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Lower-cased code points, where each text begins in them, and the words' first and last places."""
    # A space closes each text, so that no word runs into the next text.
    lowered = pc.utf8_lower(pc.fill_null(texts, "").cast(pa.large_string()))
    plain = pc.binary_join_element_wise(lowered, *[pa.scalar(t, pa.large_string()) for t in ("", " ")])
    bounds = np.concatenate([[0], np.cumsum(np.asarray(pc.utf8_length(plain), dtype=np.int64))])
    _, offsets, data = plain.buffers()
    ends = np.frombuffer(offsets, np.int64)[plain.offset : plain.offset + len(plain) + 1]
    codes = np.frombuffer(bytes(memoryview(data)[ends[0] : ends[-1]]).decode("utf-8").encode("utf-32-le"), np.uint32)
    kinds = _kinds()[codes]
    script = np.searchsorted(STARTS, codes, side="right").astype(np.int8)
    inside = kinds > 0
    goes_on = inside[1:] & inside[:-1] & ((kinds[1:] == 2) | (script[1:] == script[:-1]))
    first = np.flatnonzero(inside & ~np.concatenate([[False], goes_on]))
    last = np.flatnonzero(inside & ~np.concatenate([goes_on, [False]]))
    letter = kinds[first] == 1  # a mark without a letter is no word
    return codes, bounds, first[letter], last[letter], script[first[letter]].astype(np.int64) - 1


def _runs(codes: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Counter numbers of all runs of letters, word by word, and where each word's runs begin.

    Every letter ends one run of each length; letters before the word count as blank. One more run is
    the end of the word."""
    lengths = last - first + 1
    begins = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    turn = np.arange(int(lengths.sum())) - np.repeat(begins, lengths)
    place = turn + np.repeat(first, lengths)
    width = len(ORDERS)
    out = np.empty(len(place) * width + len(first), np.int64)
    word = np.repeat(np.arange(len(first)), lengths)
    at = (place - np.repeat(first, lengths) + begins[word]) * width + word
    total, tail = np.zeros(len(place), np.uint64), np.zeros(len(first), np.uint64)
    for k in range(max(ORDERS)):
        letter = np.where(turn >= k, codes[place - np.minimum(turn, k)].astype(np.uint64) + np.uint64(1), np.uint64(0))
        total = total * words.BYTE_BASE + letter
        if k + 1 in ORDERS:
            out[at + ORDERS.index(k + 1)] = words.mix(total + np.uint64(k)) % np.uint64(BUCKETS)
        if k == 2:
            tail = words.mix(total[begins + lengths - 1] + np.uint64(7)) % np.uint64(BUCKETS)
    out[(begins + lengths) * width + np.arange(len(first))] = tail
    return out, begins * width + np.arange(len(first))


def _blocks(first: np.ndarray, last: np.ndarray, most: int = 1 << 20) -> Iterator[slice]:
    """Consecutive words of about ``most`` letters in all, so that working arrays stay small."""
    ends = np.cumsum(last - first + 1)
    at = 0
    while at < len(first):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + most, side="right")))
        yield slice(at, to)
        at = to


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of runs, and of words by script (numbered from BUCKETS), for each language of a partition."""
    counts: dict[str, np.ndarray] = {}
    size = BUCKETS + len(STARTS)
    for batch in batches:
        for at, texts in words.small_slices(batch.column("text"), 1 << 20):
            names = batch.column("lang").slice(at, len(texts)).dictionary_encode()
            codes, bounds, first, last, script = _letters(texts)
            lang = np.asarray(names.indices)[np.searchsorted(bounds, first, side="right") - 1]
            for i, name in enumerate(names.dictionary.to_pylist()):
                total = counts.setdefault(name, np.zeros(size, np.int64))
                mine = np.flatnonzero(lang == i)
                total += np.bincount(script[mine] + BUCKETS, minlength=size)
                for block in _blocks(first[mine], last[mine]):
                    total += np.bincount(_runs(codes, first[mine][block], last[mine][block])[0], minlength=size)
    for name, total in counts.items():
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"lang": [name] * len(slots), "slot": slots, "n": total[slots]})


def _best_path(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """The language of each word on the best path through its text, where a change costs ``penalty``.

    ``scores`` has a row for each word; text i has the words ``first[i]:first[i + 1]``. Texts are cut
    into pieces and all pieces are worked on together, word by word: first the best way through a
    piece from any language to any other, then the way through the pieces of a text, and last the way
    inside each piece. So a long text takes no more steps than a short one, but for its pieces."""
    n_langs = scores.shape[1]
    pieces = -(-np.diff(first) // PIECE)
    text = np.repeat(np.arange(len(pieces)), pieces)
    head = np.concatenate([[0], np.cumsum(pieces)])
    start = first[text] + (np.arange(len(text)) - head[text]) * PIECE
    length = np.minimum(first[text + 1] - start, PIECE)

    def step(value: np.ndarray) -> np.ndarray:
        return np.maximum(value, value.max(axis=-1, keepdims=True) - penalty)

    order = np.argsort(-length, kind="stable")
    longer = np.searchsorted(-length[order], -np.arange(PIECE), side="left")  # pieces with more than t words
    through = np.where(np.eye(n_langs, dtype=bool), 0.0, -np.inf)[None].repeat(len(order), axis=0)
    for t in range(int(length.max(initial=0))):
        now = order[: longer[t]]
        through[now] = step(through[now]) + scores[start[now] + t][:, None, :]

    value = np.zeros((len(pieces), n_langs))
    came = np.zeros((len(text), n_langs), np.int64)
    for t in range(int(pieces.max(initial=0))):
        on = np.flatnonzero(pieces > t)
        ways = value[on][:, :, None] + through[head[on] + t]
        came[head[on] + t], value[on] = ways.argmax(axis=1), ways.max(axis=1)
    leaves = np.zeros(len(text), np.int64)
    enters = np.zeros(len(text), np.int64)
    end = value.argmax(axis=1)
    for t in reversed(range(int(pieces.max(initial=0)))):
        on = np.flatnonzero(pieces > t)
        leaves[head[on] + t] = end[on]
        enters[head[on] + t] = end[on] = came[head[on] + t, end[on]]

    labels = np.zeros(len(scores), np.int64)
    stays = np.zeros(scores.shape, bool)
    best = np.zeros(len(scores), np.int64)
    value = np.where(np.arange(n_langs) == enters[:, None], 0.0, -np.inf)
    for t in range(int(length.max(initial=0))):
        now = order[: longer[t]]
        word = start[now] + t
        stays[word] = value[now] >= value[now].max(axis=1, keepdims=True) - penalty
        best[word] = value[now].argmax(axis=1)
        value[now] = step(value[now]) + scores[word]
    for t in reversed(range(int(length.max(initial=0)))):
        now = order[: longer[t]]
        word = start[now] + t
        labels[word] = leaves[now]
        leaves[now] = np.where(stays[word, leaves[now]], leaves[now], best[word])
    return labels


def language_counts(docs: DataFrame) -> pd.DataFrame:
    """What a labeller needs of labelled texts: for each ``lang``, counts ``n`` of runs of letters and of
    words by script. Rows without text or ``lang`` teach nothing.

    The result has at most ``BUCKETS`` rows for a language, whatever the number of texts, and fails for
    more than ``MOST_LANGUAGES`` languages, as then ``lang`` holds something else."""
    labelled = docs.filter("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    counts = labelled.mapInArrow(_count, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n"))
    if docs.select("lang").distinct().limit(MOST_LANGUAGES + 2).count() > MOST_LANGUAGES + 1:
        raise ValueError(f"lang has more than {MOST_LANGUAGES} values")
    return counts.toPandas()


def language_labeller(counts: pd.DataFrame, penalty: float = PENALTY):
    """A column function that labels texts: ``lang``, the language of most letters; ``share``, their part
    of all letters; and ``spans``, each with ``lang`` and its first and last word's ``start`` and ``end``
    in code points, end exclusive.

    Ties go to the first language in order. Texts that are null or have no letter are ``und``, with share
    0 and no spans, and so is every text if nothing was learned."""
    langs = sorted(counts["lang"].unique())
    table = np.zeros((BUCKETS + len(STARTS), max(len(langs), 1)))
    table[counts["slot"], np.searchsorted(langs, counts["lang"])] = counts["n"]
    runs, letters = table[:BUCKETS], table[BUCKETS:]
    chance = np.log((runs + 0.1) / (runs.sum(axis=0) + 0.1 * BUCKETS)).astype(np.float32) / len(ORDERS)
    fits = letters >= SCRIPT_SHARE * np.maximum(letters.sum(axis=0), 1)
    barred = np.where(fits | ~fits.any(axis=1, keepdims=True), 0.0, -1e6)

    @F.pandas_udf("lang string, share double, spans array<struct<lang: string, start: long, end: long>>")
    def label(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for _, texts in words.small_slices(pa.array(batch, pa.string()), 1 << 20):
                codes, bounds, first, last, script = _letters(texts)
                scores = barred[script]
                for block in _blocks(first, last):
                    slots, begins = _runs(codes, first[block], last[block])
                    scores[block] += np.add.reduceat(chance[slots], begins, axis=0)
                heads = np.searchsorted(first, bounds)
                path = _best_path(scores, heads, penalty)
                size = last - first + 1
                for i in range(len(texts)):
                    mine = slice(heads[i], heads[i + 1])
                    if not langs or heads[i] == heads[i + 1]:
                        rows.append((UNKNOWN, 0.0, []))
                        continue
                    weight = np.bincount(path[mine], size[mine], len(langs))
                    turns = np.flatnonzero(np.diff(path[mine], prepend=-1))
                    ends = np.append(turns[1:], heads[i + 1] - heads[i]) - 1
                    rows.append((langs[weight.argmax()], weight.max() / weight.sum(), [
                        {"lang": langs[path[heads[i] + a]], "start": int(first[heads[i] + a] - bounds[i]),
                         "end": int(last[heads[i] + b] - bounds[i]) + 1} for a, b in zip(turns, ends)]))
            yield pd.DataFrame(rows, columns=["lang", "share", "spans"])

    return label


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every text of ``documents``, learned from four fifths of those with a ``lang``.

    ``held_out`` rows, chosen by a checksum of ``doc_id``, teach nothing, so the labels that they carry
    show how good the predictions are. ``score`` is the part of the letters that are in that language."""
    docs = read_table(spark, folder, "documents")
    held_out: Column = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    label = language_labeller(language_counts(docs.filter(~held_out)))
    found = docs.select("doc_id", held_out.alias("held_out"), label("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.share").alias("score"))
