"""Language-model scores by online logistic mixing of hashed contexts.

A text is coded as 5-bit symbols, bit by bit. Three predictors, for the last two, three and four
symbols, know from all training documents how often each bit was set after their context. A logistic
mixer combines them; whether the longest context was ever seen gates its weights. It begins with those that
suit all training documents best and learns on as it reads: after every block of symbols the weights follow
the errors made there.

Whole words are predicted from the word before. How often each pair of words occurred in training is a
table that grows with the corpus; each text is joined with the counts that it needs. The mixer's
probability of a word stands in for ``STRENGTH`` more occurrences of the word before. The product over
all words is the text's probability. Beside it stands the score of a smoothed word-frequency model."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inplay.llm.words import BYTE_BASE, WORD_BASE, lowered, mix, powers, small_slices, word_hashes
from inplay.session import cut_lineage
from inplay.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Bytes with a symbol of their own; any other byte is the escape symbol and two more. Zero ends a text.
COMMON = b" etaoinsrhdlucmfpgwybvkxjqz.,\n\xc3"[:31]
ESCAPE = 31
TABLE = (1 << 15, 1 << 20, 1 << 22)
STARTS = (0, 1 << 15, (1 << 15) + (1 << 20))
SEGMENT, BLOCK, BITS = 512, 32, 5
RATE = 0.001
HOT_WORDS = 500_000
STRENGTH = 4.0
# What ends a word in a pair; it belongs to the word, so that no word begins another.
ENDS = np.isin(np.arange(256), list(b"\0\t\n\r "))


def _raw(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, A-Z lowered and with a zero after each, and where each text's begin."""
    plain = pc.fill_null(texts, "").cast(pa.large_string())
    joined = pc.binary_join_element_wise(plain.cast(pa.large_binary()), pa.scalar(b"\0", pa.large_binary()),
                                         pa.scalar(b"", pa.large_binary()))
    _, offsets, data = joined.buffers()
    bounds = np.frombuffer(offsets, np.int64)[joined.offset : joined.offset + len(joined) + 1]
    return lowered(np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]), bounds - bounds[0]


def _coded(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of the bytes, and where each byte's begin."""
    code = np.full(256, ESCAPE, np.uint8)
    code[np.frombuffer(COMMON, np.uint8)] = np.arange(len(COMMON))
    first = code[raw]
    at = np.concatenate([[0], np.cumsum(np.where(first == ESCAPE, 3, 1))])
    out = np.empty(at[-1], np.uint8)
    out[at[:-1]] = first
    rare = np.flatnonzero(first == ESCAPE)
    out[at[rare] + 1], out[at[rare] + 2] = raw[rare] >> 5, raw[rare] & 31
    return out, at


def _symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of all texts, and where each text's begin."""
    raw, bounds = _raw(texts)
    symbols, at = _coded(raw)
    return symbols, at[bounds]


def _pairs(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word: where it begins, the key of the word before (even), and that of both (odd)."""
    starts = np.concatenate([[0], np.flatnonzero(ENDS[raw]) + 1])[:-1]
    if not len(starts):
        return starts, starts, starts
    lengths = np.diff(np.append(starts, len(raw)))
    place = np.arange(len(raw)) - np.repeat(starts, lengths)
    words = mix(np.add.reduceat((raw + np.uint64(1)) * powers(BYTE_BASE, int(lengths.max()))[place], starts))
    before = np.concatenate([np.zeros(1, np.uint64), words[:-1]])
    before[np.searchsorted(starts, bounds[:-1])] = 0
    one = np.uint64(1)
    return starts, (mix(before + one) & ~one).view(np.int64), (mix(before * WORD_BASE + words) | one).view(np.int64)


def _contexts(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The four symbols before each one, 5 bits each, the last lowest; zeros before a text begins."""
    place = np.arange(len(symbols)) - np.repeat(first[:-1], np.diff(first))
    context = np.zeros(len(symbols), np.int64)
    for back in range(1, 5):
        context[back:] |= np.where(place[back:] >= back, symbols[:-back].astype(np.int64) << (BITS * (back - 1)), 0)
    return context


def _slots(context: np.ndarray) -> list[np.ndarray]:
    """Where each predictor keeps what it knows of a context."""
    hashed = ((context * 2654435761) & 0xFFFFFFFF) >> 15
    return [STARTS[0] + ((context & 0x3FF) << BITS), STARTS[1] + ((context & 0x7FFF) << BITS),
            STARTS[2] + (hashed << BITS)]


def _paths(symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each bit of the symbols: the bits before it, behind a leading one, and the bit."""
    for depth in range(BITS):
        yield (1 << depth) | (symbols >> (BITS - depth)), (symbols >> (BITS - 1 - depth)) & 1


def bit_counts(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often a bit was set and unset, for every context slot, from counts of (context, symbol)."""
    size = sum(TABLE)
    ones, zeros = np.zeros(size), np.zeros(size)
    symbols = grams & ESCAPE
    for slot in _slots(grams >> BITS):
        for node, bit in _paths(symbols):
            np.add.at(zeros, slot + node, counts * (1 - bit))
            np.add.at(ones, slot + node, counts * bit)
    return ones, zeros


def log_odds(ones: np.ndarray, zeros: np.ndarray) -> np.ndarray:
    """Log odds that a bit is set."""
    return np.log((ones + 0.4) / (zeros + 0.4)).astype(np.float32)


def _gated(short: np.ndarray, middle: np.ndarray, long: np.ndarray) -> list[np.ndarray]:
    """What the mixer weighs: the shorter contexts count apart where the longest was never seen."""
    seen = long != 0
    return [short * ~seen, middle * ~seen, short * seen, middle * seen, long]


def first_weights(grams: np.ndarray, counts: np.ndarray, ones: np.ndarray, zeros: np.ndarray) -> np.ndarray:
    """The weights that code all training texts best if they never change.

    Equal symbols after equal contexts cost the same, so their counts stand for the texts. Each symbol is
    predicted from all the others, as one that is read later would be."""
    start = np.array([0.4, 0.6, 0.1, 0.3, 0.6])
    weights = start
    for _ in range(12):
        slope, bend = start - weights, np.eye(len(start))
        for low in range(0, len(grams), 1 << 18):
            part, n = grams[low : low + (1 << 18)], counts[low : low + (1 << 18)]
            slots = _slots(part >> BITS)
            for node, bit in _paths(part & ESCAPE):
                x = np.stack(_gated(*(log_odds(ones[at + node] - bit, zeros[at + node] - (1 - bit)) for at in slots)))
                chance = 1 / (1 + np.exp(-np.clip(weights @ x, -20, 20)))
                slope = slope + x @ (n * (bit - chance))
                bend = bend + (x * (n * chance * (1 - chance))) @ x.T
        step = np.linalg.solve(bend, slope)
        weights = weights + step / max(1.0, 2 * np.abs(step).max())
        if np.abs(step).max() < 1e-3:
            break
    return weights


def mix_symbols(symbols: np.ndarray, first: np.ndarray, table: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """What each symbol costs, the negative logarithm of its probability.

    Texts are read in segments that all begin with the given weights, so a score depends on nothing
    but its own text."""
    context = _contexts(symbols, first)
    pieces = -(-np.diff(first) // SEGMENT)
    owner = np.repeat(np.arange(len(pieces)), pieces)
    begin = first[owner] + SEGMENT * (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    cost = np.zeros(len(symbols))
    for low in range(0, len(owner), 512):
        some = slice(low, low + 512)
        now = np.tile(weights.astype(np.float32), (len(begin[some]), 1))
        for block in range(0, SEGMENT, BLOCK):
            at = begin[some, None] + block + np.arange(BLOCK)
            there = at < first[owner[some] + 1][:, None]
            live = np.flatnonzero(there[:, 0])
            if not len(live):
                break
            at, there = np.minimum(at[live], len(symbols) - 1), there[live]
            read = symbols[at].astype(np.int64)
            slots = _slots(context[at])
            known = np.empty((3, len(live), BITS * BLOCK), np.float32)
            sign = np.empty((len(live), BITS * BLOCK), np.float32)
            for depth, (node, bit) in enumerate(_paths(read)):
                columns = slice(depth * BLOCK, (depth + 1) * BLOCK)
                for predictor, slot in enumerate(slots):
                    known[predictor, :, columns] = table[slot + node]
                np.multiply(2 * bit - 1, there, out=sign[:, columns], casting="unsafe")
            x = _gated(*known)
            odds = sum(part * now[live, i, None] for i, part in enumerate(x))
            right = 1 / (1 + np.exp(-np.clip(odds * sign, -20, 20)))
            cost[at[there]] = -np.log(right).reshape(len(live), BITS, BLOCK).sum(axis=1)[there]
            error = (1 - right) * sign * np.float32(RATE)
            now[live] += np.stack([np.einsum("ij,ij->i", error, part) for part in x], axis=1)
    return cost


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words (kind 0), of symbols in their context (kind 1) and of pairs of words and their
    first words (kind 2), slice by slice."""
    for batch in batches:
        for _, texts in small_slices(batch.column("text")):
            raw, bounds = _raw(texts)
            symbols, at = _coded(raw)
            grams = (_contexts(symbols, at[bounds]) << BITS) | symbols
            pairs = np.concatenate(_pairs(raw, bounds)[1:])
            for kind, keys in enumerate((word_hashes(texts, True)[0].view(np.int64), grams, pairs)):
                found, n = np.unique(keys, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found), kind, np.int32)), pa.array(found), pa.array(n)], ["kind", "key", "n"])


def _lookup(keys: np.ndarray, hot: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Which keys are among the hot ones, and the counts of those."""
    known, counts = hot
    if not len(known):
        return np.zeros(len(keys), bool), np.zeros(0, np.int64)
    near = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    found = known[near] == keys
    return found, counts[near[found]]


def _score_pairs(texts: pa.Array, held_out: np.ndarray, table: np.ndarray, weights: np.ndarray, hot):
    """Each text's log10 probability as far as the hot pairs tell, and the keys of the others with the
    logarithm of what the mixer's probability counts for. A training text's own pairs are not counted."""
    raw, bounds = _raw(texts)
    symbols, at = _coded(raw)
    cost = mix_symbols(symbols, at[bounds], table, weights)
    starts, before, both = _pairs(raw, bounds)
    chance = -np.add.reduceat(cost, at[starts])
    owner = np.searchsorted(bounds, starts, side="right") - 1
    score = np.bincount(owner, weights=chance, minlength=len(texts))
    order = np.argsort(np.concatenate([owner, owner]), kind="stable")
    owner, keys = np.concatenate([owner, owner])[order], np.concatenate([before, both])[order]
    weight = np.concatenate([np.zeros(len(chance)), chance])[order] + np.log(STRENGTH)
    is_hot, n = _lookup(keys, hot)
    with np.errstate(divide="ignore"):
        gain = np.logaddexp(np.log(n - ~held_out[owner[is_hot]]), weight[is_hot]) - weight[is_hot]
    score += np.bincount(owner[is_hot], weights=np.where(keys[is_hot] & 1, gain, -gain), minlength=len(texts))
    ends = pa.array(np.searchsorted(owner[~is_hot], np.arange(len(texts) + 1)).astype(np.int32))
    return (score / np.log(10), pa.ListArray.from_arrays(ends, pa.array(keys[~is_hot])),
            pa.ListArray.from_arrays(ends, pa.array(weight[~is_hot].astype(np.float32))))


def _scorer(table, hot, hot_pairs, weights: np.ndarray):
    """For ``mapInArrow``: token numbers and scores of each text; words and pairs not among the hot
    ones are handed on in ``rare`` and ``pairs``."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in small_slices(batch.column("text"), 1 << 20):
                words, first = word_hashes(texts, only_ascii=True)
                words = words.view(np.int64)
                owner = np.repeat(np.arange(len(texts)), np.diff(first))
                is_hot, counts = _lookup(words, hot.value)
                logs = np.log10(counts + 1.0)
                rare = np.bincount(owner[~is_hot], minlength=len(texts))
                ends = np.concatenate([[0], np.cumsum(rare)]).astype(np.int32)
                held_out = batch.column("held_out").slice(at, len(texts))
                score, pairs, weight = _score_pairs(texts, held_out.to_numpy(zero_copy_only=False), table.value,
                                                    weights, hot_pairs.value)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(at, len(texts)), held_out,
                    pa.array(np.diff(first) + 1), pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64()),
                    pa.array(np.bincount(owner[is_hot], minlength=len(texts)).astype(np.int64)),
                    pa.array(np.bincount(owner[is_hot], weights=logs, minlength=len(texts)).astype(float)),
                    pa.array(score), pa.ListArray.from_arrays(pa.array(ends), pa.array(words[~is_hot])), pairs, weight,
                ], ["doc_id", "held_out", "n_tokens", "n_bytes", "hot", "hot_log", "score", "rare", "pairs", "weight"])
    return score


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every document, learning from those that are not ``held_out``.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and an end), ``n_known`` (those seen in
    training), ``train_tokens``, ``base_score`` (the word model), ``score`` (the mixer and pairs of words; both log10)
    and ``bits_per_byte``. A null text is an empty one. All counts, and the mixer's first
    weights, come from all training documents. Without any the predictors know nothing and every bit costs
    one bit."""
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = docs.where("not held_out")
    counts = cut_lineage(training.select("text").mapInArrow(_gather, "kind int, key long, n long")
                         .groupBy("kind", "key").agg(F.sum("n").alias("n")))
    grams = counts.where("kind = 1").select("key", "n").toArrow()
    grams = grams["key"].to_numpy(), grams["n"].to_numpy()
    bits = bit_counts(*grams)
    table, weights = log_odds(*bits), first_weights(*grams, *bits)
    words = counts.where("kind = 0").select("key", "n")
    n_words, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    n_docs = training.count()
    total, distinct = n_words + n_docs, distinct + (n_docs > 0)
    pairs = counts.where("kind = 2").select("key", "n")
    hot, hot_pairs = (t.orderBy(F.desc("n"), "key").limit(HOT_WORDS).toArrow().sort_by("key") for t in (words, pairs))
    shared = spark.sparkContext.broadcast(table)
    known, known_pairs = (spark.sparkContext.broadcast((t["key"].to_numpy(), t["n"].to_numpy())) for t in (hot, hot_pairs))
    scored = cut_lineage(
        docs.mapInArrow(
            _scorer(shared, known, known_pairs, weights), "doc_id long, held_out boolean, n_tokens long, n_bytes long, "
            "hot long, hot_log double, score double, rare array<long>, pairs array<long>, weight array<float>")
        .withColumn("row_id", F.monotonically_increasing_id()))
    rest = (scored.select("row_id", F.explode("rare").alias("key")).join(words, "key").groupBy("row_id")
            .agg(F.count("*").alias("found"), F.sum(F.log10(F.col("n") + 1)).alias("log")))
    over = F.log(F.col("n") - F.when(F.col("held_out"), 0).otherwise(1)) - F.col("p.weight")
    gain = F.greatest(over, F.lit(0.0)) + F.log1p(F.exp(-F.abs(over)))
    gains = (scored.select("row_id", "held_out", F.explode(F.arrays_zip("pairs", "weight")).alias("p"))
             .join(pairs, F.col("p.pairs") == F.col("key")).where("held_out or n > 1").groupBy("row_id")
             .agg((F.sum(F.when(F.col("key") % 2 == 0, -gain).otherwise(gain)) / float(np.log(10))).alias("gain")))
    logs = F.col("hot_log") + F.coalesce("log", F.lit(0.0)) + F.lit(float(np.log10(n_docs + 1)))
    return (scored.drop("rare", "pairs", "weight").join(rest, "row_id", "left").join(gains, "row_id", "left")
            .withColumn("score", F.col("score") + F.coalesce("gain", F.lit(0.0)))
            .select("doc_id", "held_out", "n_tokens",
                    (F.col("hot") + F.coalesce("found", F.lit(0)) + int(n_docs > 0)).alias("n_known"),
                    F.lit(total).cast("long").alias("train_tokens"),
                    (logs - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"), "score",
                    (-F.col("score") * float(np.log2(10)) / F.greatest("n_bytes", F.lit(1))).alias("bits_per_byte")))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all ``documents``; a seventh of them, by the checksum of their id, is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(read_table(spark, folder, "documents"), held_out)
