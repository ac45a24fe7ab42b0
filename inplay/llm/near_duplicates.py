"""N-gram Jaccard join by chosen paths.

Texts are sets of word shingles. Each run splits all sets on a token sampled from each, the shingle
that one random order puts first; similar sets mostly choose the same one. Buckets that stay large
are split again on the next token, small ones are compared pair by pair on their whole sets. Runs
repeat with new orders until a pair at the threshold has met in one of them with the target recall."""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inplay.llm.words import mix, sequence_hashes, shingle_hashes, small_slices, word_hashes
from inplay.operators.joins import checked_broadcast
from inplay.session import cut_lineage
from inplay.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WIDTH = 5
DEPTH = 3
SMALL = 64
BLOCK = 256
BATCH_ROWS = 2_000


def runs_for(threshold: float, recall: float, depth: int = DEPTH) -> int:
    """Runs after which a pair at the threshold has met with the given probability, even where every
    bucket is split ``depth`` times."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold**depth))


def _signed(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64)


def _sampler(tokens: int):
    """For ``mapInArrow``: a hash of the text's words and, unless it has none, its sampled tokens."""
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = mix(np.arange(1, 2 * tokens + 1, dtype=np.uint64))
        for batch in batches:
            for at, texts in small_slices(batch.column("text")):
                words, first = word_hashes(texts)
                shingles, bounds = shingle_hashes(words, first, WIDTH)
                some = bounds[:-1] < bounds[1:]
                chosen = np.zeros((int(some.sum()), tokens), np.uint64)
                for k in range(tokens if some.any() else 0):
                    order = shingles * (seeds[2 * k] | np.uint64(1)) + seeds[2 * k + 1]
                    chosen[:, k] = np.minimum.reduceat(order ^ (order >> np.uint64(32)), bounds[:-1][some])
                ends = np.concatenate([[0], np.cumsum(some * tokens)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(_signed(chosen.ravel())),
                                                 mask=pa.array(~some))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(texts)),
                     pa.array(_signed(sequence_hashes(words, first))), lists],
                    ["doc_id", "text_key", "tokens"])
    return sample


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, texts in small_slices(batch.column("text")):
            shingles, bounds = shingle_hashes(*word_hashes(texts), WIDTH)
            sets = [np.unique(shingles[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c).slice(at, len(texts)) for c in ("text_id", "copies", "paths")],
                 pa.array(sets, pa.binary())], ["text_id", "copies", "paths", "shingles"])


def _buckets(texts: DataFrame, runs: int) -> DataFrame:
    """Split the texts recursively: (text_id, run, bucket, n) for buckets of two texts or more."""
    width = DEPTH
    open_ = texts.where("tokens is not null").select(
        "text_id", F.explode(F.sequence(F.lit(0), F.lit(runs - 1))).alias("run"), "tokens").select(
        "text_id", "run", F.slice("tokens", F.col("run") * width + 1, width).alias("path"))
    open_ = open_.withColumn("bucket", F.xxhash64("run", F.col("path")[0]))
    settled = []
    for level in range(1, DEPTH + 1):
        sizes = open_.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
        shared = cut_lineage(open_.join(sizes, "bucket"))
        last = level == DEPTH
        settled.append((shared if last else shared.where(F.col("n") <= SMALL))
                       .select("text_id", "run", "bucket", "n"))
        if not last:
            open_ = (shared.where(F.col("n") > SMALL).drop("n")
                     .withColumn("bucket", F.xxhash64("bucket", F.col("path")[level])))
    return settled[0].unionByName(settled[1]).unionByName(settled[2])


def _shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two sets share, in blocks of the shingles that occur more than once."""
    flat = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, code, times = np.unique(flat, return_inverse=True, return_counts=True)
    common = np.cumsum(times > 1) - 1
    keep = times[code] > 1
    owner, code = owner[keep], common[code[keep]]
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(code[-1]) + 1 if len(code) else 0, 4096):
        a, b = np.searchsorted(code, [low, low + 4096])
        has = np.zeros((len(sets), 4096), np.float32)
        has[owner[a:b], code[a:b] - low] = 1
        total += has @ has.T
    return total


def _comparer(threshold: float):
    """For ``applyInPandas``: compare the texts of each tile; one row per linked text and tile."""
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for (run, _, low, high), at in rows.groupby(["run", "bucket", "low", "high"]).indices.items():
            tile = rows.iloc[at].drop_duplicates("text_id")  # rows may repeat
            if len(tile) < 2:
                continue
            sets = [np.frombuffer(s, np.uint64) for s in tile["shingles"]]
            size = np.array([len(s) for s in sets], np.float32)
            both = _shared_counts(sets)
            linked = both >= threshold * (size[:, None] + size[None, :] - both) - 1e-3
            np.fill_diagonal(linked, False)
            part = tile["part"].to_numpy()
            if low != high:
                linked &= part[:, None] != part[None, :]
            paths = np.array(tile["paths"].tolist(), np.int64)
            for before in range(run):  # a pair counts in the first run in which it meets
                same = paths[:, before]
                linked &= (same[:, None] != same[None, :]) | (same[:, None] == 0)
            if not linked.any():
                continue
            ids = tile["text_id"].to_numpy(np.int64)
            hub = ids.copy()
            while True:
                least = np.minimum(hub, np.where(linked, hub[None, :], np.iinfo(np.int64).max).min(axis=1))
                if (least == hub).all():
                    break
                hub = least
            some = linked.any(axis=1)
            out.append(pd.DataFrame({"text_id": ids, "hub": hub,
                                     "links": linked @ tile["copies"].to_numpy(np.int64)})[some])
        return pd.concat(out) if out else pd.DataFrame({"text_id": [], "hub": [], "links": []}, dtype="int64")
    return compare


def _components(members: DataFrame) -> DataFrame:
    """The smallest text_id that each text reaches through common hubs, as ``class_id``."""
    labels = cut_lineage(members.groupBy("text_id").agg(F.min("hub").alias("class_id")))
    total = F.sum(F.col("class_id").cast("decimal(38,0)"))
    before = labels.agg(total).first()[0]
    while before is not None:
        hubs = members.join(labels, "text_id").groupBy("hub").agg(F.min("class_id").alias("class_id"))
        labels = cut_lineage(members.join(hubs, "hub").groupBy("text_id").agg(
            F.min("class_id").alias("class_id")))
        now = labels.agg(total).first()[0]
        if now == before:
            break
        before = now
    return labels


def similar_documents(docs: DataFrame, threshold: float = 0.8, recall: float = 0.99) -> DataFrame:
    """Group documents by Jaccard similarity of their sets of five-word shingles.

    Returns ``doc_id``, ``class_id`` (the smallest doc_id that similar documents connect it to) and
    ``n_links`` (the other documents at the threshold or above, copies included). Words are runs
    between white space, in lower case. Texts with equal words are copies; a text of fewer than five
    words is one shingle. Texts without words, null ones included, are copies of each other and
    similar to nothing else. Rows with a null doc_id take no part; repeated rows are copies. Every candidate pair is compared
    on its whole sets; ``recall`` is the least chance that a pair at the threshold becomes one."""
    runs = runs_for(threshold, recall)
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sampled = cut_lineage(docs.mapInArrow(
        _sampler(runs * DEPTH), "doc_id long, text_key long, tokens array<long>"))
    texts = cut_lineage(sampled.groupBy("text_key").agg(
        F.min("doc_id").alias("text_id"), F.count("*").alias("copies"), F.any_value("tokens").alias("tokens")))
    buckets = cut_lineage(_buckets(texts, runs))
    met = F.map_from_entries(F.collect_list(F.struct("run", "bucket")))
    paths = F.transform(F.sequence(F.lit(0), F.lit(runs - 1)), lambda r: F.coalesce(F.col("met")[r], F.lit(0)))
    compared = (buckets.groupBy("text_id").agg(met.alias("met"))
                .join(texts.select("text_id", "copies"), "text_id")
                .select("text_id", "copies", paths.cast("array<long>").alias("paths")))
    sets = docs.join(
        compared, F.col("doc_id") == F.col("text_id")).select("text_id", "copies", "paths", "text").mapInArrow(
        _shingle_sets, "text_id long, copies long, paths array<long>, shingles binary")
    parts = F.ceil(F.col("n") / BLOCK)
    n_rows = buckets.agg(F.sum(parts)).first()[0] or 0
    tiles = (buckets.withColumn("part", F.pmod(F.xxhash64("text_id"), parts))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
             .select("text_id", "run", "bucket", "part", F.least("part", "other").alias("low"),
                     F.greatest("part", "other").alias("high")))
    batch = F.pmod(F.xxhash64("bucket", "low", "high"), F.lit(n_rows // BATCH_ROWS + 1))
    members = cut_lineage(tiles.join(sets, "text_id").groupBy(batch.alias("batch")).applyInPandas(
        _comparer(threshold), "text_id long, hub long, links long"))
    linked = _components(members).join(members.groupBy("text_id").agg(F.sum("links").alias("links")), "text_id")
    known = texts.select("text_key", "text_id", "copies").join(linked, "text_id", "left").select(
        "text_key", F.coalesce("class_id", "text_id").alias("class_id"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return sampled.select("doc_id", "text_key").join(known, "text_key").select("doc_id", "class_id", "n_links")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each group of similar ones, the one with the smallest doc_id, as it came."""
    spare = cut_lineage(similar_documents(docs).where("doc_id != class_id").select("doc_id"))
    return docs.join(checked_broadcast(spare), "doc_id", "left_anti").select(*[f"`{c}`" for c in docs.columns])


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of similar texts that each row of ``documents`` belongs to, and its links."""
    return similar_documents(read_table(spark, folder, "documents"))
