"""Exact top-k search by inner product over an impact-ordered index, score at a time.

Components are integers. Each block of vectors is an index whose postings are grouped into segments
by the size of their component, halving from segment to segment. A query adds up the segments from
the largest impact down; what is left of a vector bounds how far its score can still move. It stops
once the bounds prove that only a few vectors can be among the best, and scores those exactly."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inplay.session import cut_lineage
from inplay.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

VECTOR_BLOCK = 8192
QUERY_BLOCK = 512
SEGMENTS = 12


def whole_components(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, parts) with each component x as floor(scale * x). Vectors that are null or hold null
    or non-finite components go; rows repeated under one vec_id count once."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & sound)
            .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("parts"))
            .dropDuplicates(["vec_id"]))


def _matrix(parts: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(parts), width))
    for i, p in enumerate(parts):
        out[i, : len(p)] = p
    return out


def best_in_block(queries: np.ndarray, vectors: np.ndarray, own: np.ndarray, k: int) -> list[np.ndarray]:
    """For each query the vectors that can be among its k best, ties included; ``own`` marks vectors
    that are no candidates."""
    size = np.abs(vectors)
    score = np.where(own, -np.inf, 0.0)
    length = np.linalg.norm(queries, axis=1)[:, None] * (1 + 1e-9)
    k = min(k, vectors.shape[0])
    top = size.max(initial=0)
    possible = ~own
    for step in range(1, SEGMENTS + 1):
        floor = top / 2**step if step < SEGMENTS else -1
        segment = (size > floor) & (size <= top / 2 ** (step - 1))
        if segment.any():
            score += queries @ np.where(segment, vectors, 0).T
        rest = np.linalg.norm(np.where(size > floor, 0, vectors), axis=1)[None, :] * length
        sure = np.partition(score - rest, -k, axis=1)[:, -k, None]
        possible = (score + rest + 1e-6 >= sure) & ~own
        if possible.sum() <= 8 * k * len(queries):
            break
    return [np.flatnonzero(p) for p in possible]


def _searcher(k: int):
    def search(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(vectors):
            width = max(queries["parts"].map(len).max(), vectors["parts"].map(len).max())
            asked, held = _matrix(queries["parts"], width), _matrix(vectors["parts"], width)
            ids, names = vectors["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
            own = names[:, None] == ids[None, :]
            for i, at in enumerate(best_in_block(asked, held, own, k)):
                score = held[at].astype(np.int64) @ asked[i].astype(np.int64)
                first = np.lexsort((ids[at], -score))[:k]
                found.append(pd.DataFrame({"query_id": names[i], "vec_id": ids[at][first], "score": score[first]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
    return search


def top_products(vectors: DataFrame, asked: Column, k: int = 5) -> DataFrame:
    """The k vectors with the highest integer inner products for every vector that ``asked`` selects.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller vec_id
    and a query is no answer to itself. A shorter vector counts as filled up with zeros. Each task
    compares one block of queries with one block of vectors."""
    vectors = cut_lineage(whole_components(vectors))
    queries = vectors.where(asked)
    vector_blocks, query_blocks = vectors.count() // VECTOR_BLOCK + 1, queries.count() // QUERY_BLOCK + 1
    place = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.withColumn("q", place(query_blocks)).withColumn("v", every(vector_blocks))
    right = vectors.withColumn("v", place(vector_blocks)).withColumn("q", every(query_blocks))
    found = left.groupBy("q", "v").cogroup(right.groupBy("q", "v")).applyInPandas(
        _searcher(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 best answers among ``embeddings`` to each of its rows whose vec_id is divisible by 50."""
    return top_products(read_table(spark, folder, "embeddings").select("vec_id", "embedding"),
                        F.col("vec_id") % 50 == 0)
