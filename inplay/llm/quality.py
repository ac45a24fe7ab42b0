"""Quality classifier: text evidence combined with what the document's site is known for.

A logistic model reads the text; hierarchical empirical Bayes then shifts its verdict by the site's
own record. Global, host and path-level rates of good documents are posteriors under Beta priors
whose strength is estimated from how much the groups differ, so a site with few documents follows
its parent and a large one follows its own documents."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inplay.operators.joins import checked_broadcast
from inplay.session import cut_lineage
from inplay.sources.tables import read_table

WORDS = r"\p{L}+"
SHARES = ("symbols", "capitals", "distinct")
EDGE = 1e-6


def _logit(p: Column) -> Column:
    bounded = F.least(F.greatest(p, F.lit(EDGE)), F.lit(1 - EDGE))
    return F.log(bounded / (1 - bounded))


def with_features(docs: DataFrame) -> DataFrame:
    """Keep the row as one struct and add the model's inputs: the distinct words of the whole text
    and three shares, of odd symbols, of capitals and of distinct words."""
    text = F.coalesce(F.col("text"), F.lit(""))
    words = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        text.alias("content"),
        F.regexp_extract_all(F.lower(text), F.lit(WORDS), F.lit(0)).alias("said"),
    )
    length = F.greatest(F.length("content"), F.lit(1))
    n_words = F.greatest(F.size("said"), F.lit(1))
    return words.select(
        "row",
        F.array_distinct("said").alias("terms"),
        (F.regexp_count("content", F.lit(r"[^\p{L}\p{N}\s.,;:'\"()-]")) / length).alias("symbols"),
        (F.regexp_count("content", F.lit(r"\p{Lu}")) / length).alias("capitals"),
        (F.size(F.array_distinct("said")) / n_words).alias("distinct"),
    )


@dataclass(frozen=True)
class TextModel:
    """Log odds that a text is good: a constant, a weight for each share and one for each word."""

    constant: float
    shares: dict[str, float]
    words: dict[str, float]

    def log_odds(self) -> Column:
        told = F.array_intersect("terms", F.array(*[F.lit(w) for w in self.words]))
        weights = F.create_map(*[F.lit(x) for pair in self.words.items() for x in pair])
        return (sum((F.col(c) * w for c, w in self.shares.items()), F.lit(self.constant))
                + F.aggregate(told, F.lit(0.0), lambda total, w: total + F.element_at(weights, w)))


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 25) -> np.ndarray:
    """Ridge logistic regression by Newton's method; the last column, the constant, is free."""
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-6
    beta = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge)
        step = np.linalg.solve(hessian, x.T @ (y - p) - ridge * beta)
        beta += step
        if np.abs(step).max() < 1e-4:
            break
    return beta


def fit_text_model(docs: DataFrame, labels: DataFrame, most_labelled: int = 20_000,
                   n_words: int = 300) -> TextModel | None:
    """Fit the text model on at most ``most_labelled`` labelled documents, chosen by a hash of their
    id, and the ``n_words`` words that tell good from bad best among them.

    A document is good if its quality is 1 and it is not toxic; a null quality is no label. None if
    the labelled documents don't hold both kinds."""
    chosen = (labels.where("doc_id is not null and quality is not null")
              .select("doc_id", ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) != 1))
                      .cast("double").alias("good"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labelled))
    labelled = cut_lineage(with_features(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
                           .select("terms", *SHARES, "row.good"))
    n, n_good = labelled.agg(F.count("*"), F.sum("good")).first()
    if not n or n_good in (0, n):
        return None
    bad, good = F.sum(1 - F.col("good")), F.sum("good")
    gap = F.abs(F.log((bad + 0.5) / (n - n_good + 1)) - F.log((good + 0.5) / (n_good + 1)))
    telling = (labelled.select(F.explode("terms").alias("word"), "good").groupBy("word")
               .agg((gap * F.sqrt(F.least(bad + good, F.lit(n) - bad - good))).alias("gain"))
               .orderBy(F.desc("gain"), "word").limit(n_words))
    words = [r.word for r in telling.select("word").collect()]
    told = labelled.select(
        *SHARES, "good", F.array_intersect("terms", F.array(*[F.lit(w) for w in words])).alias("told")
    ).toPandas()
    place = {w: len(SHARES) + i for i, w in enumerate(words)}
    x = np.zeros((len(told), len(SHARES) + len(words) + 1))
    x[:, -1] = 1
    shares = told[list(SHARES)].to_numpy(float)
    scale = shares.std(axis=0) + 1e-9
    x[:, : len(SHARES)] = shares / scale
    for i, said in enumerate(told["told"]):
        x[i, [place[w] for w in said]] = 1
    beta = _logistic(x, told["good"].to_numpy(float))
    return TextModel(float(beta[-1]), dict(zip(SHARES, (beta[: len(SHARES)] / scale).tolist())),
                     dict(zip(words, beta[len(SHARES):-1].tolist())))


def with_evidence(docs: DataFrame, model: TextModel | None) -> DataFrame:
    """The rows as structs with ``evidence``, the text model's probability that each is good."""
    if model is None:
        return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                           F.lit(1.0).alias("evidence"))
    return with_features(docs).select("row", (1 / (1 + F.exp(-model.log_odds()))).alias("evidence"))


def _strength(groups: DataFrame, mean: float) -> float:
    """Prior strength in documents, by moments: few when groups differ widely, many when they agree."""
    n, s = F.col("n"), F.col("good")
    row = groups.agg(F.count("*"), F.sum(n), F.sum(n * n), F.sum(n * (s / n - mean) ** 2)).first()
    count, total, squares, spread = (float(x or 0) for x in row)
    noise = mean * (1 - mean)
    room = total - squares / total if total else 0
    between = (spread - (count - 1) * noise) / room if room > 0 else 0
    return max(1.0, noise / between - 1) if between > 1e-9 else 1e6


def site_tallies(evidence: DataFrame, levels: tuple[str, ...]) -> tuple[DataFrame, float]:
    """What is known of each path-level group, and the global rate of good documents.

    ``evidence`` has the level columns, host first, and one probability per document. ``tallies`` holds for the
    host and each level below it the documents ``n``, the ``good`` ones and the strength ``k`` of the prior."""
    groups = cut_lineage(evidence.groupBy(*levels).agg(
        F.count("*").alias("n"), F.sum("evidence").alias("good")))
    total = groups.agg(F.sum("good") / F.sum("n")).first()[0]
    mean = 1.0 if total is None else float(total)
    found = groups.select(*levels, F.array().cast("array<struct<n:bigint,good:double,k:double>>").alias("tallies"))
    for depth in range(1, len(levels) + 1):
        above = levels[:depth]
        level = groups.groupBy(*above).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
        tally = F.struct("g.n", "g.good", F.lit(_strength(level, mean)).alias("k"))
        same = reduce(lambda a, b: a & b, [F.col(f"p.{c}").eqNullSafe(F.col(f"g.{c}")) for c in above])
        found = found.alias("p").join(level.alias("g"), same).select(
            *[F.col(f"p.{c}") for c in levels], F.array_append("p.tallies", tally).alias("tallies"))
    return found, mean


def rate_of_others(tallies: Column, evidence: Column, mean: float) -> Column:
    """The posterior rate of good documents at a site without the one that gave ``evidence``, which would count
    twice otherwise. Each level shrinks towards the one above it, the host towards the global rate."""
    return F.aggregate(tallies, F.lit(mean), lambda rate, t: (
        F.greatest(t["good"] - evidence, F.lit(0.0)) + t["k"] * rate) / (t["n"] - 1 + t["k"]))


def classify(docs: DataFrame, labels: DataFrame, levels: tuple[str, ...] = ("source", "lang"),
             most_labelled: int = 20_000) -> DataFrame:
    """Judge every document by its whole text and its site.

    Returns ``row`` (the document as it came), ``evidence``, ``site_rate`` (by the site's other documents),
    ``probability`` and ``accepted``. A null text is judged as an empty one, a null host or path forms a group of its
    own, repeated rows are judged alike, and without labels of both kinds every document is
    accepted. The text is read twice, once for the sites and once for the verdict, and never
    shuffled."""
    model = fit_text_model(docs, labels, most_labelled)
    sites, mean = site_tallies(
        with_evidence(docs.select("text", *levels), model).select("row.*", "evidence"), levels)
    sites = cut_lineage(sites)
    same = reduce(lambda a, b: a & b, [F.col(f"row.{c}").eqNullSafe(F.col(f"s.{c}")) for c in levels])
    logit = _logit(F.col("evidence")) + _logit(F.col("site_rate")) - _logit(F.lit(mean))
    return (with_evidence(docs, model).join(checked_broadcast(sites).alias("s"), same, "left")
            .select("row", "evidence", rate_of_others(F.col("s.tallies"), F.col("evidence"), mean).alias("site_rate"))
            .select("row", "evidence", "site_rate",
                    (1 / (1 + F.exp(-logit))).alias("probability"), (logit >= 0).alias("accepted")))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier accepts, with their columns unchanged."""
    return classify(docs, labels).where("accepted").select("row.*")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """One verdict for each row of ``documents``, with the evidence behind it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source", "lang")
    return classify(docs, read_table(spark, folder, "labels")).select(
        "row.doc_id", "row.source", "row.lang", "evidence", "site_rate", "probability", "accepted")
