"""Profiles and descriptive statistics over batted-ball tables.

Every statistic is one grouped aggregate with partial (map-side) aggregation: each task sends one
row per group, so a class or season holding a third of the rows adds no shuffle volume. Wide
aggregates are turned long afterwards with ``stack`` on the small result. Exact medians take a
second pass; see :mod:`inplay.operators.medians`.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import combinations
from typing import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inplay import presets
from inplay.functions.text import has_value
from inplay.operators.medians import bracket, medians_within
from inplay.session import cut_lineage

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _col(name: str) -> Column:
    return F.col(f"`{name}`")


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def class_distribution(df: DataFrame, label: str = "result") -> DataFrame:
    """Rows per non-null class, largest first, ties by class name."""
    return (df.filter(_col(label).isNotNull()).groupBy(label)
            .agg(F.count(F.lit(1)).alias("rows"))
            .orderBy(F.desc("rows"), F.asc(label)))


def distinct_values(df: DataFrame, column: str = "result") -> DataFrame:
    """Distinct values of one column exactly as stored, null included."""
    return df.select(column).distinct()


def missing_profile(df: DataFrame) -> DataFrame:
    """Type, missing count (null or blank) and missing share of every column, in table order."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(~has_value(_col(f.name)) if f.dataType.typeName() == "string"
                   else _col(f.name).isNull()).alias(f"__m{i}")
        for i, f in enumerate(fields)
    ]
    wide = df.agg(*aggs)
    stack = ", ".join(
        f"{i}, {_quote(f.name)}, {_quote(f.dataType.simpleString())}, `__m{i}`"
        for i, f in enumerate(fields))
    return (wide.selectExpr("__rows", f"stack({len(fields)}, {stack}) AS (pos, column_name, data_type, missing_rows)")
            .select("pos", "column_name", "data_type",
                    F.col("missing_rows").cast("bigint").alias("missing_rows"),
                    F.try_divide(F.col("missing_rows").cast("double"), F.col("__rows")).alias("missing_share"))
            .orderBy("pos").drop("pos"))


def _feature_value(df: DataFrame, name: str) -> Column:
    return _col(name).cast("double")


def describe_by_group(df: DataFrame, group_cols: Sequence[str], features: Sequence[str],
                      with_count: bool = False) -> DataFrame:
    """Mean, exact median, sample std, min and max of each feature per group, in long form.

    Null group keys are left out; booleans count as 0 and 1; nulls are skipped.
    """
    keyed = df
    for g in group_cols:
        keyed = keyed.filter(_col(g).isNotNull())
    # Two passes follow; what the values are derived from is read only once.
    keyed = cut_lineage(keyed.select(*[_col(g) for g in group_cols], *[
        _feature_value(keyed, name).alias(f"v{i}") for i, name in enumerate(features)]))
    values = [F.col(f"v{i}") for i in range(len(features))]
    aggs = []
    for i, v in enumerate(values):
        aggs += [
            F.count(v).alias(f"n{i}"), F.avg(v).alias(f"a{i}"), bracket(v).alias(f"b{i}"),
            F.stddev_samp(v).alias(f"s{i}"), F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}"),
        ]
    wide = cut_lineage(keyed.groupBy(*group_cols).agg(*aggs))
    medians = medians_within(keyed, group_cols, values, wide)
    stack = ", ".join(
        f"{i}, {_quote(name)}, n{i}, a{i}, s{i}, lo{i}, hi{i}" for i, name in enumerate(features))
    long = wide.selectExpr(
        *[f"`{g}`" for g in group_cols],
        f"stack({len(features)}, {stack}) AS (place, feature, `count`, mean, std, min, max)")
    long = long.join(medians, [*group_cols, "place"], "left")
    cols = [_col(g) for g in group_cols] + [F.col("feature")]
    if with_count:
        cols.append(F.col("count").cast("bigint").alias("count"))
    cols += [F.col(c).cast("double").alias(c) for c in ("mean", "median", "std", "min", "max")]
    return long.select(*cols)


def outcome_feature_stats(df: DataFrame, features: Sequence[str] = presets.DESCRIBED_FEATURES,
                          label: str = "result") -> DataFrame:
    """Per outcome class and feature: mean, exact median, sample std, min and max."""
    out = describe_by_group(df, [label], features)
    return out.withColumnRenamed(label, "outcome")


def _merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Co-moments of two sets of rows together; columns: count, both means, sxy, sxx, syy."""
    n = a[:, 0] + b[:, 0]
    share = b[:, 0] / np.maximum(n, 1)
    dx, dy = np.where(a[:, 0] > 0, b[:, 1] - a[:, 1], 0.0), np.where(a[:, 0] > 0, b[:, 2] - a[:, 2], 0.0)
    both = a[:, 0] * share
    start = np.where(a[:, :1] > 0, a[:, 1:3], b[:, 1:3])
    return np.column_stack([n, start[:, 0] + dx * share, start[:, 1] + dy * share, a[:, 3] + b[:, 3] + dx * dy * both,
                            a[:, 4] + b[:, 4] + dx * dx * both, a[:, 5] + b[:, 5] + dy * dy * both])


def _co_moments(pairs: Sequence[tuple[int, int]]):
    """For ``mapInArrow``: one row per pair of columns and task."""
    def of_batch(columns: list[np.ndarray], there: list[np.ndarray]) -> np.ndarray:
        out = np.zeros((len(pairs), 6))
        for i, (a, b) in enumerate(pairs):
            both = there[a] & there[b]
            x, y = columns[a][both], columns[b][both]
            if len(x):
                # From the first value on, so that equal values have no variance at all.
                dx, dy = x - x[0], y - y[0]
                mx, my = dx.mean(), dy.mean()
                first = x[0] + mx, y[0] + my
                dx, dy = dx - mx if dx.any() else dx, dy - my if dy.any() else dy
                out[i] = len(x), *first, dx @ dy, dx @ dx, dy @ dy
        return out

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(pairs), 6))
        for batch in batches:
            columns = [c.fill_null(0.0).to_numpy(zero_copy_only=False) for c in batch.columns]
            total = _merged(total, of_batch(columns, [c.is_valid().to_numpy(zero_copy_only=False) for c in batch.columns]))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(pairs))), *map(pa.array, total.T)],
                                         ["pair", "n", "mx", "my", "sxy", "sxx", "syy"])
    return gather


def correlation_matrix(df: DataFrame, features: Sequence[str] = presets.NUMERIC_FEATURES) -> DataFrame:
    """Pearson correlation of every unordered pair, over rows where both values are present.

    Null when fewer than two such rows or either side has zero variance there. Every task sends one
    row of co-moments per pair, whatever it has read; these are merged around their common mean."""
    names = sorted(features)
    pairs = list(combinations(range(len(names)), 2))
    parts = df.select(*[_col(f).cast("double").alias(f"v{i}") for i, f in enumerate(names)]).mapInArrow(
        _co_moments(pairs), "pair long, n double, mx double, my double, sxy double, sxx double, syy double")
    # A table without partitions has every pair, too.
    parts = parts.union(df.sparkSession.range(len(pairs)).select("id", *[F.lit(0.0)] * 6))
    every = Window.partitionBy("pair")
    some = F.col("n") > 0
    # Measured from the least mean, so that equal means differ by nothing at all.
    apart = parts.withColumns({c: F.when(some, F.col(c) - F.min(F.when(some, F.col(c))).over(every)).otherwise(0.0)
                               for c in ("mx", "my")})
    apart = apart.withColumns({c: F.col(c) - F.coalesce(
        F.try_divide(F.sum(F.col("n") * F.col(c)).over(every), F.sum("n").over(every)), F.lit(0.0)) for c in ("mx", "my")})
    long = apart.groupBy("pair").agg(F.sum("n").alias("n"), *[
        F.sum(F.col(f"s{x}{y}") + F.col("n") * F.col(f"m{x}") * F.col(f"m{y}")).alias(f"s{x}{y}")
        for x, y in ("xy", "xx", "yy")])
    corr = F.when((F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0),
                  F.col("sxy") / F.sqrt("sxx") / F.sqrt("syy"))
    side = lambda k: F.get(F.array(*[F.lit(names[p[k]]) for p in pairs]), F.col("pair").cast("int"))
    return long.select(side(0).alias("feature_a"), side(1).alias("feature_b"), corr.alias("correlation"),
                       F.col("n").cast("bigint").alias("pairs"))


def category_outcome_mix(df: DataFrame, category: str = "pitch_category",
                         label: str = "result") -> DataFrame:
    """Rows per (category, outcome) and each cell's share of its category."""
    counts = df.groupBy(category, label).agg(F.count(F.lit(1)).alias("rows"))
    # The counts frame has one row per (category, class), so this window is over a tiny input.
    total = F.sum("rows").over(Window.partitionBy(category))
    return counts.select(category, label, "rows", (F.col("rows") / total).alias("share"))


def approx_medians(df: DataFrame, features: Sequence[str] = presets.NUMERIC_FEATURES,
                   label: str = "result", accuracy: int = 10000) -> DataFrame:
    """Exact counts and approximate medians per class and feature, in bounded memory.

    ``percentile_approx`` keeps a fixed-size sketch per group, so a class of any size is summarised
    without buffering its values; an accuracy of 10,000 gives a rank error of at most 1/10,000.
    """
    keyed = df.filter(_col(label).isNotNull())
    aggs = []
    for i, name in enumerate(features):
        v = _col(name).cast("double")
        aggs += [F.count(v).alias(f"n{i}"), F.percentile_approx(v, 0.5, accuracy).alias(f"m{i}")]
    wide = keyed.groupBy(label).agg(*aggs)
    stack = ", ".join(f"{_quote(name)}, n{i}, m{i}" for i, name in enumerate(features))
    long = wide.selectExpr(f"`{label}` AS outcome", f"stack({len(features)}, {stack}) AS (feature, n, median_approx)")
    return (long.filter(F.col("n") > 0)
            .select("outcome", "feature", F.col("n").cast("bigint").alias("n"),
                    F.col("median_approx").cast("double").alias("median_approx")))
