"""Exact medians by selection: no task ever holds the values of a whole group.

A first pass brackets each group's middle with a mergeable sketch of fixed size. A second pass counts
what lies below the bracket and, value by value, the few rows inside it; only those are ranked."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inplay.operators.joins import checked_broadcast
from inplay.session import cut_lineage

# A sketch is off by at most a thousandth of a group's rows; the bracket reaches five times as far.
ACCURACY = 1000
REACH = 5 / ACCURACY


def bracket(value: Column) -> Column:
    """Aggregate: two values with the middle of all between them; null without values."""
    return F.percentile_approx(value, [0.5 - REACH, 0.5 + REACH], ACCURACY)


def medians_within(df: DataFrame, group_cols: Sequence[str], values: Sequence[Column], brackets: DataFrame) -> DataFrame:
    """The median of each of ``values`` per group: the middle value or the mean of the two middle ones.

    ``brackets`` holds for each group the ``bracket`` of value i as ``b{i}`` and its count as ``n{i}``.
    Returns the group columns, ``place`` (i) and ``median``; groups without a value give no row. Nulls
    are skipped, a null group is one group and NaN is the largest value."""
    group = F.struct(*[F.col(f"`{g}`") for g in group_cols]) if group_cols else F.lit(0)
    rows = df.select(group.alias("group"), *[v.cast("double").alias(f"v{i}") for i, v in enumerate(values)])
    bounds = brackets.select(group.alias("of"), *[f"b{i}" for i in range(len(values))])
    same = F.col("group").eqNullSafe(F.col("of"))
    near = F.array(*[F.struct(
        F.lit(i).alias("place"), (F.col(f"v{i}") <= F.get(f"b{i}", F.lit(1))).alias("counts"),
        F.when(F.col(f"v{i}") >= F.get(f"b{i}", F.lit(0)), F.col(f"v{i}")).alias("value")) for i in range(len(values))])
    # All values below the bracket share the null, so each task sends one row for them.
    counts = (rows.join(checked_broadcast(bounds), same)
              .select("group", F.explode(near).alias("e")).where("e.counts")
              .groupBy("group", "e.place", "e.value").agg(F.count(F.lit(1)).alias("rows")))
    sizes = brackets.select(group.alias("of"), F.posexplode(F.array(*[F.col(f"n{i}") for i in range(len(values))]))
                            .alias("at", "n"))
    upto = F.sum("rows").over(Window.partitionBy("group", "place").orderBy(F.asc_nulls_first("value")))
    ranked = (counts.withColumn("upto", upto)
              .join(checked_broadcast(sizes), same & (F.col("place") == F.col("at"))))
    holds = lambda rank: (F.col("upto") >= rank) & (F.col("upto") - F.col("rows") < rank)
    low, high = holds(F.expr("(n + 1) div 2")), holds(F.expr("n div 2 + 1"))
    # Halved before they are added, two large values don't overflow.
    middle = F.max(F.when(low, F.col("value"))) / 2 + F.max(F.when(high, F.col("value"))) / 2
    found = ranked.where(low | high).groupBy("group", "place").agg(middle.alias("median"))
    return found.select(*[F.col(f"group.`{g}`") for g in group_cols], "place", "median")


def exact_medians(df: DataFrame, features: Sequence[str], stored: bool = False) -> DataFrame:
    """(feature, median) of every feature with a value, over all rows.

    The rows are read twice; unless they are ``stored``, their values are written once for that."""
    df = df.select(*[F.col(f"`{f}`").cast("double").alias(f"v{i}") for i, f in enumerate(features)])
    df = df if stored else cut_lineage(df)
    values = [F.col(f"v{i}") for i in range(len(features))]
    aggs = [a for i, v in enumerate(values) for a in (bracket(v).alias(f"b{i}"), F.count(v).alias(f"n{i}"))]
    found = medians_within(df, [], values, cut_lineage(df.agg(*aggs)))
    return found.select(F.get(F.array(*map(F.lit, features)), F.col("place")).alias("feature"), "median")
