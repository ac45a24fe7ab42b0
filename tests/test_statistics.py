import math
import random
import statistics
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from inplay.operators import encoding
from inplay.operators.boosting import Trees
from inplay.operators.medians import exact_medians
from inplay.operators.stats import correlation_matrix, describe_by_group


def test_medians_equal_plain_ones_with_a_very_frequent_class(spark):
    pick = random.Random(3)
    rows = []
    for i in range(12_000):
        group = "common" if i % 3 == 0 else f"g{i % 7}"
        rows.append((group, pick.choice([None, 1.5, pick.gauss(90, 5)]), float(pick.randint(0, 3)), pick.random() < 0.5))
    rows += [("two", -1.0, 1e308, True), ("two", 4.0, 1e308, None), ("none", None, None, None), (None, 7.0, 7.0, True)]
    df = spark.createDataFrame(rows, "g string, a double, b double, c boolean").repartition(5)
    got = {(r.g, r.feature): r for r in describe_by_group(df, ["g"], ["a", "b", "c"], with_count=True).collect()}
    assert {g for g, _ in got} == {r[0] for r in rows} - {None}
    for (group, feature), r in got.items():
        values = [float(x["abc".index(feature) + 1]) for x in rows if x[0] == group and x["abc".index(feature) + 1] is not None]
        assert r["count"] == len(values)
        middle = sorted(values)[(len(values) - 1) // 2 : len(values) // 2 + 1]
        assert r.median == (sum(m / len(middle) for m in middle) if values else None)
    over_all = {r.feature: r.median for r in exact_medians(df, ["a", "b"]).collect()}
    assert over_all["a"] == pytest.approx(statistics.median(x[1] for x in rows if x[1] is not None))
    assert exact_medians(df.where("false"), ["a"]).count() == 0


def test_correlation_of_pairs_with_gaps(spark):
    rows = [(1.0, 2.0, 5.0, 0.1), (2.0, 4.0, None, 0.1), (3.0, None, 5.0, 0.1), (4.0, 1.0, 7.0, 0.1), (None, 9.0, 1.0, None)]
    for parts in (1, 4):
        df = spark.createDataFrame(rows, "a double, b double, c double, d double").repartition(parts)
        got = {(r.feature_a, r.feature_b): (r.correlation, r.pairs) for r in correlation_matrix(df, ["b", "a", "c", "d"]).collect()}
        # Over (1, 2), (2, 4), (4, 1): sxy = -7/3, sxx = syy = 14/3.
        assert got["a", "b"] == (pytest.approx(-1 / 2), 3)
        # Over (1, 5), (3, 5), (4, 7): sxy = 8/3, sxx = 14/3, syy = 8/3.
        assert got["a", "c"] == (pytest.approx(8 / 3 / math.sqrt(14 / 3 * 8 / 3)), 3)
        assert got["a", "d"] == (None, 4) and got["c", "d"] == (None, 3)
        assert len(got) == 6
    empty = correlation_matrix(df.where("false"), ["a", "b"]).collect()
    assert [tuple(r) for r in empty] == [("a", "b", None, 0)]


def test_correlation_keeps_its_digits_far_from_zero(spark):
    x = np.random.default_rng(1).normal(size=(2000, 2)) + [1e9, -1e9]
    x[:, 1] -= x[:, 0] - 1e9
    df = spark.createDataFrame(pd.DataFrame(x, columns=["a", "b"])).repartition(7)
    assert correlation_matrix(df, ["a", "b"]).first().correlation == pytest.approx(np.corrcoef(x.T)[0, 1], abs=1e-6)


def small_model():
    """Two trees over four slots; the last two slots belong to one input feature."""
    leaf = lambda tree, at, *value: (0, tree, 0, 0.0, at, 0.0, list(value))
    nodes = [(0, 0, 0, 0.5, 1, 1.0, [0, 0]), (0, 0, 2, 0.5, 3, 1.0, [0, 0]), (0, 0, 1, 0.3, 5, 1.0, [0, 0]),
             leaf(0, 3, 1.0, -1.0), (0, 0, 0, 0.2, 7, 1.0, [0, 0]), leaf(0, 5, 0.2, 0.7), leaf(0, 6, -2.0, 0.4),
             leaf(0, 7, 0.9, 0.0), leaf(0, 8, 0.1, 1.5),
             (0, 1, 3, 0.5, 1, 1.0, [0, 0]), leaf(1, 1, 0.3, 0.3), leaf(1, 2, 2.0, -0.5)]
    return Trees.of(pd.DataFrame(nodes, columns=["member", "tree", "feature", "threshold", "child", "gain", "value"]), 2)


def test_encoder_derives_its_rows_once(spark):
    derived = spark.sparkContext.accumulator(0)

    def counted(value: float) -> float:
        derived.add(1)
        return value
    rows = spark.range(90).select(F.udf(counted, "double")(F.col("id").cast("double")).alias("a"), (F.col("id") % 3).alias("c"))
    state = encoding.FeatureEncoder(numericCols=["a"], categoricalCols=["c"]).fit(rows).fitted()
    assert state["numeric"][0]["median"] == 44.5 and state["categorical"][0]["categories"] == ["0", "1", "2"]
    assert derived.value == 90
