import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from inplay import presets
from inplay.operators import boosting, models
from inplay.operators.boosting import Committee, Layout, TreeParams, Trees


def test_best_split_equals_trying_all():
    rng = np.random.default_rng(1)
    x = np.column_stack([rng.integers(0, 6, 80), rng.normal(size=80), np.eye(4)[rng.integers(0, 4, 80)][:, :3]])
    layout = Layout.of(x, ["a", "b", "c", "c", "c"])
    g, h = rng.normal(size=(3, 80)), rng.uniform(0.1, 1, size=(3, 80))
    p = TreeParams(l1=0.5, l2=2.0, min_rows=7)

    def worth(rows):
        gradient, curvature = g[:, rows].sum(axis=1), h[:, rows].sum(axis=1)
        return (np.maximum(np.abs(gradient) - 0.5, 0) ** 2 / (curvature + 2.0)).sum()
    gains = []
    for slot in range(5):
        for value in np.unique(x[:, slot]):
            left = x[:, slot] <= value
            if 7 <= left.sum() <= 73:
                gains.append(worth(left) + worth(~left) - worth(left | True))
    gain, _ = boosting.best_splits(layout.bins(x), np.zeros(80, np.int64), 1, g, h, layout, np.ones(3, bool), p, rng)
    assert gain[0] <= max(gains) + 1e-6 and gain[0] > 0.8 * max(gains)  # bins may merge neighbouring values


def test_leaf_budget_keeps_the_greatest_gains():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(500, 3))
    layout = Layout.of(x, [0, 1, 2])
    g = np.where(x[:, 0] > 0, 5.0, -5.0)[None] + rng.normal(size=(1, 500))
    tree = boosting.grow_tree(layout.bins(x), g, np.ones((1, 500)), layout, TreeParams(leaves=2, rate=1.0, l2=0.0), rng)
    assert len(tree["child"]) == 3 and tree["feature"][0] == 0 and abs(tree["threshold"][0]) < 0.2
    assert tree["value"][1:, 0] == pytest.approx([5, -5], abs=0.7)


def test_bins_lie_column_by_column_and_trees_do_not_depend_on_it():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(2000, 4))
    layout = Layout.of(x, [0, 1, 2, 3])
    bins, g = layout.bins(x), np.where(x[:, :2].T > 0, 1.0, -1.0)
    assert bins.T.flags.c_contiguous  # rows side by side take about twice as long
    one, other = (boosting.grow_tree(b, g, np.ones_like(g), layout, TreeParams(depth=4, row_share=0.7), np.random.default_rng(4))
                  for b in (bins, np.ascontiguousarray(bins, np.int64)))
    assert len(one["child"]) > 3 and all(np.array_equal(one[name], other[name]) for name in one)


def test_below_the_root_half_of_the_rows_are_added_up(monkeypatch):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(3000, 4))
    layout, seen, add_up = Layout.of(x, [0, 1, 2, 3]), [], boosting._column_sums
    monkeypatch.setattr(boosting, "_column_sums", lambda bins, *rest: seen.append(len(bins)) or add_up(bins, *rest))
    g = np.where(x[:, :2].T > 0, 1.0, -1.0) + rng.normal(size=(2, 3000))
    boosting.grow_tree(layout.bins(x), g, np.ones_like(g), layout, TreeParams(depth=5), rng)
    assert seen[0] == 3000 and len(seen) == 5 and max(seen[1:]) <= 1500


def test_one_sum_holds_gradients_and_curvatures():
    rng = np.random.default_rng(7)
    g = rng.normal(size=(3, 5000)) * [[1.0], [1e-4], [0.0]]
    h = rng.uniform(size=(3, 5000)) * [[0.25], [1e-6], [1.0]]
    packed, *units = boosting.pack(g, h)
    assert packed.shape == g.shape
    total, part = ([n, *packed[:, :n].sum(axis=1)] for n in (5000, 2000))
    rest = np.array([a - b for a, b in zip(total, part)])[:, None, None]
    found = boosting.unpack(rest, *units)[:, 0, 0]
    assert found[0] == 3000 and found[3] == 0  # no gradients, so exactly none
    for exact, sums in ((g, found[1:4]), (h, found[4:])):
        assert (np.abs(exact[:, 2000:].sum(axis=1) - sums) <= 1e-5 * np.abs(exact).sum(axis=1)).all()


def test_trees_grown_on_ranks_say_the_same_of_the_values():
    rng = np.random.default_rng(6)
    x = np.column_stack([rng.normal(size=900), np.eye(3)[rng.integers(0, 3, 900)], rng.integers(0, 5, 900)])
    layout = Layout.of(x, ["a", "c", "c", "c", "b"])
    ranks, ranked = layout.ranks(x), layout.ranked()
    assert np.array_equal(ranked.bins(ranks), layout.bins(x))
    g = (np.where(x[:, 0] > 0.3, 2.0, -1.0) + x[:, 2] * x[:, 4] + rng.normal(size=900))[None]
    tree = boosting.grow_tree(ranked.bins(ranks), g, np.ones_like(g), ranked, TreeParams(depth=6), rng)
    nodes = pd.DataFrame({**tree, "value": list(tree["value"]), "member": 0, "tree": 0})
    assert set(nodes["feature"]) == {0, 1, 2, 3, 4}
    assert np.array_equal(Trees.of(nodes, 1).scores(ranks), Trees.of(layout.in_values(nodes), 1).scores(x))


def test_ranks_tell_trees_all_about_a_value():
    nodes = pd.DataFrame({"member": 0, "tree": [0, 0, 0, 0, 0, 1], "feature": [1, 0, 0, 0, 0, 0], "threshold": [2.5, -1.0, 0, 0, 0, 0],
                          "child": [1, 3, 2, 3, 4, 0], "gain": 1.0, "value": [[0.0], [0.0], [4.0], [1.0], [2.0], [8.0]]})
    trees = Trees.of(nodes, 1)
    x = np.array([[-1.0, 2.5], [-0.5, 2.5], [-3.0, 2.6], [np.nan, np.nan], [9.0, np.inf]])
    assert trees.scores(x)[:, 0].tolist() == [9.0, 10.0, 12.0, 9.0, 12.0]
    assert trees.ranks(x).tolist() == [[0, 1, 0, 0, 1], [0, 0, 1, 0, 1]]


@pytest.fixture(scope="module")
def planted(spark):
    """Made-up rows whose class follows from one number and one category, but for a tenth."""
    rows = spark.range(4000).select(F.rand(1).alias("a"), F.rand(2).alias("b"), (F.rand(3) * 3).cast("int").alias("c"),
                                    F.rand(4).alias("noise"))
    label = F.when(F.col("noise") < 0.1, (F.rand(5) * 3).cast("int")).when(F.col("c") == 2, 2).otherwise((F.col("a") > 0.6).cast("int"))
    slots = [F.col("a"), F.col("b"), *[(F.col("c") == i).cast("double") for i in range(3)]]
    return rows.select(array_to_vector(F.array(*slots)).alias("features"), label.alias("label")).cache()


@pytest.mark.parametrize("family", presets.MODEL_FAMILIES)
def test_every_family_finds_a_planted_rule(planted, family):
    params, ignored = models.tree_params(family, {"n_estimators": 40}, 5, seed=1)
    assert not ignored
    nodes, accuracy = Committee(planted, 3, ["a", "b", "c", "c", "c"]).fit(params)
    model = models.TreeModel(nodes, params.forest, params.rounds, 5)
    found = planted.withColumn("p", model.probabilities("features"))
    right = found.agg(F.avg((F.array_position("p", F.array_max("p")) - 1 == F.col("label")).cast("double"))).first()[0]
    assert right > 0.88 and accuracy > 0.85
    importance = model.feature_importances()
    assert importance[0] > importance[1] and sum(importance) == pytest.approx(1)


def test_tasks_share_the_trees_of_a_forest(planted, monkeypatch):
    committee, p = Committee(planted, 3, ["a", "b", "c", "c", "c"], members=2), TreeParams(rounds=14, forest=True, rate=1.0, l2=0.0)
    context, found = type(planted.sparkSession.sparkContext), []
    for cores in (2, 8):
        monkeypatch.setattr(context, "defaultParallelism", cores)
        worked, nodes, _ = committee.go_on(committee.packed, np.zeros(3), committee.start(p).iloc[:0], p, 0, 7)
        tasks = worked.where("tree >= 0 AND member >= 0").select(F.spark_partition_id()).distinct().count()
        assert tasks == max(2, cores)
        found.append(nodes)
    assert len(found[0].groupby(["member", "tree"])) == 14
    pd.testing.assert_frame_equal(*(nodes.reset_index(drop=True) for nodes in found))
