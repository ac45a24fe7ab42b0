"""Tree classifiers, with the model families as parameter presets.

``random_forest``, ``xgboost``, ``lightgbm`` and ``catboost`` are presets of one learner, the committee
of :mod:`inplay.operators.boosting`. Parameters named as in the common tree libraries are mapped to it;
those without a counterpart are reported as ignored.

A fitted :class:`ModelBundle` holds the feature encoder, the trees and the label order, and saves to and
loads from any Hadoop file system path.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, field
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inplay import presets
from inplay.operators import boosting
from inplay.operators.boosting import Committee, TreeParams
from inplay.operators.encoding import FeatureEncoder, FeatureEncoderModel, label_index

IGNORED_PARAMS = ("bootstrap_type", "grow_policy", "random_state", "verbose", "n_jobs", "objective", "eval_metric")
# A forest's trees are deep, as nothing but their number keeps them from learning rows by heart.
FOREST_LEAVES = 4096
# In a leaf of boosted trees whose parameters don't say.
LEAF_ROWS = 20


def canonical_family(name: str | None) -> str | None:
    """Lower-cased family name with aliases resolved; None for an unknown family."""
    if name is None:
        return None
    low = name.lower()
    low = presets.FAMILY_ALIASES.get(low, low)
    return low if low in presets.MODEL_FAMILIES else None


def _num(value: Any, cast=float):
    if value is None:
        return None
    if isinstance(value, str):
        text = value.strip()
        if text.lower() in ("none", "null", ""):
            return None
        if text.lower() in ("true", "false"):
            return text.lower() == "true"
        value = float(text)
    return cast(value)


def tree_params(family: str, params: dict, n_slots: int, seed: int) -> tuple[TreeParams, list[str]]:
    """The learner's settings for a family's parameters (vendor names), and the names ignored."""
    p = presets.BASELINE_PARAMS[family] | dict(params or {})

    def number(name: str, default: float) -> float:
        value = _num(p.get(name), float)
        return default if value is None else value

    common = dict(rounds=int(number("n_estimators", 200)), depth=int(number("max_depth", 8)), seed=seed)
    ignored = sorted(k for k in p if k in IGNORED_PARAMS)
    if family == "random_forest":
        choice = str(p.get("max_features", "sqrt")).lower()
        columns = {"log2": math.log2(max(n_slots, 2)), "all": n_slots, "none": n_slots, "1.0": n_slots}
        return TreeParams(
            **common, forest=True, rate=1.0, l2=0.0, leaves=FOREST_LEAVES,
            min_rows=int(number("min_samples_leaf", 1)), min_split=int(number("min_samples_split", 2)),
            node_columns=max(1, int(columns.get(choice, math.sqrt(n_slots)))),
            bootstrap=str(p.get("bootstrap", True)).lower() != "false",
            balanced=str(p.get("class_weight", "")).lower() == "balanced"), ignored
    return TreeParams(
        **common, rate=number("learning_rate", 0.1), row_share=number("subsample", 1.0),
        column_share=number("colsample_bytree", 1.0), min_rows=max(1, round(number("min_child_weight", LEAF_ROWS))),
        min_gain=number("gamma", 0.0), leaves=int(number("num_leaves", 256)), l1=number("reg_alpha", 0.0),
        l2=number("l2_leaf_reg", number("reg_lambda", 1.0))), ignored


@dataclass
class TreeModel:
    """The nodes of a fitted model's trees."""
    nodes: pd.DataFrame
    forest: bool
    num_trees: int
    num_features: int

    def probabilities(self, features: str) -> Column:
        return boosting.chances(self.nodes, self.forest)(features)

    def feature_importances(self) -> list[float]:
        """Each slot's share of the gain of all splits."""
        gains = self.nodes.groupby("feature")["gain"].sum().reindex(range(self.num_features), fill_value=0.0)
        return list(map(float, gains / (gains.sum() or 1.0)))


@dataclass
class ModelBundle:
    """Encoder, classifier and label order: everything needed to score raw feature rows."""
    encoder: FeatureEncoderModel
    classifier: TreeModel
    family: str
    labels: list[str]
    params: dict = field(default_factory=dict)
    ignored: list[str] = field(default_factory=list)

    @property
    def slot_names(self) -> list[str]:
        return self.encoder.slot_names()

    def score_encoded(self, encoded: DataFrame, features: str = "features") -> DataFrame:
        """Add ``probabilities``, ``prediction`` (index, ties to the earlier class) and
        ``predicted_class`` to rows that already hold the encoded vector."""
        scored = encoded.withColumn("probabilities", self.classifier.probabilities(features))
        probs = F.col("probabilities")
        idx = (F.array_position(probs, F.array_max(probs)) - 1).cast("int")
        labels = F.array(*[F.lit(x) for x in self.labels])
        return (scored.withColumn("prediction", idx)
                .withColumn("predicted_class", F.get(labels, F.col("prediction"))))

    def score(self, df: DataFrame) -> DataFrame:
        return self.score_encoded(self.encoder.transform(df)).drop(self.encoder.getOrDefault("outputCol"))

    def feature_importances(self) -> list[float]:
        return self.classifier.feature_importances()

    def save(self, path: str) -> None:
        # The active session is per thread; fall back to the application's session.
        spark = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
        self.encoder.write().overwrite().save(f"{path}/encoder")
        nodes = self.classifier.nodes.assign(place=range(len(self.classifier.nodes)),
                                             value=[list(map(float, v)) for v in self.classifier.nodes["value"]])
        spark.createDataFrame(list(nodes.itertuples(index=False, name=None)), f"{boosting.TREE_SCHEMA}, place long") \
            .coalesce(1).write.mode("overwrite").parquet(f"{path}/trees")
        meta = {"family": self.family, "labels": self.labels, "params": self.params, "ignored": self.ignored,
                "trees": self.classifier.num_trees, "slots": self.classifier.num_features}
        spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1) \
            .write.mode("overwrite").text(f"{path}/bundle")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "ModelBundle":
        meta = json.loads(spark.read.text(f"{path}/bundle").first()["value"])
        encoder = FeatureEncoderModel.load(f"{path}/encoder")
        nodes = spark.read.parquet(f"{path}/trees").toPandas().sort_values("place", ignore_index=True)
        clf = TreeModel(nodes.drop(columns="place"), meta["family"] == "random_forest", meta["trees"], meta["slots"])
        return ModelBundle(encoder, clf, meta["family"], meta["labels"], meta["params"], meta["ignored"])


def prepare_training(train: DataFrame, labels: list[str], label: str = "result",
                     held_out: Column | None = None) -> tuple[FeatureEncoderModel, Committee]:
    """Fit the encoder on training rows and deal them among the learners; serves any number of fits."""
    encoder = FeatureEncoder().fit(train if held_out is None else train.filter(~held_out))
    encoded = encoder.transform(train).withColumn("label", label_index(F.col(label), labels))
    return encoder, Committee(encoded, len(labels), encoder.slot_groups(), held_out)


def fit_bundle(train: DataFrame, family: str, params: dict | None, labels: list[str],
               label: str = "result", seed: int = presets.SEED, patience: float | None = None,
               prepared: tuple[FeatureEncoderModel, Committee] | None = None) -> ModelBundle:
    """Fit one family on training rows (encoder statistics from those rows only).

    With ``patience`` the fit may end before all its trees are grown; see :meth:`Committee.fit`."""
    encoder, committee = prepared or prepare_training(train, labels, label)
    n_slots = len(encoder.slot_names())
    settings, ignored = tree_params(family, params, n_slots, seed)
    nodes, _ = committee.fit(settings, patience)
    merged = presets.BASELINE_PARAMS[family] | dict(params or {})
    return ModelBundle(encoder, TreeModel(nodes, settings.forest, settings.rounds, n_slots), family, list(labels),
                       {k: str(v) for k, v in merged.items()}, ignored)


def test_accuracy(bundle: ModelBundle, test: DataFrame, label: str = "result") -> float:
    scored = bundle.score(test)
    return scored.agg(F.avg((F.col("predicted_class") == F.col(label)).cast("double")).alias("a")).first()["a"]
