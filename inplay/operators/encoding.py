"""Feature encoding fitted on training rows: median filling, population-std scaling, one-hot
categories and label numbering.

The encoder is a ``pyspark.ml`` Estimator/Model pair so it saves and loads with a pipeline. Its
fit is three aggregates (medians, then mean and std of the filled values, then the distinct
categories), each one partial-aggregated pass; the fitted state is a few numbers per feature and
travels inside the model as JSON. Transforming is one projection of native expressions.
"""

from __future__ import annotations

import json
from typing import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from inplay import presets
from inplay.operators.medians import exact_medians
from inplay.session import cut_lineage


def _col(name: str) -> Column:
    return F.col(f"`{name}`")


def category_text(df: DataFrame, name: str) -> Column:
    """A categorical feature as text: booleans as False/True, nulls as ``missing``."""
    c = _col(name)
    if isinstance(df.schema[name].dataType, BooleanType):
        c = F.when(c, F.lit("True")).when(~c, F.lit("False"))
    return F.coalesce(c.cast("string"), F.lit(presets.MISSING_CATEGORY))


def fit_medians(df: DataFrame, features: Sequence[str]) -> dict[str, float]:
    """Exact median (mean of the two middle values) of each feature with any non-null value. Reads ``df`` twice."""
    return {r["feature"]: r["median"] for r in exact_medians(df, features, stored=True).collect()} if features else {}


def fit_scaling(df: DataFrame, medians: dict[str, float]) -> dict[str, tuple[float, float]]:
    """Mean and population std of each median-filled feature; a zero std counts as 1."""
    names = list(medians)
    if not names:
        return {}
    aggs = []
    for i, f in enumerate(names):
        filled = F.coalesce(_col(f).cast("double"), F.lit(medians[f]))
        aggs += [F.avg(filled).alias(f"a{i}"), F.stddev_pop(filled).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    out = {}
    for i, f in enumerate(names):
        std = row[f"s{i}"]
        out[f] = (float(row[f"a{i}"]), 1.0 if not std else float(std))
    return out


def fit_vocabulary(df: DataFrame, features: Sequence[str]) -> dict[str, list[str]]:
    """Distinct category text per feature, sorted by code point."""
    if not features:
        return {}
    pairs = F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), category_text(df, f).alias("category")) for f in features]))
    rows = df.select(pairs.alias("p")).select("p.feature", "p.category").distinct().collect()
    vocab: dict[str, list[str]] = {f: [] for f in features}
    for r in rows:
        vocab[r["feature"]].append(r["category"])
    return {f: sorted(v) for f, v in vocab.items()}


class _EncoderParams(Params):
    numericCols = Param(Params._dummy(), "numericCols", "numeric features", TypeConverters.toListString)
    categoricalCols = Param(Params._dummy(), "categoricalCols", "categorical features", TypeConverters.toListString)
    outputCol = Param(Params._dummy(), "outputCol", "encoded vector column", TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(numericCols=list(presets.NUMERIC_FEATURES),
                         categoricalCols=list(presets.CATEGORICAL_FEATURES), outputCol="features")


class FeatureEncoder(Estimator, _EncoderParams, DefaultParamsReadable, DefaultParamsWritable):
    """Median-fill and standardise numeric features, one-hot encode categorical ones."""

    @keyword_only
    def __init__(self, *, numericCols=None, categoricalCols=None, outputCol=None):
        super().__init__()
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _fit(self, df: DataFrame) -> "FeatureEncoderModel":
        numeric = [c for c in self.getOrDefault("numericCols") if c in df.columns]
        categorical = [c for c in self.getOrDefault("categoricalCols") if c in df.columns]
        # The aggregates read the features several times, but what they come from only once.
        df = cut_lineage(df.select(*map(_col, numeric + categorical)))
        medians = fit_medians(df, numeric)
        scaling = fit_scaling(df, medians)
        vocab = fit_vocabulary(df, categorical)
        state = {
            "numeric": [{"feature": f, "median": medians[f], "mean": scaling[f][0], "std": scaling[f][1]}
                        for f in numeric if f in medians],
            "categorical": [{"feature": f, "categories": vocab[f]} for f in categorical],
        }
        model = FeatureEncoderModel(state=json.dumps(state), outputCol=self.getOrDefault("outputCol"))
        return self._copyValues(model)


class FeatureEncoderModel(Model, _EncoderParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted encoder; ``slot_names`` names every element of the encoded vector."""

    state = Param(Params._dummy(), "state", "fitted statistics as JSON", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, state=None, outputCol=None):
        super().__init__()
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def fitted(self) -> dict:
        return json.loads(self.getOrDefault("state"))

    def slot_names(self) -> list[str]:
        st = self.fitted()
        names = [f"num__{n['feature']}" for n in st["numeric"]]
        for c in st["categorical"]:
            names += [f"cat__{c['feature']}_{v}" for v in c["categories"]]
        return names

    def slot_groups(self) -> list[str]:
        """The input feature behind each slot."""
        st = self.fitted()
        groups = [n["feature"] for n in st["numeric"]]
        for c in st["categorical"]:
            groups += [c["feature"]] * len(c["categories"])
        return groups

    def slot_exprs(self, df: DataFrame) -> list[Column]:
        st = self.fitted()
        exprs = []
        for n in st["numeric"]:
            filled = F.coalesce(_col(n["feature"]).cast("double"), F.lit(n["median"]))
            exprs.append((filled - F.lit(n["mean"])) / F.lit(n["std"]))
        for c in st["categorical"]:
            text = category_text(df, c["feature"])
            exprs += [(text == F.lit(v)).cast("double") for v in c["categories"]]
        return exprs

    def encoded_array(self, df: DataFrame) -> Column:
        return F.array(*self.slot_exprs(df))

    def _transform(self, df: DataFrame) -> DataFrame:
        out = self.getOrDefault("outputCol")
        return df.withColumn(out, array_to_vector(self.encoded_array(df)))


def label_order(labels: Sequence[str]) -> list[str]:
    """Class labels numbered from 0 in ascending code-point order."""
    return sorted(set(labels))


def label_index(label: Column, labels: Sequence[str]) -> Column:
    """0-based index of ``label`` in ``labels`` (null if absent)."""
    pos = F.array_position(F.array(*[F.lit(x) for x in labels]), label)
    return F.when(pos > 0, (pos - 1).cast("double"))


def encode_labels(df: DataFrame, label: str = "result") -> DataFrame:
    """One row per distinct class: the label and its 0-based index in sorted order.

    The distinct classes are few; the numbering is a window over that small set.
    """
    distinct = df.select(F.col(label).alias("label")).distinct()
    return distinct.withColumn("index", (F.row_number().over(Window.orderBy("label")) - 1).cast("int"))
