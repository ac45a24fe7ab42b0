"""Classification metrics over any table of (true label, predicted label) rows.

All metrics start from one partial aggregate of cell counts per (keys, truth, prediction), whose
size is bounded by keys x classes squared; everything after it works on that small frame.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def confusion_cells(df: DataFrame, truth: str, pred: str, keys: Sequence[str] = ()) -> DataFrame:
    """Row counts per (keys, true label, predicted label); only cells that occur."""
    return (df.groupBy(*keys, F.col(truth).alias("truth"), F.col(pred).alias("pred"))
            .agg(F.count(F.lit(1)).alias("rows")))


def _safe_ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den).otherwise(F.lit(0.0))


def per_class_metrics(cells: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Precision, recall, F1 and support per class; a zero denominator gives 0."""
    keys = list(keys)
    as_true = cells.groupBy(*keys, F.col("truth").alias("class")).agg(
        F.sum("rows").alias("support"),
        F.sum(F.when(F.col("truth") == F.col("pred"), F.col("rows")).otherwise(0)).alias("tp"))
    as_pred = cells.groupBy(*keys, F.col("pred").alias("class")).agg(F.sum("rows").alias("pp"))
    per = as_true.join(as_pred, on=keys + ["class"], how="full")
    per = per.select(*keys, "class",
                     F.coalesce("tp", F.lit(0)).alias("tp"),
                     F.coalesce("pp", F.lit(0)).alias("pp"),
                     F.coalesce("support", F.lit(0)).cast("bigint").alias("support"))
    precision = _safe_ratio(F.col("tp"), F.col("pp"))
    recall = _safe_ratio(F.col("tp"), F.col("support"))
    per = per.withColumns({"precision": precision, "recall": recall})
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))
                ).otherwise(F.lit(0.0))
    return per.withColumn("f1", f1)


def accuracy_table(cells: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Rows, correct rows and accuracy per key."""
    return (cells.groupBy(*keys).agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum(F.when(F.col("truth") == F.col("pred"), F.col("rows")).otherwise(0)).cast("bigint").alias("correct"))
        .withColumn("accuracy", F.col("correct") / F.col("rows")))


def weighted_prf(cells: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Precision, recall and F1 averaged over classes, weighted by true rows."""
    per = per_class_metrics(cells, keys)
    return per.groupBy(*keys).agg(*[
        (F.sum(F.col(m) * F.col("support")) / F.sum("support")).alias(m)
        for m in ("precision", "recall", "f1")])


def classification_report(cells: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per-class rows, then accuracy, macro avg and weighted avg rows (support = all rows)."""
    if not keys:
        cells = cells.withColumn("__all", F.lit(0))
        return classification_report(cells, ["__all"]).drop("__all")
    keys = list(keys)
    per = per_class_metrics(cells, keys)
    totals = accuracy_table(cells, keys)
    cols = keys + ["class", "precision", "recall", "f1", "support"]
    class_rows = per.select(*cols)
    acc = totals.select(*keys, F.lit("accuracy").alias("class"),
                        F.col("accuracy").alias("precision"), F.col("accuracy").alias("recall"),
                        F.col("accuracy").alias("f1"), F.col("rows").alias("support"))
    avgs = per.groupBy(*keys).agg(
        *[F.avg(m).alias(f"macro_{m}") for m in ("precision", "recall", "f1")],
        *[(F.sum(F.col(m) * F.col("support")) / F.sum("support")).alias(f"w_{m}")
          for m in ("precision", "recall", "f1")])
    avgs = avgs.join(totals.select(*keys, "rows"), on=keys, how="inner")
    macro = avgs.select(*keys, F.lit("macro avg").alias("class"),
                        *[F.col(f"macro_{m}").alias(m) for m in ("precision", "recall", "f1")],
                        F.col("rows").alias("support"))
    weighted = avgs.select(*keys, F.lit("weighted avg").alias("class"),
                           *[F.col(f"w_{m}").alias(m) for m in ("precision", "recall", "f1")],
                           F.col("rows").alias("support"))
    return class_rows.unionByName(acc).unionByName(macro).unionByName(weighted)


def confusion_matrix(cells: DataFrame, classes: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Counts on the full class grid per key, zero cells included.

    ``classes`` lists (keys, class) pairs that must appear besides the labels seen in ``cells``;
    the grid is the class set joined with itself on the keys, so it is bounded by classes squared.
    """
    if not keys:
        cells = cells.withColumn("__all", F.lit(0))
        classes = classes.withColumn("__all", F.lit(0))
        return confusion_matrix(cells, classes, ["__all"]).drop("__all")
    keys = list(keys)
    seen = (cells.select(*keys, F.col("truth").alias("class"))
            .unionByName(cells.select(*keys, F.col("pred").alias("class"))))
    class_set = classes.select(*keys, "class").unionByName(seen).filter(F.col("class").isNotNull()).distinct()
    t = class_set.withColumnRenamed("class", "true_label")
    p = class_set.withColumnRenamed("class", "predicted_label")
    grid = t.join(p, on=keys, how="inner")
    counted = cells.select(*keys, F.col("truth").alias("true_label"),
                           F.col("pred").alias("predicted_label"), "rows")
    return (grid.join(counted, on=keys + ["true_label", "predicted_label"], how="left")
            .select(*keys, "true_label", "predicted_label",
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))
