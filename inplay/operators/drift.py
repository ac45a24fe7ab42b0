"""How far two tables' values lie apart, feature by feature, and how a feature moves from season to season."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inplay import presets
from inplay.functions.text import nan_to_null
from inplay.operators.stats import describe_by_group
from inplay.session import cut_lineage


def _value_counts(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]) -> DataFrame:
    """Rows per feature (``place``) and value, a ``number`` or a ``label``; both are null if it is missing."""
    cells = [F.struct(F.lit(i).alias("place"), nan_to_null(F.col(f"`{c}`").cast("double")).alias("number"),
                      F.lit(None).cast("string").alias("label")) for i, c in enumerate(numeric)]
    cells += [F.struct(F.lit(i).alias("place"), F.lit(None).cast("double").alias("number"),
                       F.col(f"`{c}`").alias("label")) for i, c in enumerate(categorical, start=len(numeric))]
    return (df.select(F.explode(F.array(*cells)).alias("cell"))
            .groupBy("cell.place", "cell.number", "cell.label").agg(F.count("*").alias("rows")))


def distribution_distances(old: DataFrame, new: DataFrame, numeric: Sequence[str], categorical: Sequence[str]) -> DataFrame:
    """Per feature, the share of missing values (null or NaN) on either side and the ``distance`` of the others.

    For numbers that is the largest difference between the shares of values up to any point, for texts half the
    sum of the differences between their shares: 0 if the distributions are equal, 1 if they don't overlap, null
    if a side has no values. The distinct values are cut into ranges with running counts inside each, so that no task
    sorts a whole feature."""
    zero = F.lit(0).cast("long")
    sides = (_value_counts(old, numeric, categorical).withColumns({"old": F.col("rows"), "new": zero})
             .unionByName(_value_counts(new, numeric, categorical).withColumns({"old": zero, "new": F.col("rows")})))
    counts = sides.groupBy("place", "number", "label").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    # Written once, as another run could draw other ranges.
    counts = cut_lineage(counts.repartitionByRange("place", "number", "label").withColumn("range", F.spark_partition_id()))
    known = F.col("number").isNotNull() | F.col("label").isNotNull()
    ranges = counts.groupBy("place", "range").agg(*[
        a for s in ("old", "new") for a in (F.sum(s).alias(f"{s}_rows"), F.sum(F.when(known, F.col(s)).otherwise(0)).alias(s))])
    # One row per feature and range: at most the number of partitions and features together.
    whole = Window.partitionBy("place")
    earlier = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("place", "range", *[c for s in ("old", "new") for c in (
        F.coalesce(F.sum(s).over(earlier), zero).alias(f"{s}_before"), F.sum(s).over(whole).alias(f"{s}_known"),
        F.sum(f"{s}_rows").over(whole).alias(f"{s}_rows"))])
    inside = Window.partitionBy("place", "range").orderBy("number", "label")

    def upto(side: str):
        return (F.col(f"{side}_before") + F.sum(F.when(known, F.col(side)).otherwise(0)).over(inside)) / F.col(f"{side}_known")

    def share(side: str):
        return F.col(side) / F.col(f"{side}_known")

    both = (F.col("old_known") > 0) & (F.col("new_known") > 0)
    gaps = counts.join(F.broadcast(ranges), ["place", "range"]).select(
        "place", "old_rows", "old_known", "new_rows", "new_known",
        F.when(both & known, F.abs(upto("old") - upto("new"))).alias("running"),
        F.when(both & known, F.abs(share("old") - share("new"))).alias("single"))
    found = gaps.groupBy("place", "old_rows", "old_known", "new_rows", "new_known").agg(
        F.when(F.col("place") < len(numeric), F.max("running")).otherwise(F.least(F.sum("single") / 2, F.lit(1.0))).alias("distance"))
    names = old.sparkSession.createDataFrame([*enumerate([*numeric, *categorical])], "place int, feature string")
    return names.join(found, "place", "left").select(
        "feature", *[F.try_divide(F.col(f"{s}_rows") - F.col(f"{s}_known"), F.col(f"{s}_rows")).alias(f"{s}_missing_share")
                     for s in ("old", "new")], "distance")


def season_shifts(df: DataFrame, features: Sequence[str] = presets.DESCRIBED_FEATURES) -> DataFrame:
    """Per season and feature, mean, exact median and missing share beside those of the nearest earlier season.

    The earliest season has no rows of its own; shifts are null where either value is."""
    described = describe_by_group(df.withColumn("__row", F.lit(1)), ["season"], [*features, "__row"], with_count=True)
    rows = F.max(F.when(F.col("feature") == "__row", F.col("count"))).over(Window.partitionBy("season"))
    values = ("mean", "median", "missing_share")
    of_feature = Window.partitionBy("feature").orderBy("season")
    paired = (described.withColumn("missing_share", (rows - F.col("count")) / rows).where("feature != '__row'")
              .withColumns({f"previous_{c}": F.lag(c).over(of_feature) for c in ("season", *values)}))
    return paired.where("previous_season IS NOT NULL").select(
        "season", "previous_season", "feature",
        *[x for c in values for x in (F.col(c), F.col(f"previous_{c}"), (F.col(c) - F.col(f"previous_{c}")).alias(f"{c}_shift"))])
