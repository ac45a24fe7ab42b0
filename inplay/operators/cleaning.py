"""Cleaning operators for the raw and processed batted-ball tables.

Each operator is ``DataFrame -> DataFrame`` and skips itself when an input column is absent. Column
lists that depend on the data (empty and sparse columns) come from one profiling aggregate, the
only action these operators take; its result has one row, or one row per season.
"""

from __future__ import annotations

from functools import reduce
from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from inplay import presets
from inplay.functions import features as feat
from inplay.functions.text import PLACEHOLDER, blank_to_null as blank_expr, has_value, parse_decimal


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def _col(name: str) -> Column:
    return F.col(f"`{name}`")


def blank_to_null(df: DataFrame) -> DataFrame:
    """Empty or white-space-only text becomes null in every string column; nothing is trimmed."""
    strings = set(string_columns(df))
    return df.select(*[
        blank_expr(_col(c)).alias(c) if c in strings else _col(c) for c in df.columns
    ])


def any_value(columns: Iterable[str]) -> Column:
    """True when at least one of the columns holds a non-blank value."""
    checks = [has_value(_col(c)) for c in columns]
    return reduce(lambda a, b: a | b, checks, F.lit(False))


def drop_empty_rows(df: DataFrame, ignore: Sequence[str] = ("season", "row_id")) -> DataFrame:
    """Keep rows where some data column (not season or row ids) is neither null nor blank."""
    data_cols = [c for c in df.columns if c not in ignore]
    return df.filter(any_value(data_cols))


def value_counts(df: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """Non-blank cell counts per column plus the row count, in one aggregate."""
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(has_value(_col(c))).alias(f"__v{i}") for i, c in enumerate(columns)
    ]
    row = df.agg(*aggs).first()
    out = {"__rows": int(row["__rows"])}
    for i, c in enumerate(columns):
        out[c] = int(row[f"__v{i}"])
    return out


def empty_columns(df: DataFrame, protect: Sequence[str] = ("season",)) -> list[str]:
    cols = [c for c in df.columns if c not in protect]
    counts = value_counts(df, cols)
    return [c for c in cols if counts[c] == 0]


def drop_empty_columns(df: DataFrame, protect: Sequence[str] = ("season",)) -> DataFrame:
    """Drop columns in which every cell is null or blank."""
    return df.drop(*empty_columns(df, protect))


def sparse_columns(df: DataFrame, threshold: float = presets.SPARSE_NULL_SHARE,
                   protect: Sequence[str] = ("season",)) -> list[str]:
    """Columns whose missing share over the frame's rows is strictly above ``threshold``."""
    cols = [c for c in df.columns if c not in protect]
    counts = value_counts(df, cols)
    n = counts["__rows"]
    if n == 0:
        return []
    return [c for c in cols if (n - counts[c]) / n > threshold]


def drop_sparse_columns(df: DataFrame, threshold: float = presets.SPARSE_NULL_SHARE,
                        protect: Sequence[str] = ("season",)) -> DataFrame:
    """Drop columns missing in more than ``threshold`` of the rows that hold anything."""
    kept = drop_empty_rows(df, ignore=protect)
    return kept.drop(*sparse_columns(kept, threshold, protect))


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop the named columns that are present; names match exactly."""
    present = set(df.columns)
    return df.drop(*[n for n in names if n in present])


def drop_listed_columns(df: DataFrame) -> DataFrame:
    """Drop the movement, identity and raw leakage columns."""
    return drop_columns(
        df, presets.MOVEMENT_COLUMNS + presets.IDENTITY_COLUMNS + presets.LEAKAGE_COLUMNS_RAW)


def no_placeholder(columns: Iterable[str]) -> Column:
    """True when none of the columns equals the placeholder ``--`` exactly (null never matches)."""
    checks = [~_col(c).eqNullSafe(F.lit(PLACEHOLDER)) for c in columns]
    return reduce(lambda a, b: a & b, checks, F.lit(True))


def drop_sentinel_rows(df: DataFrame) -> DataFrame:
    """Drop rows in which any string column holds exactly ``--``."""
    return df.filter(no_placeholder(string_columns(df)))


def rename_columns(df: DataFrame, mapping: dict[str, str] = presets.RENAME_MAP) -> DataFrame:
    """Rename by an exact-name map; absent names are ignored, other columns keep their names."""
    present = set(df.columns)
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in present and k != v})


def coerce_numeric(df: DataFrame, columns: Sequence[str] = presets.MEASUREMENT_COLUMNS) -> DataFrame:
    """Parse the measurement columns as doubles; text that is not a plain decimal becomes null."""
    present = set(df.columns)
    return df.select(*[
        parse_decimal(_col(c)).alias(c) if c in columns and c in present else _col(c)
        for c in df.columns
    ])


def drop_missing_label(df: DataFrame, label: str = "result") -> DataFrame:
    """Drop rows without a label; a frame without the label column is returned unchanged."""
    if label not in df.columns:
        return df
    return df.filter(has_value(_col(label)))


def add_derived_features(df: DataFrame) -> DataFrame:
    """Add location flags, pitch category, swing efficiency and speed differential."""
    def get(name: str) -> Column:
        return _col(name) if name in df.columns else F.lit(None).cast("double")

    pitch_type = _col("pitch_type") if "pitch_type" in df.columns else F.lit(None).cast("string")
    return df.withColumns({
        "inside_pitch": feat.inside_pitch(get("px")),
        "high_pitch": feat.high_pitch(get("pz")),
        "low_pitch": feat.low_pitch(get("pz")),
        "pitch_category": feat.pitch_category(pitch_type),
        "swing_efficiency_ratio": feat.swing_efficiency_ratio(get("bat_speed"), get("swing_length")),
        "speed_differential": feat.speed_differential(get("bat_speed"), get("pitch_velocity")),
    })


def group_outcomes(df: DataFrame, label: str = "result") -> DataFrame:
    """Keep the play result as ``result_original`` and group ``result`` into outcome classes."""
    return df.withColumns({
        "result_original": _col(label),
        label: feat.grouped_outcome(_col(label)),
    })


def prepare_features(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Raw batted-ball rows to the processed feature table, in one narrow stage.

    Blanks become null; identity columns go; rows holding ``--`` in any remaining column go; columns
    are renamed and measurements parsed; rows without a result go; derived features are added; the
    leakage columns go and results are grouped. ``keep`` names extra columns (such as season) to
    carry through; they are excluded from the placeholder check.
    """
    df = blank_to_null(raw)
    df = drop_columns(df, [c for c in presets.IDENTITY_COLUMNS if c not in keep])
    df = df.filter(no_placeholder([c for c in string_columns(df) if c not in keep]))
    df = rename_columns(df)
    df = coerce_numeric(df)
    df = drop_missing_label(df)
    for c in presets.MEASUREMENT_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("double"))
    if "pitch_type" not in df.columns:
        df = df.withColumn("pitch_type", F.lit(None).cast("string"))
    df = add_derived_features(df)
    df = group_outcomes(df)
    return df.select(*[_col(c) for c in tuple(keep) + presets.PROCESSED_COLUMNS])


def filter_rare_classes(df: DataFrame, label: str = "result",
                        min_rows: int = presets.MIN_ROWS_PER_CLASS) -> DataFrame:
    """Drop rows whose class has fewer than ``min_rows`` rows.

    The per-class counts are a partial aggregate (one row per class per task), so a class holding
    most of the rows costs nothing extra; the rare classes are then removed with a broadcast
    anti-join of a table bounded by the number of classes.
    """
    rare = (df.groupBy(label).count().filter(F.col("count") < min_rows).select(label))
    return df.join(F.broadcast(rare), on=df[label].eqNullSafe(rare[label]), how="left_anti")


def select_features(df: DataFrame, requested: Sequence[str], target: str = "result") -> DataFrame:
    """Keep requested feature columns that exist, in request order, then the target.

    A requested name may carry an encoded-slot prefix (``num__`` or ``cat__``). An empty request,
    or one that matches nothing, keeps every column.
    """
    present = set(df.columns)
    chosen: list[str] = []
    for name in requested:
        base = name
        for prefix in ("num__", "cat__"):
            if base.startswith(prefix):
                base = base[len(prefix):]
                break
        if base in present and base != target and base not in chosen:
            chosen.append(base)
    if not chosen:
        return df
    return df.select(*[_col(c) for c in chosen + ([target] if target in present else [])])


def season_profile(df: DataFrame, season: str = "season") -> DataFrame:
    """Per season and column: rows holding anything, and the missing cells among them.

    One grouped aggregate with partial aggregation, so its result has one row per season and
    column however large a season is.
    """
    cols = [c for c in df.columns if c != season]
    holds = any_value(cols)
    aggs = [F.count_if(holds).alias("__rows")] + [
        F.count_if(holds & ~has_value(_col(c))).alias(f"__m{i}") for i, c in enumerate(cols)
    ]
    wide = df.groupBy(season).agg(*aggs)
    stack = ", ".join(f"'{c.replace(chr(39), chr(39) * 2)}', `__m{i}`" for i, c in enumerate(cols))
    long = wide.selectExpr(
        season, "__rows AS rows", f"stack({len(cols)}, {stack}) AS (column_name, missing_rows)")
    return long.select(
        season, "column_name", F.col("rows").cast("bigint").alias("rows"),
        F.col("missing_rows").cast("bigint").alias("missing_rows"),
        F.try_divide(F.col("missing_rows").cast("double"), F.col("rows")).alias("missing_share"),
    ).withColumn(
        "dropped",
        (F.col("missing_rows") == F.col("rows")) | (F.col("missing_share") > presets.SPARSE_NULL_SHARE),
    )


def clean_table(df: DataFrame, season: str = "season",
                threshold: float = presets.SPARSE_NULL_SHARE,
                drop: Sequence[str] = presets.MOVEMENT_COLUMNS) -> DataFrame:
    """Clean season by season, then union by name.

    Per season: blanks to null, rows empty in all columns out, listed columns out, and a column with no value or a
    missing share strictly above ``threshold`` is nulled for that season. A column dropped in every
    season disappears. One profile aggregate decides the columns; the masking is one projection.
    """
    base = drop_columns(df, drop)
    profile = season_profile(df, season).select(season, "column_name", "dropped").collect()
    dropped_by_season: dict = {}
    seasons = sorted({r[season] for r in profile if r[season] is not None})
    for r in profile:
        if r["dropped"]:
            dropped_by_season.setdefault(r[season], set()).add(r["column_name"])
    cols = [c for c in base.columns if c != season]
    everywhere = {c for c in cols if seasons and all(c in dropped_by_season.get(s, set()) for s in seasons)}
    kept_rows = drop_empty_rows(df, ignore=(season,))
    exprs = []
    for c in base.columns:
        if c == season:
            exprs.append(_col(c))
            continue
        if c in everywhere:
            continue
        cleaned = blank_expr(_col(c)) if c in string_columns(base) else _col(c)
        masked_in = [s for s in seasons if c in dropped_by_season.get(s, set())]
        if masked_in:
            cleaned = F.when(~_col(season).isin(masked_in) | _col(season).isNull(), cleaned)
        exprs.append(cleaned.alias(c))
    return kept_rows.select(*exprs)
