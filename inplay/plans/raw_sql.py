"""Reference SQL (DuckDB dialect) for the raw-table jobs in :mod:`inplay.plans.raw`.

Each constant states, over the views ``batted_balls_raw`` and friends, what a job returns; the
tests compare the Spark jobs with them. The pieces below are assembled once at import time.
"""

from __future__ import annotations

from inplay import presets

# Columns of the raw batted-ball table, in table order (all text except season).
RAW_TEXT_COLUMNS = (
    "rk", "player", "team", "game_date", "vs", "pitch_mph", "perceived_velocity", "spin_rate_rpm",
    "vertical_release_pt_ft", "horizontal_release_pt_ft", "extension_ft", "px_ft", "pz_ft",
    "arm_angle", "pitch_type", "downward_movement_w_gravity_in", "glove_arm_side_movement_in",
    "vertical_movement_w_o_gravity_in", "movement_toward_away_from_batter_in", "ev_mph",
    "adj_ev_mph", "sweet_spot_speed_mph", "la", "dist_ft", "bat_speed", "swing_length_ft", "xwoba",
    "zone", "result",
)

_WS = (r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
       r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")
_BLANK = f"'^{_WS}*$'"
_EDGE = f"'^{_WS}+|{_WS}+$'"
_DECIMAL = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _lit_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def _blank_to_null(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, {_BLANK}) THEN NULL ELSE {c} END"


def _has_value(c: str) -> str:
    return f"coalesce(NOT regexp_matches({c}, {_BLANK}), false)"


def _parse(c: str) -> str:
    t = f"regexp_replace({c}, {_EDGE}, '', 'g')"
    v = f"CASE WHEN regexp_matches({t}, {_DECIMAL}) THEN TRY_CAST({t} AS DOUBLE) END"
    return f"CASE WHEN isfinite({v}) THEN {v} END"


_PITCH_CATEGORY = "CASE " + " ".join(
    f"WHEN pitch_type IN ({_lit_list(members)}) THEN '{name}'"
    for name, members in presets.PITCH_CATEGORIES) + " ELSE 'Other' END"

_OUTCOME = "CASE " + " ".join(
    f"WHEN result IN ({_lit_list(members)}) THEN '{name}'"
    for name, members in presets.OUTCOME_GROUPS) + " ELSE result END"

_RENAMED = {raw: presets.RENAME_MAP.get(raw, raw) for raw in RAW_TEXT_COLUMNS}
_NON_IDENTITY = [c for c in RAW_TEXT_COLUMNS if c not in presets.IDENTITY_COLUMNS]
_NO_PLACEHOLDER = " AND ".join(f"{c} IS DISTINCT FROM '--'" for c in _NON_IDENTITY)
_MEASURE_RAW = {v: k for k, v in presets.RENAME_MAP.items() if v in presets.MEASUREMENT_COLUMNS}

# Blank text cells of the raw table as nulls, every other value unchanged.
BLANK_TO_NULL_SQL = "SELECT " + ", ".join(
    f"{_blank_to_null(c)} AS {c}" for c in RAW_TEXT_COLUMNS) + ", season FROM batted_balls_raw"

# Raw rows that hold something besides season.
DROP_EMPTY_ROWS_SQL = ("SELECT * FROM batted_balls_raw WHERE "
                       + " OR ".join(_has_value(c) for c in RAW_TEXT_COLUMNS))

# Raw rows without the listed movement, identity and leakage columns.
DROP_LISTED_COLUMNS_SQL = "SELECT " + ", ".join(
    c for c in RAW_TEXT_COLUMNS
    if c not in presets.MOVEMENT_COLUMNS + presets.IDENTITY_COLUMNS + presets.LEAKAGE_COLUMNS_RAW
) + " FROM batted_balls_raw"

# Raw rows in which no text column is exactly the placeholder.
DROP_SENTINEL_ROWS_SQL = ("SELECT * FROM batted_balls_raw WHERE "
                          + " AND ".join(f"{c} IS DISTINCT FROM '--'" for c in RAW_TEXT_COLUMNS))

# Raw columns under their model names.
RENAME_COLUMNS_SQL = "SELECT " + ", ".join(
    f"{c} AS {_RENAMED[c]}" for c in RAW_TEXT_COLUMNS) + ", season FROM batted_balls_raw"

# Renamed raw table with the eleven measurements parsed as plain decimals.
COERCE_NUMERIC_SQL = "SELECT " + ", ".join(
    (f"{_parse(c)} AS {_RENAMED[c]}" if _RENAMED[c] in presets.MEASUREMENT_COLUMNS
     else f"{c} AS {_RENAMED[c]}") for c in RAW_TEXT_COLUMNS) + ", season FROM batted_balls_raw"

# Raw rows with an outcome.
DROP_MISSING_LABEL_SQL = f"SELECT * FROM batted_balls_raw WHERE {_has_value('result')}"

# Detailed results grouped into outcome classes, with the original kept.
GROUP_OUTCOMES_SQL = (f"SELECT result AS result_original, {_OUTCOME} AS result "
                      f"FROM batted_balls_raw WHERE {_has_value('result')}")

_BLANKED = ("SELECT " + ", ".join(f"{_blank_to_null(c)} AS {c}" for c in RAW_TEXT_COLUMNS)
            + ", season FROM batted_balls_raw")

_PROCESSED_BODY = f"""
WITH blanked AS ({_BLANKED}),
kept AS (SELECT * FROM blanked WHERE {_NO_PLACEHOLDER} AND result IS NOT NULL),
typed AS (
  SELECT {', '.join(f'{_parse(_MEASURE_RAW[m])} AS {m}' for m in presets.MEASUREMENT_COLUMNS)},
         pitch_type, result, season
  FROM kept
)
SELECT pitch_velocity, perceived_velocity, spin_rate, vertical_release, horizontal_release,
       extension, px, pz, arm_angle, bat_speed, swing_length, pitch_type,
       coalesce(px < 0, false) AS inside_pitch,
       coalesce(pz > 3.2, false) AS high_pitch,
       coalesce(pz < 2.0, false) AS low_pitch,
       {_PITCH_CATEGORY} AS pitch_category,
       CASE WHEN swing_length <> 0 THEN bat_speed / swing_length END AS swing_efficiency_ratio,
       bat_speed - pitch_velocity AS speed_differential,
       {_OUTCOME} AS result,
       result AS result_original,
       season
FROM typed
"""

# The processed feature table derived from the raw rows.
PREPARE_FEATURES_SQL = ("SELECT * EXCLUDE (season) FROM (" + _PROCESSED_BODY + ")")

# Processed rows with each row's season kept.
PROCESSED_WITH_SEASON_SQL = _PROCESSED_BODY

_PROCESSED = f"({PREPARE_FEATURES_SQL})"

# Rows per outcome class, largest first.
CLASS_DISTRIBUTION_SQL = f"""
SELECT result, count(*)::BIGINT AS rows FROM {_PROCESSED} p
WHERE result IS NOT NULL GROUP BY result ORDER BY rows DESC, result
"""

# Distinct raw results, null included.
DISTINCT_LABELS_SQL = "SELECT DISTINCT result FROM batted_balls_raw"

# Missing cells per raw column.
MISSING_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT {i} AS pos, '{c}' AS column_name, 'string' AS data_type, "
    f"count_if(NOT {_has_value(c)})::BIGINT AS missing_rows, "
    f"count_if(NOT {_has_value(c)})::DOUBLE / count(*) AS missing_share FROM batted_balls_raw"
    for i, c in enumerate(RAW_TEXT_COLUMNS)
) + (f" UNION ALL SELECT {len(RAW_TEXT_COLUMNS)}, 'season', 'int', count_if(season IS NULL)::BIGINT, "
     "count_if(season IS NULL)::DOUBLE / count(*) FROM batted_balls_raw")
MISSING_PROFILE_SQL = ("SELECT column_name, data_type, missing_rows, missing_share FROM ("
                       + MISSING_PROFILE_SQL + ") ORDER BY pos")

_RARE_FREE = f"""
(SELECT * FROM {_PROCESSED} p WHERE result IN (
   SELECT result FROM {_PROCESSED} q GROUP BY result HAVING count(*) >= 5))
"""

# Processed rows of classes with at least five rows.
FILTER_RARE_CLASSES_SQL = f"SELECT * FROM {_RARE_FREE}"

_DESCRIBED = presets.DESCRIBED_FEATURES


def _describe(source: str, keys: str, with_count: bool) -> str:
    parts = []
    for f in _DESCRIBED:
        v = f"{f}::DOUBLE"
        cnt = f"count({v})::BIGINT AS count, " if with_count else ""
        parts.append(
            f"SELECT {keys}, '{f}' AS feature, {cnt}avg({v}) AS mean, median({v}) AS median, "
            f"stddev_samp({v}) AS std, min({v}) AS min, max({v}) AS max "
            f"FROM {source} s WHERE result IS NOT NULL GROUP BY {keys}")
    return " UNION ALL ".join(parts)


# Mean, median, sample std, min and max per outcome class and feature.
OUTCOME_FEATURE_STATS_SQL = ("SELECT result AS outcome, * EXCLUDE (result) FROM ("
                             + _describe(_PROCESSED, "result", False) + ")")

# The same per season, with counts.
OUTCOME_STATS_BY_SEASON_SQL = (
    "SELECT season, result AS outcome, * EXCLUDE (season, result) FROM ("
    + _describe(f"({PROCESSED_WITH_SEASON_SQL})", "season, result", True) + ")")

_PAIRS = [tuple(sorted((a, b))) for i, a in enumerate(presets.NUMERIC_FEATURES)
          for b in presets.NUMERIC_FEATURES[i + 1:]]

# Pearson correlation per feature pair over rows where both are present.
CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, "
    f"CASE WHEN regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 "
    f"THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END AS correlation, "
    f"regr_count({b}, {a})::BIGINT AS pairs FROM {_PROCESSED} p"
    for a, b in _PAIRS)

# Rows per pitch category and outcome with the share of the category.
PITCH_CATEGORY_OUTCOME_MIX_SQL = f"""
SELECT pitch_category, result, count(*)::BIGINT AS rows,
       count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY pitch_category) AS share
FROM {_PROCESSED} p GROUP BY pitch_category, result
"""

# Pitch types with nulls filled.
IMPUTE_CATEGORY_SQL = f"SELECT coalesce(pitch_type, 'missing') AS pitch_type FROM {_PROCESSED} p"

_SELECTED = ("bat_speed", "swing_length", "pz", "px", "horizontal_release", "spin_rate",
             "swing_efficiency_ratio", "arm_angle", "speed_differential", "vertical_release",
             "extension", "perceived_velocity", "pitch_velocity")

# The requested feature columns in request order, then the target.
SELECT_FEATURES_SQL = f"SELECT {', '.join(_SELECTED)}, result FROM {_PROCESSED} p"

# Class numbering in sorted order.
ENCODE_LABELS_SQL = f"""
SELECT result AS label, (row_number() OVER (ORDER BY result) - 1)::INTEGER AS index
FROM (SELECT DISTINCT result FROM {_RARE_FREE} r)
"""

# Balanced class weights.
BALANCED_CLASS_WEIGHTS_SQL = f"""
SELECT result AS class, count(*)::BIGINT AS rows,
       (SELECT count(*) FROM {_RARE_FREE} a)::DOUBLE
         / ((SELECT count(DISTINCT result) FROM {_RARE_FREE} b) * count(*)) AS weight
FROM {_RARE_FREE} r GROUP BY result
"""

# Class quotas of the stratified 80/20 split.
STRATIFIED_SPLIT_SQL = f"""
WITH c AS (SELECT result AS class, count(*) AS n_c FROM {_RARE_FREE} r GROUP BY result),
t AS (SELECT sum(n_c) AS n, ceil(0.2 * sum(n_c))::BIGINT AS t FROM c),
q AS (SELECT class, n_c, floor(n_c * t / n)::BIGINT AS base, (n_c * t) % n AS rem, t FROM c, t),
r AS (SELECT *, row_number() OVER (ORDER BY rem DESC, class) AS pos,
             t - sum(base) OVER () AS missing FROM q)
SELECT class, n_c::BIGINT AS rows,
       (base + CASE WHEN pos <= missing THEN 1 ELSE 0 END)::BIGINT AS test_rows,
       (n_c - base - CASE WHEN pos <= missing THEN 1 ELSE 0 END)::BIGINT AS train_rows
FROM r
"""

_NUM = presets.NUMERIC_FEATURES

# Medians of the numeric features over rare-free processed rows.
IMPUTE_MEDIAN_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS feature, median({f}) AS median FROM {_RARE_FREE} r HAVING count({f}) > 0"
    for f in _NUM)

# Mean and population std after median filling.
STANDARD_SCALE_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS feature, avg(v) AS mean, "
    f"CASE WHEN stddev_pop(v) = 0 THEN 1.0 ELSE stddev_pop(v) END AS std FROM ("
    f"SELECT coalesce({f}, (SELECT median({f}) FROM {_RARE_FREE} m)) AS v FROM {_RARE_FREE} r) "
    f"HAVING count(v) > 0"
    for f in _NUM)

_CATS = (("pitch_type", "coalesce(pitch_type, 'missing')"),
         ("inside_pitch", "CASE WHEN inside_pitch THEN 'True' ELSE 'False' END"),
         ("high_pitch", "CASE WHEN high_pitch THEN 'True' ELSE 'False' END"),
         ("low_pitch", "CASE WHEN low_pitch THEN 'True' ELSE 'False' END"),
         ("pitch_category", "pitch_category"))

# One-hot vocabulary: sorted distinct values per categorical feature.
ONE_HOT_ENCODE_SQL = "SELECT feature, category, (row_number() OVER (PARTITION BY feature ORDER BY category) - 1)::INTEGER AS slot FROM (" + " UNION ".join(
    f"SELECT DISTINCT '{f}' AS feature, {e} AS category FROM {_RARE_FREE} r" for f, e in _CATS) + ")"

_FIRST_SENTINEL = "CASE " + " ".join(
    f"WHEN {c} = '--' THEN '{c}'" for c in _NON_IDENTITY) + " END"

# Every raw row accounted for through feature preparation and the rare-class filter.
ROW_AUDIT_SQL = f"""
WITH blanked AS ({_BLANKED}),
fate AS (
  SELECT {_FIRST_SENTINEL} AS sentinel_col,
         {_OUTCOME} AS klass, result
  FROM blanked
),
kept AS (SELECT klass, count(*) AS n FROM fate WHERE sentinel_col IS NULL AND result IS NOT NULL GROUP BY klass)
SELECT 'input' AS stage, NULL AS column_name, count(*)::BIGINT AS rows FROM fate
UNION ALL
SELECT 'sentinel', sentinel_col, count(*)::BIGINT FROM fate WHERE sentinel_col IS NOT NULL GROUP BY sentinel_col
UNION ALL
SELECT 'missing_label', NULL, count(*)::BIGINT FROM fate WHERE sentinel_col IS NULL AND result IS NULL
UNION ALL
SELECT 'rare_class', NULL, coalesce(sum(n) FILTER (WHERE n < 5), 0)::BIGINT FROM kept
UNION ALL
SELECT 'output', NULL, coalesce(sum(n) FILTER (WHERE n >= 5), 0)::BIGINT FROM kept
"""

_SEASON_ROWS = " OR ".join(_has_value(c) for c in RAW_TEXT_COLUMNS)

# Per season and raw column: rows holding anything and missing cells among them.
SEASON_MISSING_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT season, '{c}' AS column_name, count(*)::BIGINT AS rows, "
    f"count_if(NOT {_has_value(c)})::BIGINT AS missing_rows, "
    f"count_if(NOT {_has_value(c)})::DOUBLE / count(*) AS missing_share, "
    f"(count_if(NOT {_has_value(c)}) = count(*) OR count_if(NOT {_has_value(c)})::DOUBLE / count(*) > 0.95) AS dropped "
    f"FROM batted_balls_raw WHERE {_SEASON_ROWS} GROUP BY season"
    for c in RAW_TEXT_COLUMNS)

_RULE = """CASE
  WHEN coalesce(pitch_velocity > 95 AND inside_pitch AND swing_length > 7, false) THEN 'Home Run'
  WHEN coalesce(bat_speed > 80 AND swing_efficiency_ratio > 12, false) THEN 'Extra-Base Hit'
  WHEN coalesce(bat_speed > 75 AND NOT high_pitch AND NOT low_pitch, false) THEN 'Single'
  ELSE 'Out' END"""


def report_sql(scored: str, keys: str = "") -> str:
    """A classification report over ``scored`` rows (columns truth, pred, plus optional keys)."""
    k = f"{keys}, " if keys else ""
    on = " AND ".join(f"a.{x.strip()} = b.{x.strip()}" for x in keys.split(",")) if keys else "true"
    part = f"PARTITION BY {keys}" if keys else ""
    return f"""
WITH s AS ({scored}),
labels AS (SELECT DISTINCT {k}truth AS class FROM s UNION SELECT DISTINCT {k}pred FROM s),
per AS (
  SELECT {', '.join('l.' + x.strip() for x in keys.split(',')) + ', ' if keys else ''}l.class,
    (SELECT count(*) FROM s WHERE {'s.' + ' AND s.'.join(f'{x.strip()} = l.{x.strip()}' for x in keys.split(',')) + ' AND ' if keys else ''}truth = l.class AND pred = l.class) AS tp,
    (SELECT count(*) FROM s WHERE {'s.' + ' AND s.'.join(f'{x.strip()} = l.{x.strip()}' for x in keys.split(',')) + ' AND ' if keys else ''}pred = l.class) AS pp,
    (SELECT count(*) FROM s WHERE {'s.' + ' AND s.'.join(f'{x.strip()} = l.{x.strip()}' for x in keys.split(',')) + ' AND ' if keys else ''}truth = l.class) AS support
  FROM labels l
),
m AS (
  SELECT *, CASE WHEN pp > 0 THEN tp::DOUBLE / pp ELSE 0 END AS precision,
            CASE WHEN support > 0 THEN tp::DOUBLE / support ELSE 0 END AS recall
  FROM per
),
f AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1 FROM m),
tot AS (SELECT {k}count(*) AS n, count_if(truth = pred) AS correct FROM s {'GROUP BY ' + keys if keys else ''})
SELECT {k}class, precision, recall, f1, support::BIGINT AS support FROM f
UNION ALL
SELECT {k}'accuracy', correct::DOUBLE / n, correct::DOUBLE / n, correct::DOUBLE / n, n::BIGINT FROM tot
UNION ALL
SELECT {', '.join('a.' + x.strip() for x in keys.split(',')) + ', ' if keys else ''}'macro avg', avg(precision), avg(recall), avg(f1), max(b.n)::BIGINT
FROM f a JOIN tot b ON {on} {'GROUP BY ' + ', '.join('a.' + x.strip() for x in keys.split(',')) if keys else ''}
UNION ALL
SELECT {', '.join('a.' + x.strip() for x in keys.split(',')) + ', ' if keys else ''}'weighted avg', sum(precision * support) / max(b.n), sum(recall * support) / max(b.n),
       sum(f1 * support) / max(b.n), max(b.n)::BIGINT
FROM f a JOIN tot b ON {on} {'GROUP BY ' + ', '.join('a.' + x.strip() for x in keys.split(',')) if keys else ''}
"""


# The fixed baseline rules evaluated against the processed outcome classes.
RULE_BASELINE_REPORT_SQL = report_sql(
    f"SELECT result AS truth, {_RULE} AS pred FROM {_PROCESSED} p WHERE result IS NOT NULL")
