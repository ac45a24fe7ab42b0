"""Reference SQL (DuckDB dialect) for the drift reports of :mod:`inplay.plans.monitoring`."""

from __future__ import annotations

from inplay import presets
from inplay.plans.raw_sql import PREPARE_FEATURES_SQL, PROCESSED_WITH_SEASON_SQL

_INPUTS = [c for c in presets.NUMERIC_FEATURES if c not in ("swing_efficiency_ratio", "speed_differential")]
_REQUESTS = f"""
SELECT *, CASE WHEN swing_length <> 0 THEN bat_speed / swing_length END AS swing_efficiency_ratio,
       bat_speed - pitch_velocity AS speed_differential
FROM (SELECT pitch_type, {', '.join(f'CASE WHEN NOT isnan({c}) THEN {c} END AS {c}' for c in _INPUTS)} FROM scoring_requests)
"""
_CELLS = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, {c} AS number, NULL AS label, {side} AS side FROM {source}"
    for source, side in (("training", 0), ("requests", 1)) for c in presets.NUMERIC_FEATURES)

# Missing shares of training rows and requests and the distance of their other values, per feature.
SERVING_DRIFT_SQL = f"""
WITH training AS ({PREPARE_FEATURES_SQL}), requests AS ({_REQUESTS}),
cells AS ({_CELLS}
  UNION ALL SELECT 'pitch_type', NULL, pitch_type, 0 FROM training
  UNION ALL SELECT 'pitch_type', NULL, pitch_type, 1 FROM requests),
totals AS (
  SELECT feature, count(*) FILTER (side = 0) AS rows0, count(*) FILTER (side = 1) AS rows1,
         count(coalesce(number::VARCHAR, label)) FILTER (side = 0) AS known0,
         count(coalesce(number::VARCHAR, label)) FILTER (side = 1) AS known1
  FROM cells GROUP BY feature),
counted AS (
  SELECT feature, number, label, count(*) FILTER (side = 0) AS n0, count(*) FILTER (side = 1) AS n1
  FROM cells WHERE number IS NOT NULL OR label IS NOT NULL GROUP BY ALL),
gaps AS (
  SELECT feature, abs(n0 / known0 - n1 / known1) AS single,
         abs(sum(n0) OVER upto / known0 - sum(n1) OVER upto / known1) AS running
  FROM counted JOIN totals USING (feature) WHERE known0 > 0 AND known1 > 0
  WINDOW upto AS (PARTITION BY feature ORDER BY number)),
distances AS (
  SELECT feature, CASE WHEN feature = 'pitch_type' THEN sum(single) / 2 ELSE max(running) END AS distance
  FROM gaps GROUP BY feature)
SELECT feature, (rows0 - known0) / rows0 AS training_missing_share, (rows1 - known1) / rows1 AS request_missing_share, distance
FROM totals LEFT JOIN distances USING (feature)
"""

_SEASONS = " UNION ALL ".join(
    f"SELECT season, '{c}' AS feature, avg({c}::DOUBLE) AS mean, median({c}::DOUBLE) AS median, "
    f"(count(*) - count({c})) / count(*) AS missing_share FROM processed GROUP BY season" for c in presets.DESCRIBED_FEATURES)

# Mean, median and missing share per season and feature beside those of the season before.
SEASON_DRIFT_SQL = f"""
WITH processed AS ({PROCESSED_WITH_SEASON_SQL}), seasons AS ({_SEASONS}),
paired AS (
  SELECT *, lag(season) OVER w AS previous_season, lag(mean) OVER w AS previous_mean,
         lag(median) OVER w AS previous_median, lag(missing_share) OVER w AS previous_missing_share
  FROM seasons WINDOW w AS (PARTITION BY feature ORDER BY season))
SELECT season, previous_season, feature, mean, previous_mean, mean - previous_mean AS mean_shift,
       median, previous_median, median - previous_median AS median_shift,
       missing_share, previous_missing_share, missing_share - previous_missing_share AS missing_share_shift
FROM paired WHERE previous_season IS NOT NULL
"""
