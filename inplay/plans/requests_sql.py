"""Reference SQL (DuckDB dialect) for the jobs in :mod:`inplay.plans.requests`."""

from __future__ import annotations

from inplay import presets
from inplay.plans.raw_sql import _PITCH_CATEGORY, _lit_list


def _v(c: str) -> str:
    return f"CASE WHEN NOT isnan({c}) THEN {c} END"


_FLAGS = f"""
SELECT *, coalesce({_v('px')} < 0, false) AS inside_pitch,
          coalesce({_v('pz')} > 3.2, false) AS high_pitch,
          coalesce({_v('pz')} < 2.0, false) AS low_pitch,
          CASE WHEN {_v('swing_length')} <> 0 AND isfinite({_v('bat_speed')} / {_v('swing_length')})
               THEN {_v('bat_speed')} / {_v('swing_length')} END AS swing_efficiency_ratio
FROM scoring_requests
"""

# Plate-location flags per request.
LOCATION_FLAGS_SQL = f"SELECT request_id, inside_pitch, high_pitch, low_pitch FROM ({_FLAGS})"

# Pitch category per request.
PITCH_CATEGORY_SQL = f"SELECT request_id, pitch_type, {_PITCH_CATEGORY} AS pitch_category FROM scoring_requests"

# Swing efficiency per request.
SWING_EFFICIENCY_SQL = f"SELECT request_id, swing_efficiency_ratio FROM ({_FLAGS})"

# Bat speed minus pitch velocity per request.
SPEED_DIFFERENTIAL_SQL = (f"SELECT request_id, {_v('bat_speed')} - {_v('pitch_velocity')} "
                          "AS speed_differential FROM scoring_requests")

_RULED = f"""
SELECT request_id, CASE
  WHEN coalesce({_v('pitch_velocity')} > 95 AND inside_pitch AND {_v('swing_length')} > 7, false) THEN 'Home Run'
  WHEN coalesce({_v('bat_speed')} > 80 AND swing_efficiency_ratio > 12, false) THEN 'Extra-Base Hit'
  WHEN coalesce({_v('bat_speed')} > 75 AND NOT high_pitch AND NOT low_pitch, false) THEN 'Single'
  ELSE 'Out' END AS predicted_class
FROM ({_FLAGS})
"""

_LABELS = presets.CLASS_LABELS

# Rule-based class and probabilities per request.
RULE_BASED_SCORE_SQL = f"""
SELECT request_id, predicted_class,
       [{', '.join(f"CASE WHEN predicted_class = '{c}' THEN 0.6 ELSE 0.4 / 3 END::DOUBLE" for c in _LABELS)}] AS probabilities
FROM ({_RULED})
"""

# Rule-based probabilities ranked with the chosen class first.
SCORE_AND_RANK_REQUESTS_SQL = f"""
WITH r AS ({_RULED}),
l AS (SELECT * FROM (VALUES {', '.join(f"({i}, '{c}')" for i, c in enumerate(_LABELS))}) t(pos, class_label))
SELECT request_id,
       (CASE WHEN class_label = predicted_class THEN 1
             ELSE 1 + row_number() OVER (PARTITION BY request_id, class_label = predicted_class ORDER BY pos) END)::INTEGER AS rank,
       class_label,
       CASE WHEN class_label = predicted_class THEN 0.6 ELSE 0.4 / 3 END::DOUBLE AS probability,
       printf('%.2f%%', CASE WHEN class_label = predicted_class THEN 0.6 ELSE 0.4 / 3 END::DOUBLE * 100) AS percent
FROM r, l
"""

_CHECKS = [f"CASE WHEN NOT coalesce({_v(n)} BETWEEN {lo} AND {hi}, false) THEN '{n}' END"
           for n, lo, hi in presets.REQUEST_RANGES]
_CHECKS.append(f"CASE WHEN NOT coalesce(pitch_type IN ({_lit_list(presets.REQUEST_PITCH_TYPES)}), false) "
               "THEN 'pitch_type' END")

# Validation verdict per request.
VALIDATE_SCORING_REQUESTS_SQL = f"""
SELECT request_id, len(reasons) = 0 AS valid, reasons FROM (
  SELECT request_id, list_filter([{', '.join(_CHECKS)}], lambda x: x IS NOT NULL) AS reasons
  FROM scoring_requests)
"""
