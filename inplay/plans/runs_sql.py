"""Reference SQL (DuckDB dialect) for the jobs in :mod:`inplay.plans.runs`."""

from __future__ import annotations

from inplay.plans.raw_sql import report_sql

_DECODED = """
SELECT p.*, CASE WHEN p.predicted_index >= 0 AND p.predicted_index < len(r.class_labels)
                 THEN r.class_labels[p.predicted_index + 1]
                 ELSE 'Unknown Outcome (Class ' || p.predicted_index || ')' END AS predicted_label
FROM predictions p LEFT JOIN model_runs r USING (run_id)
"""

# Predicted class names of the holdout predictions.
DECODE_LABELS_SQL = f"SELECT prediction_id, coalesce(predicted_label, 'Unknown Outcome (Class ' || predicted_index || ')') AS predicted_label FROM ({_DECODED})"

_SCORED = f"""
SELECT run_id, true_label AS truth,
       coalesce(predicted_label, 'Unknown Outcome (Class ' || predicted_index || ')') AS pred
FROM ({_DECODED}) WHERE true_label IS NOT NULL
"""

# Holdout accuracy per run.
ACCURACY_SQL = f"""
SELECT run_id, count(*)::BIGINT AS rows, count_if(truth = pred)::BIGINT AS correct,
       count_if(truth = pred)::DOUBLE / count(*) AS accuracy
FROM ({_SCORED}) GROUP BY run_id
"""

# Per-class report per run.
CLASSIFICATION_REPORT_SQL = report_sql(_SCORED, keys="run_id")

# Support-weighted precision, recall and F1 per run.
WEIGHTED_PRF_SQL = f"""
SELECT run_id, precision, recall, f1 FROM ({CLASSIFICATION_REPORT_SQL}) WHERE class = 'weighted avg'
"""

# Counts per run on the full class grid.
CONFUSION_MATRIX_SQL = f"""
WITH s AS ({_SCORED}),
runs AS (SELECT DISTINCT run_id FROM s),
cls AS (
  SELECT run_id, unnest(class_labels) AS class FROM model_runs WHERE run_id IN (SELECT run_id FROM runs)
  UNION SELECT run_id, truth FROM s UNION SELECT run_id, pred FROM s
),
grid AS (SELECT a.run_id, a.class AS true_label, b.class AS predicted_label
         FROM cls a JOIN cls b ON a.run_id = b.run_id)
SELECT g.run_id, g.true_label, g.predicted_label,
       (SELECT count(*) FROM s WHERE s.run_id = g.run_id AND s.truth = g.true_label
          AND s.pred = g.predicted_label)::BIGINT AS rows
FROM grid g
"""

# Ranked class probabilities per prediction.
RANK_PROBABILITIES_SQL = """
WITH e AS (
  SELECT p.prediction_id, r.class_labels, unnest(p.probabilities) AS probability,
         generate_subscripts(p.probabilities, 1) - 1 AS pos
  FROM predictions p LEFT JOIN model_runs r USING (run_id) WHERE p.probabilities IS NOT NULL
)
SELECT prediction_id,
       (row_number() OVER (PARTITION BY prediction_id ORDER BY probability DESC, pos))::INTEGER AS rank,
       CASE WHEN pos < len(class_labels) THEN class_labels[pos + 1]
            ELSE 'Unknown Outcome (Class ' || pos || ')' END AS class_label,
       probability, printf('%.2f%%', probability * 100) AS percent
FROM e
"""

# Best ok trial per UTC run date.
BEST_MODEL_SQL = """
SELECT run_date, arg_min(run_id, (-accuracy, started_at, run_id)) AS run_id,
       arg_min(model_family, (-accuracy, started_at, run_id)) AS model_family,
       max(accuracy) AS accuracy
FROM (SELECT *, CAST(timezone('UTC', started_at) AS DATE) AS run_date FROM model_runs
      WHERE stage = 'trial' AND status = 'ok' AND accuracy IS NOT NULL)
GROUP BY run_date
"""

# Trial counts and best accuracy per run date and family.
MODEL_LEADERBOARD_SQL = """
SELECT CAST(timezone('UTC', started_at) AS DATE) AS run_date,
       CASE WHEN lower(model_family) = 'light_gbm' THEN 'lightgbm' ELSE lower(model_family) END AS model_family,
       count_if(status = 'ok' AND accuracy IS NOT NULL)::BIGINT AS trials_ok,
       count_if(NOT (status = 'ok' AND accuracy IS NOT NULL))::BIGINT AS trials_failed,
       max(accuracy) FILTER (WHERE status = 'ok' AND accuracy IS NOT NULL) AS best_accuracy
FROM model_runs WHERE stage = 'trial' GROUP BY ALL
"""

# Parameters for the final model.
BEST_PARAMS_LOOKUP_SQL = """
WITH ok AS (SELECT *, CAST(timezone('UTC', started_at) AS DATE) AS d FROM model_runs
            WHERE status = 'ok' AND accuracy IS NOT NULL),
t AS (SELECT * FROM ok WHERE stage = 'trial' AND d = (SELECT max(d) FROM ok WHERE stage = 'trial')),
c AS (
  SELECT 0 AS pri, run_id, model_family, params FROM
    (SELECT * FROM t ORDER BY accuracy DESC, started_at, run_id LIMIT 1)
  UNION ALL
  SELECT 1, run_id, model_family, params FROM (SELECT * FROM ok ORDER BY started_at DESC, run_id LIMIT 1)
  UNION ALL
  SELECT 2, NULL, 'xgboost', MAP {}::MAP(VARCHAR, VARCHAR)
)
SELECT run_id::BIGINT AS run_id, model_family, params FROM c ORDER BY pri LIMIT 1
"""

# Features within the 0.9 running share per run and kind.
CUMULATIVE_SELECTION_SQL = """
WITH r AS (
  SELECT run_id, kind, feature, importance,
         row_number() OVER (PARTITION BY run_id, kind ORDER BY importance DESC, feature) AS rank,
         sum(importance) OVER (PARTITION BY run_id, kind) AS total
  FROM feature_importances WHERE importance IS NOT NULL
),
s AS (SELECT *, CASE WHEN total > 0 THEN importance / total END AS share FROM r),
c AS (SELECT *, sum(share) OVER (PARTITION BY run_id, kind ORDER BY rank
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative FROM s),
a AS (SELECT *, bool_or(coalesce(cumulative <= 0.9, false)) OVER (PARTITION BY run_id, kind) AS anyq FROM c)
SELECT run_id, kind, feature, rank::INTEGER AS rank, share, cumulative FROM a
WHERE CASE WHEN total > 0 AND anyq THEN cumulative <= 0.9 ELSE rank = 1 END
"""

# Top ten slots per run.
TOP_FEATURES_SQL = """
WITH f AS (SELECT * FROM feature_importances WHERE importance IS NOT NULL),
k AS (SELECT run_id, CASE WHEN bool_or(kind = 'builtin') THEN 'builtin' ELSE 'permutation' END AS kind
      FROM f GROUP BY run_id),
r AS (SELECT f.run_id, f.kind, f.feature, f.importance,
             row_number() OVER (PARTITION BY f.run_id ORDER BY f.importance DESC, f.feature) AS rank
      FROM f JOIN k ON f.run_id = k.run_id AND f.kind = k.kind)
SELECT run_id, rank::INTEGER AS rank, kind, feature, importance FROM r WHERE rank <= 10
"""

# Newest processed file.
LATEST_SNAPSHOT_SQL = """
WITH c AS (
  SELECT *, list_filter(regexp_extract_all(regexp_extract(path, '([^/]*)$', 1), '(\\d{4}-\\d{2}-\\d{2})', 1),
                        lambda x: TRY_CAST(x AS DATE) IS NOT NULL) AS ds
  FROM snapshot_files WHERE layer = 'processed'
),
v AS (SELECT *, TRY_CAST(ds[-1] AS DATE) AS name_date FROM c)
SELECT path, layer, name_date, modified_at FROM v
ORDER BY starts_with(path, 'latest/') DESC,
         CASE WHEN starts_with(path, 'latest/') THEN modified_at
              ELSE coalesce(timezone('UTC', name_date::TIMESTAMP), modified_at) END DESC,
         modified_at DESC, path DESC
LIMIT 1
"""
