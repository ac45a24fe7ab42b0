"""Comparing Spark results with reference SQL that DuckDB runs over the same tables."""

import datetime
import math
import os

import duckdb

TABLES = (
    "batted_balls_raw", "search_pages", "scoring_requests", "request_outcomes", "predictions", "model_runs",
    "feature_importances", "snapshot_files",
)


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of(records):
    return sorted((tuple(_norm(v) for v in r) for r in records), key=repr)


def assert_same_rows(spark_df, con, sql, columns=None):
    """The Spark frame and the DuckDB query hold the same multiset of rows."""
    cols = columns or spark_df.columns
    got = rows_of(tuple(r[c] for c in cols) for r in spark_df.collect())
    rel = con.sql(sql)
    names = rel.columns
    want = rows_of(tuple(row[names.index(c)] for c in cols) for row in rel.fetchall())
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
