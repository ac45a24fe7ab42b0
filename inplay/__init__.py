"""inplay: batted-ball outcome analytics on Spark.

The library turns stored search-result pages and raw batted-ball tables into a typed feature table,
profiles and cleans it, encodes features, trains and evaluates tree classifiers, explains them, and scores request tables in batch or as a stream. Every step is a DataFrame
operator; the jobs in :mod:`inplay.plans` take a folder of Parquet tables and return DataFrames.
"""

__all__ = ["presets"]
