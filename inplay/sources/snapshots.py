"""Publishing tables as dated snapshots plus a ``latest`` copy, and CSV round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inplay.functions.text import DECIMAL_PATTERN, parse_decimal

# Field texts that read as missing in CSV input.
CSV_NULL_TOKENS = ("", "NA", "N/A", "n/a", "null", "NULL", "None", "NaN", "nan")


def publish(df: DataFrame, root: str, layer: str, name: str, fmt: str = "parquet") -> dict[str, str]:
    """Write ``df`` under ``<root>/<layer>/<name>`` and again under ``<root>/latest/<layer>``.

    Both writes replace what was there, so rerunning with the same name leaves the same files.
    Returns the two locations.
    """
    dated = f"{root}/{layer}/{name}"
    latest = f"{root}/latest/{layer}"
    if fmt == "csv":
        write_csv(df, dated)
        write_csv(df, latest)
    else:
        df.write.mode("overwrite").format(fmt).save(dated)
        df.write.mode("overwrite").format(fmt).save(latest)
    return {"dated": dated, "latest": latest}


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header line, quotes where needed, empty fields for null; replaces ``path``."""
    (df.write.mode("overwrite")
     .option("header", True).option("nullValue", "").option("emptyValue", "\"\"")
     .option("quoteAll", False).option("escape", "\"")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_csv(spark: SparkSession, path: str, null_tokens=CSV_NULL_TOKENS) -> DataFrame:
    """Read a CSV folder with a header line and infer column types.

    Common missing-value tokens read as null. A column whose non-null fields are all true or false
    (any case) is boolean; else one whose fields are all plain decimal numbers is double; else
    string. Inference is one aggregate over the text columns, then a typed projection.
    """
    text = (spark.read.option("header", True).option("escape", "\"").option("multiLine", True)
            .option("inferSchema", False).csv(path))
    cols = text.columns
    tokens = list(null_tokens)
    cleaned = text.select(*[F.when(~F.col(f"`{c}`").isin(tokens), F.col(f"`{c}`")).alias(c) for c in cols])
    checks = []
    for i, c in enumerate(cols):
        v = F.col(f"`{c}`")
        checks += [
            F.count(v).alias(f"n{i}"),
            F.count_if(F.lower(v).isin("true", "false")).alias(f"b{i}"),
            F.count_if(F.trim(v).rlike(DECIMAL_PATTERN)).alias(f"d{i}"),
        ]
    verdict = cleaned.agg(*checks).first() if cols else None
    out = []
    for i, c in enumerate(cols):
        v = F.col(f"`{c}`")
        n, b, d = verdict[f"n{i}"], verdict[f"b{i}"], verdict[f"d{i}"]
        if n > 0 and b == n:
            out.append((F.lower(v) == F.lit("true")).alias(c))
        elif n > 0 and d == n:
            out.append(parse_decimal(v).alias(c))
        else:
            out.append(v.alias(c))
    return cleaned.select(*out)
