"""Extract the results table from stored search pages.

Parsing HTML is the one step that needs Python on executors: pages are parsed in Arrow batches by
``mapInArrow`` with the standard-library parser, one page at a time, so a task's memory is bounded
by its batch. Everything after the parse (fitting rows to headers, naming, unions, audits) is
native Spark expressions.
"""

from __future__ import annotations

import re
import sys
from html.parser import HTMLParser
from typing import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Executors receive this module's parser by value, so they need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TABLE_ID = "search_results"

# So many rows of tables leave the parser together.
ROWS_AT_ONCE = 2000
EXTRACT_SCHEMA = "page_id bigint, row_no int, headers array<string>, cells array<string>, error string"


class _ResultsTableParser(HTMLParser):
    """Collects the header cells and body rows of the first table with the wanted id.

    A cell's text is each of its text nodes with surrounding white space stripped, joined with no
    separator; entities are decoded and comments ignored. Unclosed cells and rows close at the
    next cell, row or section end.
    """

    def __init__(self, table_id: str = TABLE_ID):
        super().__init__(convert_charrefs=True)
        self.table_id = table_id
        self.found = False
        self.depth = 0
        self.done = False
        self.section = None
        self.thead_done = False
        self.tbody_done = False
        self.saw_tbody = False
        self.headers: list[str] = []
        self.rows: list[list[str]] = []
        self._row: list[str] | None = None
        self._cell: list[str] | None = None
        self._cell_tag = None
        self._buf: list[str] = []

    def _flush(self) -> None:
        if self._buf:
            text = "".join(self._buf).strip()
            self._buf = []
            if text and self._cell is not None:
                self._cell.append(text)

    def _close_cell(self) -> None:
        self._flush()
        if self._cell is None:
            return
        text = "".join(self._cell)
        if self._cell_tag == "th":
            self.headers.append(text)
        elif self._row is not None:
            self._row.append(text)
        self._cell = None
        self._cell_tag = None

    def _close_row(self) -> None:
        self._close_cell()
        if self._row is not None:
            self.rows.append(self._row)
            self._row = None

    def handle_starttag(self, tag, attrs):
        self._flush()
        if self.done:
            return
        if not self.found:
            if tag == "table" and any(k == "id" and v == self.table_id for k, v in attrs):
                self.found = True
                self.depth = 1
            return
        if tag == "table":
            self.depth += 1
            return
        if tag == "thead" and not self.thead_done and self.section is None:
            self.section = "thead"
        elif tag == "tbody" and not self.tbody_done and self.section is None:
            self.section = "tbody"
            self.saw_tbody = True
        elif self.section == "thead" and tag == "th":
            self._close_cell()
            self._cell, self._cell_tag = [], "th"
        elif self.section == "tbody" and tag == "tr":
            self._close_row()
            self._row = []
        elif self.section == "tbody" and tag == "td" and self._row is not None:
            self._close_cell()
            self._cell, self._cell_tag = [], "td"

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)  # HTML ignores the slash

    def handle_endtag(self, tag):
        self._flush()
        if self.done or not self.found:
            return
        if tag == "table":
            self.depth -= 1
            if self.depth == 0:
                self._end_section()
                self.done = True
            return
        if tag in ("th", "td") and self._cell_tag == tag:
            self._close_cell()
        elif tag == "tr" and self.section == "tbody":
            self._close_row()
        elif tag == "thead" and self.section == "thead":
            self._end_section()
        elif tag == "tbody" and self.section == "tbody":
            self._end_section()

    def _end_section(self) -> None:
        if self.section == "thead":
            self._close_cell()
            self.thead_done = True
        elif self.section == "tbody":
            self._close_row()
            self.tbody_done = True
        self.section = None

    def handle_data(self, data):
        if self._cell is not None:
            self._buf.append(data)

    def handle_comment(self, data):
        self._flush()


def parse_results_table(html: str | None, table_id: str = TABLE_ID):
    """Return (headers, rows, error) for one page; error is no_table, no_header or no_rows."""
    if html is None:
        return None, None, "no_table"
    parser = _ResultsTableParser(table_id)
    try:
        parser.feed(html)
        parser.close()
    except AssertionError:  # a malformed declaration; what follows it is unknown
        return None, None, "no_table"
    if not parser.found:
        return None, None, "no_table"
    parser._end_section()
    if not parser.headers:
        return None, None, "no_header"
    if not parser.rows:
        return None, None, "no_rows"
    return parser.headers, parser.rows, None


def _extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pages are taken from a batch one at a time, and their rows handed on before many have gathered."""
    rows: list[tuple] = []
    for batch in batches:
        for page_id, html in zip(batch.column("page_id"), batch.column("html")):
            headers, body, error = parse_results_table(html.as_py())
            if error is not None:
                rows.append((page_id.as_py(), None, None, None, error))
            else:
                rows += [(page_id.as_py(), i, headers, cells, None) for i, cells in enumerate(body, start=1)]
            if len(rows) >= ROWS_AT_ONCE:
                yield _as_batch(rows)
                rows = []
    if rows:
        yield _as_batch(rows)


def _as_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int64(), pa.int32(), pa.list_(pa.string()), pa.list_(pa.string()), pa.string())
    return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*rows), types)],
                                      names=["page_id", "row_no", "headers", "cells", "error"])


def extract_tables(pages: DataFrame) -> DataFrame:
    """One row per body row of each page's results table, or one error row per unusable page."""
    return pages.select(F.col("page_id").cast("bigint").alias("page_id"), "html") \
        .mapInArrow(_extract_batches, EXTRACT_SCHEMA)


def _fitted(headers: Column, cells: Column) -> tuple[Column, Column]:
    """Headers without a trailing Graphs or empty header, and cells trimmed of one extra cell."""
    last = F.element_at(headers, -1)
    trimmed_headers = F.when(F.size(headers) > 0, F.when(
        (last == F.lit("Graphs")) | (last == F.lit("")),
        F.slice(headers, 1, F.size(headers) - 1)).otherwise(headers)).otherwise(headers)
    width = F.size(trimmed_headers)
    trimmed_cells = F.when(F.size(cells) == width + 1, F.slice(cells, 1, width)).otherwise(cells)
    return trimmed_headers, trimmed_cells


def classify_rows(extracted: DataFrame) -> DataFrame:
    """Fit each extracted row to its headers and mark it kept, blank or misfit."""
    ok = extracted.filter(F.col("error").isNull())
    headers, cells = _fitted(F.col("headers"), F.col("cells"))
    fitted = ok.select("page_id", "row_no", headers.alias("headers"), cells.alias("cells"))
    blank = (F.size("cells") == 0) | F.forall("cells", lambda c: c == F.lit(""))
    fate = (F.when(blank, F.lit("blank"))
            .when(F.size("cells") != F.size("headers"), F.lit("misfit"))
            .otherwise(F.lit("kept")))
    return fitted.withColumn("fate", fate)


def conform_rows(extracted: DataFrame) -> DataFrame:
    """Kept rows as a map from header to cell text; a repeated header keeps its first cell."""
    kept = classify_rows(extracted).filter(F.col("fate") == "kept")
    entries = F.arrays_zip(F.col("headers").alias("k"), F.col("cells").alias("v"))
    first_only = F.filter(entries, lambda e, i: F.array_position(F.col("headers"), e["k"]) == i + 1)
    return kept.select("page_id", "row_no", F.map_from_entries(first_only).alias("row"))


def column_name(header: str) -> str:
    """Header text to a column name: lower case, runs of other characters than a-z and 0-9 one
    underscore, no underscores at the ends."""
    return re.sub(r"[^a-z0-9]+", "_", header.lower()).strip("_")


def ordered_columns(header_lists: Sequence[Sequence[str]]) -> list[tuple[str, list[str]]]:
    """Column names in page order (the widest header list first) with the headers behind each."""
    ordered: list[str] = []
    sources: dict[str, list[str]] = {}
    for headers in sorted(header_lists, key=lambda h: -len(h)):
        for h in headers:
            name = column_name(h)
            if name not in sources:
                sources[name] = []
                ordered.append(name)
            if h not in sources[name]:
                sources[name].append(h)
    return [(n, sources[n]) for n in ordered]


def latest_fetches(pages: DataFrame) -> DataFrame:
    """Page ids that are the latest fetch of their (season, page_no): latest fetched_at, ties to
    the greater page_id. Works on page metadata only; each window partition holds the fetches of
    one page."""
    meta = pages.select("page_id", "season", "page_no", "fetched_at")
    order = Window.partitionBy("season", "page_no").orderBy(F.desc("fetched_at"), F.desc("page_id"))
    return meta.withColumn("__r", F.row_number().over(order)).filter("__r = 1").drop("__r")


def wide_table(conformed: DataFrame, pages: DataFrame, header_lists: Sequence[Sequence[str]]) -> DataFrame:
    """Conformed rows as one wide text table tagged with the page's season."""
    cols = ordered_columns(header_lists)
    tagged = conformed.join(pages.select("page_id", "season"), "page_id")
    exprs = []
    for name, headers in cols:
        values = [F.try_element_at(F.col("row"), F.lit(h)) for h in headers]
        exprs.append((values[0] if len(values) == 1 else F.coalesce(*values)).alias(name))
    return tagged.select(*exprs, F.col("season").cast("int").alias("season"))


def header_lists(extracted: DataFrame) -> list[list[str]]:
    """Distinct fitted header lists of the extracted rows (a handful per site layout)."""
    headers, _ = _fitted(F.col("headers"), F.array())
    rows = (extracted.filter(F.col("error").isNull()).select(headers.alias("h")).distinct().collect())
    return [list(r["h"]) for r in rows]
