import html as htmllib
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Row

from inplay.plans import pages
from inplay.sources import html_tables as ht


def _page(body_rows, headers=("A", "B", "C", "Graphs"), table_id="search_results"):
    head = "".join(f"<th>{h}</th>" for h in headers)
    body = "".join("<tr>" + "".join(f"<td>{c}</td>" for c in r) + "</tr>" for r in body_rows)
    return (f"<html><body><table id='other'><tr><td>x</td></tr></table>"
            f"<table id='{table_id}'><thead><tr>{head}</tr></thead><tbody>{body}</tbody></table></body></html>")


def test_cell_text_strips_each_text_node_and_decodes_entities():
    headers, rows, error = ht.parse_results_table(_page([[" a <b>b</b> &amp; ", "x", "y"]]))
    assert error is None
    assert rows[0][0] == "ab&"
    assert headers == ["A", "B", "C", "Graphs"]


def test_non_breaking_space_inside_header_is_kept():
    headers, _, _ = ht.parse_results_table(_page([["1", "2", "3"]], headers=("Pt&nbsp; (ft)", "B", "C")))
    assert headers[0] == "Pt\xa0 (ft)"


def test_error_rows_in_check_order():
    assert ht.parse_results_table(None)[2] == "no_table"
    assert ht.parse_results_table("<html>503 Service Unavailable</html>")[2] == "no_table"
    assert ht.parse_results_table(_page([["1"]], table_id="elsewhere"))[2] == "no_table"
    no_head = "<table id='search_results'><tbody><tr><td>1</td></tr></tbody></table>"
    assert ht.parse_results_table(no_head)[2] == "no_header"
    no_rows = "<table id='search_results'><thead><tr><th>A</th></tr></thead><tbody></tbody></table>"
    assert ht.parse_results_table(no_rows)[2] == "no_rows"


def test_unclosed_cells_close_at_next_cell():
    page = ("<table id='search_results'><thead><tr><th>A<th>B</tr></thead>"
            "<tbody><tr><td>1<td>2<tr><td>3<td>4</tbody></table>")
    headers, rows, _ = ht.parse_results_table(page)
    assert headers == ["A", "B"]
    assert rows == [["1", "2"], ["3", "4"]]


def test_conform_fits_rows_to_headers(spark):
    page = _page([["1", "2"], ["1", "2", "3"], ["1", "2", "3", "g"], ["1", "2", "3", "4", "5"], ["", " ", ""]])
    df = spark.createDataFrame([Row(page_id=7, season=2025, page_no=1, html=page)])
    extracted = ht.extract_tables(df)
    fates = {r["row_no"]: r["fate"] for r in ht.classify_rows(extracted).collect()}
    assert fates == {1: "misfit", 2: "kept", 3: "kept", 4: "misfit", 5: "blank"}
    kept = {r["row_no"]: r["row"] for r in ht.conform_rows(extracted).collect()}
    assert kept == {2: {"A": "1", "B": "2", "C": "3"}, 3: {"A": "1", "B": "2", "C": "3"}}


def test_column_names_from_headers():
    assert ht.column_name("Vertical Release\xa0 Pt (ft)") == "vertical_release_pt_ft"
    assert ht.column_name("LA (°)") == "la"
    assert ht.column_name("Rk.") == "rk"
    assert ht.column_name("Adj. EV (MPH)") == "adj_ev_mph"


def _regex_cells(html):
    """An independent extraction by regular expressions, for the well-formed stored pages."""
    m = re.search(r"<table[^>]*id=\"search_results\"[^>]*>(.*?)</table>", html, re.S)
    if not m:
        return None
    body = re.search(r"<tbody>(.*?)</tbody>", m.group(1), re.S)
    rows = []
    for tr in re.findall(r"<tr[^>]*>(.*?)</tr>", body.group(1), re.S):
        cells = []
        for td in re.findall(r"<td[^>]*>(.*?)</td>", tr, re.S):
            parts = [htmllib.unescape(p).strip() for p in re.split(r"<[^>]+>", td)]
            cells.append("".join(parts))
        rows.append(cells)
    return rows


def test_extraction_matches_independent_regex_reading(spark, sf01):
    got = {}
    for r in pages.html_table_extract(spark, sf01).filter("error is null").collect():
        got.setdefault(r["page_id"], {})[r["row_no"]] = list(r["cells"])
    table = pq.read_table(f"{sf01}/search_pages.parquet", columns=["page_id", "html"]).to_pylist()
    checked = 0
    for rec in table:
        want = _regex_cells(rec["html"]) if rec["html"] else None
        if want is None:
            continue
        assert [got[rec["page_id"]][i + 1] for i in range(len(want))] == want
        checked += 1
    assert checked > 0


def test_audit_counts_add_up(spark, sf01):
    audit = pages.page_extraction_audit(spark, sf01).collect()
    assert len(audit) == pq.read_table(f"{sf01}/search_pages.parquet", columns=["page_id"]).num_rows
    for r in audit:
        assert r["rows_kept"] + r["rows_blank"] + r["rows_misfit"] == r["rows_extracted"]
    latest = [r for r in audit if r["is_latest"]]
    assert len({(r["season"], r["page_no"]) for r in latest}) == len(latest)


def test_union_has_one_row_per_kept_row_of_latest_pages(spark, sf01):
    audit = pages.page_extraction_audit(spark, sf01).collect()
    expected = sum(r["rows_kept"] for r in audit if r["is_latest"])
    wide = pages.union_seasons(spark, sf01)
    assert wide.count() == expected
    raw = spark.read.parquet(f"{sf01}/batted_balls_raw.parquet")
    assert wide.columns == raw.columns


def test_rows_leave_the_parser_before_all_pages_are_read():
    """Made-up pages of 900 rows each."""
    page = ('<table id="search_results"><thead><tr><th>A</th></tr></thead><tbody>'
            + "<tr><td>1</td></tr>" * 900 + "</tbody></table>")
    pages = pa.RecordBatch.from_pydict({"page_id": list(range(10)), "html": [page] * 9 + ["nothing"]})
    found = list(ht._extract_batches(iter([pages])))
    assert len(found) > 2 and max(batch.num_rows for batch in found) < 3000
    assert sum(batch.num_rows for batch in found) == 8101
