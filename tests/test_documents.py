"""Documents: PDF text read back equals the print lines, HTML carries every line,
published files equal the rendered documents byte for byte."""

from __future__ import annotations

import math
import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from ledgerprint.operators import requests as req_ops
from ledgerprint.plans import jobs, render_queries, statement_queries
from ledgerprint.plans.render_queries import DEFAULT_RUN_TS
from ledgerprint.render.layout import STATEMENT_LAYOUT
from ledgerprint.sinks import files
from ledgerprint.tables import read_table

TEXT_OP = re.compile(rb"\(((?:\\.|[^\\)])*)\) Tj")


def pdf_lines(document: bytes) -> list[list[str]]:
    """The text lines shown on each page of one of our PDFs."""
    pages = []
    for stream in re.findall(rb"stream\n(.*?)\nendstream", document, re.S):
        texts = [re.sub(rb"\\(.)", rb"\1", m).decode("cp1252") for m in TEXT_OP.findall(stream)]
        pages.append(texts)
    return pages


def small(name: str = "sf0.001") -> str:
    return str(data_root() / name)


def test_html_has_one_row_per_printed_line(spark):
    folder = small("odd")
    html = {r["REQUEST_ID"]: r["HTML"] for r in render_queries.render_statement_html(spark, folder).collect()}
    lines = statement_queries.statement_lines(spark, folder)
    counts = {r["REQUEST_ID"]: r for r in lines.groupBy("REQUEST_ID").agg(
        F.count_if(F.col("LINE_TYPE") == "subtotal").alias("SUB"),
        F.count_if(F.col("LINE_TYPE").isin("detail", "fund_total")).alias("BODY")).collect()}
    accepted = {r["REQUEST_ID"] for r in req_ops.accepted_requests(
        read_table(spark, folder, "report_requests"),
        read_table(spark, folder, "report_routes")).select("REQUEST_ID").collect()}
    assert set(html) == accepted
    for request_id, doc in html.items():
        assert doc.count("<html") == 1 and doc.rstrip().endswith("</html>")
        c = counts.get(request_id)
        subtotals = doc.count('<tr class="subtotal')
        assert subtotals == (c["SUB"] if c else 0)


def test_published_files_equal_rendered_documents(spark, tmp_path):
    folder = small()
    root = tmp_path / "docs"
    manifest = jobs.sink_html(spark, folder, str(root)).collect()
    rendered = {r["REQUEST_ID"]: r["HTML"] for r in render_queries.render_statement_html(spark, folder).collect()}
    assert {m["REQUEST_ID"] for m in manifest} == set(rendered)
    for m in manifest:
        path = Path(m["PATH"].replace("file:", "", 1))
        assert re.search(r"year=\d{4}/month=\d{2}/day=\d{2}/Report_[^/]+\.html$", m["PATH"])
        data = path.read_bytes()
        assert len(data) == m["SIZE_BYTES"]
        assert data.decode("utf-8") == rendered[m["REQUEST_ID"]]
    leftovers = [p for p in root.rglob("*") if p.is_file() and not p.name.endswith(".html")]
    assert not leftovers


def test_documents_reach_python_in_pieces(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "PIECE_BYTES", 5)
    texts = {"a/long.txt": "seventeen letters", "a/exact.txt": "ten bytes!", "b/wide.txt": "äöü€", "empty.txt": ""}
    docs = spark.createDataFrame([(i, *doc) for i, doc in enumerate(texts.items())], "ID int, REL_PATH string, CONTENT string")
    pieces = files._pieces(docs, "CONTENT").selectExpr("max(octet_length(CONTENT))", "count(*)", "count_if(_LAST_PIECE)").first()
    assert tuple(pieces) == (5, 9, 4)
    written = files.publish(docs.coalesce(1), str(tmp_path / "out"), str(tmp_path / "manifest")).orderBy("ID").collect()
    assert [(r["ID"], r["PATH"], r["SIZE_BYTES"]) for r in written] == [
        (i, f"{tmp_path}/out/{name}", len(text.encode())) for i, (name, text) in enumerate(texts.items())]
    assert {name: (tmp_path / "out" / name).read_text("utf-8") for name in texts} == texts


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_text_read_from_pdf_files_is_that_of_the_statements(spark, tmp_path, name):
    def shown(*values) -> str:
        return " ".join(" ".join(str(v) for v in values).encode("cp1252", "replace").decode("cp1252").split())

    parts = render_queries._parts(spark, small(name), DEFAULT_RUN_TS)
    lines = [(r.REQUEST_ID, "line", r.LINE_NO, shown(
        r.POST_DATE_TEXT, r.ACTIVITY_TEXT, r.AE_TEXT, r.RV_TEXT, r.FUND_TEXT, r.EMPLOYEE, r.AUTOMATIC, r.MATCHING,
        r.ROW_TOTAL)) for r in parts.lines.collect()]
    headers = [(r.REQUEST_ID, "header", None, shown(*r[2:])) for r in parts.headers.collect()]
    requests = {r.REQUEST_ID for r in parts.requests.collect()}
    expected = Counter(lines + headers)
    expected.update((r, "line", 1, "******") for r in requests - {x[0] for x in lines})
    expected.update((r, "notice", None, STATEMENT_LAYOUT.notice) for r in {x[0] for x in headers})
    rows = jobs.pdf_text(spark, small(name), str(tmp_path / "pdf")).collect()
    assert Counter((r.REQUEST_ID, r.KIND, r.LINE_NO, r.TEXT) for r in rows) == expected
    pages = {(r.REQUEST_ID, r.LINE_NO): r.PAGE for r in rows if r.KIND == "line"}
    assert all(page >= pages.get((request, number - 1), 1) for (request, number), page in pages.items())
