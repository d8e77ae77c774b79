"""Properties of the statement plan: batch equals single runs, input order and
partitioning do not matter, one ledger scan, no Python before the PDF writer,
well-formed PDF cross-references and HTML tables."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal
from html.parser import HTMLParser

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from ledgerprint.operators import requests, sequence, statements, totals
from ledgerprint.plans import render_queries, statement_queries
from ledgerprint.tables import read_table


def tables(spark, name: str = "odd"):
    folder = str(data_root() / name)
    accepted = requests.accepted_requests(read_table(spark, folder, "report_requests"),
                                          read_table(spark, folder, "report_routes"))
    return folder, accepted, read_table(spark, folder, "ledger_entries")


def same_bag(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_batch_equals_requests_run_singly(spark):
    _, accepted, ledger = tables(spark)
    batch = statements.statement_lines(accepted, ledger)
    ids = [r["REQUEST_ID"] for r in accepted.orderBy("REQUEST_ID").limit(4).collect()]
    for request_id in ids:
        one = accepted.where(F.col("REQUEST_ID") == request_id)
        single = statements.statement_lines(one, ledger)
        assert same_bag(single, batch.where(F.col("REQUEST_ID") == request_id))


def test_input_order_and_partitioning_do_not_matter(spark):
    _, accepted, ledger = tables(spark)
    base = statements.statement_lines(accepted, ledger)
    shuffled = ledger.repartition(7, F.rand(seed=3)).sortWithinPartitions(F.rand(seed=5))
    reordered = accepted.repartition(3, F.rand(seed=11))
    assert same_bag(base, statements.statement_lines(reordered, shuffled))


def test_levels_agree_within_rounding(spark):
    lines = statement_queries.report_levels(spark, str(data_root() / "odd"))
    per = lines.groupBy("REQUEST_ID", "LINE_TYPE").agg(F.sum("ROW_TOTAL").alias("T"),
                                                      F.count(F.lit(1)).alias("N"))
    levels: dict = {}
    for r in per.collect():
        levels.setdefault(r["REQUEST_ID"], {})[r["LINE_TYPE"]] = (r["T"], r["N"])
    half_cent = Decimal("0.005")
    for by_type in levels.values():
        grand, _ = by_type["grand_total"]
        for level in ("detail", "subtotal", "fund_total"):
            total, n = by_type[level]
            # each line is its exact sum rounded to cents: n roundings plus the grand total's
            assert abs(total - grand) <= half_cent * (n + 1)


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_statement_plan_shape(spark):
    folder = str(data_root() / "sf0.001")
    plan = executed(statement_queries.statement_lines(spark, folder))
    assert len(re.findall(r"ledger_entries\.parquet", plan)) == 1
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
    assert not re.search(r"Window \[[^\n]*\], \[\], \[", plan)
    html_plan = executed(render_queries.render_statement_html(spark, folder))
    assert len(re.findall(r"ledger_entries\.parquet", html_plan)) == 1
    assert "EvalPython" not in html_plan
    pdf_plan = executed(render_queries.render_pdf(spark, folder))
    assert len(re.findall(r"ledger_entries\.parquet", pdf_plan)) == 1


def postings(spark, *rows):
    """Made-up ledger rows of the given participants and posting dates, one unit of money each."""
    return spark.createDataFrame([(ssn, date, "Contribution", "G", "Y", "N", *[Decimal(1)] * 4) for ssn, date in rows],
                                 "PART_SSN string, POST_DATE date, ACTIVITY string, FUND string, AE string, RV string, EMPLOYEE decimal(18,2), "
                                 "AUTOMATIC decimal(18,2), MATCHING decimal(18,2), ROW_TOTAL decimal(18,2)")


def test_statements_are_dealt_to_more_tasks_the_more_there_are(spark, monkeypatch):
    tasks = 10 + spark.sparkContext.defaultParallelism
    accepted = spark.createDataFrame([(i, str(i), dt.date(2024, 1, 1), dt.date(2024, 12, 31)) for i in range(2 * tasks)],
                                     "REQUEST_ID long, PART_SSN string, POST_DATE_START date, POST_DATE_END date")
    monkeypatch.setattr(requests, "REQUESTS_PER_TASK", 2)
    plan = executed(statements.statement_lines(accepted, postings(spark, ("1", dt.date(2024, 5, 1)))))
    assert re.search(rf"Exchange hashpartitioning\(REQUEST_ID#\d+L, {tasks}\)", plan)


@pytest.mark.parametrize("query", [render_queries.render_statement_html, render_queries.bundle_report])
def test_documents_are_not_dealt_out_again(spark, query):
    kept = {"spark.sql.shuffle.partitions": "77", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in kept}
    try:
        for name, value in kept.items():
            spark.conf.set(name, value)
        plan = executed(query(spark, str(data_root() / "sf0.001")))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert re.search(rf"Exchange hashpartitioning\(REQUEST_ID#\d+L, {spark.sparkContext.defaultParallelism}\)", plan)
    assert not re.search(r"Exchange hashpartitioning\(REQUEST_ID#\d+L, 77\)", plan)


@pytest.mark.parametrize("sort", [sequence.sort_detail, sequence.sort_composite_key])
def test_sorts_shuffle_their_rows_once(spark, sort):
    first, second = dt.date(2024, 1, 31), dt.date(2024, 2, 1)
    rows = postings(spark, (None, second), ("1", second), (None, first), ("1", first), ("1", first), ("2", second))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        numbered = sort(rows)
        # One for the rows, three for the counts of earlier dates.
        assert executed(numbered).count("Exchange hashpartitioning") == 4
        found = {(r.PART_SSN, r.POST_DATE, r.ROW_NO) for r in numbered.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert found == {(None, first, 1), (None, second, 2), ("1", first, 1), ("1", first, 2), ("1", second, 3), ("2", second, 1)}


def test_pdf_cross_references_point_at_objects(spark):
    folder = str(data_root() / "sf0.001")
    for row in render_queries.render_pdf(spark, folder).limit(20).collect():
        body = bytes(row["PDF"])
        start = int(re.search(rb"startxref\n(\d+)\n%%EOF", body).group(1))
        assert body[start:start + 4] == b"xref"
        header = re.match(rb"xref\n0 (\d+)\n", body[start:])
        count = int(header.group(1))
        entries = body[start + header.end():].split(b"\n")[:count]
        for number, entry in enumerate(entries[1:], start=1):
            offset = int(entry[:10])
            assert body[offset:].startswith(b"%d 0 obj" % number)
        assert row["PAGE_COUNT"] == body.count(b"/Type /Page ")


class TableRows(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.stack: list[str] = []
        self.rows = {"tbody": 0, "tfoot": 0}
        self.cells_per_row: set[int] = set()
        self._cells = 0

    def handle_starttag(self, tag, attrs):
        if tag in ("table", "thead", "tbody", "tfoot", "tr"):
            self.stack.append(tag)
        if tag == "tr":
            self._cells = 0
        if tag == "td":
            self._cells += 1

    def handle_endtag(self, tag):
        if tag in ("table", "thead", "tbody", "tfoot", "tr"):
            assert self.stack and self.stack[-1] == tag, (self.stack, tag)
            self.stack.pop()
            if tag == "tr":
                section = next((s for s in reversed(self.stack) if s in ("thead", "tbody", "tfoot")), None)
                if section in self.rows:
                    self.rows[section] += 1
                    self.cells_per_row.add(self._cells)


def test_html_tables_parse_back(spark):
    folder = str(data_root() / "odd")
    docs = render_queries.render_statement_html(spark, folder).collect()
    lines = statement_queries.statement_lines(spark, folder)
    body_lines = {r["REQUEST_ID"]: r["N"] for r in lines.where(F.col("LINE_TYPE") != "grand_total")
                  .groupBy("REQUEST_ID").agg(F.count(F.lit(1)).alias("N")).collect()}
    for doc in docs:
        parser = TableRows()
        parser.feed(doc["HTML"])
        assert not parser.stack
        assert parser.rows["tbody"] == body_lines.get(doc["REQUEST_ID"], 0)
        assert parser.rows["tfoot"] == 1
        assert parser.cells_per_row <= {12}


def test_detail_and_its_subtotals_share_one_shuffle_of_the_ledger(spark):
    day, one = dt.date(2024, 5, 6), Decimal("1.00")
    rows = [(owner, day, "Fee", fund, "A", "R", one, one, one, one) for owner, fund in (("1", "G"), ("1", "G"), ("1", None), (None, "G"), (" ", "G"))]
    ledger = spark.createDataFrame(rows, "part_ssn string, post_date date, activity string, fund string, ae string, rv string, "
                                         "employee decimal(18,2), automatic decimal(18,2), matching decimal(18,2), row_total decimal(18,2)")
    both = totals.detail_and_subtotals(ledger)
    assert sorted((r["PART_SSN"], r["FUND"], int(r["EMPLOYEE"])) for r in both.collect()) == [
        (" ", "G", 1), (" ", "G", 1), (" ", "ZZ", 2), ("1", " ", 1), ("1", "G", 2), ("1", "ZZ", 3)]
    assert set(re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", re.sub(r"#\d+", "", executed(both)))) == {"PART_SSN, POST_DATE"}
