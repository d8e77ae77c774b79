"""Whole report jobs on a few made-up rows, with the documents read back from their files."""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import replace
from decimal import Decimal as M
from pathlib import Path

import pytest

from ledgerprint.plans import jobs, ledger_jobs, render_queries
from ledgerprint.render.layout import STATEMENT_LAYOUT
from ledgerprint.tables import read_table
from test_documents import pdf_lines
from test_quirks import D, frame, ledger_row

LONG_ACTIVITY = "Contribution of a very long name"


def text_of(path: str) -> str:
    """All that a published PDF prints, one print line after the other."""
    return "\n".join(line for page in pdf_lines(Path(path).read_bytes()) for line in page)


@pytest.fixture()
def folder(spark, scratch) -> str:
    """Made-up tables: two requests of one participant, one of an unknown report."""
    day = dt.datetime(2026, 1, 1)
    request = {"part_ssn": "100", "post_date_start": D(2024, 1, 1), "post_date_end": D(2024, 12, 31), "report_code": "S"}
    late = ledger_row(3, "100", D(2024, 3, 1), "Loan", "L Income", amount="5.00") | {"loaded_at": dt.datetime(2026, 6, 1)}
    rows = {
        "report_requests": [request | {"request_id": 1, "requested_at": day}, request | {"request_id": 2, "requested_at": dt.datetime(2026, 7, 1)},
                            request | {"request_id": 3, "requested_at": day, "report_code": "none"}],
        "report_routes": [{"report_code": "S", "job_name": "statements"}],
        "participants": [{"ssn": "100", "part_ssn": "100", "participant_name": "A. Nyone"}],
        "ledger_entries": [ledger_row(1, "100", D(2024, 1, 5), LONG_ACTIVITY, "G", amount="-9999999999999.99"),
                           ledger_row(2, "100", D(2023, 1, 5), "Loan", "G", amount="7.00"), late, late,
                           ledger_row(4, "999", D(2024, 1, 5), "Loan", "G"), ledger_row(5, "100", None, "Loan", "G")],
        "plan_year_extract": [{"request_id": 8, "seq": i, "plan_year": y, "activity": "x", "employee_contribution": a, "row_total": "1.5"}
                              for i, (y, a) in enumerate([(2020, "12 dollars"), (2020, "2"), (2021, "3")])],
        "balance_snapshots": [{"request_id": 9, "seq": i, "fund_short_name": f, "employee_balance": M(2), "act_bal_row_total": M(3)}
                              for i, f in enumerate(["S", None, "S"])],
    }
    for table, content in rows.items():
        frame(spark, table, content).write.parquet(f"{scratch}/{table}.parquet")
    return str(scratch)


def test_statements_from_any_tables_with_a_changed_layout(spark, folder, scratch):
    tables = [read_table(spark, folder, t) for t in ("report_requests", "report_routes", "participants", "ledger_entries")]
    layout = replace(STATEMENT_LAYOUT, title="My Title", notice="My notice", header_fields=(("PARTICIPANT_NAME", "Who"),))
    rows = {r.REQUEST_ID: r for r in jobs.statement_reports(*tables, root=f"{scratch}/out", layout=layout).collect()}
    assert [(rows[i].STATUS, rows[i].REASON, rows[i].LINE_COUNT) for i in (1, 2, 3)] == [
        ("published", None, 7), ("published", None, 7), ("rejected", "unknown_report_code", None)]
    assert rows[1].ROW_TOTAL_SUM == M("-9999999999989.99") + 0 and rows[3].PDF_PATH is None
    for shown in (text_of(rows[1].PDF_PATH), Path(rows[1].HTML_PATH).read_text()):
        assert all(x in shown for x in ("My Title", "My notice", "Who", "A. Nyone", "L Income", "-9999999999999.99", "10.00"))
        assert "Payroll" not in shown


def test_late_postings_lead_to_corrected_statements(spark, folder, scratch):
    rows = {r.REQUEST_ID: r for r in ledger_jobs.statement_correction_job(spark, folder, f"{scratch}/out").collect()}
    assert [(rows[i].STATUS, rows[i].LATE_ROWS, rows[i].EMPLOYEE_CHANGE) for i in (1, 2)] == [
        ("corrected", 2, M("10.00")), ("current", 0, M("0.00"))]
    assert len(rows) == 2 and rows[2].PDF_PATH is None and "10.00" in text_of(rows[1].PDF_PATH)
    assert len([p for p in Path(f"{scratch}/out").rglob("*") if p.is_file() and not p.name.startswith(".")]) == 2


def test_a_clean_ledger_stays_as_it_is(spark, folder, scratch):
    found = {r.ENTRY_ID: (r.COPIES, r.REASON) for r in ledger_jobs.ledger_load_job(spark, folder, f"{scratch}/clean").collect()}
    assert found == {1: (1, None), 2: (1, None), 3: (2, None), 4: (1, "unknown_participant"), 5: (1, "no_date")}
    read_table(spark, folder, "participants").write.parquet(f"{scratch}/clean/participants.parquet")
    again = ledger_jobs.ledger_load_job(spark, f"{scratch}/clean", f"{scratch}/again").collect()
    assert {(r.ENTRY_ID, r.COPIES, r.REASON) for r in again} == {(i, 1, None) for i in (1, 2, 3)}
    first, second = (spark.read.parquet(f"{scratch}/{x}/ledger_entries.parquet") for x in ("clean", "again"))
    assert first.exceptAll(second).count() == 0 and first.count() == second.count() == 3


def test_extracts_feed_the_report_jobs(spark, folder, scratch):
    ledger_jobs.ledger_extract_job(spark, folder, f"{scratch}/cut")
    years = {r.REQUEST_ID: r for r in jobs.plan_year_report_job(spark, f"{scratch}/cut", f"{scratch}/out").collect()}
    funds = {r.REQUEST_ID: r for r in jobs.balance_report_job(spark, f"{scratch}/cut", f"{scratch}/out").collect()}
    assert (years[1].DETAIL_ROWS, years[1].ROW_TOTAL) == (2, M("-9999999999989.99"))
    assert (funds[1].BALANCE_ROWS, funds[1].ROW_TOTAL) == (2, M("-9999999999982.99"))
    assert LONG_ACTIVITY in Path(years[1].HTML_PATH).read_text() and "L Income" in Path(funds[1].HTML_PATH).read_text()


def test_plan_year_and_balance_reports(spark, folder, scratch):
    year = jobs.plan_year_report_job(spark, folder, f"{scratch}/out").first()
    assert (year.DETAIL_ROWS, year.SUBTOTAL_ROWS, year.EMPLOYEE_TOTAL, year.ROW_TOTAL) == (3, 2, M("5.00"), M("4.50"))
    balance = jobs.balance_report_job(spark, folder, f"{scratch}/out").first()
    assert (balance.BALANCE_ROWS, balance.FUND_ROWS, balance.LINE_COUNT, balance.ROW_TOTAL) == (3, 2, 7, M("9.00"))
    assert "12 dollars" in Path(year.HTML_PATH).read_text() and "<td>6.00</td>" in Path(balance.HTML_PATH).read_text()
    rows = {r.REPORT: r for r in jobs.extract_pdf_job(spark, folder, f"{scratch}/pdf").collect()}
    assert {k: (r.REQUEST_ID, r.LINE_COUNT, r.ROW_TOTAL, r.ERROR) for k, r in rows.items()} == {
        "plan_year": (8, 5, M("4.50"), None), "balance": (9, 7, M("9.00"), None)}
    printed = text_of(rows["plan_year"].PDF_PATH)
    assert "12 dollars" in printed and printed.count("****") == 2
    printed = text_of(rows["balance"].PDF_PATH)
    assert printed.count("********") == 2 and "6.00" in printed and re.search(r"Current Account\s", printed)


def test_bundled_reports_hold_every_section(spark, folder):
    rows = {r.REQUEST_ID: r for r in render_queries.bundle_report(spark, folder, "2026-07-01T12:34:56Z").collect()}
    assert sorted(rows) == [1, 2]
    found = rows[1]
    assert [h.PARTICIPANT_NAME for h in found.HEADERS] == ["A. Nyone"]
    assert [(x.LINE_TYPE, x.POST_DATE_TEXT, x.ACTIVITY_TEXT, x.FUND_TEXT, x.EMPLOYEE) for x in found.LINES] == [
        ("detail", "2024-01-05", LONG_ACTIVITY, "G", M("-9999999999999.99")), ("subtotal", "", "", "*****", M("-9999999999999.99")),
        ("detail", "2024-03-01", "Loan", "L Income", M("10.00")), ("subtotal", "", "", "*****", M("10.00"))]
    assert [(x.FUND, x.ROW_TOTAL) for x in found.FUND_TOTALS] == [("G", M("-9999999999999.99")), ("L Income", M("10.00"))]
    assert [x.EMPLOYEE for x in found.GRAND_TOTALS] == [M("-9999999999989.99")]
    # Printed in the time of the office, not of the session.
    assert (found.RUN_DATE, found.RUN_TIME) == ("01/07/26", "07:34:56")


def test_text_is_read_from_the_run_s_own_files(spark, folder, scratch):
    first = jobs.pdf_text(spark, folder, f"{scratch}/out", "2026-07-01T12:00:00Z").count()
    assert first > 0 and jobs.pdf_text(spark, folder, f"{scratch}/out", "2026-07-02T12:00:00Z").count() == first
