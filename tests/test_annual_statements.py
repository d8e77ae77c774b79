"""Year-end statements against a plain loop over the ledger, with the documents read back."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal
from pathlib import Path

from conftest import data_root
from ledgerprint.plans.annual_statements import annual_balances, annual_statements
from ledgerprint.tables import read_table
from test_quirks import D, frame, ledger_row
from test_report_jobs import text_of


def test_balances_equal_a_plain_sum_and_carry_over(spark):
    people, ledger = (read_table(spark, str(data_root() / "odd"), t) for t in ("participants", "ledger_entries"))
    known = {r.ssn for r in people.select("ssn").collect()}
    expected = defaultdict(lambda: [Decimal(0)] * 5)
    for r in ledger.collect():
        if r.part_ssn in known and r.post_date and r.post_date.year <= 2024:
            sums = expected[r.part_ssn, " " if r.fund is None else r.fund]
            now = r.post_date.year == 2024
            added = [0 if now else r.row_total, *[getattr(r, m) if now else 0 for m in ("employee", "automatic", "matching", "row_total")]]
            expected[r.part_ssn, " " if r.fund is None else r.fund] = [s + (a or 0) for s, a in zip(sums, added)]
    found = {(r.PART_SSN, r.FUND): r for r in annual_balances(people, ledger, 2024).collect()}
    assert {k: [r.OPENING, r.EMPLOYEE, r.AUTOMATIC, r.MATCHING, r.ROW_TOTAL] for k, r in found.items()} == expected
    following = {(r.PART_SSN, r.FUND): r.OPENING for r in annual_balances(people, ledger, 2025).collect()}
    assert all(following[k] == r.CLOSING for k, r in found.items())


def test_each_participant_has_two_documents(spark, scratch):
    """Made-up people, one with two header records, one without postings, two whose keys look alike in a file name."""
    people = frame(spark, "participants", [{"ssn": s, "part_ssn": s, "participant_name": n} for s, n in
                                           [("a b", "First"), ("a b", "Second"), ("a b", "Second"), ("a_b", "Third"), ("none", "Fourth")]])
    ledger = frame(spark, "ledger_entries", [
        ledger_row(1, "a b", D(2023, 12, 31), "Loan", "G", amount="5.00"), ledger_row(2, "a b", D(2024, 12, 31), "Loan", None, amount="2.50"),
        ledger_row(3, "a_b", D(2024, 1, 1), "Loan", "G", amount="1.00"), ledger_row(4, "a_b", D(2025, 1, 1), "Loan", "F"),
        ledger_row(5, "unknown", D(2024, 1, 1), "Loan", "G")])
    for _ in range(2):
        rows = annual_statements(people, ledger, 2024, f"{scratch}/out").collect()
    assert sorted((r.PART_SSN, r.FUND, str(r.OPENING), str(r.CLOSING)) for r in rows) == [
        ("a b", " ", "0.00", "2.50"), ("a b", "G", "5.00", "5.00"), ("a_b", "G", "0.00", "1.00")]
    assert len({r.HTML_PATH for r in rows}) == len({r.PDF_PATH for r in rows}) == 2
    assert len([p for p in Path(f"{scratch}/out").rglob("*.*") if p.is_file() and not p.name.startswith(".")]) == 4
    first = next(r for r in rows if r.PART_SSN == "a b")
    for shown in (Path(first.HTML_PATH).read_text(), text_of(first.PDF_PATH)):
        assert all(x in shown for x in ("First", "Second", "7.50", "******")) and "Third" not in shown
        assert shown.count("Second") == 1
    assert text_of(first.PDF_PATH).count("Annual Statement") == 1
