"""Print files read back by the places they list, against each statement's own PDF."""

from __future__ import annotations

import datetime as dt
import re
import struct
from collections import defaultdict
from pathlib import Path

from conftest import data_root
from ledgerprint.plans.jobs import statement_report_job
from ledgerprint.plans.print_runs import payroll_offices, print_run_job
from ledgerprint.render import print_file
from ledgerprint.render.layout import STATEMENT_LAYOUT
from ledgerprint.tables import read_table
from test_documents import pdf_lines
from test_quirks import frame


def pages_by_tree(document: bytes) -> list[list[str]]:
    """The text of each page, found as a viewer does: from the table of places down the page tree."""
    start = int(re.search(rb"startxref\n(\d+)\n%%EOF\n$", document)[1])
    if document[start:start + 4] == b"xref":
        rows = document[start:].split(b"trailer")[0].split(b"\n")[2:-1]
        places = [int(row[:10]) for row in rows]
    else:
        table = document[start:].split(b"stream\n", 1)[1]
        size = int(re.search(rb"/Size (\d+)", document[start:])[1])
        places = [struct.unpack(">BQH", table[i * 11:i * 11 + 11])[1] for i in range(size)]

    def item(number: int) -> bytes:
        text = document[places[number]:document.index(b"endobj", places[number])]
        assert text.startswith(b"%d 0 obj\n" % number)
        return text

    def below(number: int, parent: int | None) -> list[bytes]:
        node = item(number)
        assert parent is None or b"/Parent %d 0 R" % parent in node
        if b"/Type /Pages" not in node:
            return [item(int(re.search(rb"/Contents (\d+)", node)[1]))]
        kids = re.search(rb"/Kids \[(.*?)\]", node)[1]
        found = [page for kid in re.findall(rb"(\d+) 0 R", kids) for page in below(int(kid), number)]
        assert len(found) == int(re.search(rb"/Count (\d+)", node)[1])
        return found

    return [pdf_lines(page)[0] for page in below(int(re.search(rb"/Pages (\d+)", item(1))[1]), None)]


def test_each_office_has_all_its_statements(spark, scratch):
    folder = str(data_root() / "odd")
    single = {r.REQUEST_ID: r for r in statement_report_job(spark, folder, f"{scratch}/single").collect() if r.STATUS == "published"}
    for _ in range(2):
        index = print_run_job(spark, folder, f"{scratch}/run").collect()
    assert sorted(r.REQUEST_ID for r in index) == sorted(single)
    offices = defaultdict(list)
    for r in index:
        offices[r.OFFICE].append(r)
    files = [p for p in Path(f"{scratch}/run").rglob("*") if p.is_file() and not p.name.startswith(".")]
    assert len(files) == len(offices) == len({r.PDF_PATH for r in index})
    for rows in offices.values():
        rows.sort(key=lambda r: (single[r.REQUEST_ID].PART_SSN, r.REQUEST_ID))
        assert [r.POSITION for r in rows] == list(range(1, len(rows) + 1))
        expected = [page for r in rows for page in pdf_lines(Path(single[r.REQUEST_ID].PDF_PATH).read_bytes())]
        found = pages_by_tree(Path(rows[0].PDF_PATH).read_bytes())
        assert found == expected
        assert [found[r.FIRST_PAGE - 1][-1] for r in rows] == [f"Page 1 of {r.PAGES}" for r in rows]


def test_office_of_the_latest_record(spark):
    """Made-up people: equal times, no times, a latest record without a number."""
    early, late = dt.datetime(1960, 1, 1), dt.datetime(2024, 1, 1)
    records = [("a", early, "1"), ("a", late, "9"), ("a", late, "8"), ("a", late, None), ("b", None, "2"), ("b", early, "3"),
               ("c", early, "4"), ("c", late, None), ("d", None, None), ("d", None, "")]
    people = frame(spark, "participants", [{"ssn": s, "updated_at": t, "payroll_office_number": n} for s, t, n in records])
    assert {r.SSN: r.OFFICE for r in payroll_offices(people).collect()} == {"a": "8", "b": "3", "c": " ", "d": ""}


def test_large_files_have_a_binary_table():
    """More pages than one node of the page tree holds, in two pieces, with both kinds of table."""
    count = print_file.FAN + 3
    pieces, marks, size = [], [], 0
    for first, pages in ((0, 2), (2, count - 2)):
        body, places, _ = print_file.placed_pages(first, list(range(1, pages + 1)), [f"line {first + i}" for i in range(pages)], "head", STATEMENT_LAYOUT)
        marks += [size + place for place in places]
        pieces.append(body)
        size += len(body)
    for limit in (print_file.PLAIN_SIZE, 1):
        document = b"".join([*pieces, *print_file.file_end(iter(marks), len(marks), size, limit)])
        assert [page[2] for page in pages_by_tree(document)] == [f"line {i}" for i in range(count)]
