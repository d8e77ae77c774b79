"""Versions of participant headers and streamed fund balances, against plain loops over the tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from conftest import data_root
from ledgerprint.plans import participant_load
from ledgerprint.streaming.balances import fund_balances, start_fund_balances
from ledgerprint.tables import read_table
from test_quirks import D, frame, ledger_row

NEVER = dt.datetime.min


def _versions(rows: list, columns: list[str]) -> list[tuple]:
    """The expected rows of a load, worked out person by person."""
    people = defaultdict(lambda: defaultdict(Counter))
    for r in rows:
        people[r["ssn"]][r["updated_at"]][tuple(r)] += 1
    expected = []
    for ssn, versions in people.items():
        times = sorted(versions, key=lambda t: t or NEVER)
        for i, time in enumerate(times):
            records = versions[time]
            changed = None
            if i and len(records) == len(versions[times[i - 1]]) == 1:
                now, before = next(iter(records)), next(iter(versions[times[i - 1]]))
                changed = ",".join(c for c, a, b in zip(columns, now, before) if a != b and c != "updated_at")
            expected.append((ssn, i + 1, time, times[i + 1] if i + 1 < len(times) else None, records.total(), len(records), changed))
    return expected


@pytest.mark.parametrize("source", ["made up", "odd"])
def test_header_versions_follow_each_other(spark, scratch, source):
    if source == "odd":
        headers = read_table(spark, str(data_root() / "odd"), "participants")
    else:
        day = dt.datetime(2024, 1, 1)
        headers = frame(spark, "participants", [
            {"ssn": "1", "plan": "a", "updated_at": day}, {"ssn": "1", "plan": "a", "updated_at": day}, {"ssn": "1", "plan": "A", "updated_at": None},
            {"ssn": "1", "plan": "a", "dob": D(1990, 1, 1), "updated_at": day + dt.timedelta(1)}, {"ssn": "2", "updated_at": None},
            {"ssn": "3", "plan": "x", "updated_at": day}, {"ssn": "3", "plan": "y", "updated_at": day}, {"ssn": "3", "updated_at": day + dt.timedelta(9)}])
    rows = headers.collect()
    found = participant_load.participant_load(headers, f"{scratch}/first")
    assert Counter(map(tuple, found.collect())) == Counter(_versions(rows, headers.columns))
    current = read_table(spark, f"{scratch}/first", "participants")
    newest = {(s, t) for s, _, t, until, *_ in _versions(rows, headers.columns) if until is None and (s, t) != (None, None)}
    last = {s: max((r["updated_at"] or NEVER for r in rows if r["ssn"] == s)) for s, _ in newest}
    assert Counter(map(tuple, current.collect())) == Counter({tuple(r) for r in rows if (r["updated_at"] or NEVER) == last[r["ssn"]]})
    assert current.schema.names == headers.schema.names
    # Current headers, loaded again, stay as they are.
    participant_load.participant_load(current, f"{scratch}/second")
    again = read_table(spark, f"{scratch}/second", "participants")
    assert again.exceptAll(current).count() == current.exceptAll(again).count() == 0
    history = read_table(spark, f"{scratch}/first", "participant_history")
    assert history.count() == len({tuple(r) for r in rows}) and history.selectExpr("sum(COPIES)").first()[0] == len(rows)


def test_balances_stay_right_over_batches_and_restarts(spark, scratch):
    rows = [ledger_row(i, str(i % 3) + " " * (i % 2), D(2024, 1, 1) if i % 5 else None, "Loan", "G" if i % 4 else None, amount=f"{i}.25")
            | {"loaded_at": dt.datetime(2024, 1, 1) + dt.timedelta(hours=i), **({"matching": None} if i % 7 == 0 else {})} for i in range(60)]
    batches = [rows[:20], rows[20:40] + rows[:3] + rows[25:27], rows[5:9], rows[40:] + rows[:1]]
    seen: dict = {}
    for i, batch in enumerate(batches):
        frame(spark, "ledger_entries", batch).repartition(3).write.mode("append").parquet(f"{scratch}/arrivals")
        stream = spark.readStream.schema(frame(spark, "ledger_entries", rows).schema).parquet(f"{scratch}/arrivals")
        query = start_fund_balances(stream, f"{scratch}/balances", f"{scratch}/checkpoint")
        query.awaitTermination()
        seen |= {r["entry_id"]: r for r in batch}
        expected: dict = {}
        for r in seen.values():
            n, sums, last = expected.get(key := (r["part_ssn"], r["fund"] or " "), (0, [Decimal(0)] * 4, NEVER))
            expected[key] = (n + 1, [s + (r[m] or 0) for s, m in zip(sums, ("employee", "automatic", "matching", "row_total"))],
                             max(last, r["loaded_at"]))
        found = fund_balances(spark, f"{scratch}/balances").collect()
        assert {(r.PART_SSN, r.FUND): (r.POSTINGS, [r.EMPLOYEE, r.AUTOMATIC, r.MATCHING, r.ROW_TOTAL], r.LAST_LOADED_AT) for r in found} == expected
        assert len(found) == len(expected)
