"""Sources and intake: files, CSV and an inbox stream read back exactly what was written."""

from __future__ import annotations

import csv
import io
import os

from pyspark.sql import functions as F

from conftest import data_root
from ledgerprint.operators import intake
from ledgerprint.operators.prepare import uppercase_columns
from ledgerprint.plans import intake_queries
from ledgerprint.sources.csv import read_text_csv
from ledgerprint.streaming import jobs as streams
from ledgerprint.streaming.inbox import read_batches
from ledgerprint.tables import read_table


def write(path, data: bytes, mtime: float | None = None) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)
    if mtime is not None:
        os.utime(path, (mtime, mtime))


def test_csv_reads_text_columns_with_empty_nulls(spark, tmp_path):
    # made-up header extract rows for the test, with quoting, blanks and a line break
    rows = [["SSN", "NAME", "NOTE", "AMOUNT"],
            ["001", "Doe, Jane", "", "12.50"],
            ["002", " padded ", 'say "hi"', ""],
            ["003", "Multi\nLine", "x", "007"]]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(rows)
    write(tmp_path / "part-0.csv", ("﻿" + buffer.getvalue()).encode("utf-8"))
    df = read_text_csv(spark, str(tmp_path))
    assert df.columns == rows[0]
    assert all(t == "string" for _, t in df.dtypes)
    got = sorted(tuple(r) for r in df.collect())
    assert got == sorted(tuple(r) for r in rows[1:])


def plain_request(text: str) -> tuple[str | None, str | None]:
    """Participant and report code of a trigger text, parsed in plain Python."""
    lines = text.splitlines()
    if len(lines) < 2:
        return None, None
    record = next(csv.reader([lines[1]], delimiter="|", quotechar='"'), [""])
    fields = (record[0] if record else "").split(",")
    if len(fields) < intake.MIN_FIELDS:
        return None, None
    return fields[intake.FIELD_PART_SSN], fields[intake.FIELD_REPORT_CODE]


def triggers_to_inbox(rows, inbox) -> None:
    for r in rows:
        rel = r["path"].split("://", 1)[-1]
        write(os.path.join(inbox, rel), r["content"].encode("utf-8"), r["modified_at"].timestamp())


def test_trigger_intake_matches_plain_parse(spark, tmp_path):
    folder = str(data_root() / "odd")
    triggers = read_table(spark, folder, "trigger_files").collect()
    inbox = str(tmp_path / "inbox")
    triggers_to_inbox(triggers, inbox)
    routes = read_table(spark, folder, "report_routes")
    rows = intake_queries.trigger_intake_job(spark, inbox, routes, str(tmp_path / "ok"),
                                             str(tmp_path / "bad")).collect()
    assert sorted(r["TRIGGER_FILE"] for r in rows) == sorted(t["path"] for t in triggers)
    by_path = {t["path"]: t["content"] for t in triggers}
    for r in rows:
        if r["REASON"] is None:
            assert (r["PART_SSN"], r["REPORT_CODE"]) == plain_request(by_path[r["TRIGGER_FILE"]])
    accepted = spark.read.parquet(str(tmp_path / "ok")).count()
    rejected = spark.read.parquet(str(tmp_path / "bad")).count()
    assert accepted + rejected == len(rows)
    assert accepted == sum(r["REASON"] is None for r in rows)


def test_trigger_stream_restarts_without_repeats(spark, tmp_path):
    folder = str(data_root() / "sf0.001")
    triggers = sorted(read_table(spark, folder, "trigger_files").collect(), key=lambda r: r["path"])
    half = len(triggers) // 2
    inbox, output, checkpoint = (str(tmp_path / n) for n in ("inbox", "out", "ckpt"))
    routes = read_table(spark, folder, "report_routes")
    for part in (triggers[:half], triggers[half:]):
        triggers_to_inbox(part, inbox)
        query = streams.start_trigger_intake(spark, inbox, routes, output, checkpoint, "s3://")
        query.awaitTermination()
        query.stop()
    streamed = read_batches(spark, output).select(*intake.REQUEST_COLUMNS)
    assert streamed.count() == len(triggers)
    assert streamed.select("TRIGGER_FILE").distinct().count() == len(triggers)
    batch = intake.trigger_requests(uppercase_columns(read_table(spark, folder, "trigger_files")),
                                    routes).select(*intake.REQUEST_COLUMNS)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_empty_files_are_reported_once_without_reading_earlier_batches(spark, tmp_path):
    """Made-up triggers; the first batch's rows are made unreadable before the second comes."""
    inbox, output, checkpoint = (str(tmp_path / n) for n in ("inbox", "out", "ckpt"))
    routes = spark.createDataFrame([("05001", "job")], "report_code string, job_name string")
    for number in range(2):
        write(tmp_path / f"inbox/b/empty{number}.csv", b"")
        write(tmp_path / f"inbox/b/full{number}.csv", b"h\na,b,c,d,1,05001,2020-01-01,2020-02-01\n")
        streams.start_trigger_intake(spark, inbox, routes, output, checkpoint, "s3://").awaitTermination()
        rows = spark.read.parquet(f"{output}/batch={number}").collect()
        assert sorted((r.TRIGGER_FILE, r.REASON) for r in rows) == [
            (f"s3://b/empty{number}.csv", "no_record"), (f"s3://b/full{number}.csv", None)]
        write(tmp_path / f"out/batch={number}/part-broken.parquet", b"not a table")


def test_event_intake_counts_each_delivery_once(spark):
    folder = str(data_root() / "odd")
    out = intake_queries.event_intake_job(spark, folder)
    events = uppercase_columns(read_table(spark, folder, "file_events"))
    kept = intake.filter_event_source(events.dropDuplicates(["EVENT_ID"]))
    assert out.count() == kept.count()
    assert out.groupBy("EVENT_ID").count().where(F.col("count") > 1).count() == 0


def test_failed_statement_batch_archives_nothing_and_recovers(spark, tmp_path):
    import pytest

    folder = str(data_root() / "sf0.001")
    triggers = sorted(read_table(spark, folder, "trigger_files").collect(), key=lambda r: r["path"])[:6]
    inbox, output, checkpoint, archive = (str(tmp_path / n) for n in ("inbox", "out", "ckpt", "arch"))
    triggers_to_inbox(triggers, inbox)
    routes = read_table(spark, folder, "report_routes")
    participants = read_table(spark, folder, "participants")
    ledger = read_table(spark, folder, "ledger_entries")
    blocked = tmp_path / "blocked"
    blocked.write_text("a file where the document folder should be")
    query = streams.start_statement_reports(spark, inbox, routes, participants, ledger, output,
                                            checkpoint, str(blocked / "docs"), archive, "s3://")
    with pytest.raises(Exception):
        query.awaitTermination()
    query.stop()
    inbox_files = [p for p in (tmp_path / "inbox").rglob("*") if p.is_file()]
    assert len(inbox_files) == len(triggers)
    assert not (tmp_path / "arch").exists() or not any(p.is_file() for p in (tmp_path / "arch").rglob("*"))

    documents = str(tmp_path / "docs")
    query = streams.start_statement_reports(spark, inbox, routes, participants, ledger, output,
                                            checkpoint, documents, archive, "s3://")
    query.awaitTermination()
    query.stop()
    rows = streams.statement_results(spark, output).collect()
    assert sorted(r["TRIGGER_FILE"] for r in rows) == sorted(t["path"] for t in triggers)
    published = [r for r in rows if r["HTML_PATH"] and r["PDF_PATH"]]
    assert all(r["REASON"] is None for r in published)
    left = {str(p.relative_to(tmp_path / "inbox")) for p in (tmp_path / "inbox").rglob("*") if p.is_file()}
    assert left == {t["path"].split("://", 1)[1] for t in triggers} - {
        r["TRIGGER_FILE"].split("://", 1)[1] for r in published}
