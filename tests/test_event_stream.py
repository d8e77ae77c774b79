"""The event stream counts each event once, however late a repeat or another event comes."""

import json

from pyspark.sql import functions as F

from conftest import data_root
from ledgerprint.operators import intake
from ledgerprint.streaming.jobs import event_statement_results, start_event_intake, start_event_statements
from ledgerprint.tables import read_table


def test_late_events_stay_and_late_repeats_go(spark, scratch):
    # made-up events of one trigger file
    body = json.dumps({"event": {"source": "aws:s3", "detail": {
        "requestParameters": {"bucketName": "b", "key": "incoming/x.csv"}}}})
    routes = spark.createDataFrame([("05001", "job")], "report_code string, job_name string")
    files = spark.createDataFrame([("s3://b/incoming/x.csv", "h\na,b,c,d,1,05001,2020-01-01,2020-02-01\n")],
                                  "path string, content string").withColumn("modified_at", F.current_timestamp())
    parsed = intake.trigger_requests(files, routes)
    schema = "event_id long, received_at timestamp, body string"
    for event, day in ((1, 1), (2, 6), (1, 7), (3, 2)):
        spark.createDataFrame([(event, body)], "event_id long, body string").select(
            "event_id", F.lit(f"2026-01-0{day}").cast("timestamp").alias("received_at"), "body").write.mode(
            "append").parquet(f"{scratch}/events")
        stream = spark.readStream.schema(schema).parquet(f"{scratch}/events")
        start_event_intake(spark, stream, parsed, f"{scratch}/out", f"{scratch}/state").awaitTermination()
    found = [r.EVENT_ID for r in spark.read.parquet(f"{scratch}/out").collect()]
    assert sorted(found) == [1, 2, 3]


def test_events_of_one_trigger_share_its_statement(spark, scratch):
    # made-up events and trigger files; the last name tries to leave the inbox
    def body(key):
        return json.dumps({"event": {"source": "aws:s3", "detail": {
            "requestParameters": {"bucketName": "b", "key": key}}}})

    (scratch / "inbox/b/in").mkdir(parents=True)
    (scratch / "inbox/b/in/x.csv").write_text("h\na,b,c,d,1,05001,2020-01-01,2020-02-01\n")
    (scratch / "inbox/b/in/bad.csv").write_text("h\na,b,c,d,1,09999,2020-01-01,2020-02-01\n")
    (scratch / "outside.csv").write_text("h\na,b,c,d,1,05001,2020-01-01,2020-02-01\n")
    routes = spark.createDataFrame([("05001", "job")], "report_code string, job_name string")
    odd = data_root() / "sf0.001"
    participants, ledger = (read_table(spark, str(odd), t) for t in ("participants", "ledger_entries"))
    for event, key in ((1, "in/x.csv"), (2, "in/x.csv"), (1, "in/x.csv"), (3, "in/bad.csv"), (4, "../../outside.csv")):
        spark.createDataFrame([(event, body(key))], "event_id long, body string").select(
            "event_id", F.lit("2026-01-01").cast("timestamp").alias("received_at"), "body").write.mode(
            "append").parquet(f"{scratch}/events")
        stream = spark.readStream.schema("event_id long, received_at timestamp, body string").parquet(f"{scratch}/events")
        start_event_statements(spark, stream, f"{scratch}/inbox", routes, participants, ledger, f"{scratch}/out",
                               f"{scratch}/state", f"{scratch}/documents", f"{scratch}/archive", "s3://").awaitTermination()
    rows = {r.EVENT_ID: r for r in event_statement_results(spark, f"{scratch}/out").collect()}
    assert {e: r.REASON for e, r in rows.items()} == {1: None, 2: None, 3: "unknown_report_code", 4: "no_record"}
    assert rows[1].HTML_PATH == rows[2].HTML_PATH and rows[1].PDF_PATH == rows[2].PDF_PATH
    assert rows[1].LINE_COUNT == rows[2].LINE_COUNT == 0 and rows[3].LINE_COUNT is None
    assert len(list((scratch / "documents").rglob("*.pdf"))) == 1
    assert not (scratch / "inbox/b/in/x.csv").exists() and (scratch / "inbox/b/in/bad.csv").exists()
    assert (scratch / "outside.csv").exists()
