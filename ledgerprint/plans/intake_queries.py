"""Trigger-file and event intake queries over a folder of tables: each takes ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerprint.functions.text import split_object_uri as uri_parts
from ledgerprint.operators import intake
from ledgerprint.operators.prepare import uppercase_columns
from ledgerprint.tables import read_table


def _triggers(spark: SparkSession, folder: str) -> DataFrame:
    return uppercase_columns(read_table(spark, folder, "trigger_files"))


def first_record(spark: SparkSession, folder: str) -> DataFrame:
    """The first data record (second line) of every trigger file."""
    return intake.first_record(_triggers(spark, folder)).select("PATH", "RECORD", "LINE_COUNT")


def split_trigger_record(spark: SparkSession, folder: str) -> DataFrame:
    """The comma-separated fields of every trigger record."""
    recs = intake.split_records(intake.first_record(_triggers(spark, folder)))
    return recs.select("PATH", "FIELDS", "FIELD_COUNT")


def project_request(spark: SparkSession, folder: str) -> DataFrame:
    """Request fields of every trigger record, carrying the trigger path."""
    parsed = intake.parse_triggers(_triggers(spark, folder))
    return parsed.select("TRIGGER_FILE", "PART_SSN", "REPORT_CODE", "START_TEXT", "END_TEXT",
                         "POST_DATE_START", "POST_DATE_END")


def trigger_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Every trigger file as a routed request or a reject."""
    return intake.trigger_requests(_triggers(spark, folder), read_table(spark, folder, "report_routes"))


def reject_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Trigger requests the report job would fail on, with the first reason."""
    return intake.reject_requests(trigger_requests(spark, folder))


def split_object_uri(spark: SparkSession, folder: str) -> DataFrame:
    """Bucket, key, first key segment and file name of every trigger path."""
    t = _triggers(spark, folder)
    return t.select("PATH", uri_parts(F.col("PATH")).alias("_U")).select("PATH", "_U.*")


def extract_event(spark: SparkSession, folder: str) -> DataFrame:
    """Source, bucket, key and object URI of every file-arrival event."""
    ev = uppercase_columns(read_table(spark, folder, "file_events"))
    return intake.extract_events(ev).select("EVENT_ID", "RECEIVED_AT", "SOURCE", "BUCKET",
                                            "OBJECT_KEY", "URI")


def filter_event_source(spark: SparkSession, folder: str) -> DataFrame:
    """File-arrival events from the object store."""
    return intake.filter_event_source(uppercase_columns(read_table(spark, folder, "file_events")))


def event_intake_job(spark: SparkSession, folder: str) -> DataFrame:
    """Object-store events turned into routed requests, each delivery counted once."""
    events = uppercase_columns(read_table(spark, folder, "file_events")).dropDuplicates(["EVENT_ID"])
    return intake.event_requests(events, trigger_requests(spark, folder))


def trigger_intake_job(spark: SparkSession, inbox: str, routes: DataFrame, accepted_dir: str,
                       rejected_dir: str, origin: str = "s3://") -> DataFrame:
    """Parse and route every trigger file below ``inbox``; write accepted and rejected to two new folders.

    Files are listed and read whole by the executors and parsed in
    one pass; the routed requests are written once, then split into the
    accepted table and the rejected table (with REASON).  Returns every row.
    """
    from ledgerprint.plans.jobs import materialize
    from ledgerprint.sources.files import read_text_files

    files = read_text_files(spark, inbox, origin)
    rows = materialize(intake.trigger_requests(files, routes).select(*intake.REQUEST_COLUMNS),
                       "trigger-requests")
    rows.where(F.col("REASON").isNull()).write.parquet(accepted_dir)
    rows.where(F.col("REASON").isNotNull()).write.parquet(rejected_dir)
    return rows
