"""Trigger intake: trigger files and file-arrival events become routed requests.

A trigger file is a header line and one comma-separated record naming a
participant, a report code and a period.  Everything here is a column
expression over a table of files or events, so one plan parses any number of
them; nothing throws on bad content: a request either parses or carries the
first reason it would fail with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerprint.functions.text import extract_event, split_lines, split_trigger_record
from ledgerprint.operators.prepare import uppercase_columns

# Event source of object-store notifications.
OBJECT_STORE_SOURCE = "aws:s3"
UNKNOWN_SOURCE = "unknown"

# A trigger record needs at least this many comma-separated fields.
MIN_FIELDS = 8
# 0-based positions of the request fields in a trigger record.
FIELD_PART_SSN, FIELD_REPORT_CODE, FIELD_START, FIELD_END = 4, 5, 6, 7

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

REQUEST_COLUMNS = ("TRIGGER_FILE", "PART_SSN", "REPORT_CODE", "POST_DATE_START", "POST_DATE_END",
                   "JOB_NAME", "REASON")


def iso_date(text: Column) -> Column:
    """A real calendar date written exactly ``yyyy-MM-dd``, else NULL."""
    return F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def first_record(files: DataFrame, content: str = "CONTENT") -> DataFrame:
    """Add RECORD (the second physical line, NULL if there is none) and LINE_COUNT."""
    lines, count = split_lines(F.col(content))
    return files.withColumns({
        "RECORD": F.when(count >= 2, F.get(lines, 1)),
        "LINE_COUNT": count,
    })


def split_records(files: DataFrame) -> DataFrame:
    """Add FIELDS and FIELD_COUNT of each file's RECORD."""
    fields = split_trigger_record(F.col("RECORD"))
    return files.withColumn("FIELDS", fields).withColumn(
        "FIELD_COUNT", F.coalesce(F.size("FIELDS"), F.lit(0)).cast("int"))


def project_request(records: DataFrame) -> DataFrame:
    """Request fields 4-7 of each record (untrimmed; NULL when absent) and the period as dates."""
    f = F.col("FIELDS")
    return records.withColumns({
        "PART_SSN": F.get(f, FIELD_PART_SSN),
        "REPORT_CODE": F.get(f, FIELD_REPORT_CODE),
        "START_TEXT": F.get(f, FIELD_START),
        "END_TEXT": F.get(f, FIELD_END),
    }).withColumns({
        "POST_DATE_START": iso_date(F.col("START_TEXT")),
        "POST_DATE_END": iso_date(F.col("END_TEXT")),
    })


def parse_triggers(files: DataFrame, path: str = "PATH", content: str = "CONTENT") -> DataFrame:
    """Trigger files (path and whole text) parsed into request fields.

    Keeps TRIGGER_FILE, RECORD, FIELD_COUNT, the request fields and any columns
    of ``files``; the file text itself is dropped once parsed.
    """
    parsed = project_request(split_records(first_record(files, content)))
    return parsed.withColumn("TRIGGER_FILE", F.col(path)).drop(content)


def route_and_check(parsed: DataFrame, routes: DataFrame) -> DataFrame:
    """JOB_NAME of each parsed request and REASON, the first check it fails.

    Reasons, in order: ``no_record`` (no second line, or it is empty),
    ``too_few_fields``, ``unknown_report_code`` (not exactly a route code) and
    ``bad_date`` (either bound not a real ``yyyy-MM-dd`` date).  A start after
    its end is not a reject; such a request simply selects no ledger rows.
    """
    rt = uppercase_columns(routes).select(F.col("REPORT_CODE").alias("_ROUTE_CODE"), "JOB_NAME")
    joined = parsed.join(rt, parsed["REPORT_CODE"] == rt["_ROUTE_CODE"], "left").drop("_ROUTE_CODE")
    reason = (
        F.when(F.col("RECORD").isNull() | (F.col("RECORD") == ""), F.lit("no_record"))
        .when(F.col("FIELD_COUNT") < MIN_FIELDS, F.lit("too_few_fields"))
        .when(F.col("JOB_NAME").isNull(), F.lit("unknown_report_code"))
        .when(F.col("POST_DATE_START").isNull() | F.col("POST_DATE_END").isNull(), F.lit("bad_date"))
    )
    return joined.withColumn("REASON", reason)


def trigger_requests(files: DataFrame, routes: DataFrame, path: str = "PATH",
                     content: str = "CONTENT") -> DataFrame:
    """One routed request or reject per trigger file (see :func:`route_and_check`)."""
    return route_and_check(parse_triggers(files, path, content), routes)


def reject_requests(requests: DataFrame) -> DataFrame:
    """Requests that fail a check, with their first REASON."""
    return requests.where(F.col("REASON").isNotNull()).select(
        "TRIGGER_FILE", "PART_SSN", "REPORT_CODE", "REASON")


def extract_events(events: DataFrame, body: str = "BODY") -> DataFrame:
    """Add SOURCE, BUCKET, OBJECT_KEY, URI and HAS_EVENT parsed from each event body."""
    return events.withColumn("_EV", extract_event(F.col(body))).select("*", "_EV.*").drop("_EV")


def filter_event_source(events: DataFrame, source: str = OBJECT_STORE_SOURCE,
                        body: str = "BODY") -> DataFrame:
    """Events whose body has an 'event' object whose source is exactly ``source``.

    A missing source counts as 'unknown'; NULL, malformed and ping bodies drop out.
    """
    ev = extract_event(F.col(body))
    return events.where(ev["HAS_EVENT"] & (F.coalesce(ev["SOURCE"], F.lit(UNKNOWN_SOURCE)) == source))


def object_store_events(events: DataFrame, source: str = OBJECT_STORE_SOURCE) -> DataFrame:
    """EVENT_ID, RECEIVED_AT and TRIGGER_FILE, the file it names, of each event from the object store."""
    return extract_events(filter_event_source(uppercase_columns(events), source)).select(
        "EVENT_ID", "RECEIVED_AT", F.col("URI").alias("TRIGGER_FILE"))


def event_requests(events: DataFrame, parsed_triggers: DataFrame,
                   source: str = OBJECT_STORE_SOURCE) -> DataFrame:
    """Object-store events joined to the routed request of the trigger file they name.

    ``parsed_triggers`` is the output of :func:`trigger_requests`.  The join runs
    on parsed requests, never on file text, so what is shuffled stays small.
    An event naming no known trigger file gets REASON ``no_record``.  Repeated
    deliveries are not removed here (see the callers).
    """
    kept = object_store_events(events, source)
    trig = parsed_triggers.select(
        F.col("TRIGGER_FILE").alias("_PATH"), "PART_SSN", "REPORT_CODE", "POST_DATE_START",
        "POST_DATE_END", "JOB_NAME", F.col("REASON").alias("_REASON"), F.lit(True).alias("_FOUND"))
    joined = kept.join(trig, kept["TRIGGER_FILE"] == trig["_PATH"], "left")
    return joined.select(
        "EVENT_ID", "RECEIVED_AT", "TRIGGER_FILE", "PART_SSN", "REPORT_CODE", "POST_DATE_START",
        "POST_DATE_END", "JOB_NAME",
        F.when(F.col("_FOUND").isNull(), F.lit("no_record")).otherwise(F.col("_REASON")).alias("REASON"))
