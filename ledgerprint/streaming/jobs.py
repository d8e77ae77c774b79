"""Streaming intake and statement jobs.

Each ``start_*`` function starts one query and returns its
``StreamingQuery``.  Progress lives in the checkpoint folder the caller
names (in the shared ``spark.checkpoint.dir`` on a cluster); a stopped query
started again with the same checkpoint resumes after the last committed
batch.  ``available_now=True`` processes what has arrived and stops, the way
a scheduled run does; ``False`` keeps polling every ``interval``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerprint.functions.money import MONEY
from ledgerprint.operators import intake
from ledgerprint.operators.intake import REQUEST_COLUMNS
from ledgerprint.operators.prepare import uppercase_columns
from ledgerprint.plans.jobs import SUMS, publish_statements, statement_summary
from ledgerprint.plans.render_queries import statement_parts
from ledgerprint.session import session_zone
from ledgerprint.sinks.files import move_files
from ledgerprint.sources.files import list_files, read_named_files, relative_path
from ledgerprint.streaming.inbox import (
    MAX_BYTES_PER_TRIGGER,
    archive_destination,
    batch_done,
    batch_files,
    batch_folder,
    inbox_stream,
    note_empty_files,
)
from ledgerprint.streaming.receipts import find_receipts, leave_receipts
from ledgerprint.tables import passing_tables

STATEMENT_COLUMNS = (*REQUEST_COLUMNS, "LINE_COUNT", *SUMS, "HTML_PATH", "PDF_PATH")


def _start(writer, checkpoint: str, available_now: bool, interval: str) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def start_trigger_intake(spark: SparkSession, inbox: str, routes: DataFrame, output: str,
                         checkpoint: str, origin: str = "", max_bytes: int = MAX_BYTES_PER_TRIGGER,
                         available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Parse and route every trigger file arriving in ``inbox``; one row per file.

    Rows (TRIGGER_FILE, PART_SSN, REPORT_CODE, the period, JOB_NAME and
    REASON) are written under ``output`` by batch; read them with
    :func:`ledgerprint.streaming.inbox.read_batches`.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        target = batch_folder(output, batch_id)
        with passing_tables(spark, "intake-batch") as (written, folder):
            files = batch_files(batch, inbox, origin, output, batch_id, written)
            intake.trigger_requests(files, routes).select(*REQUEST_COLUMNS).write.mode("overwrite").parquet(target)
            note_empty_files(spark.read.parquet(target), output, batch_id, folder)

    writer = inbox_stream(spark, inbox, max_bytes).writeStream.foreachBatch(process)
    return _start(writer, checkpoint, available_now, interval)


def start_event_intake(spark: SparkSession, events: DataFrame, parsed_triggers: DataFrame,
                       output: str, checkpoint: str,
                       available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Turn a stream of file-arrival events into routed requests, each event once.

    ``events`` is a streaming DataFrame (EVENT_ID, RECEIVED_AT, BODY) and
    ``parsed_triggers`` the static output of :func:`intake.trigger_requests`.
    A repeated delivery is dropped by event id, however late it comes, also
    across batches and restarts.  The state behind it holds every id seen; for
    long streams keep it on disk with Spark's RocksDB state store.
    Rows go to a Parquet sink at ``output`` (exactly once with the checkpoint).
    """
    ev = uppercase_columns(events).dropDuplicates(["EVENT_ID"])
    rows = intake.event_requests(ev, parsed_triggers)
    writer = rows.writeStream.format("parquet").option("path", output).outputMode("append")
    return _start(writer, checkpoint, available_now, interval)


def file_stem(path: F.Column) -> F.Column:
    """The file name of a path without its extension."""
    return F.regexp_extract(path, r"([^/]*?)(\.[^./]*)?$", 1)


def published_triggers(files: DataFrame, doc_id: F.Column, routes: DataFrame, participants: DataFrame,
                       ledger: DataFrame, documents: str, archive: str,
                       written: Callable[[DataFrame, str], DataFrame], folder: str) -> DataFrame:
    """Publish the statement of every accepted trigger file; one row for each file.

    ``files`` has PATH, CONTENT, MODIFIED_AT (the statement's run time) and SOURCE_PATH;
    ``doc_id`` names a document from its REQUEST_ID, the trigger's path.  ``written`` and
    ``folder`` come from :func:`ledgerprint.tables.passing_tables`.  Returns the statement
    columns and the paths from and to which a published trigger is to be moved.
    """
    requests = written(intake.trigger_requests(files, routes).select(
        *REQUEST_COLUMNS, "MODIFIED_AT", "SOURCE_PATH"), "requests")
    accepted = requests.where(F.col("REASON").isNull()).select(
        F.col("TRIGGER_FILE").alias("REQUEST_ID"), "PART_SSN", "POST_DATE_START",
        "POST_DATE_END", F.col("MODIFIED_AT").alias("RUN_TS"))
    parts = statement_parts(accepted, participants, ledger, F.col("RUN_TS"), doc_id)
    lines = written(parts.lines, "statement-lines")
    parts = type(parts)(parts.requests, parts.headers, lines)
    manifests = publish_statements(parts, documents, session_zone(files.sparkSession), manifest_dir=f"{folder}/manifest")
    summary = statement_summary(lines)
    rejected = F.col("REASON").isNotNull()
    zero = F.lit(0).cast(MONEY)
    rows = (requests
            .join(summary.withColumnRenamed("REQUEST_ID", "TRIGGER_FILE"), "TRIGGER_FILE", "left")
            .join(manifests["html"].select(F.col("REQUEST_ID").alias("TRIGGER_FILE"),
                                           F.col("PATH").alias("HTML_PATH")), "TRIGGER_FILE", "left")
            .join(manifests["pdf"].select(F.col("REQUEST_ID").alias("TRIGGER_FILE"),
                                          F.col("PATH").alias("PDF_PATH")), "TRIGGER_FILE", "left"))
    return rows.select(
        *REQUEST_COLUMNS,
        F.when(~rejected, F.coalesce("LINE_COUNT", F.lit(0))).cast("int").alias("LINE_COUNT"),
        *[F.when(~rejected, F.coalesce(F.col(s), zero)).alias(s) for s in SUMS],
        "HTML_PATH", "PDF_PATH", "SOURCE_PATH",
        archive_destination(F.col("SOURCE_PATH"), archive).alias("ARCHIVE_PATH"))


def published_rows(rows: DataFrame) -> DataFrame:
    """The rows of trigger files whose two documents this batch has written."""
    return rows.where("HTML_PATH is not null and PDF_PATH is not null and SOURCE_PATH is not null")


def archive_published(rows: DataFrame, folder: str) -> None:
    """Move the trigger files whose two documents are written to their place in the archive."""
    move_files(published_rows(rows).select("SOURCE_PATH", F.col("ARCHIVE_PATH").alias("DEST_PATH")).distinct(), f"{folder}/archived")


def start_statement_reports(spark: SparkSession, inbox: str, routes: DataFrame,
                            participants: DataFrame, ledger: DataFrame, output: str,
                            checkpoint: str, documents: str, archive: str, origin: str = "",
                            max_bytes: int = MAX_BYTES_PER_TRIGGER, available_now: bool = True,
                            interval: str = "1 minute") -> StreamingQuery:
    """Publish the HTML and PDF statement of every accepted trigger arriving in ``inbox``.

    Per micro-batch: parse and route the triggers, compute the statements of
    the accepted ones (run time: the file's modification time; document name:
    the file name), publish both documents under ``documents``, record one
    row per trigger under ``output``, and only then move each published
    trigger to ``archive`` followed by its full source path.  Rejected
    triggers stay in the inbox.  A batch replayed after a stop finds its rows
    written and only completes the archiving, so no document is written twice.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        target = batch_folder(output, batch_id)
        with passing_tables(spark, "statement-batch") as (written, folder):
            if not batch_done(output, batch_id):
                files = batch_files(batch, inbox, origin, output, batch_id, written)
                published_triggers(files, file_stem(F.col("REQUEST_ID")), routes, participants, ledger, documents,
                                   archive, written, folder).write.mode("overwrite").parquet(target)
            rows = spark.read.parquet(target)
            note_empty_files(rows, output, batch_id, folder)
            archive_published(rows, folder)

    writer = inbox_stream(spark, inbox, max_bytes).writeStream.foreachBatch(process)
    return _start(writer, checkpoint, available_now, interval)


def start_event_statements(spark: SparkSession, events: DataFrame, inbox: str, routes: DataFrame,
                           participants: DataFrame, ledger: DataFrame, output: str, checkpoint: str,
                           documents: str, archive: str, origin: str = "", available_now: bool = True,
                           interval: str = "1 minute") -> StreamingQuery:
    """Publish the statement of the trigger file that each arriving event names.

    ``events`` is a streaming DataFrame (EVENT_ID, RECEIVED_AT, BODY).  Each batch reads
    just the files its events name, publishes and archives them as
    :func:`start_statement_reports` does, and records one row per event under ``output``.
    A repeated delivery is dropped by event id, however late it comes.  An event whose
    trigger an earlier batch has archived shares that trigger's documents, which its receipt
    names; one that names no file has the reason ``no_record``.
    """
    path = F.col("REQUEST_ID")
    # Triggers of one name may lie in different folders.
    doc_id = F.concat(file_stem(path), F.lit("-"), F.left(F.sha2(path.cast("binary"), 256), F.lit(16)))

    def event_rows(arrived: DataFrame, written: Callable[[DataFrame, str], DataFrame], folder: str) -> DataFrame:
        files = written(read_named_files(arrived.select(F.col("TRIGGER_FILE").alias("PATH")), inbox, origin), "files")
        triggers = published_triggers(files, doc_id, routes, participants, ledger, documents, archive, written, folder)
        gone = arrived.select("TRIGGER_FILE").distinct().join(
            files.select(F.col("PATH").alias("TRIGGER_FILE")), "TRIGGER_FILE", "left_anti")
        nowhere = F.lit(None).cast("string")
        shared = find_receipts(gone, output, triggers.schema).withColumns({"SOURCE_PATH": nowhere, "ARCHIVE_PATH": nowhere})
        triggers = triggers.unionByName(shared.select(*triggers.columns))
        rows = arrived.join(triggers.withColumn("_FOUND", F.lit(True)), "TRIGGER_FILE", "left")
        reason = F.when(F.col("_FOUND").isNull(), F.lit("no_record")).otherwise(F.col("REASON"))
        return rows.withColumn("REASON", reason).select("EVENT_ID", "RECEIVED_AT", *triggers.columns)

    def process(batch: DataFrame, batch_id: int) -> None:
        target = batch_folder(output, batch_id)
        with passing_tables(spark, "event-batch") as (written, folder):
            # A replayed batch is read as well: that is what completes its record of event ids.
            arrived = written(batch, "events")
            if not batch_done(output, batch_id):
                event_rows(arrived, written, folder).write.mode("overwrite").parquet(target)
            rows = spark.read.parquet(target)
            leave_receipts(published_rows(rows).drop("EVENT_ID", "RECEIVED_AT").dropDuplicates(["TRIGGER_FILE"]),
                           output, batch_id, folder)
            archive_published(rows, folder)

    writer = intake.object_store_events(events).dropDuplicates(["EVENT_ID"]).writeStream.foreachBatch(process)
    return _start(writer, checkpoint, available_now, interval)


def event_statement_results(spark: SparkSession, output: str) -> DataFrame:
    """The rows of :func:`start_event_statements`, one per event."""
    return (spark.read.option("basePath", output).parquet(output)
            .select("EVENT_ID", "RECEIVED_AT", *STATEMENT_COLUMNS))


def statement_results(spark: SparkSession, output: str) -> DataFrame:
    """The rows of :func:`start_statement_reports`, one per trigger file."""
    return (spark.read.option("basePath", output).parquet(output)
            .select(*STATEMENT_COLUMNS))


def archive_status(spark: SparkSession, triggers: DataFrame, inbox: str, archive: str,
                   origin: str = "") -> DataFrame:
    """TRIGGER_FILE, ARCHIVED and ARCHIVE_PATH of every trigger (PATH, CONTENT).

    A trigger counts as archived when it is gone from ``inbox`` and its file
    below ``archive`` (archive folder + full source path) holds exactly its
    bytes.  Both folders are listed and read by Spark, never on the driver.
    """
    from ledgerprint.sinks.files import filesystem
    from ledgerprint.sources.files import read_text_files

    _, inbox_inner = filesystem(inbox.rstrip("/"))
    in_inbox = list_files(spark, inbox).select(
        F.concat(F.lit(origin), F.col("REL_PATH")).alias("TRIGGER_FILE"), F.lit(True).alias("_IN"))
    archived = read_text_files(spark, archive).select(
        F.concat(F.lit(origin), relative_path(F.concat(F.lit("/"), F.col("PATH")),
                                              inbox_inner)).alias("TRIGGER_FILE"),
        F.col("CONTENT").alias("_ARCHIVED"),
        F.concat(F.lit(archive.rstrip("/") + "/"), F.col("PATH")).alias("_ARCHIVE_PATH"))
    t = triggers.select(F.col("PATH").alias("TRIGGER_FILE"), F.col("CONTENT").alias("_CONTENT"))
    joined = (t.join(in_inbox, "TRIGGER_FILE", "left").join(archived, "TRIGGER_FILE", "left"))
    done = F.col("_IN").isNull() & F.col("_ARCHIVED").isNotNull() & (F.col("_ARCHIVED") == F.col("_CONTENT"))
    return joined.select("TRIGGER_FILE", F.coalesce(done, F.lit(False)).alias("ARCHIVED"),
                         F.when(done, F.col("_ARCHIVE_PATH")).alias("ARCHIVE_PATH"))
