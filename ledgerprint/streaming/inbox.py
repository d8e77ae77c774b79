"""Trigger files arriving in an inbox, read as a file stream.

Each micro-batch holds the files that arrived since the last one (at most
``max_bytes`` of them), read whole by Spark's ``binaryFile`` source.  Spark
reads no row for a zero-length file, so each batch also lists the inbox for
empty files that have no receipt yet; the output is keyed by
batch id, so a replayed batch overwrites its own rows instead of adding to
them, and every file is reported exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyarrow import fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerprint.sinks.files import filesystem
from ledgerprint.sources.files import BINARY_FILE_SCHEMA, list_files, relative_path
from ledgerprint.streaming.receipts import find_receipts, leave_receipts

# Trigger files taken into one micro-batch, by their size.  They have about a hundred bytes
# each, so a backlog of hundreds of thousands is one batch and reads the ledger once.
MAX_BYTES_PER_TRIGGER = 64 << 20

SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:/*"


def inbox_stream(spark: SparkSession, inbox: str, max_bytes: int = MAX_BYTES_PER_TRIGGER) -> DataFrame:
    """A streaming DataFrame of the files arriving below ``inbox`` (binaryFile schema)."""
    return (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
            .option("recursiveFileLookup", "true").option("maxBytesPerTrigger", str(max_bytes))
            .load(inbox))


def storage_path(path: Column) -> Column:
    """A qualified file path as the storage layer names it (``file:`` dropped)."""
    return F.regexp_replace(path, r"^file:", "")


def batch_folder(output: str, batch_id: int) -> str:
    return f"{output.rstrip('/')}/batch={batch_id}"


def batch_done(output: str, batch_id: int) -> bool:
    """True when this batch's rows were written completely (a replay after a stop)."""
    fs, inner = filesystem(batch_folder(output, batch_id))
    return fs.get_file_info(f"{inner}/_SUCCESS").type == pafs.FileType.File


def batch_files(batch: DataFrame, inbox: str, origin: str, output: str, batch_id: int,
                written: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """PATH, CONTENT, MODIFIED_AT and SOURCE_PATH of the files of one micro-batch.

    Adds the inbox's empty files that no earlier batch reported.  ``written`` comes from
    :func:`ledgerprint.tables.passing_tables`.
    """
    spark = batch.sparkSession
    files = batch.select(
        F.concat(F.lit(origin), relative_path(F.col("path"), inbox)).alias("PATH"),
        F.decode(F.col("content"), "UTF-8").alias("CONTENT"),
        F.col("modificationTime").alias("MODIFIED_AT"),
        storage_path(F.col("path")).alias("SOURCE_PATH"))
    root = inbox.rstrip("/")
    _, inner = filesystem(root)
    empties = written(list_files(spark, root).where(F.col("SIZE_BYTES") == 0).select(
        F.concat(F.lit(origin), F.col("REL_PATH")).alias("PATH"), F.lit("").alias("CONTENT"),
        "MODIFIED_AT", F.concat(F.lit(inner + "/"), F.col("REL_PATH")).alias("SOURCE_PATH")), "empty-files")
    trigger = T.StructType([T.StructField("TRIGGER_FILE", T.StringType())])
    seen = find_receipts(empties.select(F.col("PATH").alias("TRIGGER_FILE")), output, trigger).where(F.col("BATCH") != batch_id)
    return files.unionByName(empties.join(seen, F.col("PATH") == F.col("TRIGGER_FILE"), "left_anti"))


def note_empty_files(rows: DataFrame, output: str, batch_id: int, folder: str) -> None:
    """Leave receipts for the reported triggers without a record, among which are the empty files."""
    leave_receipts(rows.where("REASON = 'no_record'").select("TRIGGER_FILE"), output, batch_id, folder)


def archive_destination(source_path: Column, archive: str) -> Column:
    """``archive`` followed by the file's full source path, so equal names never collide."""
    return F.concat(F.lit(archive.rstrip("/") + "/"), F.regexp_replace(source_path, SCHEME, ""))


def read_batches(spark: SparkSession, output: str) -> DataFrame:
    """All rows a foreachBatch job wrote under ``output``, without the batch column."""
    return spark.read.option("basePath", output).parquet(output).drop("batch")
