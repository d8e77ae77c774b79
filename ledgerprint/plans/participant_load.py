"""Participant headers made ready for reporting: one record each, in versions, with their history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerprint.operators.prepare import uppercase_columns
from ledgerprint.session import work_folder
from ledgerprint.tables import read_table


def participant_versions(participants: DataFrame) -> DataFrame:
    """Every distinct header record with its place among the versions of its person.

    Adds VERSION, VALID_FROM, VALID_TO and COPIES (how often the record occurred) to the
    upper-cased columns.  A version is all records of one SSN and UPDATED_AT, a null UPDATED_AT
    being the oldest; it is valid until the next one.
    """
    headers = uppercase_columns(participants)
    records = headers.groupBy(*headers.columns).agg(F.count(F.lit(1)).alias("COPIES"))
    # Versions are ordered apart from the records, so each has one next version.
    person = Window.partitionBy("_SSN").orderBy("_AT")
    versions = records.select(F.col("SSN").alias("_SSN"), F.col("UPDATED_AT").alias("_AT")).distinct().select(
        "_SSN", "_AT", F.row_number().over(person).cast("int").alias("VERSION"), F.lead("_AT").over(person).alias("VALID_TO"))
    return records.join(versions, F.col("SSN").eqNullSafe(F.col("_SSN")) & F.col("UPDATED_AT").eqNullSafe(F.col("_AT"))).select(
        *headers.columns, "VERSION", F.col("UPDATED_AT").alias("VALID_FROM"), "VALID_TO", "COPIES")


def participant_load(participants: DataFrame, root: str) -> DataFrame:
    """Prepare participant headers for reporting: repeated records count once, versions are put in order.

    One row per version: SSN, VERSION (from 1, oldest first), VALID_FROM, VALID_TO, COPIES (rows
    it came from), RECORDS (distinct ones; above 1 they contradict each other) and CHANGED, the
    columns that differ from the version before, in the table's order.  CHANGED is null for the
    first version and where either version contradicts itself.

    Writes below ``root``, where they must not exist yet: ``participants.parquet``, the records of
    each person's last version as the report jobs read them, and ``participant_history.parquet``,
    every record with the time in which it was valid.
    """
    columns = [c.upper() for c in participants.columns]
    root = root.rstrip("/")
    participant_versions(participants).write.parquet(f"{root}/participant_history.parquet")
    history = participants.sparkSession.read.parquet(f"{root}/participant_history.parquet")
    # Only the last version has no successor; one of a null time may come before any other.
    newest = history.groupBy(F.col("SSN").alias("_SSN")).agg(F.max("VERSION").alias("_LAST"))
    history.join(newest, F.col("SSN").eqNullSafe(F.col("_SSN")) & (F.col("VERSION") == F.col("_LAST"))).select(
        *[F.col(new).alias(old) for new, old in zip(columns, participants.columns)]).write.parquet(f"{root}/participants.parquet")

    compared = [c for c in columns if c not in ("SSN", "UPDATED_AT")]
    versions = history.groupBy("SSN", "VERSION", "VALID_FROM", "VALID_TO").agg(
        F.sum("COPIES").alias("COPIES"), F.count(F.lit(1)).alias("RECORDS"),
        F.max(F.struct(*compared)).alias("_NOW"))
    before = Window.partitionBy("SSN").orderBy("VERSION")
    versions = versions.withColumns({"_BEFORE": F.lag("_NOW").over(before), "_ALONE": (F.col("RECORDS") == 1) & (F.lag("RECORDS").over(before) == 1)})
    changed = F.concat_ws(",", *[
        F.when(~F.col(f"_NOW.{new}").eqNullSafe(F.col(f"_BEFORE.{new}")), F.lit(old))
        for new, old in zip(columns, participants.columns) if new in compared])
    return versions.select("SSN", "VERSION", "VALID_FROM", "VALID_TO", "COPIES", "RECORDS", F.when(F.col("_ALONE"), changed).alias("CHANGED"))


def participant_load_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """:func:`participant_load` of the headers in ``folder``."""
    return participant_load(read_table(spark, folder, "participants"), root or work_folder(spark, "participants"))
