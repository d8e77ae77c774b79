"""Balances per account and fund, kept current as postings arrive.

Each micro-batch adds its new postings to the balances that the batch before it left, so
the work grows with new postings and accounts, never with the ledger so far.  Balances are
written under the batch's number: a batch replayed after a stop starts from the same ones
and writes the same again.
"""

from __future__ import annotations

from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerprint.functions.money import MONEY
from ledgerprint.operators.prepare import uppercase_columns
from ledgerprint.operators.totals import MEASURES, fill_keys_and_measures
from ledgerprint.sinks.files import filesystem
from ledgerprint.streaming.inbox import batch_done, batch_folder

ACCOUNT = ("PART_SSN", "FUND")


def latest_batch(output: str, before: int | None = None) -> int | None:
    """The number of the last batch that was written completely, or the last one before ``before``."""
    fs, inner = filesystem(output.rstrip("/"))
    if fs.get_file_info(inner).type != pafs.FileType.Directory:
        return None
    numbers = sorted((int(i.base_name[6:]) for i in fs.get_file_info(pafs.FileSelector(inner))
                      if i.base_name.startswith("batch=")), reverse=True)
    return next((n for n in numbers if (before is None or n < before) and batch_done(output, n)), None)


def fund_balances(spark: SparkSession, output: str) -> DataFrame:
    """The balances after the last complete batch: PART_SSN, FUND, POSTINGS, the measures and LAST_LOADED_AT."""
    last = latest_batch(output)
    if last is None:
        raise ValueError(f"no batch has been written to {output} yet")
    return spark.read.parquet(batch_folder(output, last))


def added_up(balances: DataFrame) -> DataFrame:
    """One row for each account and fund, from several."""
    return balances.groupBy(*ACCOUNT).agg(
        F.sum("POSTINGS").alias("POSTINGS"), *[F.sum(m).cast(MONEY).alias(m) for m in MEASURES],
        F.max("LAST_LOADED_AT").alias("LAST_LOADED_AT"))


def start_fund_balances(postings: DataFrame, output: str, checkpoint: str, available_now: bool = True,
                        interval: str = "1 minute") -> StreamingQuery:
    """Keep the balance of every account and fund from a stream of ledger rows.

    Rows equal in ENTRY_ID are copies of one posting, which counts once however late a copy
    comes; the state behind that holds every id seen, for which Spark's RocksDB state store is
    suited.  A null fund counts as ' '.  Read the result with :func:`fund_balances`, also while the
    query runs.  Folders of batches before the last two are deleted if this query wrote them.
    """
    written: list[int] = []

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = fill_keys_and_measures(batch, ["FUND"]).select(
            *ACCOUNT, F.lit(1).cast("long").alias("POSTINGS"), *MEASURES, F.col("LOADED_AT").alias("LAST_LOADED_AT"))
        new = added_up(rows)
        before = latest_batch(output, batch_id)
        if before is not None:
            new = added_up(new.unionByName(spark.read.parquet(batch_folder(output, before))))
        new.write.mode("overwrite").parquet(batch_folder(output, batch_id))
        written.append(batch_id)
        while len(written) > 2:
            fs, inner = filesystem(batch_folder(output, written.pop(0)))
            fs.delete_dir(inner)

    writer = uppercase_columns(postings).dropDuplicates(["ENTRY_ID"]).writeStream.foreachBatch(process).option(
        "checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()
