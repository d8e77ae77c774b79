"""Reading the statement tables from a folder of Parquet files."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ledgerprint.session import work_folder
from ledgerprint.sinks.files import filesystem

TABLES = (
    "participants",
    "ledger_entries",
    "report_requests",
    "report_routes",
    "trigger_files",
    "file_events",
    "plan_year_extract",
    "balance_snapshots",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared work root and read it back."""
    path = f"{work_folder(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def passing_tables(spark: SparkSession, name: str) -> Iterator[tuple[Callable[[DataFrame, str], DataFrame], str]]:
    """A function like :func:`materialize` and its new folder, which is deleted when the block ends."""
    folder = work_folder(spark, name)

    def write(df: DataFrame, table: str) -> DataFrame:
        df.write.parquet(f"{folder}/{table}")
        return spark.read.parquet(f"{folder}/{table}")

    try:
        yield write, folder
    finally:
        fs, inner = filesystem(folder)
        fs.delete_dir(inner)
