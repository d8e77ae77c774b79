"""Print runs: all statements of a payroll office in one file, with an index of where each starts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerprint.functions.dates import run_stamp
from ledgerprint.functions.text import path_key
from ledgerprint.operators.prepare import uppercase_columns
from ledgerprint.operators.requests import accepted_requests, request_tasks
from ledgerprint.plans.render_queries import DEFAULT_RUN_TS, statement_parts
from ledgerprint.render.layout import STATEMENT_LAYOUT, Layout
from ledgerprint.render.pdf import FILE_START, statement_pages
from ledgerprint.render.print_file import file_end, placed_pages_column
from ledgerprint.session import session_zone, work_folder
from ledgerprint.sinks.joined import publish_joined
from ledgerprint.tables import materialize, read_table

INDEX = ("REQUEST_ID", "OFFICE", "POSITION", "FIRST_PAGE", "PAGES", "PDF_PATH")


def payroll_offices(participants: DataFrame) -> DataFrame:
    """SSN and OFFICE: the payroll office of each person's latest header record.

    A record without a time is the oldest.  Among records of one time the smallest number
    counts, and none only if no record has one; it is then a blank.
    """
    number = F.col("PAYROLL_OFFICE_NUMBER")
    age = -F.unix_micros(F.col("UPDATED_AT").cast("timestamp"))
    latest = F.min(F.struct(age.isNull(), age, number.isNull(), number.alias("NUMBER")))
    return uppercase_columns(participants).groupBy("SSN").agg(F.coalesce(latest["NUMBER"], F.lit(" ")).alias("OFFICE"))


def page_index(statements: DataFrame) -> DataFrame:
    """POSITION and FIRST_PAGE of each statement in its office's file, by PART_SSN and REQUEST_ID.

    ``statements`` has REQUEST_ID, PART_SSN, OFFICE and PAGES.  An office may have most of
    them, so they are sorted in ranges; each range is numbered by itself, and the
    ranges' sums tell where it begins.
    """
    ranges = materialize(statements.repartitionByRange("OFFICE", "PART_SSN", "REQUEST_ID").withColumn(
        "_RANGE", F.spark_partition_id()), "print-order")
    earlier = Window.partitionBy("OFFICE").orderBy("_RANGE").rowsBetween(Window.unboundedPreceding, -1)
    before = ranges.groupBy("OFFICE", "_RANGE").agg(F.count(F.lit(1)).alias("_N"), F.sum("PAGES").alias("_P")).select(
        "OFFICE", "_RANGE", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("_N", "_P")])
    here = Window.partitionBy("OFFICE", "_RANGE").orderBy("PART_SSN", "REQUEST_ID")
    return ranges.withColumns({"_AT": F.row_number().over(here), "_UNTIL": F.sum("PAGES").over(
        here.rowsBetween(Window.unboundedPreceding, Window.currentRow))}).join(before, ["OFFICE", "_RANGE"]).select(
        *statements.columns, (F.col("_N") + F.col("_AT")).cast("int").alias("POSITION"),
        (F.col("_P") + F.col("_UNTIL") - F.col("PAGES") + 1).alias("FIRST_PAGE"))


def print_run(report_requests: DataFrame, routes: DataFrame, participants: DataFrame, ledger: DataFrame, root: str,
              run_ts: str = DEFAULT_RUN_TS, layout: Layout = STATEMENT_LAYOUT, index_dir: str | None = None) -> DataFrame:
    """Write one PDF per payroll office with the statements of all its accepted requests.

    Returns the index, which is written to ``index_dir``, a new folder: one row per request with its OFFICE, its
    POSITION in the file, FIRST_PAGE, PAGES and PDF_PATH.  Every statement starts on a new
    page and keeps its own page numbers.  A rerun of the same day replaces the files.
    """
    spark = ledger.sparkSession
    root = root.rstrip("/")
    accepted = materialize(accepted_requests(report_requests, routes), "accepted")
    parts = statement_parts(accepted, participants, ledger, run_ts)
    texts = materialize(statement_pages(parts.requests, parts.headers, parts.lines, layout, session_zone(spark)), "print-pages")
    offices = payroll_offices(participants).withColumnRenamed("SSN", "PART_SSN")
    placed = page_index(texts.select("REQUEST_ID", F.array_max("PAGES").cast("long").alias("PAGES")).join(
        accepted.select("REQUEST_ID", "PART_SSN"), "REQUEST_ID").join(offices, "PART_SSN", "left").select(
        "REQUEST_ID", "PART_SSN", F.coalesce("OFFICE", F.lit(" ")).alias("OFFICE"), "PAGES"))
    day = run_stamp(F.lit(run_ts).cast("timestamp"), session_zone=session_zone(spark))
    # Numbers that look alike in a file name are told apart by their digest.
    path = F.concat(F.lit("year="), day["RUN_YEAR"], F.lit("/month="), day["RUN_MONTH"], F.lit("/day="), day["RUN_DAY"], F.lit("/Office_"),
                    F.left(path_key(F.col("OFFICE")), F.lit(40)), F.lit("-"), F.left(F.sha2(F.col("OFFICE").cast("binary"), 256), F.lit(12)), F.lit(".pdf"))
    index_path = index_dir or f"{work_folder(spark, 'print-index')}/rows"
    placed.withColumn("PDF_PATH", F.concat(F.lit(f"{root}/"), path)).select(*INDEX).write.parquet(index_path)
    index = spark.read.parquet(index_path)
    tasks = request_tasks(index)
    # Hashing the short index spares a sort of the statements.
    starts = index.select("REQUEST_ID", "FIRST_PAGE", F.substring("PDF_PATH", len(root) + 2, 1 << 30).alias("REL_PATH")).repartition(
        tasks, "REQUEST_ID").hint("shuffle_hash")
    pieces = texts.repartition(tasks, "REQUEST_ID").join(starts, "REQUEST_ID").select(
        "REL_PATH", F.col("FIRST_PAGE").alias("PIECE_NO"), placed_pages_column(layout)("FIRST_PAGE", "PAGES", "TEXTS").alias("_P")).select(
        "REL_PATH", "PIECE_NO", "_P.CONTENT", "_P.MARKS")
    publish_joined(pieces, root, work_folder(spark, "manifest"), FILE_START, file_end, tasks)
    return index


def print_run_job(spark: SparkSession, folder: str, root: str | None = None, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """:func:`print_run` over the tables of ``folder``."""
    names = ("report_requests", "report_routes", "participants", "ledger_entries")
    return print_run(*[read_table(spark, folder, name) for name in names], root=root or work_folder(spark, "documents"), run_ts=run_ts)
