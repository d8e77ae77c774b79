"""Year-end statements: each participant's balance per fund before, during and after a year."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerprint.functions.money import MONEY
from ledgerprint.functions.text import path_key
from ledgerprint.operators.prepare import distinct_headers, project_header, uppercase_columns
from ledgerprint.operators.requests import possible_matches
from ledgerprint.operators.totals import MEASURES, fill_keys_and_measures
from ledgerprint.render.html import table_html
from ledgerprint.render.layout import STATEMENT_LAYOUT, Layout
from ledgerprint.render.pdf import table_pdf
from ledgerprint.session import work_folder
from ledgerprint.sinks.files import publish
from ledgerprint.tables import materialize, read_table

AMOUNTS = ("OPENING", *MEASURES, "CLOSING")
ANNUAL_LAYOUT = replace(
    STATEMENT_LAYOUT, title="Annual Statement", right_from=1, widths=(16, 20, 20, 20, 20, 20, 20), font_size=7.0,
    columns=("Fund", "Opening Balance", "Employee", "Automatic", "Matching", "Row Total", "Closing Balance"))


def annual_balances(participants: DataFrame, ledger: DataFrame, year: int) -> DataFrame:
    """PART_SSN, FUND, OPENING, the year's measures and CLOSING, for everyone with a header record.

    A fund has a row if it has a posting in the year or before.  OPENING sums the row totals of
    all earlier years, so it is the closing balance of the year before.
    """
    first = F.lit(dt.date(year, 1, 1).isoformat()).cast("date")
    people = uppercase_columns(participants).select(F.col("SSN").alias("_KNOWN")).distinct()
    rows = uppercase_columns(ledger).where(F.col("POST_DATE") < F.add_months(first, 12))
    now = F.col("POST_DATE") >= first

    def total(measure: str, when: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(when, F.col(measure))), F.lit(0)).cast(MONEY)

    # Summed before it is shuffled and joined, as one account may hold much of the ledger.
    sums = fill_keys_and_measures(possible_matches(rows, "PART_SSN", people, "_KNOWN"), ["FUND"]).groupBy("PART_SSN", "FUND").agg(
        total("ROW_TOTAL", ~now).alias("OPENING"), *[total(m, now).alias(m) for m in MEASURES])
    return sums.join(people, F.col("PART_SSN") == F.col("_KNOWN"), "left_semi").withColumn(
        "CLOSING", (F.col("OPENING") + F.col("ROW_TOTAL")).cast(MONEY))


def annual_statements(participants: DataFrame, ledger: DataFrame, year: int, root: str, layout: Layout = ANNUAL_LAYOUT) -> DataFrame:
    """Publish everyone's statement of ``year`` as HTML and PDF.

    Returns the rows of :func:`annual_balances` with HTML_PATH and PDF_PATH.  The documents show the
    person's distinct header records, every fund and the totals.  A rerun replaces them.
    """
    balances = materialize(annual_balances(participants, ledger, year), "annual-balances")
    everyone = balances.groupBy("PART_SSN").agg(F.count(F.lit(1)).alias("FUNDS"), *[F.sum(a).cast(MONEY).alias(a) for a in AMOUNTS])

    def line(rows: DataFrame, number: F.Column, kind: str, label: F.Column) -> DataFrame:
        cells = F.array(label, *[F.col(a).cast("string") for a in AMOUNTS])
        return rows.select(F.col("PART_SSN").alias("REQUEST_ID"), number.cast("int").alias("LINE_NO"), F.lit(kind).alias("LINE_TYPE"),
                           cells.alias("CELLS"))

    in_order = F.row_number().over(Window.partitionBy("PART_SSN").orderBy("FUND"))
    lines = line(balances, in_order, "detail", F.col("FUND")).unionByName(
        line(everyone, F.col("FUNDS") + 1, "grand_total", F.lit("******")))
    headers = distinct_headers(participants).join(everyone, F.col("SSN") == everyone["PART_SSN"], "left_semi")
    shown = materialize(project_header(headers.withColumn("REQUEST_ID", F.col("SSN")), keep=("REQUEST_ID",)), "headers")
    docs = (table_html(shown, lines, layout).select("REQUEST_ID", F.lit("html").alias("KIND"), F.encode("HTML", "UTF-8").alias("CONTENT"))
            .union(table_pdf(shown, lines, layout).select("REQUEST_ID", F.lit("pdf").alias("KIND"), F.col("PDF").alias("CONTENT"))))
    # Keys that look alike in a file name are told apart by their digest.
    key = F.concat(path_key(F.col("REQUEST_ID")), F.lit("-"), F.left(F.sha2(F.col("REQUEST_ID").cast("binary"), 256), F.lit(12)))
    manifest = publish(docs.withColumn("REL_PATH", F.concat(F.lit(f"year={year}/Annual_"), key, F.lit("."), F.col("KIND"))),
                       root, work_folder(balances.sparkSession, "manifest"))
    paths = manifest.groupBy(F.col("REQUEST_ID").alias("PART_SSN")).agg(*[
        F.max(F.when(F.col("KIND") == kind, F.col("PATH"))).alias(f"{kind.upper()}_PATH") for kind in ("html", "pdf")])
    return balances.join(paths, "PART_SSN").select("PART_SSN", "FUND", *AMOUNTS, "HTML_PATH", "PDF_PATH")


def annual_statement_job(spark: SparkSession, folder: str, year: int = 2024, root: str | None = None) -> DataFrame:
    """:func:`annual_statements` over the tables of ``folder``."""
    return annual_statements(read_table(spark, folder, "participants"), read_table(spark, folder, "ledger_entries"), year,
                             root or work_folder(spark, "documents"))
