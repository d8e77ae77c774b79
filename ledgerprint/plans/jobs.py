"""Whole report jobs and document sinks.

The ``*_job`` and ``sink_*`` functions take ``(spark, folder)`` plus an output root and a
run time; the ``*_reports`` functions behind them take DataFrames from any source.

Statement lines are computed once per run and written to the shared work
folder (``spark.checkpoint.dir``); the HTML and the PDF renderers and the
summary all read that table, so the ledger join runs once and a lost
executor recomputes from the written table, not from the ledger.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerprint.functions.dates import run_stamp
from ledgerprint.functions.money import MONEY, lenient_number
from ledgerprint.functions.text import report_path
from ledgerprint.operators import balances, requests, sequence
from ledgerprint.operators.prepare import uppercase_columns
from ledgerprint.operators.totals import MEASURES
from ledgerprint.plans.render_queries import (
    DEFAULT_RUN_TS,
    StatementParts,
    statement_html,
    statement_parts,
    statement_pdf,
)
from ledgerprint.render import html
from ledgerprint.render.layout import BALANCE_LAYOUT, PLAN_YEAR_LAYOUT, STATEMENT_LAYOUT, Layout
from ledgerprint.render.pdf import table_pdf
from ledgerprint.render.pdf_text import printed_text
from ledgerprint.session import session_zone, work_folder
from ledgerprint.sinks.files import publish
from ledgerprint.sinks.joined import publish_joined
from ledgerprint.sources.files import named_contents
from ledgerprint.tables import materialize, read_table

SUMS = ("EMPLOYEE_SUM", "AUTOMATIC_SUM", "MATCHING_SUM", "ROW_TOTAL_SUM")
TOTALS = ("EMPLOYEE_TOTAL", "AUTOMATIC_TOTAL", "MATCHING_TOTAL", "ROW_TOTAL")


def run_ts_column(run_ts: str) -> F.Column:
    return F.lit(run_ts).cast("timestamp")


def document_paths(ext: str, zone: str) -> F.Column:
    """Relative ``year=/month=/day=/Report_<PART_SSN>_<DOC_ID>.<ext>`` of RUN_TS's date."""
    s = run_stamp(F.col("RUN_TS"), session_zone=zone)
    return report_path(F.col("PART_SSN"), s["RUN_YEAR"], s["RUN_MONTH"], s["RUN_DAY"],
                       F.col("DOC_ID"), ext)


def _output_root(spark: SparkSession, root: str | None) -> str:
    return root.rstrip("/") if root else work_folder(spark, "documents")


def publish_statements(parts: StatementParts, root: str, zone: str, kinds: tuple[str, ...] = ("html", "pdf"),
                       layout: Layout = STATEMENT_LAYOUT, manifest_dir: str | None = None) -> dict[str, DataFrame]:
    """Write the HTML and/or PDF statement of every request in ``parts``.

    Files are named from each request's PART_SSN, DOC_ID and RUN_TS date.  All
    requested kinds go through one publishing job (the documents of both kinds
    are one union of rows), so the sink runs once per batch.  Returns the
    manifest of each kind: REQUEST_ID, ERROR (what a PDF could not show, else NULL),
    PATH and SIZE_BYTES.  The whole manifest is kept in a new folder below ``manifest_dir``.
    """
    spark = parts.requests.sparkSession
    keys = parts.requests.select("REQUEST_ID", "PART_SSN", "RUN_TS", "DOC_ID")
    docs = None
    for kind in kinds:
        if kind == "html":
            dealt = replace(parts, lines=requests.by_request(parts.lines, keys))
            content = statement_html(dealt, zone, layout).select(
                "REQUEST_ID", F.lit(None).cast("string").alias("ERROR"), F.encode(F.col("HTML"), "UTF-8").alias("CONTENT"))
        else:
            content = statement_pdf(parts, zone, layout).select("REQUEST_ID", "ERROR", F.col("PDF").alias("CONTENT"))
        # Hashing the short keys spares a sort of the documents.
        named = content.join(keys.hint("shuffle_hash"), "REQUEST_ID").select(
            "REQUEST_ID", "ERROR", document_paths(kind, zone).alias("REL_PATH"), "CONTENT")
        docs = named if docs is None else docs.unionByName(named)
    manifest = publish(docs, root, manifest_dir or work_folder(spark, "manifest"))
    return {kind: manifest.where(F.col("PATH").endswith(f".{kind}")) for kind in kinds}


def _written_parts(accepted: DataFrame, participants: DataFrame, ledger: DataFrame, run_ts: str) -> StatementParts:
    """The inputs of the accepted requests' statements, with the lines written once."""
    parts = statement_parts(accepted, participants, ledger, run_ts)
    return StatementParts(parts.requests, parts.headers, materialize(parts.lines, "statement-lines"))


def _published(spark: SparkSession, folder: str, root: str | None, run_ts: str, kind: str) -> DataFrame:
    status = materialize(requests.request_status(read_table(spark, folder, "report_requests"),
                                                 read_table(spark, folder, "report_routes")), "request-status")
    parts = _written_parts(status.where("STATUS = 'published'"), read_table(spark, folder, "participants"),
                           read_table(spark, folder, "ledger_entries"), run_ts)
    manifest = publish_statements(parts, _output_root(spark, root), session_zone(spark), (kind,))[kind]
    return manifest.select("REQUEST_ID", "PATH", "SIZE_BYTES")


def sink_html(spark: SparkSession, folder: str, root: str | None = None,
              run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Publish every accepted request's HTML statement; return the manifest."""
    return _published(spark, folder, root, run_ts, "html")


def sink_pdf(spark: SparkSession, folder: str, root: str | None = None,
             run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Publish every accepted request's PDF statement; return the manifest."""
    return _published(spark, folder, root, run_ts, "pdf")


def pdf_text(spark: SparkSession, folder: str, root: str | None = None, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Publish every accepted request's PDF statement and return the text read back from the files."""
    root = _output_root(spark, root)
    files = named_contents(sink_pdf(spark, folder, root, run_ts), root, f"{root}/")
    request = F.regexp_extract("PATH", r"_(-?\d+)\.pdf$", 1).cast("long").alias("REQUEST_ID")
    return printed_text(files.select(request, "BYTES"), F.col("BYTES"))


def statement_summary(lines: DataFrame) -> DataFrame:
    """LINE_COUNT and the grand-total sums of each request's statement lines."""
    grand = F.col("LINE_TYPE") == "grand_total"
    return lines.groupBy("REQUEST_ID").agg(
        F.count(F.lit(1)).cast("int").alias("LINE_COUNT"),
        *[F.sum(F.when(grand, F.col(m))).cast(MONEY).alias(s) for m, s in zip(MEASURES, SUMS)])


def statement_report_job(spark: SparkSession, folder: str, root: str | None = None,
                         run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """:func:`statement_reports` over the tables of ``folder``."""
    names = ("report_requests", "report_routes", "participants", "ledger_entries")
    return statement_reports(*[read_table(spark, folder, name) for name in names], root=root, run_ts=run_ts)


def statement_reports(report_requests: DataFrame, routes: DataFrame, participants: DataFrame, ledger: DataFrame,
                      root: str | None = None, run_ts: str = DEFAULT_RUN_TS, layout: Layout = STATEMENT_LAYOUT,
                      manifest_dir: str | None = None) -> DataFrame:
    """Every request published as an HTML and a PDF statement, or rejected with a reason.

    One row per request: STATUS, REASON, LINE_COUNT, the grand-total sums and
    the two document paths (NULL when rejected).  The manifest, in a new folder below ``manifest_dir``, says
    which PDFs could not show every character.
    """
    spark = ledger.sparkSession
    status = materialize(requests.request_status(report_requests, routes), "request-status")
    parts = _written_parts(status.where("STATUS = 'published'"), participants, ledger, run_ts)
    manifests = publish_statements(parts, _output_root(spark, root), session_zone(spark), layout=layout,
                                   manifest_dir=manifest_dir)
    summary = statement_summary(parts.lines)
    published = F.col("STATUS") == "published"
    zero = F.lit(0).cast(MONEY)
    out = (status.select("REQUEST_ID", "PART_SSN", "STATUS", "REASON")
           .join(summary, "REQUEST_ID", "left")
           .join(manifests["html"].select("REQUEST_ID", F.col("PATH").alias("HTML_PATH")),
                 "REQUEST_ID", "left")
           .join(manifests["pdf"].select("REQUEST_ID", F.col("PATH").alias("PDF_PATH")),
                 "REQUEST_ID", "left"))
    return out.select(
        "REQUEST_ID", "PART_SSN", "STATUS", "REASON",
        F.when(published, F.coalesce("LINE_COUNT", F.lit(0))).cast("int").alias("LINE_COUNT"),
        *[F.when(published, F.coalesce(F.col(s), zero)).alias(s) for s in SUMS],
        "HTML_PATH", "PDF_PATH")


def _report_path(prefix: str, ext: str, run_ts: str, zone: str) -> F.Column:
    """The run-date path of a request's document, below the output root."""
    s = run_stamp(run_ts_column(run_ts), session_zone=zone)
    return F.concat(F.lit("year="), s["RUN_YEAR"], F.lit("/month="), s["RUN_MONTH"],
                    F.lit("/day="), s["RUN_DAY"], F.lit(f"/{prefix}_"),
                    F.col("REQUEST_ID").cast("string"), F.lit(f".{ext}"))


def _publish_lines(rows: DataFrame, totals: DataFrame, around: tuple[str, str], prefix: str, root: str | None,
                   run_ts: str) -> DataFrame:
    """Write the document of each request's line rows, however long it is; ``totals`` with its HTML_PATH."""
    spark = rows.sparkSession
    root = _output_root(spark, root)
    path = _report_path(prefix, "html", run_ts, session_zone(spark))
    start, end = (text.encode() for text in around)
    publish_joined(html.line_pieces(rows).withColumn("REL_PATH", path), root, work_folder(spark, "manifest"), start,
                   lambda marks, count, size: iter([end]))
    return totals.withColumn("HTML_PATH", F.concat(F.lit(f"{root}/"), path))


def plan_year_report_job(spark: SparkSession, folder: str, root: str | None = None,
                         run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """:func:`plan_year_reports` over the extract in ``folder``."""
    return plan_year_reports(read_table(spark, folder, "plan_year_extract"), root, run_ts)


def plan_year_reports(extract: DataFrame, root: str | None = None, run_ts: str = DEFAULT_RUN_TS,
                      layout: Layout = PLAN_YEAR_LAYOUT) -> DataFrame:
    """One plan-year HTML report per request of the extract, with row counts and totals.

    Bad amounts print as given and count as zero in the totals.
    """
    lines = materialize(sequence.plan_year_lines(uppercase_columns(extract)), "plan-year-lines")
    return _publish_lines(html.plan_year_rows(lines), _plan_year_totals(lines), html.around_lines(layout), "PlanYear", root, run_ts)


def _plan_year_totals(lines: DataFrame) -> DataFrame:
    """Row counts and the sums of the readable amounts of each request's plan-year lines."""
    detail = F.col("LINE_TYPE") == "detail"
    return lines.groupBy("REQUEST_ID").agg(
        F.count_if(detail).cast("int").alias("DETAIL_ROWS"), F.count_if(~detail).cast("int").alias("SUBTOTAL_ROWS"),
        F.count(F.lit(1)).cast("int").alias("LINE_COUNT"),
        *[F.sum(F.when(detail, lenient_number(F.col(a)))).cast(MONEY).alias(t)
          for a, t in zip(sequence.PLAN_YEAR_AMOUNTS, TOTALS)])


def balance_report_job(spark: SparkSession, folder: str, root: str | None = None,
                       run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """:func:`balance_reports` over the snapshots in ``folder``."""
    return balance_reports(read_table(spark, folder, "balance_snapshots"), root, run_ts)


def balance_reports(snapshots: DataFrame, root: str | None = None, run_ts: str = DEFAULT_RUN_TS,
                    layout: Layout = BALANCE_LAYOUT) -> DataFrame:
    """One account-balance HTML section per snapshot request, with row counts and totals."""
    lines = materialize(balances.balance_lines(snapshots), "balance-lines")
    return _publish_lines(html.balance_rows(lines), _balance_totals(lines), html.around_lines(layout, "h2"), "Balance", root, run_ts)


def _balance_totals(lines: DataFrame) -> DataFrame:
    """Row counts and the sums of each request's balance lines."""
    balance = F.col("LINE_TYPE") == "balance"
    return lines.groupBy("REQUEST_ID").agg(
        F.count_if(balance).cast("int").alias("BALANCE_ROWS"),
        F.count_if(F.col("LINE_TYPE") == "fund_total").cast("int").alias("FUND_ROWS"),
        F.count(F.lit(1)).cast("int").alias("LINE_COUNT"),
        *[F.sum(F.when(balance, F.col(m))).cast(MONEY).alias(t) for m, t in zip(balances.LINE_MEASURES, TOTALS)])


def extract_pdf_job(spark: SparkSession, folder: str, root: str | None = None,
                    run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """The plan-year and account-balance reports as PDF files, one per request and report.

    Returns REPORT, REQUEST_ID, LINE_COUNT, ROW_TOTAL, PDF_PATH and ERROR, which says what
    a document could not show and is NULL otherwise.
    """
    years = materialize(sequence.plan_year_lines(uppercase_columns(read_table(spark, folder, "plan_year_extract"))),
                        "plan-year-lines")
    sections = materialize(balances.balance_lines(read_table(spark, folder, "balance_snapshots")), "balance-lines")
    blank = F.lit("")
    year_cells = [F.col(c) for c in ("YEAR_TEXT", "ACTIVITY", *sequence.PLAN_YEAR_AMOUNTS)]
    balance_cells = [blank, blank, F.col("POST_DATE"), F.col("PAY_DATE"),
                     *[F.col(c) for c in ("ACTIVITY_TEXT", "AE", "RV", "FUND_TEXT", *balances.LINE_MEASURES)]]
    docs, totals = [], []
    for report, prefix, lines, cells, layout, summary in (
            ("plan_year", "PlanYear", years, year_cells, PLAN_YEAR_LAYOUT, _plan_year_totals(years)),
            ("balance", "Balance", sections, balance_cells, BALANCE_LAYOUT, _balance_totals(sections))):
        printed = lines.select("REQUEST_ID", "LINE_NO", "LINE_TYPE",
                               F.array(*[F.coalesce(c.cast("string"), blank) for c in cells]).alias("CELLS"))
        documents = table_pdf(lines.select("REQUEST_ID").distinct(), printed, layout).select(
            F.lit(report).alias("REPORT"), "REQUEST_ID", "ERROR", F.col("PDF").alias("CONTENT"))
        docs.append(documents.withColumn("REL_PATH", _report_path(prefix, "pdf", run_ts, session_zone(spark))))
        totals.append(summary.select(F.lit(report).alias("REPORT"), "REQUEST_ID", "LINE_COUNT", "ROW_TOTAL"))
    manifest = publish(docs[0].unionByName(docs[1]), _output_root(spark, root), work_folder(spark, "manifest-extracts"))
    return totals[0].unionByName(totals[1]).join(manifest, ["REPORT", "REQUEST_ID"]).select(
        "REPORT", "REQUEST_ID", "LINE_COUNT", "ROW_TOTAL", F.col("PATH").alias("PDF_PATH"), "ERROR")
