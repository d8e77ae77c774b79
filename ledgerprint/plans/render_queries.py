"""Document queries over a folder of tables: each takes ``(spark, folder)``.

Each returns one row per document (REQUEST_ID plus its content) without
writing anything; :mod:`ledgerprint.plans.jobs` publishes them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerprint.functions.dates import run_stamp
from ledgerprint.operators import balances, requests, sequence, statements
from ledgerprint.operators.prepare import project_header, uppercase_columns
from ledgerprint.operators.totals import MEASURES
from ledgerprint.render import html, pdf
from ledgerprint.render.layout import STATEMENT_LAYOUT, Layout
from ledgerprint.session import session_zone
from ledgerprint.tables import materialize, read_table

# Run instant printed on documents when the caller gives none (UTC).
DEFAULT_RUN_TS = "2026-07-01T12:00:00Z"


@dataclass(frozen=True)
class StatementParts:
    """What a statement document is drawn from, per accepted request.

    ``requests``: REQUEST_ID, PART_SSN, RUN_TS and DOC_ID (the document's
    name part); ``headers``: projected header records with REQUEST_ID;
    ``lines``: labelled statement lines.
    """

    requests: DataFrame
    headers: DataFrame
    lines: DataFrame


def statement_parts(accepted: DataFrame, participants: DataFrame, ledger: DataFrame,
                    run_ts: str | F.Column = DEFAULT_RUN_TS,
                    doc_id: F.Column | None = None) -> StatementParts:
    """The inputs of both statement renderers for ``accepted`` requests.

    ``run_ts`` is one instant for all documents or a column of ``accepted``;
    ``doc_id`` names each document (by default its REQUEST_ID).
    """
    ts = F.lit(run_ts).cast("timestamp") if isinstance(run_ts, str) else run_ts
    name = F.col("REQUEST_ID").cast("string") if doc_id is None else doc_id
    req = accepted.select("REQUEST_ID", "PART_SSN", ts.alias("RUN_TS"), name.alias("DOC_ID"))
    headers = project_header(statements.statement_headers(accepted, participants),
                             keep=("REQUEST_ID",))
    lines = statements.labelled_statement_lines(accepted, ledger)
    # Dealt out as the lines are, so that documents are joined where they were made.
    tasks = requests.request_tasks(accepted)
    return StatementParts(*[rows.repartition(tasks, "REQUEST_ID") for rows in (req, headers)], lines)


def _parts(spark: SparkSession, folder: str, run_ts: str) -> StatementParts:
    # Written once, since headers, lines and run stamps all start from it.
    accepted = materialize(requests.accepted_requests(read_table(spark, folder, "report_requests"),
                                                      read_table(spark, folder, "report_routes")), "accepted")
    return statement_parts(accepted, read_table(spark, folder, "participants"),
                           read_table(spark, folder, "ledger_entries"), run_ts)


def statement_html(parts: StatementParts, zone: str, layout: Layout = STATEMENT_LAYOUT) -> DataFrame:
    return html.statement_html(parts.requests, parts.headers, parts.lines, layout, zone)


def statement_pdf(parts: StatementParts, zone: str, layout: Layout = STATEMENT_LAYOUT) -> DataFrame:
    return pdf.statement_pdf(parts.requests, parts.headers, parts.lines, layout, zone)


def render_statement_html(spark: SparkSession, folder: str, run_ts: str = DEFAULT_RUN_TS,
                          layout: Layout = STATEMENT_LAYOUT) -> DataFrame:
    """REQUEST_ID and HTML: the transaction-history statement of every accepted request."""
    return statement_html(_parts(spark, folder, run_ts), session_zone(spark), layout)


def render_pdf(spark: SparkSession, folder: str, run_ts: str = DEFAULT_RUN_TS,
               layout: Layout = STATEMENT_LAYOUT) -> DataFrame:
    """REQUEST_ID, PDF, PAGE_COUNT and ERROR: the PDF statement of every accepted request."""
    return statement_pdf(_parts(spark, folder, run_ts), session_zone(spark), layout)


def bundle_report(spark: SparkSession, folder: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """:func:`bundled` for every accepted request of ``folder``."""
    return bundled(_parts(spark, folder, run_ts), session_zone(spark))


def bundled(parts: StatementParts, zone: str = "UTC") -> DataFrame:
    """One nested record per request, as a template or an interface takes it.

    REQUEST_ID, PART_SSN, HEADERS (the projected header records), LINES (the labelled detail and
    subtotal lines in printed order), FUND_TOTALS, GRAND_TOTALS (one, or none without ledger rows),
    RUN_DATE and RUN_TIME as printed.  Lists are empty where there is nothing.
    """

    def nested(rows: DataFrame, name: str, first: str) -> DataFrame:
        fields = [first, *[c for c in rows.columns if c not in ("REQUEST_ID", first)]]
        return rows.groupBy("REQUEST_ID").agg(F.array_sort(F.collect_list(F.struct(*fields))).alias(name))

    lines, headers = nested(parts.lines.drop("PART_SSN"), "_ALL", "LINE_NO"), nested(parts.headers, "HEADERS", "SSN")

    def section(kinds: tuple[str, ...], fields: tuple[str, ...]) -> F.Column:
        found = F.filter("_ALL", lambda line: line["LINE_TYPE"].isin(*kinds))
        return F.transform(found, lambda line: F.struct(*[line[f].alias(f) for f in fields])) if fields else found

    stamp = run_stamp(F.col("RUN_TS"), session_zone=zone)
    joined = parts.requests.join(headers, "REQUEST_ID", "left").join(lines, "REQUEST_ID", "left").withColumns({
        "LINES": section(("detail", "subtotal"), ()), "FUND_TOTALS": section(("fund_total",), ("FUND", *MEASURES)),
        "GRAND_TOTALS": section(("grand_total",), MEASURES)})
    return joined.select("REQUEST_ID", "PART_SSN", *[
        F.coalesce(F.col(name), F.array().cast(joined.schema[name].dataType)).alias(name)
        for name in ("HEADERS", "LINES", "FUND_TOTALS", "GRAND_TOTALS")], stamp["RUN_DATE"].alias("RUN_DATE"), stamp["RUN_TIME"].alias("RUN_TIME"))


def render_plan_year_html(spark: SparkSession, folder: str) -> DataFrame:
    """REQUEST_ID and HTML: the plan-year report of every request in the extract."""
    extract = uppercase_columns(read_table(spark, folder, "plan_year_extract"))
    return html.plan_year_html(sequence.plan_year_lines(extract))


def render_balance_html(spark: SparkSession, folder: str) -> DataFrame:
    """REQUEST_ID and HTML: the account-balance section of every snapshot request."""
    return html.balance_html(balances.balance_lines(read_table(spark, folder, "balance_snapshots")))
