"""Statement queries over a folder of tables: each takes ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerprint.operators import prepare, requests, sequence, statements, totals
from ledgerprint.tables import materialize, read_table


def _accepted(spark: SparkSession, folder: str) -> DataFrame:
    return requests.accepted_requests(read_table(spark, folder, "report_requests"),
                                      read_table(spark, folder, "report_routes"))


def statement_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every accepted request's statement lines in printed order."""
    return statements.statement_lines(_accepted(spark, folder),
                                      read_table(spark, folder, "ledger_entries"))


def report_levels(spark: SparkSession, folder: str) -> DataFrame:
    """All four totalling levels of every accepted request."""
    return statements.report_levels(_accepted(spark, folder),
                                    read_table(spark, folder, "ledger_entries"))


def suppress_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Date, activity and flag labels of the statement's detail and subtotal lines."""
    return statements.suppress_repeats(statement_lines(spark, folder))


def fund_label(spark: SparkSession, folder: str) -> DataFrame:
    """Printed fund label of every statement line."""
    return statements.fund_labels(statement_lines(spark, folder))


def paginate(spark: SparkSession, folder: str, rows_per_page: int = 25) -> DataFrame:
    """Page numbers of every statement line, 25 lines to a page."""
    lines = statements.paginate(statement_lines(spark, folder), rows_per_page)
    return lines.select("REQUEST_ID", "LINE_NO", "PAGE", "PAGE_COUNT", "HEAD_REPEAT")


def route_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Every request with the job its report code routes to."""
    return requests.route_requests(read_table(spark, folder, "report_requests"),
                                   read_table(spark, folder, "report_routes"))


def join_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows of each accepted request's participant within its period."""
    return requests.join_ledger(_accepted(spark, folder),
                                read_table(spark, folder, "ledger_entries"))


def join_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Header records of each accepted request's participant."""
    return requests.join_headers(_accepted(spark, folder),
                                 read_table(spark, folder, "participants"))


def statement_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct, filled header records of each accepted request."""
    return statements.statement_headers(_accepted(spark, folder),
                                        read_table(spark, folder, "participants"))


def aggregate_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger sums per participant, posting date, activity, fund and flags."""
    return totals.aggregate_detail(read_table(spark, folder, "ledger_entries"))


def activity_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Rounded ledger sums per participant, activity and posting date."""
    return totals.activity_subtotals(read_table(spark, folder, "ledger_entries"))


def fund_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Rounded ledger sums per participant and fund."""
    return totals.fund_totals(read_table(spark, folder, "ledger_entries"))


def grand_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Rounded ledger sums per participant key."""
    return totals.grand_totals(read_table(spark, folder, "ledger_entries"))


def tag_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Activity subtotals tagged with the sentinel fund and flags."""
    return totals.tagged_subtotals(read_table(spark, folder, "ledger_entries"))


def union_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Detail rows and tagged subtotals as one bag."""
    return totals.detail_and_subtotals(read_table(spark, folder, "ledger_entries"))


def sort_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Detail and subtotal rows numbered by posting date, activity and fund."""
    return sequence.sort_detail(materialize(union_subtotals(spark, folder), "detail"))


def sort_composite_key(spark: SparkSession, folder: str) -> DataFrame:
    """Detail and subtotal rows numbered by the printed text date~activity~fund."""
    return sequence.sort_composite_key(materialize(union_subtotals(spark, folder), "detail"))


def fill_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows with NULL text as ' ' and NULL amounts as 0."""
    return prepare.fill_defaults(prepare.uppercase_columns(read_table(spark, folder, "ledger_entries")))


def uppercase_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The participant header with upper-case column names."""
    return prepare.uppercase_columns(read_table(spark, folder, "participants"))


def distinct_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct participant header records, text NULLs filled afterwards."""
    return prepare.distinct_headers(read_table(spark, folder, "participants"))


def project_header(spark: SparkSession, folder: str) -> DataFrame:
    """Displayed header fields of every participant record."""
    return prepare.project_header(read_table(spark, folder, "participants"))


# The suspense account: the participant key holding the largest share of ledger rows.
SUSPENSE_ACCOUNT = "000000001"


def filter_participant(spark: SparkSession, folder: str, value: str = SUSPENSE_ACCOUNT) -> DataFrame:
    """Ledger rows of one participant (by default the suspense account)."""
    led = prepare.uppercase_columns(read_table(spark, folder, "ledger_entries"))
    return prepare.filter_participant(led, "PART_SSN", value)


def filter_date_range(spark: SparkSession, folder: str, start: str = "2020-01-01",
                      end: str = "2021-12-31") -> DataFrame:
    """Ledger rows posted within an inclusive period."""
    led = prepare.uppercase_columns(read_table(spark, folder, "ledger_entries"))
    return prepare.filter_date_range(led, "POST_DATE", start, end)


def format_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Month-day/year display texts of ledger posting and pay dates."""
    from ledgerprint.functions.dates import format_dates as add_texts

    led = prepare.uppercase_columns(read_table(spark, folder, "ledger_entries"))
    return add_texts(led).select("ENTRY_ID", "POST_DATE", "PAY_DATE",
                                 "FORMATTED_POST_DATE", "FORMATTED_PAY_DATE")


# Run instant used by queries that take a run time as a parameter (UTC).
DEFAULT_RUN_TS = "2026-07-01T12:00:00Z"


def session_zone(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone") or "UTC"


def run_stamp(spark: SparkSession, folder: str) -> DataFrame:
    """Local run date, time and padded date parts of each request's time."""
    from pyspark.sql import functions as F

    from ledgerprint.functions.dates import run_stamp as stamp

    req = prepare.uppercase_columns(read_table(spark, folder, "report_requests"))
    return req.select("REQUEST_ID", stamp(F.col("REQUESTED_AT"),
                                          session_zone=session_zone(spark)).alias("_S")
                      ).select("REQUEST_ID", "_S.*")


def report_path(spark: SparkSession, folder: str, run_ts: str = DEFAULT_RUN_TS,
                ext: str = "pdf") -> DataFrame:
    """Run-date document path of every request."""
    from pyspark.sql import functions as F

    from ledgerprint.functions.dates import run_stamp as stamp
    from ledgerprint.functions.text import report_path as path

    req = prepare.uppercase_columns(read_table(spark, folder, "report_requests"))
    s = stamp(F.lit(run_ts).cast("timestamp"), session_zone=session_zone(spark))
    return req.select("REQUEST_ID", path(F.col("PART_SSN"), s["RUN_YEAR"], s["RUN_MONTH"],
                                         s["RUN_DAY"], F.col("REQUEST_ID"), ext).alias("PATH"))


def request_status(spark: SparkSession, folder: str) -> DataFrame:
    """Every table request with the outcome a statement run gives it.

    STATUS is 'published' for a routed request with a participant and both
    period bounds, else 'rejected' with the first failing REASON
    (unknown_report_code, bad_date, no_record).
    """
    return requests.request_status(read_table(spark, folder, "report_requests"),
                                   read_table(spark, folder, "report_routes"))


def statement_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per accepted request: its statement line count and grand-total sums.

    A reconciliation of the printed statement against the ledger: the sums
    equal the request's ledger rows in its period, each rounded to cents.
    """
    from ledgerprint.plans.jobs import statement_summary as summarize

    return summarize(statement_lines(spark, folder))
