"""Plan-year and account-balance queries over a folder of tables: each takes ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerprint.functions.money import parse_amount
from ledgerprint.operators import balances, sequence
from ledgerprint.operators.prepare import uppercase_columns
from ledgerprint.tables import read_table


def _plan_years(spark: SparkSession, folder: str) -> DataFrame:
    return uppercase_columns(read_table(spark, folder, "plan_year_extract"))


def row_position(spark: SparkSession, folder: str) -> DataFrame:
    """Position, row count and first/last flags of each plan-year row."""
    out = sequence.row_position(_plan_years(spark, folder))
    return out.select("REQUEST_ID", "SEQ", "POSITION", "ROW_COUNT", "IS_FIRST", "IS_LAST")


def group_end(spark: SparkSession, folder: str) -> DataFrame:
    """Plan-year rows that end a run of equal years."""
    out = sequence.group_end(_plan_years(spark, folder))
    return out.select("REQUEST_ID", "SEQ", "PLAN_YEAR", "NEXT_PLAN_YEAR", "GROUP_END")


def running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Plan-year running sums restarting after each subtotal."""
    out = sequence.running_totals(_plan_years(spark, folder))
    return out.select("REQUEST_ID", "SEQ", "SEGMENT",
                      *[f"RUN_{a}" for a in sequence.PLAN_YEAR_AMOUNTS])


def plan_year_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """One subtotal per run of equal plan years, leading singleton merged."""
    return sequence.plan_year_subtotals(_plan_years(spark, folder)).drop("LAST_RN")


def plan_year_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Plan-year report lines with run subtotals."""
    return sequence.plan_year_lines(_plan_years(spark, folder))


def lenient_number(spark: SparkSession, folder: str) -> DataFrame:
    """Plan-year amounts read as numbers, unreadable ones as zero."""
    return sequence.lenient_amounts(_plan_years(spark, folder)).select(
        "REQUEST_ID", "SEQ", *sequence.PLAN_YEAR_AMOUNTS)


def round_money(spark: SparkSession, folder: str) -> DataFrame:
    """Plan-year amounts rounded to cents, unreadable ones missing."""
    py = _plan_years(spark, folder)
    return py.select("REQUEST_ID", "SEQ",
                     *[parse_amount(F.col(a)).alias(a) for a in sequence.PLAN_YEAR_AMOUNTS])


def balance_fund_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per-fund totals of each request's balance snapshot."""
    return balances.balance_fund_totals(read_table(spark, folder, "balance_snapshots"))


def balance_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each request's account-balance section."""
    return balances.balance_lines(read_table(spark, folder, "balance_snapshots"))
