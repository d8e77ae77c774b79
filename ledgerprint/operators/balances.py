"""The account-balance section: balance rows, a separator, per-fund totals, a separator."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerprint.functions.money import MONEY, money_sum
from ledgerprint.operators.prepare import TEXT_FILL, uppercase_columns
from ledgerprint.operators.sequence import scan

BALANCES = ("EMPLOYEE_BALANCE", "AUTOMATIC_BALANCE", "MATCHING_BALANCE", "ACT_BAL_ROW_TOTAL")
TOTAL_NAMES = ("EMPLOYEE_BALANCE_TOTAL", "AUTOMATIC_BALANCE_TOTAL", "MATCHING_BALANCE_TOTAL",
               "ACT_BAL_ROW_TOTAL")
LINE_MEASURES = ("EMPLOYEE", "AUTOMATIC", "MATCHING", "ROW_TOTAL")

# Label of the first balance row and text of the separator lines.
CURRENT_BALANCE_LABEL = "Current Account Balance"
SEPARATOR = "********"


def _text(c: str):
    return F.coalesce(F.col(c), F.lit(TEXT_FILL))


def balance_fund_totals(snapshots: DataFrame, by: Sequence[str] = ("REQUEST_ID",)) -> DataFrame:
    """Rounded per-fund sums of each report's balances; a NULL fund counts as ' '."""
    s = uppercase_columns(snapshots)
    filled = s.withColumns({b: F.coalesce(F.col(b), F.lit(0).cast(MONEY)) for b in BALANCES})
    return filled.groupBy(*by, _text("FUND_SHORT_NAME").alias("FUND_SUM")).agg(
        *[money_sum(b).alias(t) for b, t in zip(BALANCES, TOTAL_NAMES)])


def balance_lines(snapshots: DataFrame, by: Sequence[str] = ("REQUEST_ID",),
                  order: str = "SEQ") -> DataFrame:
    """Lines of the balance section, numbered per report by LINE_NO.

    First the balance rows in ``order`` (the first labelled 'Current Account
    Balance' with its fund, the rest with their activity and no fund), then a
    separator, the fund totals by fund, and a closing separator.  Fields a line type
    lacks are NULL.

    The balance rows are numbered in parts and the other lines come from the funds' sums, so
    a large report is spread over many tasks.
    """
    rows = uppercase_columns(snapshots).withColumns({
        "_FUND": _text("FUND_SHORT_NAME"),
        **{b: F.coalesce(F.col(b), F.lit(0)).cast(MONEY) for b in BALANCES}})
    funds = rows.groupBy(*by, "_FUND").agg(F.count(F.lit(1)).alias("_N"), *[money_sum(b).alias(b) for b in BALANCES])
    totals = funds.groupBy(*by).agg(
        F.sum("_N").alias("_ROWS"), F.array_sort(F.collect_list(F.struct("_FUND", *BALANCES))).alias("_FUNDS"))

    def line(number: Column, kind: str, **values: Column) -> Column:
        types = {"POST_DATE": "date", "PAY_DATE": "date", "ACTIVITY_TEXT": "string", "AE": "string", "RV": "string",
                 "FUND_TEXT": "string", **dict.fromkeys(LINE_MEASURES, MONEY)}
        return F.struct(number.cast("int").alias("LINE_NO"), F.lit(kind).alias("LINE_TYPE"),
                        *[values.get(name, F.lit(None)).cast(kind_of).alias(name) for name, kind_of in types.items()])

    def separator(number: Column) -> Column:
        return F.array(line(number, "separator", ACTIVITY_TEXT=F.lit(SEPARATOR)))

    first = F.col("RN") == 1
    balance = line(
        F.col("RN"), "balance", POST_DATE=F.col("POST_DATE1"), PAY_DATE=F.col("PAY_DATE1"),
        ACTIVITY_TEXT=F.when(first, F.lit(CURRENT_BALANCE_LABEL)).otherwise(_text("ACTIVITY1")),
        AE=_text("AE1"), RV=_text("RV1"), FUND_TEXT=F.when(first, F.col("_FUND")).otherwise(F.lit("")),
        **{m: F.col(b) for b, m in zip(BALANCES, LINE_MEASURES)})
    fund_totals = F.transform("_FUNDS", lambda fund, i: line(
        F.col("_ROWS") + 2 + i, "fund_total", FUND_TEXT=fund["_FUND"], **{m: fund[b] for b, m in zip(BALANCES, LINE_MEASURES)}))
    closing = F.concat(separator(F.col("_ROWS") + 1), fund_totals, separator(F.col("_ROWS") + F.size("_FUNDS") + 2))
    return scan(rows, by, (order,)).select(*by, F.inline(F.array(balance))).unionByName(totals.select(*by, F.inline(closing)))
