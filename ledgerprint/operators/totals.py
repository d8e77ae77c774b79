"""Ledger totals: detail sums, activity subtotals, fund totals and grand totals."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerprint.functions.money import MONEY, money_sum
from ledgerprint.operators.prepare import TEXT_FILL, tag_rows, uppercase_columns

MEASURES = ("EMPLOYEE", "AUTOMATIC", "MATCHING", "ROW_TOTAL")
TEXT_KEYS = ("ACTIVITY", "FUND", "AE", "RV")
DETAIL_KEYS = ("PART_SSN", "POST_DATE", "ACTIVITY", "FUND", "AE", "RV")
# Ledger rows that one task sums up, on average.
ROWS_PER_TASK = 200_000


def _zero():
    return F.lit(0).cast(MONEY)


def fill_keys_and_measures(rows: DataFrame, keys: Sequence[str] = TEXT_KEYS,
                           measures: Sequence[str] = MEASURES) -> DataFrame:
    """NULL text keys as ' ' and NULL measures as 0, ahead of grouping."""
    fills = {k: F.coalesce(F.col(k), F.lit(TEXT_FILL)) for k in keys}
    fills.update({m: F.coalesce(F.col(m).cast(MONEY), _zero()) for m in measures})
    return rows.withColumns(fills)


def aggregate_detail(ledger: DataFrame, keys: Sequence[str] = DETAIL_KEYS,
                     measures: Sequence[str] = MEASURES) -> DataFrame:
    """Sums of the measures per distinct key tuple, keys as stored, then NULL keys as ' '.

    NULL and ' ' are separate groups (the fill follows the grouping); ROW_TOTAL is
    summed, never recomputed; an all-NULL measure sums to 0.
    """
    led = uppercase_columns(ledger)
    summed = led.groupBy(*keys).agg(
        *[F.coalesce(money_sum(m), _zero()).alias(m) for m in measures])
    text_keys = [k for k in keys if k != "POST_DATE" and dict(summed.dtypes)[k] == "string"]
    return summed.withColumns({k: F.coalesce(F.col(k), F.lit(TEXT_FILL)) for k in text_keys})


def activity_subtotals(rows: DataFrame, by: Sequence[str] = ("PART_SSN",),
                       measures: Sequence[str] = MEASURES) -> DataFrame:
    """Rounded sums per report key, activity and posting date (NULL activity as ' ')."""
    r = fill_keys_and_measures(uppercase_columns(rows), ("ACTIVITY",), measures)
    return r.groupBy(*by, "ACTIVITY", "POST_DATE").agg(*[money_sum(m).alias(m) for m in measures])


def fund_totals(rows: DataFrame, by: Sequence[str] = ("PART_SSN",),
                measures: Sequence[str] = MEASURES) -> DataFrame:
    """Rounded sums per report key and fund, named as the statement's fund block."""
    r = fill_keys_and_measures(uppercase_columns(rows), ("FUND",), measures)
    names = {"EMPLOYEE": "EMPLOYEE_FUND_SUM", "AUTOMATIC": "AUTOMATIC_FUND_SUM",
             "MATCHING": "MATCHING_FUND_SUM", "ROW_TOTAL": "ROW_FUND_TOTAL_SUM"}
    return r.groupBy(*by, F.col("FUND").alias("FUND_SUM")).agg(
        *[money_sum(m).alias(names[m]) for m in measures])


def grand_totals(rows: DataFrame, by: Sequence[str] = ("PART_SSN",),
                 measures: Sequence[str] = MEASURES) -> DataFrame:
    """Rounded sums per report key; a key without rows has no row."""
    r = fill_keys_and_measures(uppercase_columns(rows), (), measures)
    return r.groupBy(*by).agg(*[money_sum(m).alias(f"{m}_SUM") for m in measures])


def tagged_subtotals(ledger: DataFrame) -> DataFrame:
    """Activity subtotals marked with the sentinel fund 'ZZ' and flags '.'."""
    return tag_rows(activity_subtotals(ledger))


def union_subtotals(detail: DataFrame, subtotals: DataFrame) -> DataFrame:
    """Bag union of detail and tagged subtotal rows, columns matched by name."""
    return detail.unionByName(subtotals.select(*detail.columns))


def detail_and_subtotals(ledger: DataFrame) -> DataFrame:
    """The rows of :func:`aggregate_detail` and their :func:`tagged_subtotals`.

    The ledger is shuffled once, by participant and posting date, which serves both sums.  The
    number of tasks follows its row count, since Spark would merge them by their compressed size.
    """
    owner = F.col("PART_SSN")
    # Filled before the shuffle, which must know the final key; the mark keeps NULL and ' ' apart.
    led = uppercase_columns(ledger).withColumns({"_NO_OWNER": owner.isNull(), "PART_SSN": F.coalesce(owner, F.lit(TEXT_FILL))})
    tasks = max(ledger.sparkSession.sparkContext.defaultParallelism, math.ceil(ledger.count() / ROWS_PER_TASK))
    detail = aggregate_detail(led.repartition(tasks, "PART_SSN", "POST_DATE"), ("_NO_OWNER", *DETAIL_KEYS)).drop("_NO_OWNER")
    return union_subtotals(detail, tagged_subtotals(detail))
