"""Statement requests: routing, acceptance and request-to-data joins."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerprint.operators.prepare import uppercase_columns

# Bits that tell which participants may be wanted, 64 to a row: two megabytes at most.
FILTER_BITS = 1 << 24
# Requests whose rows go to one task, on average.
REQUESTS_PER_TASK = 200


def route_requests(requests: DataFrame, routes: DataFrame) -> DataFrame:
    """Every request with the JOB_NAME its report code routes to (exact match), or NULL."""
    req = uppercase_columns(requests)
    rt = uppercase_columns(routes).select(
        F.col("REPORT_CODE").alias("_ROUTE_CODE"), F.col("JOB_NAME"))
    joined = req.join(rt, req["REPORT_CODE"] == rt["_ROUTE_CODE"], "left")
    return joined.drop("_ROUTE_CODE")


def accepted_requests(requests: DataFrame, routes: DataFrame) -> DataFrame:
    """Requests the statement job serves: routed, with a participant and both bounds."""
    routed = route_requests(requests, routes)
    return routed.where(
        F.col("JOB_NAME").isNotNull()
        & F.col("PART_SSN").isNotNull()
        & F.col("POST_DATE_START").isNotNull()
        & F.col("POST_DATE_END").isNotNull()
    )


def request_status(requests: DataFrame, routes: DataFrame) -> DataFrame:
    """Every request with STATUS 'published' or 'rejected' and the first failing REASON."""
    routed = route_requests(requests, routes)
    reason = (
        F.when(F.col("JOB_NAME").isNull(), F.lit("unknown_report_code"))
        .when(F.col("POST_DATE_START").isNull() | F.col("POST_DATE_END").isNull(), F.lit("bad_date"))
        .when(F.col("PART_SSN").isNull(), F.lit("no_record"))
    )
    return routed.withColumn("REASON", reason).withColumn(
        "STATUS", F.when(F.col("REASON").isNull(), F.lit("published")).otherwise(F.lit("rejected")))


def join_headers(accepted: DataFrame, headers: DataFrame) -> DataFrame:
    """Pairs of an accepted request and each header record of its participant."""
    req = accepted.select("REQUEST_ID", F.col("PART_SSN").alias("_REQ_SSN"))
    h = uppercase_columns(headers)
    joined = req.join(h, req["_REQ_SSN"] == h["SSN"], "inner")
    return joined.select("REQUEST_ID", *[h[c] for c in h.columns])


def request_tasks(requests: DataFrame) -> int:
    """The number of tasks for what belongs to ``requests``: the more there are, the more tasks.

    Left to itself, Spark merges the parts of a shuffle until they have some size in compressed
    form, and sums and sorts of repetitive rows take many times that.
    """
    return max(requests.sparkSession.sparkContext.defaultParallelism, math.ceil(requests.count() / REQUESTS_PER_TASK))


def by_request(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """``rows`` dealt out by REQUEST_ID to :func:`request_tasks`."""
    return rows.repartition(request_tasks(requests), "REQUEST_ID")


def _day(date: dt.date | None) -> Column:
    return F.lit(date and date.isoformat()).cast("date")


def _month(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date)


def join_ledger(accepted: DataFrame, ledger: DataFrame) -> DataFrame:
    """Pairs of an accepted request and each ledger row of its participant in its period.

    An equi-join on the participant and the month, for which each request is spread over the
    months of its period, with the inclusive period as a residual condition.  So a
    participant with a large part of the ledger is spread over many tasks.  Overlapping
    requests each get their rows.
    """
    # A period may be open-ended, but no request needs months that the ledger lacks.
    held = uppercase_columns(ledger).agg(F.min("POST_DATE").alias("lo"), F.max("POST_DATE").alias("hi")).first()
    first, last = F.greatest("POST_DATE_START", _day(held["lo"])), F.least("POST_DATE_END", _day(held["hi"]))
    req = accepted.where(first <= last).select(
        "REQUEST_ID", F.col("PART_SSN").alias("_REQ_SSN"), F.col("POST_DATE_START").alias("_START"),
        F.col("POST_DATE_END").alias("_END"), F.explode(F.sequence(_month(first), _month(last))).alias("_MONTH"))
    led = scoped_ledger(accepted, ledger)
    cond = ((led["PART_SSN"] == req["_REQ_SSN"]) & (_month(led["POST_DATE"]) == req["_MONTH"])
            & (led["POST_DATE"] >= req["_START"]) & (led["POST_DATE"] <= req["_END"]))
    joined = req.join(led, cond, "inner")
    return joined.select("REQUEST_ID", *[led[c] for c in led.columns])


def possible_matches(rows: DataFrame, column: str, wanted: DataFrame, wanted_column: str) -> DataFrame:
    """``rows`` without most of those whose ``column`` is not in ``wanted``; none that is gets lost.

    A bit is set for the hash of every wanted value, and rows are kept if theirs is set.  The bits
    have a fixed size, so they can be sent to all tasks however many values there are.  An
    exact join is to follow.
    """
    place = F.pmod(F.xxhash64(wanted_column), F.lit(FILTER_BITS))
    bits = wanted.select(place.alias("_PLACE")).groupBy(F.floor(F.col("_PLACE") / 64).alias("_WORD")).agg(
        F.expr("bit_or(shiftleft(1L, cast(_PLACE % 64 as int)))").alias("_BITS"))
    own = F.pmod(F.xxhash64(rows[column]), F.lit(FILTER_BITS))
    return rows.join(F.broadcast(bits), (F.floor(own / 64) == bits["_WORD"]) & (F.getbit(bits["_BITS"], own % 64) == 1)).select(
        *[rows[c] for c in rows.columns])


def scoped_ledger(accepted: DataFrame, ledger: DataFrame, whole_past: bool = False) -> DataFrame:
    """The upper-cased ledger cut to what ``accepted`` requests can reach.

    POST_DATE lies in the span from the earliest period start to the latest period
    end, which is pushed into the scan; with ``whole_past`` only the end counts.  Rows
    of other participants are dropped where they are read (see :func:`possible_matches`;
    a few may remain), so the ledger can be summed before it is shuffled and joined.  Rows
    with no posting date never fall in a period and drop.
    """
    led = uppercase_columns(ledger)
    span = accepted.agg(F.min("POST_DATE_START").alias("lo"), F.max("POST_DATE_END").alias("hi")).first()
    if span["hi"] is None:
        return led.where(F.lit(False))
    led = led.where(F.col("PART_SSN").isNotNull() & (F.col("POST_DATE") <= _day(span["hi"])))
    if not whole_past:
        led = led.where(F.col("POST_DATE") >= _day(span["lo"]))
    return possible_matches(led, "PART_SSN", accepted, "PART_SSN")
