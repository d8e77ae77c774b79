"""The transaction-history statement: four totalling levels laid out as lines.

Plan shape (one per batch of requests, whatever their number):

1. The ledger is cut to the requests' date span (pushed into the scan) and
   participants (a filter of fixed size; see ``scoped_ledger``), filled, and summed
   per participant, posting date, activity, fund and flags.  This comes before the
   first shuffle, so a participant holding a large share of all rows never
   reaches one task whole: what is shuffled is bounded by the number of
   distinct key tuples, not by ledger rows.
2. That detail joins the accepted requests on the participant, with the
   request's period as a residual condition (AQE may split a skewed side).
3. One shuffle by REQUEST_ID; each detail row is fanned out to the four levels
   and summed in one aggregation inside that partitioning, then numbered by a
   window over the same key, all in the stage after the exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerprint.functions.dates import date_text
from ledgerprint.functions.money import money_sum
from ledgerprint.functions.text import fund_label
from ledgerprint.operators.prepare import uppercase_columns
from ledgerprint.operators.requests import by_request, scoped_ledger
from ledgerprint.operators.totals import MEASURES, TEXT_KEYS, fill_keys_and_measures

LINE_COLUMNS = ("REQUEST_ID", "PART_SSN", "LINE_TYPE", "POST_DATE", "ACTIVITY", "FUND",
                "AE", "RV", *MEASURES)


def participant_detail(accepted: DataFrame, ledger: DataFrame) -> DataFrame:
    """Filled ledger summed per participant and detail key, for requested participants."""
    led = scoped_ledger(accepted, ledger).select("PART_SSN", "POST_DATE", *TEXT_KEYS, *MEASURES)
    led = fill_keys_and_measures(led)
    return led.groupBy("PART_SSN", "POST_DATE", *TEXT_KEYS).agg(
        *[F.sum(m).alias(m) for m in MEASURES])


def request_detail(accepted: DataFrame, ledger: DataFrame) -> DataFrame:
    """Detail rows of every accepted request, hash-partitioned by REQUEST_ID."""
    detail = participant_detail(accepted, ledger)
    req = accepted.select(
        "REQUEST_ID", F.col("PART_SSN").alias("_REQ_SSN"),
        F.col("POST_DATE_START").alias("_START"), F.col("POST_DATE_END").alias("_END"))
    cond = ((detail["PART_SSN"] == req["_REQ_SSN"])
            & (detail["POST_DATE"] >= req["_START"]) & (detail["POST_DATE"] <= req["_END"]))
    joined = req.join(detail, cond, "inner").select("REQUEST_ID", detail["PART_SSN"],
                                                     "POST_DATE", *TEXT_KEYS, *MEASURES)
    return by_request(joined, accepted)


# Which keys each statement level keeps; the others are NULL on its lines.
LEVEL_KEYS = (
    ("detail", ("POST_DATE", "ACTIVITY", "FUND", "AE", "RV")),
    ("subtotal", ("POST_DATE", "ACTIVITY")),
    ("fund_total", ("FUND",)),
    ("grand_total", ()),
)


def levels_from_detail(detail: DataFrame) -> DataFrame:
    """Detail, subtotal, fund-total and grand-total lines of request-partitioned detail.

    Every detail row is fanned out once per level (its keys outside the level
    set to NULL) and one aggregation sums all four levels.  The fan-out is a
    ``Generate``, which keeps the REQUEST_ID hash partitioning of ``detail``,
    so the levels, and the numbering window after them, run in the stage that
    reads the one REQUEST_ID exchange: the upstream join is computed once.
    """
    types = dict(detail.dtypes)
    level_rows = []
    for line_type, kept in LEVEL_KEYS:
        fields = [F.lit(line_type).alias("LINE_TYPE")]
        for key in ("POST_DATE", *TEXT_KEYS):
            value = F.col(key) if key in kept else F.lit(None).cast(types[key])
            fields.append(value.alias(key))
        level_rows.append(F.struct(*fields))
    fanned = detail.select("REQUEST_ID", "PART_SSN", *MEASURES,
                           F.explode(F.array(*level_rows)).alias("_LEVEL"))
    fanned = fanned.select("REQUEST_ID", "PART_SSN", "_LEVEL.*", *MEASURES)
    return fanned.groupBy("REQUEST_ID", "PART_SSN", "LINE_TYPE", "POST_DATE", *TEXT_KEYS).agg(
        *[money_sum(m).alias(m) for m in MEASURES])


def report_levels(accepted: DataFrame, ledger: DataFrame) -> DataFrame:
    """All four statement levels of every accepted request, labelled by LINE_TYPE."""
    return levels_from_detail(request_detail(accepted, ledger))


def printed_order() -> list[Column]:
    """Order of a request's lines: the composite text date~activity~, each subtotal
    after its details, details by fund and flags; then fund totals; grand total last.

    '~' sorts after letters and blanks, so 'Loan Repayment' precedes 'Loan'.
    """
    section = (F.when(F.col("LINE_TYPE") == "fund_total", 1)
               .when(F.col("LINE_TYPE") == "grand_total", 2).otherwise(0))
    composite = F.concat(date_text(F.col("POST_DATE")), F.lit("~"), F.col("ACTIVITY"), F.lit("~"))
    is_subtotal = (F.col("LINE_TYPE") == "subtotal").cast("int")
    return [section, composite, is_subtotal, F.col("FUND"), F.col("AE"), F.col("RV")]


def number_lines(levels: DataFrame) -> DataFrame:
    """Add LINE_NO, numbering each request's lines from 1 in printed order."""
    w = Window.partitionBy("REQUEST_ID").orderBy(*printed_order())
    return levels.withColumn("LINE_NO", F.row_number().over(w).cast("int"))


def statement_lines(accepted: DataFrame, ledger: DataFrame) -> DataFrame:
    """Each accepted request's statement lines in printed order, numbered by LINE_NO."""
    lines = number_lines(report_levels(accepted, ledger))
    return lines.select("REQUEST_ID", "PART_SSN", "LINE_NO", *LINE_COLUMNS[2:])


def _previous(window: WindowSpec) -> dict[str, Column]:
    """What the line before has, as far as printed labels depend on it; NULL before the first line."""
    return {"_LAST_TYPE": F.lag("LINE_TYPE").over(window), "_LAST_DATE": F.lag("POST_DATE").over(window),
            "_LAST_ACTIVITY": F.lag("ACTIVITY").over(window)}


def label_lines(lines: DataFrame) -> DataFrame:
    """Printed labels of statement lines.

    A detail line starts a group when it is the request's first line or its
    (POST_DATE, ACTIVITY) differs from the previous line's; subtotals never do.
    Group starts show date, activity, AE and RV; other lines show '' for all
    four (even when AE or RV differ).  FUND_TEXT follows :func:`fund_label`.
    """
    return _labelled(lines.withColumns(_previous(Window.partitionBy("REQUEST_ID").orderBy("LINE_NO"))))


def labelled_statement_lines(accepted: DataFrame, ledger: DataFrame) -> DataFrame:
    """The :func:`statement_lines` with the labels of :func:`label_lines`.

    One sort serves the numbers and the labels, as statements may have very many lines.
    """
    w = Window.partitionBy("REQUEST_ID").orderBy(*printed_order())
    previous = _previous(w)
    lines = report_levels(accepted, ledger).withColumns({"LINE_NO": F.row_number().over(w).cast("int"), **previous})
    return _labelled(lines.select("REQUEST_ID", "PART_SSN", "LINE_NO", *LINE_COLUMNS[2:], *previous))


def _labelled(lines: DataFrame) -> DataFrame:
    """Lines that have the columns of :func:`_previous`, with their labels instead."""
    is_start = (F.col("LINE_TYPE") == "detail") & (
        F.col("_LAST_TYPE").isNull() | ~F.col("_LAST_DATE").eqNullSafe(F.col("POST_DATE"))
        | ~F.col("_LAST_ACTIVITY").eqNullSafe(F.col("ACTIVITY")))
    in_body = F.col("LINE_TYPE").isin("detail", "subtotal")
    blank = F.lit("")

    def shown(c: Column) -> Column:
        return F.when(in_body, F.when(is_start, c).otherwise(blank)).otherwise(blank)

    return lines.withColumns({
        "IS_GROUP_START": is_start,
        "POST_DATE_TEXT": shown(date_text(F.col("POST_DATE"))),
        "ACTIVITY_TEXT": shown(F.col("ACTIVITY")),
        "AE_TEXT": shown(F.col("AE")),
        "RV_TEXT": shown(F.col("RV")),
    }).withColumn("FUND_TEXT", fund_label(F.col("LINE_TYPE"), F.col("FUND"), F.col("IS_GROUP_START"))).drop(
        "_LAST_TYPE", "_LAST_DATE", "_LAST_ACTIVITY")


def suppress_repeats(lines: DataFrame) -> DataFrame:
    """Label texts of the detail and subtotal lines (see :func:`label_lines`)."""
    body = lines.where(F.col("LINE_TYPE").isin("detail", "subtotal"))
    return label_lines(body).select("REQUEST_ID", "LINE_NO", "POST_DATE_TEXT", "ACTIVITY_TEXT",
                                    "AE_TEXT", "RV_TEXT")


def fund_labels(lines: DataFrame) -> DataFrame:
    """FUND_TEXT of every statement line."""
    return label_lines(lines).select("REQUEST_ID", "LINE_NO", "FUND_TEXT")


def paginate(lines: DataFrame, rows_per_page: int, by: str = "REQUEST_ID") -> DataFrame:
    """PAGE, PAGE_COUNT and HEAD_REPEAT (first line of a page) of each numbered line."""
    if rows_per_page < 1:
        raise ValueError("rows_per_page must be a positive integer")
    page = (F.floor((F.col("LINE_NO") - 1) / F.lit(rows_per_page)) + 1).cast("int")
    w = Window.partitionBy(by)
    return (lines.withColumn("PAGE", page)
            .withColumn("PAGE_COUNT", F.max("PAGE").over(w).cast("int"))
            .withColumn("HEAD_REPEAT", ((F.col("LINE_NO") - 1) % rows_per_page) == 0))


def statement_headers(accepted: DataFrame, headers: DataFrame) -> DataFrame:
    """Distinct header records of each accepted request's participant, text NULLs as ' '.

    The header table is first cut to requested participants (a semi-join),
    then de-duplicated once per participant, not once per request, and only
    then joined to the requests: whole-row de-duplication compares the records
    as stored, before the fill.
    """
    from ledgerprint.operators.prepare import TEXT_FILL, fill_defaults

    h = uppercase_columns(headers)
    wanted = accepted.select(F.col("PART_SSN").alias("_WANTED")).distinct()
    distinct = h.join(wanted, h["SSN"] == wanted["_WANTED"], "left_semi").distinct()
    req = accepted.select("REQUEST_ID", F.col("PART_SSN").alias("_REQ_SSN"))
    joined = req.join(distinct, req["_REQ_SSN"] == distinct["SSN"], "inner")
    out = joined.select("REQUEST_ID", *[distinct[c] for c in distinct.columns])
    return fill_defaults(out, text=TEXT_FILL, number=None)
