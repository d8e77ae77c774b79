"""Order-dependent operators: row numbering, control breaks and running sums.

The statement templates this engine replaces decided a lot by list position:
"is this the first row", "does the next row have another year", "sum since the
last subtotal".  Here each of those is a window over a report key with a total
order, so it runs per report in parallel.  A report may be larger than a task's
share of the work: its rows are then handled in parts, and what earlier parts
leave behind is added afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerprint.functions.dates import date_text
from ledgerprint.functions.money import MONEY, lenient_number
from ledgerprint.operators.totals import MEASURES

# Plan-year amount columns, as the extract names them.
PLAN_YEAR_AMOUNTS = ("EMPLOYEE_CONTRIBUTION", "AGENCY_AUTOMATIC", "MATCHING_DOLLAR_CONTRIBUTION",
                     "ROW_TOTAL")

# Steps of the order column after which a report is split, for tasks of even size.
PART_ROWS = 1 << 16

# Holds any sum of amounts.
SUM = "decimal(38,2)"

# Activity printed on a plan-year subtotal line.
SUBTOTAL_ACTIVITY = "****"


def _window(by: Sequence[str], order: Sequence[Column | str]) -> Window:
    return Window.partitionBy(*by).orderBy(*order)


def number_rows(df: DataFrame, by: Sequence[str], order: Sequence[Column | str],
                name: str = "ROW_NO") -> DataFrame:
    """Add ``name``: 1-based position of each row within ``by`` in ``order``."""
    return df.withColumn(name, F.row_number().over(_window(by, order)).cast("int"))


def number_large_groups(df: DataFrame, by: Sequence[str], lead: Column, order: Sequence[Column | str],
                        name: str = "ROW_NO") -> DataFrame:
    """Like :func:`number_rows`, for groups that may be too large for one task.

    ``lead`` is a never-null value by which ``order`` sorts first, such as a date.  Rows
    are numbered within each group and lead value, and the rows of earlier lead values,
    counted beforehand, are added.  ``df`` is read twice, so pass a written table.

    A group's key is one value that is never null, so that numbering and join share one shuffle.
    """
    group = F.struct(*by).alias("_GROUP")
    led = df.select(group, lead.alias("_LEAD"), *[c for c in df.columns if c not in by])
    earlier = _window(["_GROUP"], ["_LEAD"]).rowsBetween(Window.unboundedPreceding, -1)
    before = led.groupBy("_GROUP", "_LEAD").agg(F.count(F.lit(1)).alias("_N")).select(
        "_GROUP", "_LEAD", F.coalesce(F.sum("_N").over(earlier), F.lit(0)).alias("_BEFORE"))
    numbered = number_rows(led, ["_GROUP", "_LEAD"], order, name)
    return numbered.join(before, ["_GROUP", "_LEAD"]).select(
        *[F.col(f"_GROUP.{c}") if c in by else F.col(c) for c in df.columns],
        (F.col(name) + F.col("_BEFORE")).cast("int").alias(name))


def sort_detail(rows: DataFrame, by: Sequence[str] = ("PART_SSN",)) -> DataFrame:
    """Number detail and tagged subtotal rows by posting date (NULL first), activity,
    fund, AE and RV in code-point order, then the measures.

    Spark compares strings by UTF-8 bytes, which is code-point order, so a
    subtotal's sentinel fund 'ZZ' sorts before lower-case funds.
    """
    date = F.coalesce(date_text(F.col("POST_DATE")), F.lit(""))
    return number_large_groups(rows, by, date, ["ACTIVITY", "FUND", "AE", "RV", *MEASURES])


def composite_key(date: Column, activity: Column, fund: Column) -> Column:
    """The printed sort text ``date~activity~fund``; a NULL date is written 'None'."""
    return F.concat(F.coalesce(date_text(date), F.lit("None")), F.lit("~"),
                    activity, F.lit("~"), fund)


def sort_composite_key(rows: DataFrame, by: Sequence[str] = ("PART_SSN",)) -> DataFrame:
    """Number rows by the text ``date~activity~fund``, the order the statement prints.

    '~' sorts after letters and blanks, so 'Loan Repayment' precedes 'Loan'.
    Ties are broken by AE, RV and the measures.
    """
    key = composite_key(F.col("POST_DATE"), F.col("ACTIVITY"), F.col("FUND"))
    date = F.coalesce(date_text(F.col("POST_DATE")), F.lit("None"))
    return number_large_groups(rows, by, date, [key, "AE", "RV", *MEASURES])


def _part(order: str) -> Column:
    """The part of its report that a row lies in, by the value of the order column; NULL comes first."""
    return F.coalesce(F.floor(F.col(order) / PART_ROWS), F.lit(-1 << 62))


def row_position(df: DataFrame, by: Sequence[str] = ("REQUEST_ID",),
                 order: Sequence[str] = ("SEQ",)) -> DataFrame:
    """POSITION (0-based), ROW_COUNT, IS_FIRST and IS_LAST of each row within ``by``."""
    found = scan(df, by, order)
    return found.select(*df.columns, (F.col("RN") - 1).alias("POSITION"), "ROW_COUNT", (F.col("RN") == 1).alias("IS_FIRST"),
                        (F.col("RN") == F.col("ROW_COUNT")).alias("IS_LAST"))


def group_end(df: DataFrame, by: Sequence[str] = ("REQUEST_ID",), order: Sequence[str] = ("SEQ",),
              key: str = "PLAN_YEAR", next_name: str = "NEXT_PLAN_YEAR") -> DataFrame:
    """Flag rows that end a run of equal ``key`` (NULL equals NULL): last, or the
    next row's key differs."""
    found = scan(df, by, order, key)
    ends = (F.col("RN") == F.col("ROW_COUNT")) | ~F.col("_NEXT").eqNullSafe(F.col(key))
    return found.select(*df.columns, F.col("_NEXT").alias(next_name), ends.alias("GROUP_END"))


def lenient_amounts(df: DataFrame, amounts: Sequence[str] = PLAN_YEAR_AMOUNTS,
                    prefix: str = "") -> DataFrame:
    """Add ``prefix + name`` holding each amount text read leniently (bad → 0)."""
    return df.withColumns({f"{prefix}{a}": lenient_number(F.col(a)) for a in amounts})


def scan(df: DataFrame, by: Sequence[str], order: Sequence[str], key: str | None = None, amounts: Sequence[str] = (),
         merge_leading_singleton: bool = True) -> DataFrame:
    """``df`` with each row's place in its report, worked out in parts so that no task holds a whole one.

    Adds RN (1-based position) and ROW_COUNT.  With ``key`` also _PREVIOUS and _NEXT (the
    neighbours' keys) and SEGMENT, the run of adjacent equal ``key``.  With ``amounts`` also
    their running sums since the segment began (``RUN_`` + amount).

    A row opens a new segment when its key differs from the previous row's (NULL equals NULL)
    and RN > k, with k = 2 in the default mode: the first row never closes a run, so a one-row
    first run merges into the next one.  With ``merge_leading_singleton=False`` k is 1, the
    conventional control break.

    The rows of a report are split at every PART_ROWS of its order column.  First each part is
    summed up; the summaries, in order, tell every part what came before it.
    """
    k = 2 if merge_leading_singleton else 1
    placed = lenient_amounts(df, amounts, "_N_").withColumns({"_REPORT": F.struct(*by), "_PART": _part(order[0])})
    here = Window.partitionBy("_REPORT", "_PART").orderBy(*order)
    earlier_rows = here.rowsBetween(Window.unboundedPreceding, -1)
    name = F.struct(F.col(key)) if key else F.struct(F.lit(1))

    def total(columns: Sequence[str], window: Window) -> Column:
        return F.struct(*[F.coalesce(F.sum(c).over(window), F.lit(0)).cast(SUM).alias(a) for a, c in zip(amounts, columns)]
                        or [F.lit(0).alias("none")])

    def plus(one: str, other: str) -> Column:
        return F.struct(*[(F.col(f"{one}.{a}") + F.col(f"{other}.{a}")).cast(SUM).alias(a) for a in amounts] or [F.lit(0).alias("none")])

    placed = placed.withColumns({
        "_AT": F.row_number().over(here), "_KEY": name, "_LAG": F.lag(name).over(here), "_LEAD": F.lead(name).over(here),
        "_SUM_BEFORE": total([f"_N_{a}" for a in amounts], earlier_rows)})

    # What each part says about itself.  Its second row is kept apart, since it may be the report's second.
    changes = ~F.col("_LAG").eqNullSafe(F.col("_KEY"))
    late, second = changes & (F.col("_AT") > 2), changes & (F.col("_AT") == 2)
    parts = placed.groupBy("_REPORT", "_PART").agg(
        F.count(F.lit(1)).alias("_ROWS"), F.min_by("_KEY", "_AT").alias("_FIRST"), F.max_by("_KEY", "_AT").alias("_LAST"),
        F.count_if(late).alias("_LATE"), F.bool_or(second).alias("_SECOND"),
        F.max_by(F.when(late, F.col("_SUM_BEFORE")), F.when(late, F.col("_AT"))).alias("_AT_LATE"),
        F.max_by(F.when(second, F.col("_SUM_BEFORE")), F.when(second, F.col("_AT"))).alias("_AT_SECOND"),
        *[F.sum(f"_N_{a}").alias(f"_ALL_{a}") for a in amounts])

    # What came before each part and what follows it.
    report = Window.partitionBy("_REPORT")
    in_order = report.orderBy("_PART")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumns({
        "_BEFORE": F.coalesce(F.sum("_ROWS").over(earlier), F.lit(0)), "ROW_COUNT": F.sum("_ROWS").over(report).cast("int"),
        "_PART_LAG": F.lag("_LAST").over(in_order), "_PART_LEAD": F.lead("_FIRST").over(in_order),
        "_BASE": total([f"_ALL_{a}" for a in amounts], earlier)})
    first_opens = (F.col("_BEFORE") >= k) & ~F.col("_PART_LAG").eqNullSafe(F.col("_FIRST"))
    second_opens = F.col("_SECOND") & (F.col("_BEFORE") + 2 > k)
    parts = parts.withColumns({
        "_OPENS": F.col("_LATE") + first_opens.cast("int") + second_opens.cast("int"),
        "_OPENED_AT": F.when(F.col("_LATE") > 0, plus("_BASE", "_AT_LATE")).when(second_opens, plus("_BASE", "_AT_SECOND"))
        .when(first_opens, F.col("_BASE"))})
    parts = parts.select(
        "_REPORT", "_PART", "_BEFORE", "ROW_COUNT", "_PART_LAG", "_PART_LEAD", "_BASE",
        F.coalesce(F.sum("_OPENS").over(earlier), F.lit(0)).alias("_OPENS_BEFORE"),
        F.last("_OPENED_AT", ignorenulls=True).over(earlier).alias("_OPEN_BEFORE"))

    rows = placed.join(parts, ["_REPORT", "_PART"]).withColumn("RN", (F.col("_BEFORE") + F.col("_AT")).cast("int"))
    if not key:
        return rows.select(*df.columns, "RN", "ROW_COUNT")
    previous, following = F.coalesce("_LAG", "_PART_LAG"), F.coalesce("_LEAD", "_PART_LEAD")
    up_to = here.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_OPEN", (F.col("RN") > k) & ~previous.eqNullSafe(F.col("_KEY"))).withColumn("_SUM_NOW", plus("_BASE", "_SUM_BEFORE"))
    opened = F.coalesce(F.last(F.when(F.col("_OPEN"), F.col("_SUM_NOW")), ignorenulls=True).over(up_to), "_OPEN_BEFORE")
    rows = rows.withColumns({
        "SEGMENT": (1 + F.col("_OPENS_BEFORE") + F.sum(F.col("_OPEN").cast("int")).over(up_to)).cast("int"),
        "_OPENED": opened, "_PREVIOUS": previous[key], "_NEXT": following[key]})
    return rows.select(*df.columns, "RN", "ROW_COUNT", "_PREVIOUS", "_NEXT", "SEGMENT", *[
        (F.col(f"_SUM_NOW.{a}") + F.col(f"_N_{a}") - F.coalesce(F.col(f"_OPENED.{a}"), F.lit(0))).cast(MONEY).alias(f"RUN_{a}")
        for a in amounts])


def running_totals(df: DataFrame, by: Sequence[str] = ("REQUEST_ID",),
                   order: Sequence[str] = ("SEQ",), key: str = "PLAN_YEAR",
                   amounts: Sequence[str] = PLAN_YEAR_AMOUNTS,
                   merge_leading_singleton: bool = True) -> DataFrame:
    """Running sums (``RUN_`` + amount) that restart at every segment (see :func:`scan`).

    A segment's last row thus holds that segment's subtotal.
    """
    return scan(df, by, order, key, amounts, merge_leading_singleton)


def segment_closes(merge_leading_singleton: bool = True, key: str = "PLAN_YEAR") -> Column:
    """Whether a row of :func:`scan` ends a segment that has a subtotal.

    In the default mode a one-row report has none: its only run is never closed.
    """
    k = 2 if merge_leading_singleton else 1
    last = F.col("RN") == F.col("ROW_COUNT")
    return (F.col("ROW_COUNT") >= k) & (last | (F.col("RN") >= k) & ~F.col("_NEXT").eqNullSafe(F.col(key)))


def plan_year_subtotals(df: DataFrame, by: Sequence[str] = ("REQUEST_ID",),
                        order: Sequence[str] = ("SEQ",), key: str = "PLAN_YEAR",
                        amounts: Sequence[str] = PLAN_YEAR_AMOUNTS,
                        merge_leading_singleton: bool = True) -> DataFrame:
    """One subtotal per segment, labelled with its last row's year and '****'.

    In the default mode a one-row report has no subtotal (its only run is
    never closed).  FIRST_SEQ, LAST_SEQ and LAST_RN bound the segment.
    """
    seg = scan(df, by, order, key, amounts, merge_leading_singleton)
    seq_col = order[0]
    return seg.groupBy(*by, "SEGMENT").agg(
        F.max_by(F.col(key), F.col("RN")).alias(key), F.lit(SUBTOTAL_ACTIVITY).alias("ACTIVITY"),
        F.min(seq_col).alias("FIRST_SEQ"), F.max(seq_col).alias("LAST_SEQ"),
        *[F.max_by(f"RUN_{a}", "RN").alias(a) for a in amounts],
        F.max("RN").alias("LAST_RN"), F.max("ROW_COUNT").alias("_ROWS"),
    ).where(F.col("_ROWS") >= (2 if merge_leading_singleton else 1)).drop("_ROWS")


def plan_year_lines(df: DataFrame, by: Sequence[str] = ("REQUEST_ID",),
                    order: Sequence[str] = ("SEQ",), key: str = "PLAN_YEAR",
                    amounts: Sequence[str] = PLAN_YEAR_AMOUNTS,
                    merge_leading_singleton: bool = True) -> DataFrame:
    """Plan-year report lines: year rows with repeated years blanked, and each
    segment's subtotal right after its last row.  No grand total.

    Detail amounts are printed as given (NULL as ''); subtotal amounts are the
    exact sums with two decimals.

    A segment's last row carries its subtotal as running totals, so both lines come from
    that row.
    """
    seq_col = order[0]
    rows = running_totals(df, by, order, key, amounts, merge_leading_singleton)
    year = F.coalesce(F.col(key).cast("string"), F.lit(""))
    repeated = (F.col("RN") > 1) & F.col("_PREVIOUS").eqNullSafe(F.col(key))
    rows = rows.withColumns({"_YEAR_TEXT": F.when(repeated, F.lit("")).otherwise(year),
                             "_CLOSES": segment_closes(merge_leading_singleton, key)})

    def line(number: Column, kind: str, seq: Column, year_text: Column, activity: Column, values: list[Column]) -> Column:
        return F.struct(number.cast("int").alias("LINE_NO"), F.lit(kind).alias("LINE_TYPE"), seq.cast("int").alias(seq_col),
                        year_text.alias("YEAR_TEXT"), activity.alias("ACTIVITY"), *[v.alias(a) for v, a in zip(values, amounts)])

    # Each earlier segment has put one subtotal before this row.
    number = F.col("RN") + F.col("SEGMENT")
    detail = line(number - 1, "detail", F.col(seq_col), F.col("_YEAR_TEXT"), F.coalesce("ACTIVITY", F.lit("")),
                  [F.coalesce(F.col(a), F.lit("")) for a in amounts])
    subtotal = F.when(F.col("_CLOSES"), line(number, "subtotal", F.lit(None), year, F.lit(SUBTOTAL_ACTIVITY),
                                             [F.col(f"RUN_{a}").cast("string") for a in amounts]))
    return rows.select(*by, F.inline(F.array_compact(F.array(detail, subtotal))))
