"""HTML documents built from report lines with built-in column functions.

Every cell is escaped and formatted on the JVM; a document is one
``array_join`` over its lines, ordered by line number, so rendering runs as
an aggregate per report with no Python in the plan.  Reports of any length come in
pieces of so many lines (:func:`line_pieces`), which the sink joins.
"""

from __future__ import annotations

from collections.abc import Sequence
from html import escape

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerprint.functions.dates import run_stamp
from ledgerprint.functions.text import escape_html
from ledgerprint.render.layout import (
    BALANCE_LAYOUT,
    PLAN_YEAR_LAYOUT,
    STATEMENT_LAYOUT,
    Layout,
)

# Lines in one piece of a document that is written in pieces.
PIECE_LINES = 10_000

STYLE = (
    "body{font-family:Arial,Helvetica,sans-serif;font-size:9pt}"
    "table.lines{border-collapse:collapse;width:100%}"
    "table.lines th,table.lines td{padding:1px 4px;text-align:right;white-space:nowrap}"
    "tr.subtotal td{border-top:1px dashed #000;border-bottom:1px dashed #000}"
    "tr.subtotal.bold td{font-weight:bold}"
    "tr.dash td{border-top:1px dashed #000;height:0;padding:0}"
    "tfoot td{border-top:2px solid #000;font-weight:bold}"
    "table.header{margin-bottom:8px}table.header th{text-align:left;padding-right:6px}"
    "p.notice{text-align:center;font-weight:bold}"
    "thead{display:table-header-group}tr{page-break-inside:avoid}"
    "@page{size:letter landscape;margin:2cm}"
)


def cell(value: Column, tag: str = "td") -> Column:
    """``<td>escaped value</td>``; NULL prints as an empty cell."""
    return F.concat(F.lit(f"<{tag}>"), escape_html(value), F.lit(f"</{tag}>"))


def row(cells: Sequence[Column], css_class: Column | str | None = None) -> Column:
    """One ``<tr>`` of the given cells, with an optional class."""
    if css_class is None:
        opening = F.lit("<tr>")
    else:
        cls = F.lit(css_class) if isinstance(css_class, str) else css_class
        opening = F.concat(F.lit('<tr class="'), cls, F.lit('">'))
    return F.concat(opening, *cells, F.lit("</tr>"))


def head_row(labels: Sequence[str]) -> str:
    return "<tr>" + "".join(f"<th>{escape(label)}</th>" for label in labels) + "</tr>"


def ordered_join(order: Column, text: Column, sep: str = "\n", where: Column | None = None) -> Column:
    """Aggregate: the texts of a group joined in ``order`` (an explicit sort, never
    the arrival order), optionally only those of rows matching ``where``."""
    item = F.struct(order.alias("k"), text.alias("v"))
    if where is not None:
        item = F.when(where, item)
    items = F.array_sort(F.collect_list(item))
    return F.array_join(F.transform(items, lambda x: x["v"]), sep)


def document(title: Column | str, body: Column) -> Column:
    """A complete HTML document around ``body``."""
    t = F.lit(title) if isinstance(title, str) else title
    return F.concat(F.lit('<!DOCTYPE html>\n<html><head><meta charset="utf-8"><title>'),
                    escape_html(t), F.lit(f"</title><style>{STYLE}</style></head><body>\n"),
                    body, F.lit("\n</body></html>\n"))


def header_block(layout: Layout) -> Column:
    """A header table of one record that has the layout's header fields as columns."""
    cells = [F.concat(F.lit(f"<tr><th>{escape(label)}</th>"), cell(F.col(name)), F.lit("</tr>"))
             for name, label in layout.header_fields]
    return F.concat(F.lit('<table class="header">'), *cells, F.lit("</table>"))


def header_blocks(headers: DataFrame, layout: Layout) -> DataFrame:
    """REQUEST_ID and _HEADERS: the layout's notice and a table of each header record."""
    notice = f'<p class="notice">{escape(layout.notice)}</p>' if layout.notice else ""
    order = F.concat_ws("\u0000", *[F.col(n) for n, _ in layout.header_fields])
    return headers.groupBy("REQUEST_ID").agg(
        F.concat(F.lit(notice), ordered_join(order, header_block(layout))).alias("_HEADERS"))


def stamp_block(stamp: Column) -> Column:
    """The run date and time printed above the headers."""
    return F.concat(F.lit('<div class="stamp">Run date: '), escape_html(stamp["RUN_DATE"]),
                    F.lit(" &nbsp; Run time: "), escape_html(stamp["RUN_TIME"]), F.lit("</div>"))


def statement_rows(labelled: DataFrame) -> DataFrame:
    """REQUEST_ID, LINE_NO, LINE_TYPE and the ``<tr>`` of each labelled statement line.

    Twelve columns: two always-empty ones, posting date, pay date (never
    selected by the statement, so blank), activity, AE, RV, fund and the four
    amounts.  Subtotals get dashed rules; the grand total is kept for the footer.
    """
    blank = F.lit("")
    body_cells = [blank, blank, F.col("POST_DATE_TEXT"), blank, F.col("ACTIVITY_TEXT"),
                  F.col("AE_TEXT"), F.col("RV_TEXT"), F.col("FUND_TEXT")]
    amounts = [F.col(m).cast("string") for m in ("EMPLOYEE", "AUTOMATIC", "MATCHING", "ROW_TOTAL")]
    return labelled.select("REQUEST_ID", "LINE_NO", "LINE_TYPE",
                           row([cell(c) for c in body_cells + amounts],
                               F.col("LINE_TYPE")).alias("TR"))


def statement_html(requests: DataFrame, headers: DataFrame, labelled: DataFrame,
                   layout: Layout = STATEMENT_LAYOUT, session_zone: str = "UTC") -> DataFrame:
    """One HTML statement per request: run stamp, header blocks, line table, footer.

    ``requests`` holds REQUEST_ID (one row each) and RUN_TS, the instant
    printed as run stamp; ``headers`` projected header records with
    REQUEST_ID; ``labelled`` the labelled statement lines.  A request without lines still gets a
    document whose footer shows only the grand-total label.
    """
    grand = F.col("LINE_TYPE") == "grand_total"
    parts = statement_rows(labelled).groupBy("REQUEST_ID").agg(
        ordered_join(F.col("LINE_NO"), F.col("TR"), where=~grand).alias("_BODY"),
        F.max(F.when(grand, F.col("TR"))).alias("_FOOT"))
    blocks = header_blocks(headers, layout)
    empty_foot = row([cell(F.lit(""))] * 7 + [cell(F.lit("******"))] + [cell(F.lit(""))] * 4,
                     "grand_total")
    stamp = run_stamp(F.col("RUN_TS"), session_zone=session_zone)
    # Hashing the short side spares a sort of the documents.
    joined = (requests.select("REQUEST_ID", "RUN_TS").join(blocks, "REQUEST_ID", "left")
              .hint("shuffle_hash").join(parts, "REQUEST_ID", "left"))
    html = document(
        layout.title,
        F.concat(stamp_block(stamp), F.lit(f"<h1>{escape(layout.title)}</h1>"),
                 F.coalesce(F.col("_HEADERS"), F.lit("")),
                 F.lit(f'<table class="lines"><thead>{head_row(layout.columns)}</thead><tbody>\n'),
                 F.coalesce(F.col("_BODY"), F.lit("")),
                 F.lit("\n</tbody><tfoot>"), F.coalesce(F.col("_FOOT"), empty_foot),
                 F.lit("</tfoot></table>")))
    return joined.select("REQUEST_ID", html.alias("HTML"))


def around_lines(layout: Layout, heading: str = "h1") -> tuple[str, str]:
    """What comes before and after the line rows in a document of nothing but a title and a line table."""
    title = escape(layout.title)
    return (f'<!DOCTYPE html>\n<html><head><meta charset="utf-8"><title>{title}</title><style>{STYLE}</style></head><body>\n'
            f'<{heading}>{title}</{heading}><table class="lines"><thead>{head_row(layout.columns)}</thead><tbody>\n',
            "\n</tbody></table>\n</body></html>\n")


def _whole(rows: DataFrame, by: str, around: tuple[str, str]) -> DataFrame:
    body = rows.groupBy(by).agg(ordered_join(F.col("LINE_NO"), F.col("TR")).alias("_BODY"))
    return body.select(by, F.concat(F.lit(around[0]), F.col("_BODY"), F.lit(around[1])).alias("HTML"))


def line_pieces(rows: DataFrame, by: str = "REQUEST_ID", size: int = PIECE_LINES) -> DataFrame:
    """``by``, PIECE_NO and CONTENT: the line rows of each document, ``size`` to a piece.

    ``rows`` has LINE_NO, counted from 1, and TR.  The pieces in order, between the two
    texts of :func:`around_lines`, are the document.
    """
    piece = F.floor((F.col("LINE_NO") - 1) / size)
    texts = rows.groupBy(by, piece.alias("PIECE_NO")).agg(ordered_join(F.col("LINE_NO"), F.col("TR")).alias("_TEXT"))
    apart = F.when(F.col("PIECE_NO") > 0, F.lit("\n")).otherwise(F.lit(""))
    return texts.select(by, "PIECE_NO", F.encode(F.concat(apart, "_TEXT"), "UTF-8").alias("CONTENT"))


def plan_year_rows(lines: DataFrame, by: str = "REQUEST_ID") -> DataFrame:
    """``by``, LINE_NO and TR of plan-year lines: six columns, bold subtotals between dashed rows."""
    amounts = ["EMPLOYEE_CONTRIBUTION", "AGENCY_AUTOMATIC", "MATCHING_DOLLAR_CONTRIBUTION",
               "ROW_TOTAL"]
    cells = [cell(F.col("YEAR_TEXT")), cell(F.col("ACTIVITY")), *[cell(F.col(a)) for a in amounts]]
    dash = '<tr class="dash">' + "<td></td>" * 6 + "</tr>"
    tr = F.when(F.col("LINE_TYPE") == "subtotal",
                F.concat(F.lit(dash), row(cells, "subtotal bold"), F.lit(dash))).otherwise(row(cells))
    return lines.select(by, "LINE_NO", tr.alias("TR"))


def plan_year_html(lines: DataFrame, layout: Layout = PLAN_YEAR_LAYOUT,
                   by: str = "REQUEST_ID") -> DataFrame:
    """One plan-year report per request, as one text."""
    return _whole(plan_year_rows(lines, by), by, around_lines(layout))


def balance_rows(lines: DataFrame, by: str = "REQUEST_ID") -> DataFrame:
    """``by``, LINE_NO and TR of account-balance lines: twelve columns."""
    blank = F.lit("")

    def date(c: str) -> Column:
        return F.date_format(F.col(c), "yyyy-MM-dd")

    cells = [blank, blank, date("POST_DATE"), date("PAY_DATE"), F.col("ACTIVITY_TEXT"), F.col("AE"),
             F.col("RV"), F.col("FUND_TEXT"),
             *[F.col(m).cast("string") for m in ("EMPLOYEE", "AUTOMATIC", "MATCHING", "ROW_TOTAL")]]
    return lines.select(by, "LINE_NO", row([cell(c) for c in cells], F.col("LINE_TYPE")).alias("TR"))


def balance_html(lines: DataFrame, layout: Layout = BALANCE_LAYOUT,
                 by: str = "REQUEST_ID") -> DataFrame:
    """One account-balance section per request, as one text."""
    return _whole(balance_rows(lines, by), by, around_lines(layout, "h2"))


def table_html(headers: DataFrame, lines: DataFrame, layout: Layout) -> DataFrame:
    """REQUEST_ID and HTML: the header block and the lines of each row of ``headers``.

    ``headers`` has REQUEST_ID, unique, and the layout's header fields; ``lines`` has
    REQUEST_ID, LINE_NO, LINE_TYPE (the CSS class) and CELLS, one text per column.
    """
    tr = row([F.array_join(F.transform("CELLS", lambda value: cell(value)), "")], F.col("LINE_TYPE"))
    body = lines.groupBy("REQUEST_ID").agg(ordered_join(F.col("LINE_NO"), tr).alias("_BODY"))
    page = document(layout.title, F.concat(
        F.lit(f"<h1>{escape(layout.title)}</h1>"), F.col("_HEADERS"),
        F.lit(f'<table class="lines"><thead>{head_row(layout.columns)}</thead><tbody>\n'),
        F.coalesce("_BODY", F.lit("")), F.lit("\n</tbody></table>")))
    return header_blocks(headers, layout).join(body, "REQUEST_ID", "left").select("REQUEST_ID", page.alias("HTML"))
