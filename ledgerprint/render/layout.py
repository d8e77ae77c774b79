"""Document layouts: titles, column heads, header fields and page geometry.

A layout is the replaceable part of a report: the same lines can be printed
under another title or with other column heads without touching the jobs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Header fields of the statement's header block (projected names) and their labels.
HEADER_FIELDS = (
    ("SSN", "SSN"), ("TSP_REPORT_NUMBER", "TSP Report Number"),
    ("PAYROLL_OFFICE_NUMBER", "Payroll Office Number"), ("REQUESTOR", "Requestor"),
    ("PARTICIPANT_NAME", "Participant Name"), ("PART_SSN", "Participant SSN"), ("DOB", "DOB"),
    ("PLAN", "Plan"), ("DPT", "DPT"), ("AGY", "AGY"), ("PON", "PON"), ("POI", "POI"),
    ("EC", "EC"), ("SCD", "SCD"), ("PERIOD", "Period"), ("AE", "AE"),
)

# Letter landscape in points, and a 2 cm margin.
PAGE_WIDTH_PT = 792.0
PAGE_HEIGHT_PT = 612.0
MARGIN_PT = 2 / 2.54 * 72


@dataclass(frozen=True)
class Layout:
    """Title, column heads and print geometry of one kind of document."""

    title: str
    columns: tuple[str, ...]
    #: Printed above the header block, if there is one.
    notice: str = ""
    #: Header columns and their labels, in printed order.
    header_fields: tuple[tuple[str, str], ...] = ()
    rows_per_page: int = 44
    font_size: float = 8.0
    leading: float = 10.0
    #: Characters of each column in print; a column of width 0 is left out.
    widths: tuple[int, ...] = field(default=())
    #: The first column that is aligned to the right in print.
    right_from: int = 8


STATEMENT_LAYOUT = Layout(
    title="Transaction History Statement",
    notice="** Sensitive Personnel Data - Use is Restricted **",
    header_fields=HEADER_FIELDS,
    columns=("", "", "Post Date", "Pay Date", "Activity", "AE", "RV", "Fund", "Employee",
             "Automatic", "Matching", "Row Total"),
    # The last four hold any decimal(18,2); longer texts in the others are wrapped.
    widths=(0, 0, 10, 10, 16, 3, 3, 8, 20, 20, 20, 20),
)

PLAN_YEAR_LAYOUT = Layout(
    title="Plan Year Report",
    columns=("Plan Year", "Activity", "Employee Contribution", "Agency Automatic",
             "Matching Dollar Contribution", "Row Total"),
    widths=(9, 24, 22, 20, 28, 20),
    right_from=0,
)

BALANCE_LAYOUT = Layout(
    title="Account Balance",
    columns=("", "", "Post Date", "Pay Date", "Activity", "AE", "RV", "Fund", "Employee",
             "Automatic", "Matching", "Row Total"),
    widths=STATEMENT_LAYOUT.widths,
)
