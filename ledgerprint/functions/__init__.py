"""Column expressions (built-in Spark functions only, so they stay in codegen)."""

from ledgerprint.functions.dates import date_text, format_dates, local_wall_clock, run_stamp
from ledgerprint.functions.money import (
    MONEY,
    lenient_number,
    money_sum,
    money_text,
    parse_amount,
    round_money,
)
from ledgerprint.functions.text import (
    escape_html,
    extract_event,
    fund_label,
    path_key,
    report_path,
    split_lines,
    split_object_uri,
    split_trigger_record,
)

__all__ = [
    "MONEY", "date_text", "escape_html", "extract_event", "format_dates", "fund_label",
    "lenient_number", "local_wall_clock", "money_sum", "money_text", "parse_amount",
    "path_key", "report_path", "round_money", "run_stamp", "split_lines",
    "split_object_uri", "split_trigger_record",
]
