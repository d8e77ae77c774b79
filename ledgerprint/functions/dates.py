"""Dates and run stamps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATEMENT_ZONE = "US/Central"


def date_text(col: Column) -> Column:
    """ISO text ``yyyy-MM-dd`` of a date; NULL stays NULL."""
    return F.date_format(col, "yyyy-MM-dd")


def format_dates(df: DataFrame, cols: dict[str, str] | None = None,
                 pattern: str = "MMdd/yyyy") -> DataFrame:
    """Add display texts of date columns.

    The default pattern keeps the statement's one-slash form (``0305/2020``); a
    NULL date gives NULL.  ``cols`` maps source column to the new column name.
    """
    cols = cols or {"POST_DATE": "FORMATTED_POST_DATE", "PAY_DATE": "FORMATTED_PAY_DATE"}
    return df.withColumns({new: F.date_format(F.col(src), pattern) for src, new in cols.items()})


def local_wall_clock(ts: Column, zone: str = STATEMENT_ZONE,
                     session_zone: str = "UTC") -> Column:
    """The wall-clock time of instant ``ts`` in ``zone`` as a ``timestamp_ntz``.

    Independent of the session time zone: the instant is first written as the
    session's wall clock, then converted from that zone to ``zone``.
    """
    return F.convert_timezone(F.lit(session_zone), F.lit(zone), ts.cast("timestamp_ntz"))


def run_stamp(ts: Column, zone: str = STATEMENT_ZONE, session_zone: str = "UTC") -> Column:
    """Run date ``dd/MM/yy``, run time ``HH:mm:ss`` and padded year, month, day.

    All five fields come from one instant, so they never straddle midnight.
    """
    local = local_wall_clock(ts, zone, session_zone)
    return F.struct(
        F.date_format(local, "dd/MM/yy").alias("RUN_DATE"),
        F.date_format(local, "HH:mm:ss").alias("RUN_TIME"),
        F.date_format(local, "yyyy").alias("RUN_YEAR"),
        F.date_format(local, "MM").alias("RUN_MONTH"),
        F.date_format(local, "dd").alias("RUN_DAY"),
    )
