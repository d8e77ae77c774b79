"""Row-level preparation: names, null fills, sentinel tags, filters, header fields."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerprint.functions.dates import date_text
from ledgerprint.functions.text import SUBTOTAL_FUND

TEXT_FILL = " "


def uppercase_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its upper-case form, keeping order, rows and values."""
    return df.toDF(*[c.upper() for c in df.columns])


def _filled(field: T.StructField, text: str | None, number) -> Column:
    c = F.col(f"`{field.name}`")
    if text is not None and isinstance(field.dataType, T.StringType):
        return F.coalesce(c, F.lit(text)).alias(field.name)
    if number is not None and isinstance(field.dataType, T.NumericType):
        return F.coalesce(c, F.lit(number).cast(field.dataType)).alias(field.name)
    return c


def fill_defaults(df: DataFrame, text: str | None = TEXT_FILL, number=0) -> DataFrame:
    """Fill NULLs by type: text with ``text``, numbers with ``number``.

    Dates, timestamps and other types keep their NULLs and empty strings stay
    empty.  Pass ``number=None`` to fill text only (as for the header).
    """
    return df.select(*[_filled(f, text, number) for f in df.schema.fields])


def tag_rows(df: DataFrame, **constants: str) -> DataFrame:
    """Add constant text columns; by default the subtotal sentinel FUND/AE/RV."""
    constants = constants or {"FUND": SUBTOTAL_FUND, "AE": ".", "RV": "."}
    return df.withColumns({name: F.lit(value).cast("string") for name, value in constants.items()})


def filter_participant(df: DataFrame, key_col: str, value: str | None) -> DataFrame:
    """Rows whose ``key_col`` equals ``value`` exactly; a NULL value selects nothing."""
    if value is None:
        return df.where(F.lit(False))
    return df.where(F.col(key_col) == F.lit(value))


def filter_date_range(df: DataFrame, date_col: str, start: str | dt.date,
                      end: str | dt.date) -> DataFrame:
    """Rows whose ``date_col`` lies in the inclusive ISO period; NULL dates drop out.

    A plain column predicate, so it reaches the Parquet scan as pushed filters.
    """
    lo = F.lit(start).cast("date")
    hi = F.lit(end).cast("date")
    return df.where((F.col(date_col) >= lo) & (F.col(date_col) <= hi))


def distinct_headers(headers: DataFrame) -> DataFrame:
    """Whole-row de-duplication (NULL equals NULL), then text NULLs filled with ' '.

    The comparison precedes the fill, so a row with NULL text and an otherwise
    equal row holding ' ' both survive.
    """
    return fill_defaults(uppercase_columns(headers).distinct(), text=TEXT_FILL, number=None)


def _shown_date(c: str) -> Column:
    return F.coalesce(date_text(F.col(c)), F.lit(""))


def _shown_text(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(TEXT_FILL))


def project_header(headers: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The displayed header fields, paired as printed on the statement.

    ``DPT`` and ``AGY`` both show the department code, ``EC`` pairs the employment
    code with its effective date and ``PERIOD`` the input start with its end.
    Text NULLs show as ' ', NULL dates as ''.  Columns named in ``keep`` (such
    as a report key) are carried in front.
    """
    h = uppercase_columns(headers)
    return h.select(
        *keep,
        _shown_text("SSN").alias("SSN"),
        _shown_text("TSP_REPORT_NUMBER").alias("TSP_REPORT_NUMBER"),
        _shown_text("PAYROLL_OFFICE_NUMBER").alias("PAYROLL_OFFICE_NUMBER"),
        _shown_text("REQUESTOR").alias("REQUESTOR"),
        _shown_text("PARTICIPANT_NAME").alias("PARTICIPANT_NAME"),
        _shown_text("PART_SSN").alias("PART_SSN"),
        _shown_date("DOB").alias("DOB"),
        _shown_text("PLAN").alias("PLAN"),
        _shown_text("DEPARTMENT_CODE").alias("DPT"),
        _shown_text("DEPARTMENT_CODE").alias("AGY"),
        _shown_text("PAYROLL_OFFICE_NUMBER").alias("PON"),
        _shown_text("PERSONAL_OFFICE_INDICATOR").alias("POI"),
        F.concat(_shown_text("EMPLOYMENT_CODE"), F.lit(" "),
                 _shown_date("EMPLOYMENT_CODE_EFFECTIVE_DATE")).alias("EC"),
        _shown_date("SERVICE_COMPUTATION_DATE").alias("SCD"),
        F.concat(_shown_date("INPUT_START_DATE"), F.lit(" "),
                 _shown_date("INPUT_END_DATE")).alias("PERIOD"),
        _shown_text("AUTO_ENROLLMENT_CODE").alias("AE"),
    )
