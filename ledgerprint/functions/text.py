"""Text columns: labels, escaping, object URIs, trigger records and event bodies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel fund written on activity subtotal rows, and the printed labels.
SUBTOTAL_FUND = "ZZ"
SUBTOTAL_LABEL = "*****"
GRAND_TOTAL_LABEL = "******"

LINE_BREAK = r"\r\n|\r|\n"

# File-arrival event envelope: only the fields the intake reads.
EVENT_SCHEMA = (
    "event struct<source: string, `detail-type`: string, "
    "detail: struct<requestParameters: struct<bucketName: string, key: string>>>"
)


def fund_label(line_type: Column, fund: Column, is_group_start: Column) -> Column:
    """Printed fund of a statement line, decided by its type, never by the fund's value."""
    return (
        F.when(line_type == "subtotal",
               F.when(is_group_start, F.lit("")).otherwise(F.lit(SUBTOTAL_LABEL)))
        .when(line_type == "grand_total", F.lit(GRAND_TOTAL_LABEL))
        .otherwise(fund)
    )


def escape_html(text: Column) -> Column:
    """HTML-escape ``& < > " '``; NULL becomes ''."""
    out = F.coalesce(text.cast("string"), F.lit(""))
    for raw, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"),
                        ('"', "&quot;"), ("'", "&#39;")):
        out = F.replace(out, F.lit(raw), F.lit(entity))
    return out


def path_key(key: Column) -> Column:
    """A participant key made safe for a file name: blanks and '/' become '_'."""
    return F.regexp_replace(key, r"[ /]", "_")


def report_path(key: Column, year: Column, month: Column, day: Column,
                request_id: Column, ext: str) -> Column:
    """``year=Y/month=M/day=D/Report_<key>_<request>.<ext>``; NULL when the key is NULL."""
    return F.when(
        key.isNotNull(),
        F.concat(F.lit("year="), year, F.lit("/month="), month, F.lit("/day="), day,
                 F.lit("/Report_"), path_key(key), F.lit("_"), request_id.cast("string"),
                 F.lit("." + ext)),
    )


def split_lines(text: Column) -> tuple[Column, Column]:
    """(lines, line_count) of a text split at LF, CRLF or CR.

    A final line break adds no empty line and an empty text has no lines.
    """
    parts = F.split(text, LINE_BREAK, -1)
    ends_with_break = text.rlike(r"[\r\n]$")
    count = (F.when(text == "", F.lit(0))
             .when(ends_with_break, F.size(parts) - 1)
             .otherwise(F.size(parts)))
    return parts, count.cast("int")


def split_object_uri(uri: Column) -> Column:
    """Struct of BUCKET, OBJECT_KEY, KEY_PREFIX and FILE_NAME of ``s3://bucket/key``."""
    bucket = F.regexp_extract(uri, r"^s3://([^/]*)", 1)
    key = F.regexp_extract(uri, r"^s3://[^/]*/(.*)$", 1)
    return F.struct(
        bucket.alias("BUCKET"),
        key.alias("OBJECT_KEY"),
        F.substring_index(key, "/", 1).alias("KEY_PREFIX"),
        F.substring_index(uri, "/", -1).alias("FILE_NAME"),
    )


def first_delimited_field(record: Column) -> Column:
    """First '|'-delimited field of a record, with '"' quoting.

    A field opening with '"' runs to the matching quote ('""' is one quote) and
    '|' inside the quotes does not split; text after the closing quote joins the
    field.  The pattern is written as an unrolled loop so long records do not
    recurse in the regex engine.
    """
    quoted_body = F.regexp_extract(record, r'^"([^"]*+(?:""[^"]*+)*+)', 1)
    after_quote = F.regexp_extract(record, r'^"[^"]*+(?:""[^"]*+)*+"?([^|]*)', 1)
    quoted = F.concat(F.replace(quoted_body, F.lit('""'), F.lit('"')), after_quote)
    plain = F.regexp_extract(record, r"^([^|]*)", 1)
    return F.when(record.startswith('"'), quoted).otherwise(plain)


def split_trigger_record(record: Column) -> Column:
    """Fields of a trigger record: its first delimited field split at every comma.

    NULL when there is no record, ``[]`` for an empty record; values untrimmed.
    """
    return (F.when(record.isNull(), F.lit(None).cast("array<string>"))
            .when(record == "", F.array().cast("array<string>"))
            .otherwise(F.split(first_delimited_field(record), ",", -1)))


def extract_event(body: Column) -> Column:
    """Struct of SOURCE, BUCKET, OBJECT_KEY and URI from an event body; NULLs if malformed."""
    parsed = F.from_json(body, EVENT_SCHEMA)
    source = parsed["event"]["source"]
    bucket = parsed["event"]["detail"]["requestParameters"]["bucketName"]
    key = parsed["event"]["detail"]["requestParameters"]["key"]
    return F.struct(
        source.alias("SOURCE"),
        bucket.alias("BUCKET"),
        key.alias("OBJECT_KEY"),
        F.concat(F.lit("s3://"), bucket, F.lit("/"), key).alias("URI"),
        parsed["event"].isNotNull().alias("HAS_EVENT"),
    )
