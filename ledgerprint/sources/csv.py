"""Header-line CSV extracts read as all-text columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"


def read_text_csv(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Every CSV data line under ``path`` as text columns named by the header.

    Quoted fields may hold the delimiter, doubled quotes or line breaks;
    values keep their blanks and case; null and empty fields both read as ''.
    A byte-order mark before the first column name is dropped.  Column types
    are never inferred, so a value reads back exactly as written.
    """
    raw = (spark.read.option("header", "true").option("inferSchema", "false")
           .option("multiLine", "true").option("quote", '"').option("escape", '"')
           .option("encoding", encoding).option("mode", "PERMISSIVE")
           .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
           .csv(path))
    return raw.select(*[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(c.lstrip(BYTE_ORDER_MARK))
                        for c in raw.columns])
