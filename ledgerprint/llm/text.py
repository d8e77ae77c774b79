"""Text expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Runs of space, tab, line feed, vertical tab, form feed and carriage return.
GAPS = r"[\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """The text's words in order, split at ASCII white space; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAPS), "")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z alone; ``lower`` does the same, faster, where a text is all ASCII."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, LOWER))


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def shingle_hashes(tokens: Column, width: int) -> Column:
    """A 64-bit hash of every ``width`` neighbouring words, in order.

    Fewer words than that give one hash of the whole sequence, no words give none.
    """
    def hashes(w: Column) -> Column:
        parts = [F.get(w, F.lit(k)) for k in range(width)]
        last = F.size(w) - width
        return (F.when(F.size(w) == 0, F.array().cast("array<bigint>"))
                .when(last < 0, F.array(F.xxhash64(F.size(w), *parts)))
                .otherwise(F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(
                    *[F.get(w, i + k) for k in range(width)]))))

    return bind(tokens, hashes)


def with_columns(docs: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``docs`` with ``columns`` added last; they replace columns of the same name (in any case)."""
    taken = {name.lower() for name in columns}
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in taken]
    return docs.select(*kept, *[value.alias(name) for name, value in columns.items()])
