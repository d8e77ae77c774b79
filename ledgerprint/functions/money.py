"""Money: exact decimals, rounding half away from zero, lenient text amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"

# A readable amount: optional sign, digits with an optional decimal part, optional exponent.
AMOUNT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Amounts that a cast reads at once.
SHORT_PATTERN = r"^[^eE]{1,40}([eE][+-]?[0-9]{1,2})?$"

# Stands for exponents that no integer holds.
BOUND = 2_000_000_000


def round_money(col: Column) -> Column:
    """Round to 2 places, halves away from zero, as ``decimal(18,2)``.

    Spark rounds decimals HALF_UP, i.e. away from zero for negatives too.
    """
    return F.round(col, 2).cast(MONEY)


def money_sum(col: Column | str) -> Column:
    """Exact sum of a money column, rounded and narrowed back to ``decimal(18,2)``."""
    c = F.col(col) if isinstance(col, str) else col
    return round_money(F.sum(c))


def _shortened(amount: Column) -> Column:
    """A readable amount with no more digits than matter for cents; NULL if it is too large.

    A cast writes out every digit, which takes minutes for a large exponent or a very long text.
    """
    def part(pattern: str) -> Column:
        return F.regexp_extract(amount, pattern, 1)

    fraction, power = part(r"\.([0-9]*)"), part(r"[eE]([+-]?[0-9]+)$")
    digits = F.ltrim(F.regexp_replace(amount, r"[eE].*$|[^0-9]", ""), F.lit("0"))
    beyond = F.when(F.startswith(power, F.lit("-")), -BOUND).when(power == "", 0).otherwise(BOUND)
    # Digits before the decimal point, negative for zeros after it.
    whole = F.length(digits) - F.length(fraction) + F.coalesce(power.try_cast("int"), beyond).cast("long")
    kept = F.left(digits, (whole + 3).cast("int"))
    number = F.concat(F.when(F.startswith(amount, F.lit("-")), "-").otherwise(""), kept, F.lit("e"),
                      (whole - F.length(kept)).cast("string"))
    return F.when((digits == "") | (whole < -2), F.lit("0")).when(whole <= 16, number)


def parse_amount(text: Column) -> Column:
    """Read an amount text as an exact number rounded to cents.

    NULL if it is unreadable or has more digits than ``decimal(18,2)`` holds.
    """
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    # Inside a lambda, so that the rare case adds no code to every plan.
    shortened = F.get(F.transform(F.array(trimmed), _shortened), F.lit(0))
    return F.when(trimmed.rlike(AMOUNT_PATTERN), F.when(trimmed.rlike(SHORT_PATTERN), trimmed).otherwise(shortened).try_cast(MONEY))


def lenient_number(text: Column) -> Column:
    """Like :func:`parse_amount`, but unreadable, empty or missing amounts count as 0."""
    return F.coalesce(parse_amount(text), F.lit(0).cast(MONEY))


def money_text(amount: Column) -> Column:
    """Plain text with exactly two decimals and a leading '-' when negative."""
    return amount.cast(MONEY).cast("string")
