"""Short fingerprints of texts whose agreement estimates how alike the texts are.

One-permutation MinHash: every five-word shingle is hashed once; the hash's high
bits name one of 256 bins and each bin keeps its smallest hash.  A bin without a
shingle borrows the value of a filled one, found by a probing order that depends on
the bin alone (optimal densification), so alike texts borrow alike.  Only the lowest
four bits of each bin are stored, sixteen bins to a long; the likeness of two
fingerprints corrects for the bins that agree by chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerprint.llm.text import bind, shingle_hashes, with_columns, words

SHINGLE_WORDS = 5
BINS = 256
BITS = 4
PROBES = 12
_VALUE_BITS = 56
_NO_HASH = (1 << _VALUE_BITS) - 1
_LANES = 0x1111111111111111


def _bin(value: Column) -> Column:
    return F.shiftright(value, _VALUE_BITS)


def _bin_minima(hashes: Column) -> Column:
    """For each bin in order its smallest hash, or null.

    One marker per bin, larger than any hash in it, is sorted in with the hashes; the
    first value of each bin is then its minimum, or the marker where the bin is empty.
    """
    markers = F.array(*[F.lit((b << _VALUE_BITS) | _NO_HASH) for b in range(-BINS // 2, BINS // 2)])
    return bind(F.sort_array(F.concat(hashes, markers)), lambda s: F.transform(
        F.filter(s, lambda x, i: (i == 0) | (_bin(x) != _bin(F.get(s, i - 1)))),
        lambda x: F.when(x.bitwiseAND(F.lit(_NO_HASH)) != _NO_HASH, x)))


def _densified(minima: Column) -> Column:
    """The minima with each empty bin filled from the first filled bin that its probing meets.

    Most fillings take a few probes.  If all probes hit empty bins, the filled bin that
    ranks first in a bin-specific order gives the value.
    """
    def probe(b: Column, attempt: int) -> Column:
        return F.get(minima, F.pmod(F.hash(b, F.lit(attempt)), F.lit(BINS)))

    def ranked(b: Column) -> Column:
        filled = F.filter(minima, lambda x: x.isNotNull())
        return F.array_min(F.transform(filled, lambda x: F.struct(
            F.xxhash64(b, _bin(x)).alias("rank"), x.alias("x"))))["x"]

    return F.transform(minima, lambda x, b: F.coalesce(
        x, *[probe(b, attempt) for attempt in range(PROBES)], ranked(b)))


def fingerprint(text: Column) -> Column:
    """The text's packed fingerprint, sixteen longs; null for a null text or one without words.

    A text of fewer than five words counts as one shingle.  Equal texts have equal
    fingerprints.
    """
    def packed(values: Column) -> Column:
        per_long = 64 // BITS
        return F.transform(F.sequence(F.lit(0), F.lit(BINS // per_long - 1)), lambda g: F.aggregate(
            F.slice(values, g * per_long + 1, F.lit(per_long)), F.lit(0).cast("long"),
            lambda bits, x: F.shiftleft(bits, BITS).bitwiseOR(x.bitwiseAND(F.lit((1 << BITS) - 1)))))

    hashes = shingle_hashes(words(text), SHINGLE_WORDS)
    return bind(hashes, lambda h: F.when(F.size(h) > 0, bind(
        _bin_minima(h), lambda m: bind(_densified(m), packed))))


def as_hex(packed: Column) -> Column:
    """A fingerprint as hexadecimal digits, one for each bin; empty for a text without words."""
    return F.coalesce(F.array_join(F.transform(packed, lambda x: F.lpad(F.hex(x), 16, "0")), ""), F.lit(""))


def likeness(left: Column, right: Column) -> Column:
    """Estimated share of shingles in common, 0 to 1.

    Two texts without words are alike (1); one of them is unlike any other text (0).
    """
    def unequal_bins(a: Column, b: Column) -> Column:
        x = a.bitwiseXOR(b)
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        return F.bit_count(x.bitwiseAND(F.lit(_LANES)))

    unequal = F.aggregate(F.zip_with(left, right, unequal_bins), F.lit(0), lambda n, x: n + x)
    chance = 1 / (1 << BITS)
    agreeing = 1 - unequal / F.lit(BINS)
    return (F.when(left.isNull() & right.isNull(), F.lit(1.0))
            .when(left.isNull() | right.isNull(), F.lit(0.0))
            .otherwise(F.greatest(F.lit(0.0), (agreeing - chance) / (1 - chance))))


def add_fingerprints(docs: DataFrame, text: str = "text", to: str = "fingerprint") -> DataFrame:
    """``docs`` with the packed fingerprint of each text; a column named ``to`` is replaced."""
    return with_columns(docs, {to: fingerprint(F.col(text))})
