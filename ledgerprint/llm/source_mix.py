"""Mixing the sources of a corpus to target weights, by weighted fair queueing.

A source's documents queue in a random order, as often as they may be repeated.  Each copy
has a virtual finish time: the words of its source up to its end, divided by the source's
target.  The mix is all copies in the order of these times, cut where its words are used up.
So at every point of the mix the sources have their shares.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerprint.tables import materialize

#: Weights of the sources in the order of their names; they repeat.
WEIGHTS = (5, 2, 1)
#: Words of the mix for each word of the corpus.
SHARE = Fraction(3, 2)
#: How often a document can be in the mix.
REPEATS = 2
WORD = r"[^\x20\x09-\x0D]+"
#: Parts in which a source's queue is added up, and spans of the time until all targets are met;
#: powers of two.  Each part and each span is ordered in one task.
PARTS, SPANS = 1 << 10, 1 << 14


def targets(sizes: dict[str | None, int], weights: Sequence[int] = WEIGHTS, share: Fraction = SHARE,
            repeats: int = REPEATS) -> dict[str | None, Fraction]:
    """The words wanted of each source.

    The sources, by name with null last, get ``weights`` in turn and share the mix by them.  None
    gets more than ``repeats`` times its size; what is over goes to the others by weight.
    """
    weight = {name: weights[i % len(weights)] for i, name in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    left, open_weight = share * sum(sizes.values()), sum(weight.values())
    found = {}
    # Sources that fill up first come first, so one pass settles who is cut back.
    for name in sorted(sizes, key=lambda s: (Fraction(sizes[s], weight[s]), s is None, s or "")):
        found[name] = min(Fraction(repeats * sizes[name]), left * weight[name] / open_weight)
        left -= found[name]
        open_weight -= weight[name]
    return found


def _last_time(copies: DataFrame, words: Fraction) -> float:
    """The latest finish time at which all copies finished by then have at most ``words`` words.

    The copies are added up by ranges of time, and only the range in which the words run out is
    looked at closely.  That happens soon after time 1, when every source is within a document
    of its target; all that finish after time 2 are therefore one range.
    """
    copies = copies.withColumn("span", F.least(F.floor(F.col("finish") * SPANS), F.lit(2 * SPANS)))
    spans = copies.groupBy("span").agg(F.sum("size").alias("words"))
    total = F.sum("words").over(Window.orderBy("span"))
    over = spans.select("span", "words", total.alias("total")).where(F.col("total") > int(words)).orderBy("span").first()
    if over is None:
        return math.inf
    inside = copies.where(F.col("span") == over.span).select("finish", F.sum("size").over(Window.orderBy("finish")).alias("words"))
    last = inside.where(F.col("words") <= int(words) - (over.total - over.words)).agg(F.max("finish")).first()[0]
    return math.nextafter(over.span / SPANS, 0) if last is None else last


def mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", weights: Sequence[int] = WEIGHTS,
        share: Fraction = SHARE, repeats: int = REPEATS, seed: int = 1) -> DataFrame:
    """What the mix takes of every row of ``docs``.

    Columns: the key, source, size (words; a null text has none), source_size, target (words
    wanted of the source, see :func:`targets`), finish (when each copy that is taken finishes) and
    taken (size times those copies).  Documents are taken whole, so a source misses its target by
    about a document at most.  A null source is a source; null and repeated keys are kept apart.
    The order depends on ``seed``, keys and texts alone.  The list of sources must fit on the driver.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")
    chance = F.xxhash64(F.lit(seed), F.col(key), F.col(text))
    rows = materialize(docs.select(
        F.col(key).alias("id"), F.col(source).alias("source"), size.alias("size"), chance.alias("chance"),
        F.shiftrightunsigned(chance, 64 - int(math.log2(PARTS))).alias("part")), "sizes")
    parts = materialize(rows.groupBy("source", "part").agg(F.sum("size").alias("words")), "queue-parts")
    sizes = {r.source: r.words for r in parts.groupBy("source").agg(F.sum("words").alias("words")).collect()}
    wanted = targets(sizes, weights, share, repeats)
    sources = spark.createDataFrame([(i, name, sizes[name], float(wanted[name])) for i, name in enumerate(sizes)],
                                    "queue int, source string, source_size long, target double")

    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select(F.col("source").alias("of"), F.col("part").alias("at"),
                          F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    here = Window.partitionBy("source", "part").orderBy("chance", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    queued = rows.withColumn("queued", F.sum("size").over(here)).join(
        before, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("at"))).drop("of", "at")
    named = sources.withColumnRenamed("source", "of")
    times = F.transform(F.sequence(F.lit(0), F.lit(repeats - 1)), lambda copy: (
        copy * F.col("source_size") + F.col("before") + F.col("queued")) / F.col("target"))
    timed = materialize(queued.join(named, F.col("source").eqNullSafe(F.col("of"))).select(
        "id", "source", "size", "source_size", "target",
        F.when(F.col("target") > 0, times).otherwise(F.array().cast("array<double>")).alias("finish")), "queues")

    end = _last_time(timed.where("size > 0").select("size", F.explode("finish").alias("finish")), share * sum(sizes.values()))
    taken = F.filter("finish", lambda time: time <= end)
    return timed.select(F.col("id").alias(key), "source", "size", "source_size", "target", taken.alias("finish"),
                        (F.col("size") * F.size(taken)).alias("taken"))


def in_order(docs: DataFrame, mixed: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents of a mix as training reads them: a row for each copy taken, by finish time, with all columns of ``docs``.

    Keys must be unique.
    """
    copies = mixed.select(F.col(key).alias("__key"), F.explode("finish").alias("__finish"))
    return docs.join(copies, F.col(key) == F.col("__key")).orderBy("__finish", "__key").select(*[F.col(f"`{c}`") for c in docs.columns])
