"""Choosing documents by simple rules and by likeness to trusted text.

A document's words and word pairs are hashed to a fixed number of buckets.  Two
multinomials over the buckets, one of trusted documents and one of the whole
corpus, give each bucket a log-likelihood ratio; a document's score is the mean
ratio of its n-grams, so length alone moves no document over the threshold.
Everything runs as Spark expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerprint.llm.text import bind, shingle_hashes, with_columns, words

SYMBOLS = r"[#*$%&|<>]"
HAS_WORD = r"[^\x20\x09-\x0D]"
WINDOW = 5
BUCKETS = 1 << 14
MIN_SCORE = -0.1


def repeated_words(tokens: Column) -> Column:
    """Words that lie in a five-word window found twice or more in the text."""
    def starts(grams: Column) -> Column:
        """Positions of the windows that occur more than once, ascending."""
        placed = F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))
        return bind(placed, lambda s: F.sort_array(F.transform(
            F.filter(s, lambda x, i: x["g"].eqNullSafe(F.get(s, i - 1)["g"])
                     | x["g"].eqNullSafe(F.get(s, i + 1)["g"])),
            lambda x: x["i"])))

    def covered(positions: Column) -> Column:
        """Words under the windows, where overlapping windows count once."""
        return F.aggregate(
            positions, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda seen, p: F.struct((seen["n"] + p + WINDOW - F.greatest(p, seen["end"])).alias("n"),
                                     (p + WINDOW).alias("end")))["n"]

    return F.when(F.size(tokens) <= WINDOW, F.lit(0)).otherwise(bind(
        shingle_hashes(tokens, WINDOW),
        lambda g: F.when(F.size(F.array_distinct(g)) == F.size(g), F.lit(0)).otherwise(
            covered(starts(g)))))


def base_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with word, symbol and repetition counts and the verdict of the base rules.

    Adds n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines with
    a word, equal to an earlier line), n_repeat_words and base_failed: fewer than ten
    words, or over a fifth of them in repeated five-word windows.  A null text counts
    as empty, and so fails.  Columns of these names in ``docs`` are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(HAS_WORD))
    of_words = bind(words(F.col(text)), lambda w: F.struct(
        F.size(w).alias("n"), F.char_length(F.array_join(w, "")).alias("chars"),
        repeated_words(w).alias("repeated")))
    counted = with_columns(with_columns(docs, {"__counts": of_words}), {
        "n_words": F.col("__counts.n").cast("long"),
        "word_chars": F.col("__counts.chars").cast("long"),
        "n_symbols": (F.size(F.split(body, SYMBOLS)) - 1).cast("long"),
        "n_dup_lines": bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": F.col("__counts.repeated").cast("long"),
    }).drop("__counts")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return with_columns(counted, {"base_failed": failed})


def bucket_of(*gram: Column, buckets: int) -> Column:
    """The bucket of an n-gram, given by its words."""
    return F.pmod(F.xxhash64(*gram), F.lit(buckets))


def ngram_buckets(tokens: Column, buckets: int = BUCKETS) -> Column:
    """The bucket of each word and of each pair of neighbouring words."""
    return bind(tokens, lambda t: F.concat(
        F.transform(t, lambda w: bucket_of(w, buckets=buckets)),
        F.transform(F.slice(t, 2, F.greatest(F.size(t) - 1, F.lit(0))),
                    lambda w, i: bucket_of(F.get(t, i), w, buckets=buckets))))


def bucket_ratios(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text",
                  buckets: int = BUCKETS, max_trusted: int = 20_000) -> list[float]:
    """The log-likelihood ratio, trusted against all documents, of every bucket.

    The corpus side counts every n-gram of every document.  The trusted side takes
    the documents named in ``trusted``, at most ``max_trusted`` of them, chosen by a
    hash of the key; that bound lets their keys be broadcast.  Trusted counts are
    smoothed by the corpus distribution with the weight of ``buckets`` n-grams, so a
    bucket without evidence has a ratio near 0.  Without trusted documents or without
    any word, every ratio is 0.

    Words become rows before they are hashed, since Spark compiles an expression over
    columns but interprets one inside a lambda.
    """
    chosen = (trusted.select(F.col(key).alias("__key")).where("__key is not null").distinct()
              .orderBy(F.xxhash64("__key"), "__key").limit(max_trusted).withColumn("__trusted", F.lit(1)))
    counts = (
        docs.select(F.col(key).alias("__key"), words(F.col(text)).alias("__words"))
        .join(F.broadcast(chosen), "__key", "left")
        .select("__trusted", F.explode(F.arrays_zip(
            F.col("__words").alias("word"), F.slice("__words", 2, F.size("__words")).alias("next"))).alias("pair"))
        .select("__trusted", F.explode(F.array(
            bucket_of(F.col("pair.word"), buckets=buckets),
            F.when(F.col("pair.next").isNotNull(), bucket_of(F.col("pair.word"), F.col("pair.next"), buckets=buckets)),
        )).alias("bucket")).where("bucket is not null")
        .groupBy("bucket").agg(F.count("*").alias("n"), F.count("__trusted").alias("trusted"))
        .collect())
    corpus = sum(r["n"] for r in counts)
    total = sum(r["trusted"] for r in counts)
    ratios = [0.0] * buckets
    for r in counts if total else ():
        usual = r["n"] / corpus
        ratios[r["bucket"]] = math.log((r["trusted"] + buckets * usual) / (total + buckets) / usual)
    return ratios


def likeness(tokens: Column, ratios: list[float]) -> Column:
    """The mean ratio of a document's n-grams; 0 without words."""
    table = F.split(F.lit(" ".join(f"{x:.6f}" for x in ratios)), " ").cast("array<double>")
    grams = ngram_buckets(tokens, len(ratios))
    return bind(grams, lambda g: F.when(F.size(g) == 0, F.lit(0.0)).otherwise(
        F.aggregate(g, F.lit(0.0), lambda total, b: total + F.get(table, b.cast("int"))) / F.size(g)))


def select_documents(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text",
                     min_score: float = MIN_SCORE) -> DataFrame:
    """``docs`` with the base statistics, a likeness score and the column kept.

    A document is kept if it passes the base rules and its score, rounded to six
    places, is at least ``min_score``.  Every row of ``docs`` comes back, repeated rows
    and null keys included.
    """
    ratios = bucket_ratios(docs, trusted, key, text)
    scored = with_columns(base_statistics(docs, text), {
        "score": F.round(likeness(words(F.col(text)), ratios), 6)})
    return with_columns(scored, {"kept": ~F.col("base_failed") & (F.col("score") >= min_score)})
