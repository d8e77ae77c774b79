"""Telling a text's language from the rank order of its most frequent letter n-grams.

A language's profile lists its most frequent n-grams of one to three letters, counted over
all texts known to be in it.  A text is compared with each profile by how far its own
n-grams are out of place there.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerprint.llm.text import with_columns
from ledgerprint.session import ship_package

#: N-grams of a profile, and those of a text that are compared.
RANKS = 400
UNKNOWN = "und"
#: Texts whose n-grams a training task counts at a time.
SLICE = 1024


def letters(text: Column) -> Column:
    """The text in lower case, each run of other characters than letters as one space; it also begins and ends with one."""
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"\P{L}+", " ")), F.lit(" "))


def ngrams(text: str) -> np.ndarray:
    """The text's n-grams of one to three characters, each as one integer; none are spaces alone."""
    c = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
    pairs = c[:-1] | c[1:] << 21
    return np.concatenate([c[c != 32], pairs, pairs[:-1] | c[2:] << 42])


def most_frequent(grams: np.ndarray) -> np.ndarray:
    """The RANKS most frequent n-grams, in that order; ties go to the smaller integer."""
    found, counts = np.unique(grams, return_counts=True)
    return found[np.argsort(-counts, kind="stable")[:RANKS]]


class Profiles(NamedTuple):
    """The languages, all n-grams of their profiles in order, and each one's rank by language."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray

    def nearest(self, text: str) -> tuple[str, float]:
        """The language with the least out-of-place distance, and 1 less its share of the largest distance."""
        if not text.strip() or not self.languages:
            return UNKNOWN, 0.0
        own = most_frequent(ngrams(text))
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        ranks = np.where(self.grams[at] == own, self.ranks[:, at], 2 * RANKS)
        apart = np.minimum(np.abs(ranks - np.arange(len(own))), RANKS).sum(axis=1)
        best = int(np.argmin(apart))
        return self.languages[best], float(1 - apart[best] / (RANKS * len(own)))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE):
            part = batch.slice(at, SLICE).to_pandas()
            for language, texts in part.groupby("language")["letters"]:
                grams, counts = np.unique(np.concatenate([ngrams(t) for t in texts]), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(grams), pa.string()), pa.array(grams), pa.array(counts)],
                    ["language", "gram", "n"])


def learn(docs: DataFrame, text: str = "text", lang: str = "lang") -> Profiles:
    """The profile of every language in column ``lang``, from all texts; rows without a language don't count."""
    ship_package(docs.sparkSession)
    known = docs.where(F.col(lang).isNotNull()).select(F.col(lang).alias("language"), letters(F.col(text)).alias("letters"))
    order = Window.partitionBy("language").orderBy(F.desc("n"), "gram")
    rows = (known.mapInArrow(_count, "language string, gram long, n long").groupBy("language", "gram")
            .agg(F.sum("n").alias("n")).withColumn("place", F.row_number().over(order))
            .where(F.col("place") <= RANKS).select("language", "gram", (F.col("place") - 1).alias("rank")).collect())
    languages = sorted({r.language for r in rows})
    grams = np.unique(np.array([r.gram for r in rows], np.int64))
    ranks = np.full((len(languages), len(grams)), 2 * RANKS)
    row = {name: i for i, name in enumerate(languages)}
    for r in rows:
        ranks[row[r.language], np.searchsorted(grams, r.gram)] = r.rank
    return Profiles(languages, grams, ranks)


def identify(docs: DataFrame, profiles: Profiles, text: str = "text") -> DataFrame:
    """``docs`` with lang_pred and score (0 to 1, higher: nearer to the profile), last.

    A null text or one without letters gets ``und`` and 0.  Columns of these names are replaced.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(profiles)
    ready = with_columns(docs, {"lang_pred": letters(F.col(text)), "score": F.lit(0.0)})

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.nearest(t) for t in batch.column(batch.num_columns - 2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-2], pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                batch.schema.names)

    return ready.mapInArrow(nearest, ready.schema)
