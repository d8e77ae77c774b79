"""Clusters of embedding vectors around centroids, found coefficient by coefficient.

Vectors and centroids go through an integer Walsh-Hadamard transform, which keeps distances
up to a constant factor.  Squared differences of coefficients are added up from coarse to
fine.  The centroid that leads after the first few gives a bound; whichever exceeds it is
out, and only the others are followed through all 64 coefficients.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerprint.llm.vectors import group_sums, integer_vectors, matrix, moved
from ledgerprint.tables import materialize

LENGTH = 64
#: What components are multiplied by before they are cut to integers.
SCALE = 256
#: Integers are cut to this size, that of a component of 8192, so that all sums stay exact.
LARGEST = 1 << 21
#: Numbers of coefficients after which centroids are ruled out.
STEPS = (8, 16, 32, 64)
#: Vectors compared at a time.
SLICE = 1024


def _walsh() -> np.ndarray:
    """The Hadamard matrix of LENGTH rows, those with few changes of sign first."""
    rows = np.ones((1, 1))
    while len(rows) < LENGTH:
        rows = np.block([[rows, rows], [rows, -rows]])
    return rows[np.argsort((np.diff(rows, axis=1) != 0).sum(axis=1))]


WALSH = _walsh()


def coefficients(vectors: np.ndarray) -> np.ndarray:
    """The transform of each row; all numbers stay below 2^53, so it is exact."""
    return (vectors @ WALSH.T).astype(np.int64)


def components(transformed: np.ndarray) -> np.ndarray:
    """The integer vectors that :func:`coefficients` came from, or the sums of several."""
    return sum(transformed[:, i:i + 1] * WALSH[i].astype(np.int64) for i in range(LENGTH)) // LENGTH


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid; ties go to the smaller number.

    Both arguments are transformed.
    """
    found, distances = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for at in range(0, len(vectors), SLICE):
        v = vectors[at:at + SLICE]
        apart = np.square(v[:, None, :STEPS[0]] - centroids[None, :, :STEPS[0]]).sum(axis=2)
        bound = np.square(v - centroids[apart.argmin(axis=1)]).sum(axis=1)
        row, number = np.nonzero(apart <= bound[:, None])
        apart = apart[row, number]
        for start, end in zip(STEPS, STEPS[1:]):
            apart = apart + np.square(v[row, start:end] - centroids[number, start:end]).sum(axis=1)
            left = apart <= bound[row]
            row, number, apart = row[left], number[left], apart[left]
        order = np.lexsort((number, apart, row))
        best = order[np.flatnonzero(np.diff(row[order], prepend=-1))]
        found.append(number[best])
        distances.append(apart[best] // LENGTH)
    return np.concatenate(found), np.concatenate(distances)


class Clusters(NamedTuple):
    """``members``: the key, cluster and squared distance of every vector; ``centroids``: their components."""

    members: DataFrame
    centroids: np.ndarray


def cluster(rows: DataFrame, count: int = 40, rounds: int = 5, seed: int = 2, key: str = "vec_id",
            vector: str = "embedding") -> Clusters:
    """Assign every usable vector of 64 components to one of ``count`` centroids.

    Components become floor(256 * x).  The first centroids are the vectors whose keys have the
    smallest hashes with ``seed``, equal keys by their vectors; fewer vectors give fewer
    centroids.  In each round every centroid moves to the floor of its members' mean; one
    without members stays.  A vector that is null, has another length or holds a null or
    non-finite component has no row in the result; repeated rows have one each, and a null key
    stays null.
    """
    spark = rows.sparkSession
    packed = integer_vectors(rows, [key], vector, LENGTH, SCALE, LARGEST, coefficients)
    chance = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")).cast("binary"), 256)
    first = packed.orderBy(chance.asc_nulls_last(), "packed").limit(count).collect()
    centroids = components(matrix([bytes(r.packed) for r in first])) if first else np.empty((0, LENGTH), np.int64)
    for _ in range(rounds if first else 0):
        now = coefficients(centroids)
        counts, sums = group_sums(packed, len(centroids), LENGTH, lambda v: (v, nearest(v, now)[0]))
        centroids = moved(centroids, counts, components(sums))
    last = coefficients(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found, distances = nearest(matrix(batch.column(1)), last)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.astype(np.int32)), pa.array(distances)],
                                                 [key, "cluster", "distance"])

    schema = packed.select(key, F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).schema
    return Clusters(materialize(packed.mapInArrow(assign, schema), "clusters"), centroids)
