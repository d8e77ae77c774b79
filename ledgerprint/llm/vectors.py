"""Embedding vectors as exact integers, and the sums by which groups of them move.

Sums and means of integers don't depend on the order in which tasks deliver them, so a
repeated run, or one with other partitions, gives the same centres to the last digit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerprint.session import ship_package
from ledgerprint.tables import materialize


def usable(vector: str, length: int) -> Column:
    """Whether the vector has ``length`` components, none of them null, infinite or not a number."""
    wide = F.col(vector).cast("array<double>")
    return (F.size(wide) == length) & F.forall(wide, lambda x: F.abs(x) < float("inf"))


def integer_vectors(rows: DataFrame, kept: list[str], vector: str, length: int, scale: int, largest: int,
                    change: Callable[[np.ndarray], np.ndarray] = lambda v: v) -> DataFrame:
    """The ``kept`` columns of the usable rows and, as ``packed``, floor(scale * component) of their vectors.

    Results beyond ``largest`` either way are cut to it.  ``change`` is applied to the matrix of
    a batch.  ``packed`` holds 32-bit integers.  The table is written, since each round reads it again.
    """
    ship_package(rows.sparkSession)
    ready = rows.where(usable(vector, length)).select(*kept, F.col(vector).cast("array<double>").alias("packed"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            real = batch.column(batch.num_columns - 1).flatten().to_numpy().reshape(-1, length)
            whole = change(np.clip(np.floor(scale * real), -largest, largest).astype(np.int64)).astype("<i4")
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([v.tobytes() for v in whole], pa.binary())], batch.schema.names)

    schema = ready.select(*kept, F.lit(b"").alias("packed")).schema
    return materialize(ready.mapInArrow(pack, schema), "vectors")


def matrix(packed: pa.Array | list[bytes]) -> np.ndarray:
    """The rows' integers, one row of the matrix for each."""
    rows = packed if isinstance(packed, list) else packed.to_pylist()
    return np.frombuffer(b"".join(rows), "<i4").reshape(len(rows), -1).astype(np.int64) if rows else np.empty((0, 0), np.int64)


def group_sums(vectors: DataFrame, groups: int, width: int,
               assign: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """How many members each group has, and the sums of their components.

    ``assign`` turns a matrix of packed vectors into members (``width`` integers each) and their
    group numbers.  Every task adds up its own members first, so what moves is one row per task and group.
    """
    names = ["part_of", "n", *[f"s{i}" for i in range(width)]]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((groups, width), np.int64), np.zeros(groups, np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            members, group = assign(matrix(batch.column(0)))
            order = np.argsort(group, kind="stable")
            found, first = np.unique(group[order], return_index=True)
            sums[found] += np.add.reduceat(members[order], first)
            counts += np.bincount(group, minlength=groups)
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some]), *map(pa.array, sums[some].T)], names)

    partial = vectors.select("packed").mapInArrow(add_up, ", ".join(f"{name} long" for name in names))
    counts, sums = np.zeros(groups, np.int64), np.zeros((groups, width), np.int64)
    for row in partial.groupBy("part_of").agg(*[F.sum(name).alias(name) for name in names[1:]]).collect():
        counts[row[0]], sums[row[0]] = row[1], row[2:]
    return counts, sums


def moved(centres: np.ndarray, counts: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Each centre as the floor of its members' mean; one without members stays."""
    return np.where(counts[:, None] > 0, sums // np.maximum(counts, 1)[:, None], centres)
