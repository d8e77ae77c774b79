"""Vectors compressed to one byte for each of eight parts, by codebooks of sixteen entries.

Which entries can be nearest to a part is worked out once for each coarse grid cell that a
part falls into, and kept.  An entry is left out if another one is nearer at every point of
the cell.  Only the entries that remain are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerprint.llm.superminhash import mixed
from ledgerprint.llm.vectors import group_sums, integer_vectors, matrix, moved
from ledgerprint.tables import materialize

LENGTH, PARTS, ENTRIES = 64, 8, 16
WIDTH = LENGTH // PARTS
#: What components are multiplied by before they are cut to integers.
SCALE = 4096
#: Integers are cut to this size, that of a component of 8192, so that all sums stay exact.
LARGEST = 1 << 25
#: A cell's side is two to this power, in integers.
CELL_BITS = 10
#: Cells that a task remembers at most; beyond that it starts anew.
MEMO_CELLS = 1 << 16
#: Vectors compared at a time.
SLICE = 1024


class Cells:
    """The entries that can be nearest in each grid cell met so far, for the codebooks of all parts.

    It is sent to tasks empty, and each task fills its own.
    """

    def __init__(self, codebooks: np.ndarray):
        self.codebooks = codebooks
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.empty(0, np.uint64)
        self.cells = np.empty((0, WIDTH + 1), np.int64)
        self.possible = np.empty((0, self.codebooks.shape[1]), bool)

    def _undominated(self, cells: np.ndarray) -> np.ndarray:
        """For each cell (part, then coordinates), the entries that no other one beats everywhere in it.

        The difference of two squared distances is linear in the point, so its largest value over
        the cell lies in a corner, found for each coordinate on its own.
        """
        entries = self.codebooks[cells[:, 0]]
        low = cells[:, 1:] << CELL_BITS
        high = low + (1 << CELL_BITS) - 1
        sizes = np.square(entries).sum(axis=2)
        beaten = np.zeros(sizes.shape, bool)
        for rival in range(entries.shape[1]):
            step = 2 * (entries - entries[:, rival:rival + 1])
            worst = sizes[:, rival:rival + 1] - sizes + np.maximum(low[:, None] * step, high[:, None] * step).sum(axis=2)
            beaten |= worst < 0
        return ~beaten

    def look_up(self, parts: np.ndarray) -> np.ndarray:
        """The possible entries of each part; ``parts`` has the parts of one vector after the other."""
        number = np.tile(np.arange(PARTS), len(parts) // PARTS)
        cells = np.column_stack([number, parts >> CELL_BITS])
        hashes = np.zeros(len(cells), np.uint64)
        for column in cells.T:
            hashes = mixed(hashes * np.uint64(31) + column.astype(np.uint64))
        distinct, first, of = np.unique(hashes, return_index=True, return_inverse=True)
        new = ~np.isin(distinct, self.hashes, assume_unique=True)
        if len(self.hashes) + new.sum() > MEMO_CELLS:
            self._forget()
            new[:] = True
        at = np.searchsorted(self.hashes, distinct[new])
        added = cells[first[new]]
        self.hashes = np.insert(self.hashes, at, distinct[new])
        self.cells = np.insert(self.cells, at, added, axis=0)
        self.possible = np.insert(self.possible, at, self._undominated(added), axis=0)
        place = np.searchsorted(self.hashes, distinct)[of]
        # Should two cells ever share a hash, the second one's parts are compared with all entries.
        return self.possible[place] | (self.cells[place] != cells).any(axis=1)[:, None]

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The parts of all vectors, the nearest entry of each and its squared distance; ties go to the lower index."""
        parts = vectors.reshape(-1, WIDTH)
        entry, distance = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
        for at in range(0, len(parts), SLICE * PARTS):
            some = parts[at:at + SLICE * PARTS]
            row, number = np.nonzero(self.look_up(some))
            apart = np.square(some[row] - self.codebooks[row % PARTS, number]).sum(axis=1)
            starts = np.flatnonzero(np.diff(row, prepend=-1))
            least = np.minimum.reduceat(apart, starts)
            hits = np.flatnonzero(apart == least[row])
            distance[at:at + len(some)] = least
            entry[at:at + len(some)] = number[hits[np.flatnonzero(np.diff(row[hits], prepend=-1))]]
        return parts, entry, distance

    def assign(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The parts of all vectors and the number of each one's nearest entry among those of all parts."""
        parts, entry, _ = self.nearest(vectors)
        return parts, np.tile(np.arange(PARTS), len(vectors)) * self.codebooks.shape[1] + entry


class Codes(NamedTuple):
    """``rows``: the kept columns, code (a byte for each part) and error of every vector; ``codebooks``: by part and entry."""

    rows: DataFrame
    codebooks: np.ndarray


def compress(rows: DataFrame, rounds: int = 6, key: str = "vec_id", vector: str = "embedding",
             keep: tuple[str, ...] = ()) -> Codes:
    """Learn a codebook for each part of the vectors and give every usable vector its code.

    Components become floor(4096 * x).  The codebooks start as the parts of the vectors with the
    sixteen smallest keys, equal keys by their vectors; fewer vectors give fewer entries.  In each
    round every entry moves to the floor of its parts' mean; one without parts stays.  error is
    the squared distance between vector and code, in integers.  A vector that is null, has another
    length than 64 or holds a null or non-finite component has no row in the result; repeated rows
    have one each.  Columns named in ``keep`` are carried along.
    """
    packed = integer_vectors(rows, [key, *keep], vector, LENGTH, SCALE, LARGEST)
    first = packed.orderBy(F.col(key).asc_nulls_last(), "packed").limit(ENTRIES).collect()
    starts = matrix([bytes(r.packed) for r in first]).reshape(-1, PARTS, WIDTH)
    codebooks = starts.transpose(1, 0, 2)
    entries = len(first)
    for _ in range(rounds if first else 0):
        counts, sums = group_sums(packed, PARTS * entries, WIDTH, Cells(codebooks).assign)
        codebooks = moved(codebooks.reshape(-1, WIDTH), counts, sums).reshape(PARTS, entries, WIDTH)
    cells = Cells(codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                _, entry, distance = cells.nearest(matrix(batch.column(batch.num_columns - 1)))
                codes = entry.astype(np.uint8).reshape(-1, PARTS)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-1], pa.array([c.tobytes() for c in codes], pa.binary()),
                     pa.array(distance.reshape(-1, PARTS).sum(axis=1))], [*batch.schema.names[:-1], "code", "error"])

    schema = packed.select(key, *keep, F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")).schema
    return Codes(materialize(packed.mapInArrow(encode, schema), "codes"), codebooks)
