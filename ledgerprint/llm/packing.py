"""Packing encoded documents into training sequences of several lengths without padding.

Each document is routed to a tier, the smallest context size that holds it; of one over
the longest size, the full windows are cut first.  A tier's window starts with one of its
documents and its gap is filled with the longest shorter documents that fit.  Only if none
fits is one cut.  What is left when the documents run out is cut at powers of two.  Tasks
pack their own documents, so no token crosses the network.  The windows of a tier, numbered
over all tasks, form step groups of equal token count, so each training step has equal work;
only a tier's last group can be smaller.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerprint.llm.tokens import shared_vocabulary
from ledgerprint.tables import materialize

CONTEXT = 1024
#: Token that ends each document.
END = 0
#: Rests of documents that a task gathers before it packs them.
POOL = 4096
#: Tokens of one step group.
STEP_TOKENS = 16 * CONTEXT
FIELDS = ("start long, length long, ids binary, doc_tokens long, sequence_id long, `offset` long, "
          "context long, task long, number long")


class Piece(NamedTuple):
    """Part of a document: its length first, so that pieces sort by it."""

    length: int
    doc: int
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return (self._replace(length=at, ids=self.ids[:at]),
                self._replace(length=self.length - at, start=self.start + at, ids=self.ids[at:]))


def _size(piece: Piece) -> int:
    return piece.length


def windows(pool: list[Piece], context: int) -> Iterator[list[Piece]]:
    """The pieces as filled windows, each a power of two long.  ``context`` is one too."""
    pool = sorted(pool, key=_size)
    while pool:
        piece = pool.pop()
        gap = (1 << (piece.length - 1).bit_length()) - piece.length
        window = [piece]
        while gap and pool:
            fitting = bisect_right(pool, gap, key=_size)
            if fitting:
                piece = pool.pop(fitting - 1)
            else:
                piece, rest = pool.pop(bisect_left(pool, gap, key=_size)).cut(gap)
                insort(pool, rest, key=_size)
            window.append(piece)
            gap -= piece.length
        if not gap:
            yield window
            continue
        left = sum(p.length for p in window)
        while left:
            room = 1 << (left.bit_length() - 1)
            left -= room
            part = []
            while room:
                piece = window.pop(0)
                if piece.length > room:
                    piece, rest = piece.cut(room)
                    window.insert(0, rest)
                part.append(piece)
                room -= piece.length
            yield part


def _grouped(pieces: DataFrame) -> DataFrame:
    """``pieces`` with step_group in place of task and number, the place of their window among the task's of that tier."""
    made = pieces.where("offset = 0").groupBy("context", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("context").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    # Written, so that Spark knows how few rows there are: one for each task and tier.
    before = materialize(made.select("context", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")), "tiers")
    group = F.floor((F.col("before") + F.col("number")) * F.col("context") / STEP_TOKENS)
    return pieces.join(before, ["context", "task"]).select(
        *[f"`{c}`" for c in pieces.columns[:-2]], (F.col("context") * (1 << 40) + group).alias("step_group"))


def pack(docs: DataFrame, key: str = "doc_id", text: str = "text", context: int = CONTEXT,
         path: str | None = None) -> DataFrame:
    """One row per piece of a document, with its place in a sequence.

    Columns: the key, start (tokens of the document before the piece), length, ids
    (little-endian unsigned 32-bit), doc_tokens (with the end token), sequence_id, offset in
    the sequence, context (its full length) and step_group.  Each token of each row of
    ``docs`` is in one piece; a null or empty text is its end token alone.  ``context`` must
    be a power of two.
    """
    if context < 1 or context & (context - 1):
        raise ValueError("context must be a power of two")
    shared = shared_vocabulary(docs.sparkSession, path)
    rows = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("__text"))
    schema = f"`{key}` {rows.schema[key].dataType.simpleString()}, {FIELDS}"

    def pack_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = shared.value.encode
        first = TaskContext.get().partitionId() << 36
        made = 0
        of_tier: Counter[int] = Counter()

        def placed(found: list[list[Piece]], keys: pa.Array) -> pa.RecordBatch:
            nonlocal made
            out = []
            for window in found:
                size = sum(p.length for p in window)
                offset = 0
                for p in window:
                    out.append((p.doc, p.start, p.length, p.ids.tobytes(), p.doc_tokens, first + made, offset, size,
                                first, of_tier[size]))
                    offset += p.length
                of_tier[size] += 1
                made += 1
            columns = list(zip(*out))
            return pa.RecordBatch.from_arrays(
                [keys.take(pa.array(columns[0])),
                 *[pa.array(c, pa.binary() if n == 2 else pa.int64()) for n, c in enumerate(columns[1:])]],
                [key, *[f.split()[0].strip("`") for f in FIELDS.split(", ")]])

        pool: list[Piece] = []
        held: list[pa.Array] = []
        n = 0
        for batch in batches:
            for at in range(0, batch.num_rows, POOL // 8):
                part = batch.slice(at, POOL // 8)
                held.append(part.column(0))
                full = []
                for body in part.column(1).to_pylist():
                    ids = np.append(encode(body), END).astype("<u4")
                    whole = len(ids) // context * context
                    full += [[Piece(context, n, s, len(ids), ids[s:s + context])] for s in range(0, whole, context)]
                    if whole < len(ids):
                        pool.append(Piece(len(ids) - whole, n, whole, len(ids), ids[whole:].copy()))
                    n += 1
                if full:
                    yield placed(full, pa.concat_arrays(held))
                if len(pool) >= POOL:
                    yield placed(list(windows(pool, context)), pa.concat_arrays(held))
                    pool, held, n = [], [], 0
        if pool:
            yield placed(list(windows(pool, context)), pa.concat_arrays(held))

    return _grouped(materialize(rows.mapInArrow(pack_task, schema), "pieces"))
