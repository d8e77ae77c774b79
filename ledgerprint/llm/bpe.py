"""Encoding texts to token ids and decoding ids to text.

Spark splits each text into words.  Every task keeps a table of the distinct words
that it has met, encodes each of them once, and joins their ids back in the order of
the words.  Decoding joins the ids to the vocabulary's table of pieces.  Ids are
stored as little-endian unsigned 32-bit integers, the form that training reads.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerprint.llm.text import with_columns
from ledgerprint.llm.tokens import Vocabulary, shared_vocabulary

#: Unicode white space.
SPACE = r"\t-\r\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
WORD = (rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+"
        rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: Documents that a task works on at a time.
SLICE = 512
#: Distinct words that a task's table holds at most; beyond that it starts anew.
TABLE_WORDS = 200_000


def token_words(text: Column, special: list[str]) -> Column:
    """The words that the vocabulary merges inside of; their concatenation is the text.

    A text with a special piece, or with characters that the JVM's Unicode tables don't
    know, is one word: the encoder then splits it itself.
    """
    whole = F.lit(False)
    for piece in special:
        whole |= F.contains(text, F.lit(piece))
    return F.when(whole | text.rlike(r"\p{Cn}"), F.array(text)).otherwise(
        F.regexp_extract_all(text, F.lit(WORD), 0))


class WordTable(dict):
    """Distinct words and their ids; a word is encoded when it is first looked up."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary

    def __missing__(self, word: str) -> bytes:
        if len(self) >= TABLE_WORDS:
            self.clear()
        ids = self[word] = self.vocabulary.encode(word).astype("<u4").tobytes()
        return ids


def _replaced(batch: pa.RecordBatch, values: pa.Array) -> pa.RecordBatch:
    """The batch with its last column exchanged for ``values``."""
    return pa.RecordBatch.from_arrays([*batch.columns[:-1], values], batch.schema.names)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE):
            yield batch.slice(start, SLICE)


def _joined(table: pa.Array, positions: pa.Array, ends: np.ndarray) -> list[bytes]:
    """The entries of ``table`` at ``positions``, strung together between neighbouring ``ends``."""
    entries = table.take(positions)
    at = np.concatenate([[0], np.cumsum(pc.binary_length(entries).to_numpy())])[ends]
    data = b"" if entries.buffers()[2] is None else memoryview(entries.buffers()[2])
    return [bytes(data[a:b]) for a, b in zip(at[:-1], at[1:])]


def encode(docs: DataFrame, text: str = "text", to: str = "ids", path: str | None = None) -> DataFrame:
    """``docs`` with the ids of each text as binary column ``to``, last; a null text has no ids.

    No token is added or cut.  A column named ``to`` is replaced.
    """
    shared: Broadcast = shared_vocabulary(docs.sparkSession, path)
    body = F.coalesce(F.col(text), F.lit(""))
    split = with_columns(docs, {to: token_words(body, list(shared.value.special))})

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(shared.value)
        for batch in _slices(batches):
            split_texts = batch.column(batch.num_columns - 1)
            distinct = split_texts.flatten().dictionary_encode()
            ids = pa.array([table[word] for word in distinct.dictionary.to_pylist()], pa.large_binary())
            ends = np.concatenate([[0], np.cumsum(pc.list_value_length(split_texts).to_numpy())])
            yield _replaced(batch, pa.array(_joined(ids, distinct.indices, ends), pa.binary()))

    return split.mapInArrow(look_up, with_columns(docs, {to: F.lit(b"")}).schema)


def decode(docs: DataFrame, ids: str = "ids", to: str = "decoded", path: str | None = None) -> DataFrame:
    """``docs`` with the text of each row's ids as column ``to``, last; null ids give an empty text.

    Special pieces are kept.  Bytes that are no UTF-8 become replacement characters.
    """
    shared: Broadcast = shared_vocabulary(docs.sparkSession, path)
    packed = with_columns(docs, {to: F.coalesce(F.col(ids), F.lit(b""))})

    def join_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = shared.value.table()
        for batch in _slices(batches):
            rows = batch.column(batch.num_columns - 1).to_pylist()
            ends = np.concatenate([[0], np.cumsum([len(r) // 4 for r in rows])])
            texts = _joined(pieces, pa.array(np.frombuffer(b"".join(rows), "<u4")), ends)
            yield _replaced(batch, pa.array([t.decode("utf-8", "replace") for t in texts], pa.string()))

    return packed.mapInArrow(join_pieces, with_columns(docs, {to: F.lit("")}).schema)
