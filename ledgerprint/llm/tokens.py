"""Byte-level BPE over a public vocabulary file, as the tokenizers library encodes with it.

The vocabulary is read once on the driver and sent to the tasks as a broadcast: its
size is that of the file, whatever the corpus.
"""

from __future__ import annotations

import json
import os
import re
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession

from ledgerprint.session import ship_package

VOCABULARY = "byte_bpe_50k.json"
#: Where the vocabulary splits a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space that the encoder's pattern can't take in one go; its matching needs a step back for each character.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")


def _byte_of_character() -> dict[str, int]:
    """The byte that each character of the vocabulary's pieces stands for.

    Printable Latin-1 characters stand for themselves; the other bytes, in order, have
    the characters from code point 256 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


class Vocabulary:
    """Pieces by id, and the special pieces that are never split.  Sent to tasks by broadcast."""

    def __init__(self, pieces: dict[bytes, int], special: dict[str, int]):
        self.pieces, self.special = pieces, special

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """From a tokenizer's JSON file, on the driver."""
        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        special = {t["content"]: t["id"] for t in model["added_tokens"]}
        byte = _byte_of_character()
        return cls({bytes(byte[c] for c in piece): i for piece, i in model["model"]["vocab"].items()
                    if piece not in special}, special)

    @cached_property
    def encoder(self):
        """A tiktoken encoder of this vocabulary, made once in each Python process."""
        import tiktoken

        return tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=self.pieces,
                                 special_tokens=self.special)

    def encode(self, text: str):
        """The text's ids, as a numpy array of unsigned 32-bit integers.

        A long run of white space is merged on its own.  Its last character stays with the word after it.
        """
        parts, at = [], 0
        for run in LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))
            parts += [self.encoder.encode_to_numpy(text[at:run.start()], allowed_special="all"),
                      np.array(self.encoder._encode_single_piece(text[run.start():end]), np.uint32)]
            at = end
        rest = self.encoder.encode_to_numpy(text[at:], allowed_special="all")
        return np.concatenate([*parts, rest]) if parts else rest

    def table(self) -> pa.Array:
        """The pieces as bytes, at the position of their ids."""
        rows = [b""] * (1 + max([*self.pieces.values(), *self.special.values()]))
        for piece, i in self.pieces.items():
            rows[i] = piece
        for piece, i in self.special.items():
            rows[i] = piece.encode()
        return pa.array(rows, pa.large_binary())


def shared_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The vocabulary of a tokenizer file, by default that in the folder TOKENIZER_DIR, for tasks to use."""
    ship_package(spark)
    return spark.sparkContext.broadcast(
        Vocabulary.read(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)))
