"""Null keys, repeated rows and columns named like an operator's own: no row is lost and nothing fails."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerprint.llm import (bpe, fingerprints, language_id, near_duplicates, packing, quality_classifier, quality_rules,
                             sharding, token_counts, warc)

TAKEN = ("score", "Kept", "ids", "size", "shard", "n_words", "fingerprint", "word", "bucket", "n", "key", "piece", "lang_pred",
         "held_out", "component_id", "start", "length", "document")
TEXTS = [None, "", "  ", "one", "the cat sat on the mat and it was happy there for a while"]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up rows: every text twice under one key, once more without a key, and clashing columns."""
    rng = random.Random(2)
    long = " ".join(rng.choice(["alpha", "beta", "gamma", "delta", "eps"]) + str(rng.randint(0, 50)) for _ in range(20_000))
    rows = [(i if copy < 2 else None, text, "en") for i, text in enumerate([*TEXTS, long]) for copy in range(3)]
    made = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    return made.select("*", *[F.lit("x").alias(c) for c in TAKEN]).repartition(3)


OPERATORS = {
    "rules": lambda d: quality_rules.select_documents(d, d),
    "encoding": lambda d: bpe.decode(bpe.encode(d)),
    "languages": lambda d: language_id.identify(d, language_id.learn(d)),
    "fingerprints": fingerprints.add_fingerprints,
    "classifier": lambda d: quality_classifier.score(d, quality_classifier.learn(d, d.select("doc_id", F.lit(1).alias("quality")))),
    "near duplicates": near_duplicates.group,
    "shards": lambda d: sharding.assign(d, 3),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_comes_back_once(docs, name):
    found = OPERATORS[name](docs)
    assert len({c.lower() for c in found.columns}) == len(found.columns)
    assert Counter(r.doc_id for r in found.collect()) == Counter(r.doc_id for r in docs.collect())
    assert OPERATORS[name](docs.limit(0)).count() == 0


def test_lengths_and_sequences_count_every_row(docs):
    tokens = [len(r.ids) // 4 for r in bpe.encode(docs).collect()]
    limits = token_counts.limit_table(token_counts.length_histogram(docs)).collect()
    assert sum(r.n_docs for r in limits) == len(tokens)
    assert sum(r.length for r in packing.pack(docs).collect()) == sum(tokens) + len(tokens)


def test_archives_of_odd_pages(spark, docs, scratch):
    pages = docs.select(F.col("doc_id").alias("page_id"), F.lit(None).cast("string").alias("url"), F.col("text").alias("html"), "length")
    warc.write_archives(pages, f"{scratch}/odd")
    found = warc.read_archives(spark, f"{scratch}/odd").collect()
    # The long page under one key twice is one record of several segments.
    assert len(found) == pages.count() - 1 and all(r.complete for r in found)
    warc.write_archives(pages.limit(0), f"{scratch}/none")
    assert warc.read_archives(spark, f"{scratch}/none").count() == 0


@pytest.mark.parametrize("rows", ["odd", "none"])
def test_pipeline_stages_keep_the_columns(spark, docs, scratch, rows):
    docs = docs if rows == "odd" else docs.limit(0)
    docs.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic")).write.parquet(f"{scratch}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, str(scratch))
        assert name == "packing" or kept.columns == docs.columns
        kept.write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")


def test_passages_do_not_depend_on_the_texts_around_them():
    texts = [t.encode() for t in ("", "one", "a longer text than that", "x" * 5000, "é", "")]
    together, counts = quality_classifier.passages(texts)
    alone = [quality_classifier.passages([t])[0] for t in texts]
    assert [len(x) for x in alone] == counts.tolist()
    assert np.array_equal(together, np.concatenate(alone))


@pytest.mark.parametrize("passages", [1, 3, 50])
def test_passages_of_a_cut_text_are_those_of_the_whole(monkeypatch, passages):
    monkeypatch.setattr(quality_classifier, "SLICE_BYTES", passages * quality_classifier.PASSAGE_BYTES)
    rng = random.Random(8)
    texts = ["".join(rng.choice("abc é") for _ in range(n)) for n in (0, 3000, 1, 400, 399, 401, 4096, 0, 7, 10_000)]
    whole, counts = quality_classifier.passages([t.encode() for t in texts])
    parts = list(quality_classifier.passage_slices(texts))
    assert np.array_equal(np.concatenate([x for x, _ in parts]), whole)
    assert np.bincount(np.concatenate([number for _, number in parts])).tolist() == counts.tolist()


def test_long_runs_of_one_character_are_encoded_as_the_library_does(spark):
    """Made-up texts that a pattern with steps back can't split at once."""
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    n = 1_100_000
    texts = [" " * n, "a" * n, "one" + "\r\n" * (n // 2) + "two" + " " * n + "x<|endoftext|>" + "\u3000" * n + "\t"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = {i: plain.encode(t, add_special_tokens=False).ids for i, t in enumerate(texts)}
    found = bpe.decode(bpe.encode(rows)).collect()
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in found} == want
    assert all(r.decoded == texts[r.doc_id] for r in found)
    lengths = {r.n_tokens for r in token_counts.length_histogram(rows).collect()}
    assert lengths == {len(ids) for ids in want.values()}
    assert packing.pack(rows).agg(F.sum("length")).first()[0] == sum(map(len, want.values())) + len(texts)
