"""Corpus operators on small rows that the tests build, against plain calculations."""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerprint.llm import (bpe, fingerprints, language_id, near_duplicates, packing, quality_classifier, quality_rules,
                             sharding, token_counts, warc)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ENGLISH, GERMAN = "the of and to in that was with for is".split(), "der die und das ein nicht mit auf von zu".split()


def _text(rng: random.Random, words: list[str], n: int) -> str:
    return " ".join(rng.choice(words) + rng.choice(["", "a", "er", "st"]) for _ in range(n))


def _rows() -> list[tuple]:
    """Made-up documents with nulls, blanks, repeats, ties, a long text and near copies."""
    rng = random.Random(3)
    rows = [(i, _text(rng, ENGLISH if i % 2 else GERMAN, rng.randint(20, 200)), "en" if i % 2 else "de") for i in range(60)]
    base = _text(rng, [f"w{i}" for i in range(300)], 150)
    rows += [(100 + i, f"{base} end{i}", "en") for i in range(5)] + [(110, base.upper(), "en"), (111, base, "en")]
    return rows + [(200, None, None), (201, "", "en"), (202, " \n\t", None), (203, "one", "en"), (204, "1 2 3", "de"),
                   (205, "a b c d e " * 4000, "en"), (206, "it's <|endoftext|>   日本 \U0001f600\r\n\n x", "en"),
                   (207, "same line here\nsame line here\n\n## $$", "en")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), "doc_id long, text string, lang string").withColumn("SCORE", F.lit("other")).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string")


def _shingles(text: str | None, n: int) -> frozenset:
    w = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
    return frozenset(tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))) if w else frozenset()


def test_rule_statistics_equal_a_plain_count(docs, empty):
    found = {r.doc_id: r for r in quality_rules.select_documents(docs, docs.where("doc_id < 50")).collect()}
    for key, text, _ in _rows():
        w, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
        repeated = {j for i in range(len(w) - 4) if windows[tuple(w[i:i + 5])] > 1 for j in range(i, i + 5)}
        r = found[key]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(repeated))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert r.base_failed == (len(w) < 10 or 100 * len(repeated) > 20 * len(w))
        assert r.kept == (not r.base_failed and r.score >= quality_rules.MIN_SCORE)
    assert quality_rules.select_documents(empty, empty).count() == 0


def test_encoding_equals_the_tokenizers_library_and_decodes_back(docs, empty):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = bpe.decode(bpe.encode(docs)).collect()
    assert len(rows) == len(_rows())
    for r in rows:
        assert np.frombuffer(r.ids, "<u4").tolist() == plain.encode(r.text or "", add_special_tokens=False).ids
        assert r.decoded == (r.text or "")
    assert bpe.decode(bpe.encode(empty)).count() == 0


def test_limit_table_answers_every_length(docs, empty):
    lengths = np.array([len(r.ids) // 4 for r in bpe.encode(docs).select("ids").collect()])
    rows = token_counts.limit_table(token_counts.length_histogram(docs)).collect()
    assert sorted(r.n_tokens for r in rows) == sorted(set(lengths.tolist()))
    for r in rows:
        assert (r.kept_tokens, r.total_tokens) == (np.minimum(lengths, r.n_tokens).sum(), lengths.sum())
        assert (r.longer_docs, r.n_docs) == ((lengths > r.n_tokens).sum(), (lengths == r.n_tokens).sum())
    assert token_counts.limit_table(token_counts.length_histogram(empty)).count() == 0


def test_packing_places_every_token_once_without_padding(docs, empty):
    ids = {r.doc_id: r.ids + b"\0\0\0\0" for r in bpe.encode(docs).collect()}
    rows = packing.pack(docs).collect()
    of_doc, of_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        of_doc[r.doc_id].append((r.start, r.ids))
        of_sequence[r.sequence_id].append((r.offset, r.length, r.context))
    assert {k: b"".join(x for _, x in sorted(v)) for k, v in of_doc.items()} == ids
    for pieces in of_sequence.values():
        end = 0
        for offset, length, context in sorted(pieces):
            assert offset == end
            end += length
        assert end == context <= 1024 and end & (end - 1) == 0
    # Every tier's step groups have the same tokens, but for one group at most.
    windows = {r.sequence_id: (r.context, r.step_group) for r in rows}
    tokens = Counter()
    for context, group in windows.values():
        tokens[context, group] += context
    smaller = Counter(context for (context, _), n in tokens.items() if n != packing.STEP_TOKENS)
    assert set(smaller.values()) <= {1} and all(n <= packing.STEP_TOKENS for n in tokens.values())
    assert packing.pack(empty).count() == 0


def test_near_duplicates_equal_an_exact_search(docs, empty):
    for width in (2, 5):
        sets = {k: _shingles(t, width) for k, t, _ in _rows()}
        up = {k: k for k in sets}
        for _ in sets:
            for a in sets:
                for b in sets:
                    if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                        up[a] = up[b] = min(up[a], up[b])
            if all(up[up[k]] == up[k] for k in up):
                break
        found = {r.doc_id: r for r in near_duplicates.group(docs, width=width).collect()}
        assert {k: (r.component_id, r.n_shingles, r.kept) for k, r in found.items()} == {
            k: (up[k], len(sets[k]), up[k] == k) for k in sets}
    assert near_duplicates.group(empty).count() == 0


def test_components_follow_long_chains(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95)]
    found = near_duplicates.components(spark.createDataFrame(links, "a long, b long").repartition(8)).collect()
    assert {(r.a, r.b) for r in found} == {(i, 0) for i in range(1, 41)} | {(100, 90), (95, 90)}


def test_fingerprints_estimate_the_share_of_common_shingles(docs):
    rows = {r.doc_id: r for r in fingerprints.add_fingerprints(docs).collect()}
    assert rows[200].fingerprint is None and rows[202].fingerprint is None
    both = fingerprints.add_fingerprints(docs).select("doc_id", "text", "fingerprint").where("doc_id >= 100")
    pairs = both.toDF("a", "x", "fa").join(both.toDF("b", "y", "fb"), F.col("a") <= F.col("b")).select(
        "x", "y", fingerprints.likeness(F.col("fa"), F.col("fb")).alias("near")).collect()
    for x, y, near in pairs:
        w = [set(zip(*[WORD.findall(t or "")[i:] for i in range(5)])) or set(WORD.findall(t or "")) for t in (x, y)]
        assert abs(near - (len(w[0] & w[1]) / len(w[0] | w[1]) if w[0] | w[1] else 1)) < 0.16


def test_languages_are_told_apart(docs, empty):
    profiles = language_id.learn(docs.where("doc_id < 40"))
    found = {r.doc_id: r for r in language_id.identify(docs, profiles).collect()}
    assert all(found[k].lang_pred == ("en" if k % 2 else "de") for k in range(40, 60))
    assert {found[k].lang_pred for k in (200, 201, 202, 204)} == {"und"}
    assert {r.lang_pred for r in language_id.identify(docs, language_id.learn(empty)).collect()} == {"und"}


def test_classifier_finds_bad_documents_it_has_not_seen(spark):
    rng = random.Random(5)
    rows = [(i, _text(rng, ENGLISH, 120) if i % 3 else _text(rng, [w + "$$$" for w in ENGLISH], 120)) for i in range(300)]
    made = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = made.where("doc_id < 200").select("doc_id", F.when(F.col("doc_id") % 3 > 0, 1).otherwise(0).alias("quality"))
    model = quality_classifier.learn(made, labels)
    found = {r.doc_id: r.score for r in quality_classifier.score(made, model).collect()}
    assert all((found[i] >= 0.5) == (i % 3 > 0) for i in range(200, 300))
    assert found[900] == found[901] and 0 <= found[900] <= 1


def test_shards_have_equal_bytes_and_whole_groups(spark, empty):
    rng = random.Random(1)
    texts = [_text(rng, ENGLISH, rng.randint(1, 30)) for _ in range(600)]
    rows = [*enumerate(texts), *[(1000 + i, texts[0]) for i in range(5)], *[(2000 + i, "x" * 50) for i in range(400)], (5000, None)]
    found = sharding.assign(spark.createDataFrame(rows, "doc_id long, text string"), 4).collect()
    size, slots, of_text, text = Counter(), defaultdict(list), defaultdict(set), dict(rows)
    for r in found:
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
        of_text[text[r.doc_id]].add(r.shard)
    assert max(size.values()) - min(size.values()) <= 60 and len(size) == 4
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for t, s in of_text.items() if t != "x" * 50)
    assert sharding.assign(empty, 4).count() == 0


def test_archives_give_pages_back(spark, scratch):
    long = "é<p>" * 30_000
    rows = [(1, "http://a/", "short"), (2, None, "short"), (3, "http://b/\r\nX: y", long), (4, "http://c/", long),
            (5, "http://d/", None), (6, "http://e/", "x" * 100), (7, "http://f/", "x" * 100), (8, "http://g/", "\r\n\r\n" * 40)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/warc")
    found = {int(re.search(r"\d+", r.record_id)[0]): r for r in warc.read_archives(spark, f"{scratch}/warc").collect()}
    assert len(found) == len(rows)
    for key, _, html in rows:
        data, r = (html or "").encode(), found[key]
        assert (r.payload_bytes, r.payload_digest, r.complete) == (len(data), hashlib.sha256(data).hexdigest(), True)
        assert r.refers_to == {4: "<urn:page:3>", 7: "<urn:page:6>"}.get(key)
        assert r.payload is None if key in (4, 7) else bytes(r.payload) == data


def test_archive_dates_are_in_universal_time(spark, scratch):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        warc.write_archives(spark.createDataFrame([(1, None, "x")], "page_id long, url string, html string"), f"{scratch}/dated")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    text = b"".join(gzip.decompress(p.read_bytes()) for p in scratch.joinpath("dated").glob("part*.gz")).decode()
    written = dt.datetime.strptime(re.search(r"WARC-Date: (\S+)", text)[1], "%Y-%m-%dT%H:%M:%SZ")
    assert abs(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) - written) < dt.timedelta(minutes=10)
