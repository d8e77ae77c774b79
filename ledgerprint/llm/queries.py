"""Whole corpus jobs over a folder of Parquet tables, each ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerprint.llm import (bpe, centroids, language_id, near_duplicates, packing, quality_classifier, sharding, source_mix,
                             token_counts, vector_codes, warc)
from ledgerprint.llm import quality_rules as rules
from ledgerprint.session import work_folder
from ledgerprint.tables import materialize, read_table


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts, base verdict and whether it reads like the trusted ones.

    Documents labelled as good are the trusted ones.
    """
    trusted = read_table(spark, folder, "labels").where("quality = 1")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return rules.select_documents(docs, trusted).drop("text")


def encode_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token count, with digests of its ids and of the text decoded from them."""
    coded = bpe.decode(bpe.encode(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text"))
    return coded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def token_limits(spark: SparkSession, folder: str) -> DataFrame:
    """What the corpus keeps under each context limit at which that changes its pace."""
    return token_counts.limit_table(token_counts.length_histogram(read_table(spark, folder, "documents")))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    pieces = packing.pack(read_table(spark, folder, "documents"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of each document by its word pairs, and whether it is the one to keep."""
    return near_duplicates.group(read_table(spark, folder, "documents"), width=2)


def byte_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of each document, of 24 with nearly equal bytes, and its place there."""
    return sharding.assign(read_table(spark, folder, "documents"), 24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page and return what reading the archives gives back."""
    path = f"{work_folder(spark, 'archives')}/pages"
    warc.write_archives(read_table(spark, folder, "pages"), path)
    page, first = (F.regexp_extract(name, r"page:(-?\d+)>$", 1).try_cast("long") for name in ("record_id", "refers_to"))
    return warc.read_archives(spark, path).select(
        page.alias("page_id"), F.col("payload_bytes").cast("long"), "payload_digest", "record_type",
        first.alias("refers_to"))


def held_out(key: str = "doc_id") -> Column:
    """Marks the third of all documents that no model learns from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    profiles = language_id.learn(docs.where(~held_out()))
    return language_id.identify(docs.select("doc_id", "text", held_out().alias("held_out")), profiles).drop("text")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from labels of those not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = quality_classifier.learn(docs, read_table(spark, folder, "labels").where(~held_out()))
    scored = quality_classifier.score(docs.withColumn("held_out", held_out()), model).drop("text")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    return source_mix.mix(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def _numbers_sha256(numbers: np.ndarray) -> str:
    """The digest of the numbers, written in decimal with commas between them."""
    return hashlib.sha256(",".join(map(str, numbers.ravel().tolist())).encode()).hexdigest()


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every vector, with the sums of squared distances and a digest of the centroid."""
    members, found = centroids.cluster(read_table(spark, folder, "embeddings"))
    sums = {r.cluster: r.n for r in members.groupBy("cluster").agg(F.sum("distance").alias("n")).collect()}
    each = spark.createDataFrame([(k, n, sum(sums.values()), _numbers_sha256(found[k])) for k, n in sums.items()],
                                 "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return members.join(F.broadcast(each), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every vector and its error, with the errors' sum for its label and a digest of the codebooks."""
    coded, codebooks = vector_codes.compress(read_table(spark, folder, "embeddings"), keep=("label",))
    # Written, so that Spark knows how many labels there are when it joins them back.
    labels = materialize(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "labels")
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(_numbers_sha256(codebooks)).alias("codebooks_sha256"))
