"""From raw documents to packed training sequences, one stage after the other.

Each stage takes the documents that the one before it kept.  Its result is written as
Parquet in the shared work folder and read again, so a lost executor costs no stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerprint.llm import language_id, near_duplicates, packing, quality_classifier
from ledgerprint.session import work_folder
from ledgerprint.tables import read_table

#: Least likeness to its language's profile that a document needs.
MIN_LIKENESS = 0.35


def in_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that read like one of the languages; those without letters go."""
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), "text")
    named = language_id.identify(whole, language_id.learn(docs))
    known = (F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= MIN_LIKENESS)
    return named.where(known).select("document.*")


def of_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that score like those labelled as good."""
    model = quality_classifier.learn(docs, read_table(spark, sf_dir, "labels"))
    return quality_classifier.score(docs, model, to="__score").where("__score >= 0.5").drop("__score")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest doc_id."""
    dropped = near_duplicates.group(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in training sequences, one row for each piece of a document."""
    return packing.pack(docs)


STAGES = [
    ("language_id", in_known_language),
    ("quality_classifier", of_good_quality),
    ("near_duplicates", without_near_duplicates),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table documents of ``sf_dir``; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{work_folder(spark, name)}/rows"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
