"""How many tokens a corpus has, and keeps, under any context limit.

Documents are counted by their exact encoded length.  Sums over that histogram then
answer totals, quantiles and truncated totals without another look at a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerprint.llm.tokens import shared_vocabulary

#: Neighbouring lengths that are gathered in one row, and summed in one window partition.
SPAN = 1024


def length_histogram(docs: DataFrame, text: str = "text", path: str | None = None) -> DataFrame:
    """n_tokens and n_docs: how many documents encode to each exact length.

    A null or empty text has length 0.  No documents give no rows.
    """
    shared = shared_vocabulary(docs.sparkSession, path)

    @F.pandas_udf("long")
    def n_tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = shared.value.encode
        for batch in batches:
            yield pd.Series([len(encode(t)) for t in batch], dtype="int64")

    return docs.select(n_tokens(F.coalesce(F.col(text), F.lit(""))).alias("n_tokens")).groupBy(
        "n_tokens").agg(F.count("*").alias("n_docs"))


def limit_table(histogram: DataFrame) -> DataFrame:
    """For every length that occurs, taken as a context limit, what the corpus has and keeps.

    Adds longer_docs and longer_tokens (of documents over the limit), kept_tokens (if each
    document is cut at the limit), whole_docs (not over it), total_docs, total_tokens and
    quantile, the share of documents not over the limit.  Between two lengths that occur, the
    row of the shorter one answers: kept_tokens then grows by longer_docs for each token more.
    """
    tokens = F.col("n_tokens") * F.col("n_docs")
    spans = histogram.groupBy(F.floor(F.col("n_tokens") / SPAN).alias("span")).agg(
        F.sum("n_docs").alias("span_docs"), F.sum(tokens).alias("span_tokens"),
        F.collect_list(F.struct("n_tokens", "n_docs")).alias("lengths"))
    every = Window.orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    above = Window.orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)
    longer = Window.partitionBy("span").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)

    def suffix(inside: Column, beyond: str) -> Column:
        return F.coalesce(F.sum(inside).over(longer), F.lit(0)) + F.coalesce(F.col(beyond), F.lit(0))

    return (
        spans.select(
            "span", F.sum("span_docs").over(above).alias("above_docs"),
            F.sum("span_tokens").over(above).alias("above_tokens"),
            F.sum("span_docs").over(every).alias("total_docs"), F.sum("span_tokens").over(every).alias("total_tokens"),
            "lengths")
        .select("*", F.inline("lengths"))
        .withColumn("longer_docs", suffix(F.col("n_docs"), "above_docs"))
        .withColumn("longer_tokens", suffix(tokens, "above_tokens"))
        .withColumn("whole_docs", F.col("total_docs") - F.col("longer_docs"))
        .withColumn("kept_tokens", F.col("total_tokens") - F.col("longer_tokens")
                    + F.col("longer_docs") * F.col("n_tokens"))
        .withColumn("quantile", F.col("whole_docs") / F.col("total_docs"))
        .select("n_tokens", "n_docs", "whole_docs", "longer_docs", "longer_tokens", "kept_tokens",
                "total_docs", "total_tokens", "quantile"))
