"""Groups of documents whose word shingles largely agree.

Documents with equal shingle sets become one class first, so copies cost nothing later.
Each class has a SuperMinHash signature, cut into bands; classes that agree in a band are
candidates, and a link counts only after the full sets have been compared.  Union-find over
the links gives each document the smallest key that it can reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerprint.llm import superminhash
from ledgerprint.llm.text import ascii_lower, shingle_hashes, words
from ledgerprint.session import ship_package, work_folder

#: Slots of a band.  With 32 bands of 4, a pair of similarity 0.8 is missed once in 20 million.
BAND_ROWS = 4


def written(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` as a table in the shared work folder, so that a lost executor loses no result."""
    spark = rows.sparkSession
    path = f"{work_folder(spark, name)}/rows"
    rows.write.parquet(path)
    return spark.read.parquet(path)


def shingle_sets(docs: DataFrame, key: str, text: str, width: int) -> DataFrame:
    """The key as id, and the hashes of the text's distinct shingles as shingles."""
    return docs.select(F.col(key).alias("id"), F.array_distinct(
        shingle_hashes(words(ascii_lower(F.col(text))), width)).alias("shingles"))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = batch.column(1)
        sizes = pc.list_value_length(sets).to_numpy()
        keys = superminhash.bands(superminhash.signatures(sets.flatten().to_numpy(), sizes), BAND_ROWS)
        per_set = keys.shape[1]
        found = pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1, dtype=np.int32) * per_set),
                                         pa.array(keys.ravel()))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), batch.column(2), found], ["id", "size", "same", "bands"])


def signed(docs: DataFrame, key: str, text: str, width: int) -> DataFrame:
    """id, size (distinct shingles), same (a hash of the whole set) and bands of every document."""
    ship_package(docs.sparkSession)
    sets = shingle_sets(docs, key, text, width).withColumn("same", F.xxhash64(F.sort_array("shingles")))
    return sets.mapInArrow(_sign, f"id {sets.schema['id'].dataType.simpleString()}, size long, same long, bands array<long>")


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links of one task as a forest: each linked key beside the smallest that it reaches here."""
    above: dict = {}

    def root(x):
        while (up := above.get(x, x)) != x:
            above[x] = above.get(up, up)
            x = up
        return x

    names = ["a", "b"]
    for batch in batches:
        names = batch.schema.names
        for a, b in zip(*[c.to_pylist() for c in batch.columns]):
            a, b = root(a), root(b)
            above[max(a, b)] = min(a, b)
    nodes = [x for x in above if root(x) != x]
    if nodes:
        yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array([root(x) for x in nodes])], names)


def components(links: DataFrame) -> DataFrame:
    """a and b: every linked key but the smallest of its component, and that smallest key.

    ``links`` holds pairs of unequal keys a and b.  Each task first joins its own links by
    union-find; what the tasks found then moves toward the smallest key in rounds, in each
    of which every key hands its neighbours the smallest one that it knows.
    """
    forest = written(links.select("a", "b").mapInArrow(_union_find, links.select("a", "b").schema), "forest")
    before = None
    while (now := forest.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()) != before:
        before = now
        both = forest.union(forest.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        forest = written(smaller.union(least.toDF("a", "b")).distinct(), "forest")
    return forest


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs a, b whose full shingle sets overlap by ``percent`` or more of their union."""
    common = F.size(F.array_intersect("left", "right"))
    union = F.size("left") + F.size("right") - common
    return (pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
            .where(100 * common >= percent * union).select("a", "b"))


def _relabelled(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` (id, component) after joining the components that the links connect."""
    of = labels.select("id", "component")
    across = (links.join(of.toDF("a", "ca"), "a").join(of.toDF("b", "cb"), "b")
              .where("ca != cb").select(F.col("ca").alias("a"), F.col("cb").alias("b")).distinct())
    moved = components(across).toDF("component", "to")
    return written(labels.join(moved, "component", "left").select(
        "id", F.coalesce("to", "component").alias("component")), "labels")


def _linked_classes(classes: DataFrame, docs: DataFrame, key: str, text: str, width: int, percent: int) -> DataFrame:
    """id and component of every class that shares a band with another one."""
    each = classes.select("id", "size", F.explode("bands").alias("band"))
    shared = each.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = written(each.join(shared.select("band"), "band"), "members")
    ids = members.select("id").distinct()
    sets = written(shingle_sets(docs.join(ids.withColumnRenamed("id", key), key, "left_semi"), key, text, width)
                   .dropDuplicates(["id"]), "sets")
    labels = written(ids.select("id", F.col("id").alias("component")), "labels")
    close = (100 * F.least("size", "other_size") >= percent * F.greatest("size", "other_size"))

    def placed(order: int) -> tuple[DataFrame, DataFrame]:
        """Members with their component, and the leader of each band that several components share."""
        now = members.join(labels, "id")
        leaders = now.groupBy("band").agg(
            F.min_by(F.struct("id", "component", "size"), F.struct(F.xxhash64("id", F.lit(order)), "id")).alias("leader"),
            F.min("component").alias("lowest"), F.max("component").alias("highest"))
        return now, leaders.where("lowest != highest").select(
            "band", F.col("leader.id").alias("other"), F.col("leader.component").alias("other_component"),
            F.col("leader.size").alias("other_size"))

    def pairs(found: DataFrame) -> DataFrame:
        return found.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()

    for order in range(2):
        now, leaders = placed(order)
        to_leader = now.join(leaders, "band").where((F.col("component") != F.col("other_component")) & close)
        labels = _relabelled(labels, written(_similar(pairs(to_leader), sets, percent), "links"))

    now, leaders = placed(0)
    larger = shared.where("n > 2").select("band").join(leaders, "band", "left_semi")
    apart = now.join(larger, "band", "left_semi").select("id", "component").distinct()
    return _relabelled(labels, written(_similar(_sharing_rare(apart.join(sets, "id"), percent), sets, percent), "links"))


def _sharing_rare(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs a, b of different components that can still be similar, by their rarest shingles.

    If two sets overlap enough, then in any common order of shingles they also share one of
    their first few; how few follows from their sizes.  With rare shingles first, sets that
    merely have a passage in common seldom meet.
    """
    each = written(sets.select("id", "component", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle")), "shingles")
    known = each.groupBy("shingle").agg(F.count("*").alias("n"))
    first = F.col("size") - F.ceil(percent * F.col("size") / 100) + 1
    ranked = written(
        each.join(known, "shingle").groupBy("id", "component", "size").agg(
            F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("ranked"))
        .select("id", "component", "size", F.posexplode(F.slice("ranked", F.lit(1), first.cast("int"))).alias("at", "rare"))
        .where("rare.n > 1").select("id", "component", "size", "at", F.col("rare.shingle").alias("shingle")), "rare")
    other = ranked.toDF("b", "other", "other_size", "other_at", "shingle")
    needed = F.ceil(percent * (F.col("size") + F.col("other_size")) / (100 + percent))
    return ranked.withColumnRenamed("id", "a").join(other, "shingle").where(
        (F.col("a") < F.col("b")) & (F.col("component") != F.col("other"))
        & (F.col("at") <= F.col("size") - needed) & (F.col("other_at") <= F.col("other_size") - needed)
    ).select("a", "b").distinct()


def group(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """key, n_shingles, component_id and kept for every row of ``docs``.

    Two documents are linked if their sets of distinct ``width``-word shingles (A-Z in lower
    case) have at least ``percent`` percent of their union in common.  component_id is the
    smallest key reachable over links; the document of that key is kept.  A text with fewer
    words is one shingle.  A null text or one without words has none, is linked with nothing
    and is kept.  So is a row without a key, whose component_id is null.

    Classes that share a band are first compared with one leader per band, twice, with
    different leaders.  Where a band still has several components, its classes are then
    compared if their rarest shingles allow them to be similar; so the work on a large group
    of near copies grows with its links, not with its pairs.
    """
    documents = written(signed(docs, key, text, width), "signed")
    classes = written(documents.where("size > 0 and id is not null").groupBy("size", "same").agg(
        F.min("id").alias("id"), F.first("bands").alias("bands")), "classes")
    labels = _linked_classes(classes, docs, key, text, width, percent)
    named = classes.select("size", "same", F.col("id").alias("class")).join(
        labels.withColumnRenamed("id", "class"), "class", "left").select(
        "size", "same", F.coalesce("component", "class").alias("component"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return documents.select("id", "size", "same").join(named, ["size", "same"], "left").select(
        F.col("id").alias(key), F.col("size").alias("n_shingles"), component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
