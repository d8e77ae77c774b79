"""Dividing a corpus into a fixed number of shards of nearly equal size, copies together.

Best-fit decreasing: the largest groups of equal texts come first, each into the fullest
shard that still has room, and the capacity is the smallest for which all shards suffice.
Only large groups are placed one by one; by arithmetic there are at most a few thousand.
Small ones travel in parcels, a fixed number of them, so what is placed on the driver
has a bound that does not depend on the corpus.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerprint.llm.near_duplicates import written

#: Parcels of small groups, for each shard.
PARCELS = 1024
#: A group is large from this part of a shard on, by bytes or by rows.
LARGE = 256
#: Bytes that each document takes besides its text.
ROW_BYTES = 8


def best_fit(sizes: dict, shards: int, capacity: int) -> dict | None:
    """The shard of each item, largest first into the tightest room; None if they don't fit."""
    rooms = [(capacity, shard) for shard in range(shards)]
    placed = {}
    for item, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        at = bisect_left(rooms, (size, -1))
        if at == len(rooms):
            return None
        room, shard = rooms.pop(at)
        insort(rooms, (room - size, shard))
        placed[item] = shard
    return placed


def tightest(sizes: dict, shards: int) -> dict:
    """The best-fit placement of the smallest capacity found by halving."""
    low = max([-(-sum(sizes.values()) // shards), *sizes.values()])
    high = low + max([1, *sizes.values()])
    best = best_fit(sizes, shards, high)
    while low < high:
        middle = (low + high) // 2
        if (found := best_fit(sizes, shards, middle)) is None:
            low = middle + 1
        else:
            best, high = found, middle
    return best


def assign(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """key, size, text_crc32, shard and slot (gapless from 0 in each shard) of every row.

    size is the text's UTF-8 bytes and eight more; a null text counts as empty.  Equal texts
    share a shard unless together they are larger than one; then they are split by key.
    """
    spark = docs.sparkSession
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = written(docs.select(
        F.col(key).alias("id"), (F.octet_length(body) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"), F.xxhash64(body).alias("same")), "sizes")
    total, n = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    capacity = -(-total // shards)
    large = (rows.groupBy("same", "text_crc32").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
             .where((F.col("bytes") * shards * LARGE >= total) & (F.col("rows") > 1)
                    | (F.col("rows") * shards * LARGE >= n) & (F.col("rows") > 1)).collect())

    # A large group is numbered in parts, so that no task orders all of its rows.
    item_of, first_parts = {}, []
    next_part = shards * PARCELS
    for group in sorted(large):
        split = group.bytes > capacity
        parts = 1 + group.rows * PARCELS // n + (2 * group.bytes // capacity if split else 0)
        first_parts.append((group.same, group.text_crc32, next_part, parts))
        item_of |= {part: part if split else next_part for part in range(next_part, next_part + parts)}
        next_part += parts
    of_group = spark.createDataFrame(first_parts, "same long, text_crc32 long, first long, parts long")
    parted = rows.join(F.broadcast(of_group), ["same", "text_crc32"], "left").select(
        "id", "size", "text_crc32", F.when(F.col("first").isNull(), F.pmod("same", F.lit(shards * PARCELS))).otherwise(
            F.col("first") + F.pmod(F.xxhash64("id"), "parts")).alias("part"))

    counts = {part: (size, count) for part, size, count in
              parted.groupBy("part").agg(F.sum("size"), F.count("*")).collect()}
    sizes: dict[int, int] = {}
    for part, (size, _) in counts.items():
        item = item_of.get(part, part)
        sizes[item] = sizes.get(item, 0) + size
    shard_of = tightest(sizes, shards)
    filled = [0] * shards
    places = []
    for part in sorted(counts):
        shard = shard_of[item_of.get(part, part)]
        places.append((part, shard, filled[shard]))
        filled[shard] += counts[part][1]
    placed = spark.createDataFrame(places, "part long, shard int, before long")
    order = Window.partitionBy("part").orderBy("id", "text_crc32")
    return parted.join(F.broadcast(placed), "part").select(
        F.col("id").alias(key), "size", "text_crc32", "shard",
        (F.col("before") + F.row_number().over(order) - 1).alias("slot"))
