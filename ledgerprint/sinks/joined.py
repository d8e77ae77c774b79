"""Publishing documents that are larger than a task should hold.

Each document comes as numbered pieces.  Many tasks write neighbouring pieces into
segment files in a staging folder; then one task for each document appends its segments, a
block at a time, and renames the result into place.  A document that fits one segment is
only renamed.  No task holds more than a batch of pieces, and a rerun replaces files.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerprint.session import ship_package
from ledgerprint.sinks.files import filesystem

BLOCK = 8 << 20
MARK = np.dtype("<i8")

SEGMENTS = T.StructType([
    T.StructField("REL_PATH", T.StringType()),
    T.StructField("FIRST_PIECE", T.LongType()),
    T.StructField("SEGMENT", T.StringType()),
    T.StructField("SIZE_BYTES", T.LongType()),
    T.StructField("MARK_COUNT", T.LongType()),
])
JOINED = T.StructType([T.StructField("PATH", T.StringType()), T.StructField("SIZE_BYTES", T.LongType())])

# (offsets of the document's marks, their number, bytes so far) -> what ends the document
Closing = Callable[[Iterator[int], int, int], Iterator[bytes]]


def _segment_writer(staging: str):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, stage = filesystem(staging)
        segment, out, marks = None, None, None

        def closed() -> pd.DataFrame:
            out.close()
            marks.close()
            return pd.DataFrame([segment], columns=SEGMENTS.names)

        for batch in batches:
            for path, number, content, places in zip(batch["REL_PATH"], batch["PIECE_NO"], batch["CONTENT"], batch["MARKS"]):
                if segment is None or segment[0] != path:
                    if segment is not None:
                        yield closed()
                    name = uuid.uuid4().hex
                    segment = [path, number, name, 0, 0]
                    out, marks = (fs.open_output_stream(f"{stage}/{name}{end}") for end in ("", ".marks"))
                marks.write((np.asarray(places, MARK) + segment[3]).tobytes())
                out.write(content)
                segment[3] += len(content)
                segment[4] += len(places)
        if segment is not None:
            yield closed()

    return write


def _joiner(root: str, staging: str, opening: bytes, closing: Closing | None):
    def blocks(fs, path: str) -> Iterator[bytes]:
        with fs.open_input_stream(path) as source:
            while block := source.read(BLOCK):
                yield block

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs as pafs

        fs, base = filesystem(root)
        _, stage = filesystem(staging)
        for batch in batches:
            rows = []
            for path, segments in zip(batch["REL_PATH"], batch["SEGMENTS"]):
                final = f"{base}/{path}"
                fs.create_dir(final.rsplit("/", 1)[0], recursive=True)
                if len(segments) == 1 and not opening and closing is None:
                    only = f"{stage}/{segments[0]['SEGMENT']}"
                    # It is gone if an earlier attempt of this task has moved it.
                    if fs.get_file_info(only).type == pafs.FileType.File:
                        fs.move(only, final)
                    rows.append((f"{root}/{path}", segments[0]["SIZE_BYTES"]))
                    continue
                size = len(opening)
                starts = []
                temp = f"{stage}/{uuid.uuid4().hex}"
                with fs.open_output_stream(temp) as out:
                    out.write(opening)
                    for segment in segments:
                        starts.append(size)
                        for block in blocks(fs, f"{stage}/{segment['SEGMENT']}"):
                            out.write(block)
                        size += segment["SIZE_BYTES"]
                    if closing:
                        offsets = (offset for start, segment in zip(starts, segments)
                                   for block in blocks(fs, f"{stage}/{segment['SEGMENT']}.marks")
                                   for offset in (np.frombuffer(block, MARK) + start).tolist())
                        for end in closing(offsets, sum(s["MARK_COUNT"] for s in segments), size):
                            out.write(end)
                            size += len(end)
                fs.move(temp, final)
                rows.append((f"{root}/{path}", size))
            yield pd.DataFrame(rows, columns=JOINED.names)

    return join


def publish_joined(pieces: DataFrame, root: str, manifest_dir: str, opening: bytes = b"", closing: Closing | None = None,
                   tasks: int | None = None) -> DataFrame:
    """Write every document of ``pieces`` to ``root/<REL_PATH>``; return PATH and SIZE_BYTES of each.

    ``pieces`` has REL_PATH, PIECE_NO (unique within a document), CONTENT (binary) and, if
    wanted, MARKS: places within CONTENT, as an array.  A document is ``opening``, its
    pieces in order, and what ``closing`` yields when it is told where in the document all marks lie.
    ``manifest_dir`` must not hold an earlier manifest.  Name the number of ``tasks`` that write
    pieces if these are many; by default Spark merges them by their compressed size.
    """
    spark = pieces.sparkSession
    ship_package(spark)
    root = root.rstrip("/")
    fs, base = filesystem(root)
    staging = f"_staging-{uuid.uuid4().hex}"
    fs.create_dir(f"{base}/{staging}", recursive=True)
    marks = F.col("MARKS") if "MARKS" in pieces.columns else F.array().cast("array<bigint>")
    try:
        in_order = pieces.select("REL_PATH", F.col("PIECE_NO").cast("long").alias("PIECE_NO"), "CONTENT", marks.alias("MARKS")).repartitionByRange(
            *[tasks] if tasks else [], "REL_PATH", "PIECE_NO").sortWithinPartitions("REL_PATH", "PIECE_NO")
        in_order.mapInPandas(_segment_writer(f"{root}/{staging}"), SEGMENTS).write.parquet(f"{manifest_dir}/segments")
        # A document has at most one segment for each task that wrote them.
        documents = spark.read.parquet(f"{manifest_dir}/segments").groupBy("REL_PATH").agg(F.array_sort(F.collect_list(
            F.struct("FIRST_PIECE", "SEGMENT", "SIZE_BYTES", "MARK_COUNT"))).alias("SEGMENTS"))
        documents.mapInPandas(_joiner(root, f"{root}/{staging}", opening, closing), JOINED).write.parquet(f"{manifest_dir}/documents")
    finally:
        fs.delete_dir(f"{base}/{staging}")
    return spark.read.parquet(f"{manifest_dir}/documents")
