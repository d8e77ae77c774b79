"""Publishing one named file per row, atomically, from the executors.

Each task writes its documents into a staging folder that this run creates
under the output root, then renames each one into place, so a reader sees a
document either whole or not at all, and a rerun replaces files instead of
adding copies.  Documents reach Python in pieces, so they may be of any size there.
The staging folder (with anything a failed task left in it) is removed when the
publish finishes.  The result is a manifest table with
PATH and SIZE_BYTES of each document, written once to a work folder so that later
actions read it instead of writing the documents again.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerprint.session import ship_package

# Bytes of a document that a Python worker is handed at a time.
PIECE_BYTES = 8 << 20
LAST_PIECE = "_LAST_PIECE"


def filesystem(root: str):
    """(pyarrow filesystem, path inside it) of a local path or a filesystem URI."""
    from pyarrow import fs

    if "://" in root:
        return fs.FileSystem.from_uri(root)
    return fs.LocalFileSystem(), root


def _writer(root: str, staging: str, path_col: str, content_col: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = filesystem(root)
        _, stage = filesystem(staging)
        made: set[str] = set()
        out, temp, size = None, "", 0
        try:
            for batch in batches:
                paths, ends, sizes = batch.column(path_col).to_pylist(), batch.column(LAST_PIECE), []
                for rel, content, last in zip(paths, batch.column(content_col), ends.to_pylist()):
                    if out is None:
                        temp, size = f"{stage}/{uuid.uuid4().hex}.part", 0
                        out = fs.open_output_stream(temp)
                    # A view of the batch, not a copy.
                    data = content.as_buffer()
                    out.write(data)
                    size += data.size
                    if last:
                        out.close()
                        final = f"{base}/{rel}"
                        parent = final.rsplit("/", 1)[0]
                        if parent not in made:
                            fs.create_dir(parent, recursive=True)
                            made.add(parent)
                        fs.move(temp, final)
                        out = None
                        sizes.append((f"{root}/{rel}", size))
                kept = {name: batch.column(name).filter(ends) for name in batch.schema.names
                        if name not in (path_col, content_col, LAST_PIECE)}
                yield pa.RecordBatch.from_pydict(kept | {
                    "PATH": pa.array([path for path, _ in sizes], pa.string()),
                    "SIZE_BYTES": pa.array([n for _, n in sizes], pa.int64())})
        except BaseException:
            if out is not None:
                try:
                    out.close()
                    fs.delete_file(temp)
                except OSError:
                    pass
            raise

    return write


def _pieces(docs: DataFrame, content_col: str) -> DataFrame:
    """``docs`` with a row for every PIECE_BYTES of a document, in order, the last of which is marked."""
    whole = docs.withColumn(content_col, F.col(content_col).cast("binary"))
    size = F.coalesce(F.octet_length(content_col), F.lit(0))
    starts = F.sequence(F.lit(1), F.greatest(size, F.lit(1)), F.lit(PIECE_BYTES))
    cut = whole.select("*", F.explode(starts).alias("_START"))
    return cut.withColumns({
        LAST_PIECE: F.col("_START").cast("long") + PIECE_BYTES > size,
        content_col: F.substring(content_col, F.col("_START"), F.lit(PIECE_BYTES))}).drop("_START")


def publish(docs: DataFrame, root: str, manifest_dir: str, path_col: str = "REL_PATH",
            content_col: str = "CONTENT") -> DataFrame:
    """Write ``content_col`` of every row to ``root/<path_col>``; return the manifest.

    ``docs`` holds the relative path and the content (text is written as UTF-8,
    binary as is).  Its other columns, such as the document's key and an error
    status, go into the manifest.  Runs one Spark job and reads the manifest back
    from a new folder below ``manifest_dir``.
    """
    ship_package(docs.sparkSession)
    root = root.rstrip("/")
    fs, base = filesystem(root)
    manifest = f"{manifest_dir.rstrip('/')}/run-{uuid.uuid4().hex[:12]}"
    staging_rel = f"_staging-{uuid.uuid4().hex}"
    fs.create_dir(f"{base}/{staging_rel}", recursive=True)
    try:
        kept = [f for f in docs.schema.fields if f.name not in (path_col, content_col)]
        written = _pieces(docs.select(*[f.name for f in kept], path_col, content_col), content_col).mapInArrow(
            _writer(root, f"{root}/{staging_rel}", path_col, content_col),
            T.StructType([*kept, T.StructField("PATH", T.StringType()), T.StructField("SIZE_BYTES", T.LongType())]))
        written.write.parquet(manifest)
    finally:
        fs.delete_dir(f"{base}/{staging_rel}")
    return docs.sparkSession.read.parquet(manifest)


MOVES = T.StructType([
    T.StructField("SOURCE_PATH", T.StringType()),
    T.StructField("DEST_PATH", T.StringType()),
    T.StructField("MOVED", T.BooleanType()),
])


def _mover(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    from pyarrow import fs as pafs

    for batch in batches:
        moved = []
        for source, dest in zip(batch["SOURCE_PATH"], batch["DEST_PATH"]):
            fs, src = filesystem(source)
            _, dst = filesystem(dest)
            if fs.get_file_info(src).type == pafs.FileType.File:
                fs.create_dir(dst.rsplit("/", 1)[0], recursive=True)
                fs.move(src, dst)
                moved.append(True)
            else:
                moved.append(fs.get_file_info(dst).type == pafs.FileType.File)
        yield pd.DataFrame({"SOURCE_PATH": batch["SOURCE_PATH"], "DEST_PATH": batch["DEST_PATH"],
                            "MOVED": pd.Series(moved, dtype="bool")})


def move_files(pairs: DataFrame, result_dir: str) -> DataFrame:
    """Move every SOURCE_PATH to DEST_PATH (a rename), from the executors.

    Safe to repeat: a source already gone counts as moved when its
    destination exists.  Returns SOURCE_PATH, DEST_PATH and MOVED, written
    once to ``result_dir``, a new folder.
    """
    ship_package(pairs.sparkSession)
    pairs.select("SOURCE_PATH", "DEST_PATH").mapInPandas(_mover, MOVES).write.parquet(result_dir)
    return pairs.sparkSession.read.parquet(result_dir)
