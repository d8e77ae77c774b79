"""Writing pages to WARC archives and reading records back whole.

Long records are cut into segments, as the format allows.  The reader gathers the
segments of a record by the identifier of its first one, puts them in order, checks the
total length, and undoes the chunked transfer framing of the stored response.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerprint.session import ship_package

#: Bytes of a segment, and of a chunk of the transfer framing.
SEGMENT_BYTES = 32 * 1024
CHUNK_BYTES = 8 * 1024
#: Shorter payloads are stored again rather than referred to.
REVISIT_BYTES = 100
RECORDS_A_FILE = 20_000
END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _pieces(data: Column, size: int) -> Column:
    """Binary ``data`` in pieces of ``size`` bytes; at least one."""
    last = F.greatest(F.ceil(F.octet_length(data) / size).cast("int"), F.lit(1)) - 1
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(data, i * size + 1, F.lit(size)))


def _chunked(payload: Column) -> Column:
    """The payload in chunked transfer framing, as a string of the same bytes."""
    framed = F.transform(F.filter(_pieces(payload, CHUNK_BYTES), lambda c: F.octet_length(c) > 0), lambda c: F.concat(
        F.hex(F.octet_length(c)), F.lit("\r\n"), c.cast("string"), F.lit("\r\n")))
    return F.concat(F.array_join(framed, ""), F.lit("0\r\n\r\n"))


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value."""
    return F.coalesce(F.concat(F.lit(f"\r\n{name}: "), value.cast("string")), F.lit(""))


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write a record for every page as gzipped archives in the new folder ``path``.

    Of pages with equal payloads of 100 bytes or more, that with the smallest key is stored
    as response; the others are revisit records that refer to it.  A null page is empty.
    A page without a key is named by its digest.  Keys should be unique: rows that repeat
    both key and page come back as one record where they take several segments.
    """
    data = pages.select(F.col(key).alias("id"), F.regexp_replace(F.col(url), r"[\r\n]+", " ").alias("url"),
                        F.coalesce(F.col(html), F.lit("")).cast("binary").alias("payload")).withColumn(
        "digest", F.sha2("payload", 256))
    repeated = (data.where(F.octet_length("payload") >= REVISIT_BYTES).groupBy("digest")
                .agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    known = data.join(repeated, "digest", "left").withColumn("first", F.expr("nullif(first, id)"))
    kept = F.col("first").isNull()
    response = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"),
        F.when(kept, F.concat(F.lit("\r\nTransfer-Encoding: chunked\r\n\r\n"), _chunked(F.col("payload")))).otherwise(
            F.concat(F.lit("\r\nContent-Length: "), F.octet_length("payload").cast("string"), F.lit("\r\n\r\n"))))
    segments = known.withColumn("block", response.cast("binary")).select(
        "id", "url", "digest", "first", F.octet_length("block").alias("total"),
        F.posexplode(_pieces(F.col("block"), SEGMENT_BYTES)).alias("i", "part"))
    cut, later = F.col("total") > SEGMENT_BYTES, F.col("i") > 0
    last = (F.col("i") + 1) * SEGMENT_BYTES >= F.col("total")
    name = F.concat(F.lit("<urn:page:"), F.coalesce(F.col("id").cast("string"), F.concat(F.lit("sha256:"), "digest")), F.lit(">"))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(later, "continuation").when(kept, "response").otherwise("revisit"),
        _header("WARC-Record-ID", F.when(later, F.regexp_replace(name, ">", F.concat(
            F.lit(":"), F.col("i").cast("string"), F.lit(">")))).otherwise(name)),
        _header("WARC-Date", F.date_format(F.convert_timezone(None, F.lit("UTC"), F.localtimestamp()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Segment-Number", F.when(cut, F.col("i") + 1)),
        _header("WARC-Segment-Origin-ID", F.when(later, name)),
        _header("WARC-Segment-Total-Length", F.when(cut & last, F.col("total"))),
        _header("WARC-Payload-Digest", F.when(~later, F.concat(F.lit("sha256:"), F.col("digest")))),
        _header("WARC-Refers-To", F.when(~kept & ~later, F.concat(F.lit("<urn:page:"), F.col("first").cast("string"), F.lit(">")))),
        _header("WARC-Profile", F.when(~kept & ~later, F.lit(PROFILE))),
        _header("Content-Type", F.when(~later, F.lit("application/http; msgtype=response"))),
        _header("Content-Length", F.octet_length("part")), F.lit(END), F.col("part").cast("string"))
    segments.select(record.alias("record")).write.option("lineSep", END).option("compression", "gzip").option(
        "maxRecordsPerFile", RECORDS_A_FILE).text(path)


PARSED = ("record_id string, record_type string, refers_to string, origin string, segment int, total_length long, "
          "digest string, block binary")
_NAMES = ("warc-record-id", "warc-type", "warc-refers-to", "warc-segment-origin-id", "warc-segment-number",
          "warc-segment-total-length", "warc-payload-digest")


def _records(content: bytes) -> Iterator[tuple]:
    """The records of one archive, read as a stream."""
    plain = content[:2] != b"\x1f\x8b"
    file = io.BytesIO(content) if plain else io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content)), 1 << 20)
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record begins with {line[:40]!r}")
        headers = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        record, kind, refers, origin, segment, total, digest = map(headers.get, _NAMES)
        yield (record, kind, refers, origin, segment and int(segment), total and int(total), digest,
               file.read(int(headers["content-length"])))


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.string()] * 4 + [pa.int32(), pa.int64(), pa.string(), pa.binary()]
    names = [f.split()[0] for f in PARSED.split(", ")]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    for files in batches:
        for content in files.column(0):
            rows, size = [], 0
            for row in _records(content.as_py()):
                rows.append(row)
                size += len(row[-1])
                if size > 4 << 20 or len(rows) >= 1000:
                    yield batch(rows)
                    rows, size = [], 0
            if rows:
                yield batch(rows)


def payload(response: bytes) -> tuple[bytes, int | None]:
    """The body of a stored HTTP response without its framing, and the length that its header states."""
    head, _, body = response.partition(b"\r\n\r\n")
    headers = {n.strip().lower(): v.strip() for n, _, v in (x.partition(b":") for x in head.split(b"\r\n")[1:])}
    if headers.get(b"transfer-encoding", b"").lower() != b"chunked":
        return body, int(headers[b"content-length"]) if b"content-length" in headers else None
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].partition(b";")[0], 16)
        if not size:
            return b"".join(parts), None
        parts.append(body[end + 2:end + 2 + size])
        at = end + 2 + size + 2


def _payloads(blocks: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([payload(b) if b is not None else (None, None) for b in blocks], columns=["payload", "stated"])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives in ``path``, its segments put together.

    Columns: record_id, record_type, refers_to, payload, payload_bytes, payload_digest (bare
    hexadecimal SHA-256) and complete.  A record with a missing segment, or of another total
    length than its last segment states, is incomplete and has no payload.  A revisit has no
    payload either, but the length and digest of the one that it refers to.
    """
    ship_package(spark)
    records = spark.read.format("binaryFile").load(path).select("content").mapInArrow(_parse, PARSED)
    whole = records.where("segment is null").select("record_id", "record_type", "refers_to", "digest", "block",
                                                     F.lit(True).alias("complete"))
    ordered = F.sort_array(F.collect_set(F.struct("segment", "block")))
    parts = records.where("segment is not null").groupBy(F.coalesce("origin", "record_id").alias("record_id")).agg(
        F.max(F.when(F.col("origin").isNull(), F.struct("record_type", "refers_to", "digest"))).alias("head"),
        F.max("total_length").alias("total"), ordered.alias("parts"))
    joined = parts.select("record_id", "head.*", "total", F.col("parts.segment").alias("numbers"), F.array_join(
        F.transform("parts.block", lambda b: b.cast("string")), "").cast("binary").alias("block"))
    complete = F.coalesce((F.octet_length("block") == F.col("total")) & (
        F.col("numbers") == F.sequence(F.lit(1), F.size("numbers"))), F.lit(False))
    gathered = joined.withColumn("complete", complete).select(
        "record_id", "record_type", "refers_to", "digest", F.when(F.col("complete"), F.col("block")).alias("block"), "complete")
    undo = F.pandas_udf(_payloads, "payload binary, stated long")
    read = whole.union(gathered).withColumn("read", undo("block")).drop("block")
    revisit = F.col("record_type") == "revisit"
    body = F.when(~revisit, F.col("read.payload"))
    return read.select(
        "record_id", "record_type", "refers_to", body.alias("payload"),
        F.when(revisit, F.col("read.stated")).otherwise(F.octet_length(body)).alias("payload_bytes"),
        F.when(revisit, F.substring_index("digest", ":", -1)).otherwise(F.sha2(body, 256)).alias("payload_digest"),
        "complete")
