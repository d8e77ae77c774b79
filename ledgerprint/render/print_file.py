"""One PDF of many statements, written in pieces that do not know each other.

Page p of the file (from 0) has object numbers that follow from p alone, and so has the
node of the page tree above it: after the first three objects comes, for every FAN pages,
one node and then two objects a page.  So each statement's pages are written wherever its
lines are, and what joins the pieces adds the nodes and the table of places.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerprint.render.layout import Layout
from ledgerprint.render.pdf import CATALOG, FONT, column_head, page_objects, page_streams

# Pages below one node of the page tree.
FAN = 256
# The plain table of places has ten digits for each; larger files have a binary one.
PLAIN_SIZE = 10**10

PAGES_RESULT = T.StructType([
    T.StructField("CONTENT", T.BinaryType()),
    T.StructField("MARKS", T.ArrayType(T.LongType())),
    T.StructField("ERROR", T.StringType()),
])


def node_number(page: int) -> int:
    """The object number of the tree node above a page."""
    return 4 + page // FAN * (2 * FAN + 1)


def content_number(page: int) -> int:
    """The object number of a page's drawing commands; the page itself has the next one."""
    return node_number(page) + 1 + page % FAN * 2


def placed_pages(first: int, pages: list[int], texts: list[str], head: str, layout: Layout) -> tuple[bytes, list[int], str | None]:
    """The objects of a statement whose first page is page ``first`` of the file, where each begins, and an error status."""
    streams, error = page_streams(pages, texts, head, layout)
    body, marks = bytearray(), []
    for page, stream in enumerate(streams, start=first):
        number = content_number(page)
        for at, item in enumerate(page_objects(stream, number, node_number(page))):
            marks.append(len(body))
            body += b"%d 0 obj\n" % (number + at) + item + b"\nendobj\n"
    return bytes(body), marks, error


def placed_pages_column(layout: Layout):
    """A ``pandas_udf`` (FIRST_PAGE from 1, PAGES, TEXTS) -> struct<CONTENT, MARKS, ERROR> for ``layout``."""
    head = column_head(layout)

    @F.pandas_udf(PAGES_RESULT)
    def to_pages(first: pd.Series, pages: pd.Series, texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([placed_pages(int(f) - 1, list(p), list(t), head, layout) for f, p, t in zip(first, pages, texts)],
                            columns=PAGES_RESULT.names)

    return to_pages


def file_end(offsets: Iterator[int], count: int, size: int, plain_size: int = PLAIN_SIZE) -> Iterator[bytes]:
    """The page tree and the table of places, for a file of ``size`` bytes so far.

    ``offsets`` are the places of all page objects in order, ``count`` their number.
    """
    pages = count // 2
    nodes = range(0, pages, FAN)
    at = size

    def placed(number: int, item: bytes) -> tuple[int, bytes]:
        nonlocal at
        start, text = at, b"%d 0 obj\n" % number + item + b"\nendobj\n"
        at += len(text)
        return start, text

    node_places = []
    for first in nodes:
        below = range(first, min(first + FAN, pages))
        kids = b" ".join(b"%d 0 R" % (content_number(page) + 1) for page in below)
        start, text = placed(node_number(first), b"<< /Type /Pages /Parent 2 0 R /Kids [%s] /Count %d >>" % (kids, len(below)))
        node_places.append(start)
        yield text
    root = b"<< /Type /Pages /Kids [%s] /Count %d >>" % (b" ".join(b"%d 0 R" % node_number(first) for first in nodes), pages)
    top = []
    for number, item in enumerate((CATALOG, root, FONT), start=1):
        start, text = placed(number, item)
        top.append(start)
        yield text
    total = 4 + count + len(node_places)

    def table() -> Iterator[list[int]]:
        yield top
        for start in node_places:
            yield [start, *islice(offsets, 2 * FAN)]

    if at < plain_size:
        yield b"xref\n0 %d\n0000000000 65535 f \n" % total
        for places in table():
            yield b"".join(b"%010d 00000 n \n" % place for place in places)
        yield b"trailer\n<< /Size %d /Root 1 0 R >>" % total
    else:
        # The table is an object itself and lists its own place last.
        yield b"%d 0 obj\n<< /Type /XRef /Size %d /W [1 8 2] /Root 1 0 R /Length %d >>\nstream\n" % (total, total + 1, 11 * (total + 1))
        yield struct.pack(">BQH", 0, 0, 65535)
        for places in table():
            yield b"".join(struct.pack(">BQH", 1, place, 0) for place in places)
        yield struct.pack(">BQH", 1, at, 0) + b"\nendstream\nendobj"
    yield b"\nstartxref\n%d\n%%%%EOF\n" % at
