"""Documents written in pieces equal those built whole."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from conftest import data_root
from ledgerprint.operators import sequence
from ledgerprint.operators.prepare import uppercase_columns
from ledgerprint.plans import jobs, render_queries
from ledgerprint.render import html
from ledgerprint.sinks.joined import publish_joined
from ledgerprint.tables import read_table


def test_pieces_of_many_tasks_are_joined_in_order(spark, scratch):
    """Made-up pieces: a document over many tasks, one of a single piece, an empty one; marks are places in the whole."""
    texts = {f"a/{name}": [f"<{name}{i}>" * (i % 4) for i in range(size)] for name, size in (("long", 500), ("short", 2), ("empty", 1))}
    rows = [(path, i * 10, text.encode(), [len(text) // 2]) for path, pieces in texts.items() for i, text in enumerate(pieces)]
    pieces = spark.createDataFrame(rows, "REL_PATH string, PIECE_NO long, CONTENT binary, MARKS array<long>").repartition(7)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for _ in range(2):
            plain = publish_joined(pieces.drop("MARKS"), f"{scratch}/plain", f"{scratch}/manifest-{_}").collect()
        publish_joined(pieces, f"{scratch}/marked", f"{scratch}/manifest", b"start",
                       lambda marks, count, size: iter([f"|{list(marks)}|{count}|{size}".encode()])).collect()
        assert spark.read.parquet(f"{scratch}/manifest/segments").where("REL_PATH = 'a/long'").count() > 1
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {r.PATH: r.SIZE_BYTES for r in plain} == {f"{scratch}/plain/{path}": len("".join(parts)) for path, parts in texts.items()}
    assert sorted(p.name for p in Path(f"{scratch}/plain").rglob("*") if p.is_file()) == ["empty", "long", "short"]
    for path, parts in texts.items():
        assert Path(f"{scratch}/plain/{path}").read_text() == "".join(parts)
        whole, marks = "start", []
        for text in parts:
            marks.append(len(whole) + len(text) // 2)
            whole += text
        assert Path(f"{scratch}/marked/{path}").read_text() == f"{whole}|{marks}|{len(marks)}|{len(whole)}"


def test_reports_in_pieces_equal_whole_ones(spark, scratch):
    folder = str(data_root() / "odd")
    for job, render in ((jobs.plan_year_report_job, render_queries.render_plan_year_html),
                        (jobs.balance_report_job, render_queries.render_balance_html)):
        whole = {r.REQUEST_ID: r.HTML for r in render(spark, folder).collect()}
        assert {r.REQUEST_ID: Path(r.HTML_PATH).read_text() for r in job(spark, folder, f"{scratch}/out").collect()} == whole
    rows = html.plan_year_rows(sequence.plan_year_lines(uppercase_columns(read_table(spark, folder, "plan_year_extract"))))

    def texts(size: int) -> dict:
        pieces = html.line_pieces(rows, size=size).groupBy("REQUEST_ID").agg(F.array_sort(F.collect_list(F.struct("PIECE_NO", "CONTENT"))).alias("P"))
        return {r.REQUEST_ID: b"".join(p.CONTENT for p in r.P) for r in pieces.collect()}

    assert texts(2) == texts(1 << 20)


def test_pieces_are_written_by_as_many_tasks_as_asked(spark, scratch):
    """Made-up pieces, so small that Spark would give all of them to one task."""
    pieces = spark.range(1000).selectExpr("'long' AS REL_PATH", "id AS PIECE_NO", "CAST(concat(id, ';') AS BINARY) AS CONTENT")
    publish_joined(pieces, f"{scratch}/out", f"{scratch}/manifest", tasks=5)
    assert spark.read.parquet(f"{scratch}/manifest/segments").count() == 5
    assert Path(f"{scratch}/out/long").read_text() == "".join(f"{i};" for i in range(1000))
