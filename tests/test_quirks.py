"""Statement behaviours kept or changed on purpose, each on a few rows built here."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

from pyspark.sql import functions as F

from conftest import data_root
from ledgerprint.functions.dates import format_dates, run_stamp
from ledgerprint.functions.text import escape_html, report_path
from ledgerprint.operators import sequence, statements
from ledgerprint.plans.render_queries import statement_html, statement_parts
from ledgerprint.tables import read_table

D = dt.date
M = Decimal


def frame(spark, table: str, rows: list[dict]):
    """Rows with the schema of ``table`` in the odd tables (missing fields NULL)."""
    schema = read_table(spark, str(data_root() / "odd"), table).schema
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def ledger_row(i, ssn, post, activity, fund, ae="A", rv="R", amount="1.00"):
    return {"entry_id": i, "part_ssn": ssn, "post_date": post, "activity": activity, "fund": fund,
            "ae": ae, "rv": rv, "employee": M(amount), "automatic": M("0.00"),
            "matching": M("0.00"), "row_total": M(amount),
            "loaded_at": dt.datetime(2026, 1, 1)}


def accepted(spark, *requests):
    rows = [{"request_id": rid, "part_ssn": ssn, "post_date_start": lo, "post_date_end": hi,
             "report_code": "STMT", "requested_at": dt.datetime(2026, 1, 1)}
            for rid, ssn, lo, hi in requests]
    df = frame(spark, "report_requests", rows)
    return df.toDF(*[c.upper() for c in df.columns])


def test_loan_repayment_prints_before_loan(spark):
    ledger = frame(spark, "ledger_entries", [
        ledger_row(1, "100", D(2024, 1, 5), "Loan", "G"),
        ledger_row(2, "100", D(2024, 1, 5), "Loan Repayment", "G"),
    ])
    lines = statements.statement_lines(accepted(spark, (1, "100", D(2024, 1, 1), D(2024, 12, 31))), ledger)
    body = [r["ACTIVITY"] for r in lines.where(F.col("LINE_TYPE") == "detail").orderBy("LINE_NO").collect()]
    assert body == ["Loan Repayment", "Loan"]


def test_flags_blank_on_continuation_lines_even_when_they_differ(spark):
    ledger = frame(spark, "ledger_entries", [
        ledger_row(1, "100", D(2024, 1, 5), "Contribution", "C", ae="A1", rv="R1"),
        ledger_row(2, "100", D(2024, 1, 5), "Contribution", "G", ae="A2", rv="R2"),
    ])
    lines = statements.statement_lines(accepted(spark, (1, "100", D(2024, 1, 1), D(2024, 12, 31))), ledger)
    labelled = statements.label_lines(lines).where(F.col("LINE_TYPE") == "detail").orderBy("LINE_NO").collect()
    assert [(r["AE_TEXT"], r["RV_TEXT"], r["POST_DATE_TEXT"]) for r in labelled] == [
        ("A1", "R1", "2024-01-05"), ("", "", "")]
    assert [r["AE"] for r in labelled] == ["A1", "A2"]


def test_null_and_blank_fund_are_separate_details_sharing_a_subtotal(spark):
    ledger = frame(spark, "ledger_entries", [
        ledger_row(1, "100", D(2024, 1, 5), "Contribution", None, amount="1.00"),
        ledger_row(2, "100", D(2024, 1, 5), "Contribution", " ", amount="2.00"),
    ])
    from ledgerprint.operators.totals import activity_subtotals, aggregate_detail

    detail = aggregate_detail(ledger).collect()
    assert sorted(r["EMPLOYEE"] for r in detail) == [M("1.00"), M("2.00")]
    assert all(r["FUND"] == " " for r in detail)
    sub = activity_subtotals(ledger).collect()
    assert len(sub) == 1 and sub[0]["EMPLOYEE"] == M("3.00")


def test_request_without_rows_gets_a_document_with_a_bare_footer(spark):
    ledger = frame(spark, "ledger_entries", [ledger_row(1, "100", D(2020, 1, 5), "Contribution", "G")])
    participants = read_table(spark, str(data_root() / "odd"), "participants").limit(0)
    req = accepted(spark, (7, "100", D(2024, 1, 1), D(2024, 12, 31)))
    parts = statement_parts(req, participants, ledger)
    assert parts.lines.count() == 0
    docs = statement_html(parts, "UTC").collect()
    assert len(docs) == 1 and "<td>******</td>" in docs[0]["HTML"]


def test_large_statements_are_sorted_once(spark):
    ledger = frame(spark, "ledger_entries", [
        ledger_row(i, "100", D(2024, 1, day), activity, fund)
        for i, (day, activity, fund) in enumerate([(5, "Loan", "G"), (5, "Loan", "C"), (5, "Loan Repayment", "G"), (6, "Loan", "G")])])
    participants = read_table(spark, str(data_root() / "odd"), "participants").limit(0)
    req = accepted(spark, (7, "100", D(2024, 1, 1), D(2024, 12, 31)), (8, "100", D(2024, 1, 6), D(2024, 1, 6)))
    parts = statement_parts(req, participants, ledger)
    labelled = statements.label_lines(statements.statement_lines(req, ledger))
    assert parts.lines.columns == labelled.columns
    assert sorted(map(str, parts.lines.collect())) == sorted(map(str, labelled.collect()))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = statement_html(parts, "UTC")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # Once to number and label the lines; finished documents are not sorted to be joined.
    assert len(re.findall(r"Sort \[REQUEST_ID#\d+L? ASC NULLS FIRST, ", plan)) == 1
    assert re.search(r"ShuffledHashJoin [^\n]* LeftOuter, BuildLeft", plan)


def test_plan_year_leading_singleton_merges_by_default(spark):
    rows = [{"request_id": 1, "seq": s, "plan_year": y, "activity": "x",
             "employee_contribution": "1", "agency_automatic": "bad", "matching_dollar_contribution": None,
             "row_total": "2.5"}
            for s, y in [(1, 2019), (2, 2020), (3, 2020), (4, 2021)]]
    rows.append({"request_id": 2, "seq": 1, "plan_year": 2020, "activity": "x",
                 "employee_contribution": "1", "agency_automatic": "1",
                 "matching_dollar_contribution": "1", "row_total": "1"})
    extract = frame(spark, "plan_year_extract", rows)
    extract = extract.toDF(*[c.upper() for c in extract.columns])
    merged = sequence.plan_year_subtotals(extract).orderBy("REQUEST_ID", "SEGMENT").collect()
    assert [(r["REQUEST_ID"], r["PLAN_YEAR"], r["EMPLOYEE_CONTRIBUTION"]) for r in merged] == [
        (1, 2020, M("3.00")), (1, 2021, M("1.00"))]
    assert merged[0]["AGENCY_AUTOMATIC"] == M("0.00")
    plain = sequence.plan_year_subtotals(extract, merge_leading_singleton=False).orderBy(
        "REQUEST_ID", "SEGMENT").collect()
    assert [(r["REQUEST_ID"], r["PLAN_YEAR"], r["EMPLOYEE_CONTRIBUTION"]) for r in plain] == [
        (1, 2019, M("1.00")), (1, 2020, M("2.00")), (1, 2021, M("1.00")), (2, 2020, M("1.00"))]


def test_date_pattern_keeps_one_slash_and_null_stays_null(spark):
    df = spark.createDataFrame([(D(2020, 3, 5), None)], "POST_DATE date, PAY_DATE date")
    r = format_dates(df).first()
    assert r["FORMATTED_POST_DATE"] == "0305/2020" and r["FORMATTED_PAY_DATE"] is None


def test_run_stamp_is_one_instant_in_central_time(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 7, 1, 4, 59, 59),)], "TS timestamp")
    s = df.select(run_stamp(F.col("TS"), session_zone=spark.conf.get("spark.sql.session.timeZone")
                            ).alias("S")).first()["S"]
    assert (s["RUN_DATE"], s["RUN_TIME"], s["RUN_DAY"]) == ("30/06/26", "23:59:59", "30")


def test_document_paths_have_one_slash_and_safe_names(spark):
    df = spark.createDataFrame([("12 3/4", 9)], "K string, R long")
    path = df.select(report_path(F.col("K"), F.lit("2026"), F.lit("07"), F.lit("01"), F.col("R"),
                                 "pdf").alias("P")).first()["P"]
    assert path == "year=2026/month=07/day=01/Report_12_3_4_9.pdf"


def test_html_values_are_escaped(spark):
    # a made-up value with markup characters
    df = spark.createDataFrame([("<b>&'\"",), (None,)], "V string")
    assert [r["E"] for r in df.select(escape_html(F.col("V")).alias("E")).collect()] == [
        "&lt;b&gt;&amp;&#39;&quot;", ""]
