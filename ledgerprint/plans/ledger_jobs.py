"""Jobs around the ledger itself: loading it, cutting extracts from it, correcting statements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerprint.functions.money import MONEY
from ledgerprint.operators import requests
from ledgerprint.operators.prepare import uppercase_columns
from ledgerprint.operators.sequence import PLAN_YEAR_AMOUNTS, number_rows
from ledgerprint.operators.balances import BALANCES
from ledgerprint.operators.totals import MEASURES, fill_keys_and_measures
from ledgerprint.plans.jobs import publish_statements
from ledgerprint.plans.render_queries import DEFAULT_RUN_TS, statement_parts
from ledgerprint.session import session_zone, work_folder
from ledgerprint.tables import materialize, read_table

CHANGES = ("EMPLOYEE_CHANGE", "AUTOMATIC_CHANGE", "MATCHING_CHANGE", "ROW_TOTAL_CHANGE")


def ledger_load_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Prepare the ledger for reporting: each posting once, unusable ones set apart.

    Rows equal in entry_id are copies of one posting.  One without posting date, or whose
    participant is unknown, goes to the quarantine with its reason.  Writes the tables
    ``ledger_entries.parquet`` and ``quarantine.parquet`` below ``root``, which must not
    have them yet.  Returns ENTRY_ID, COPIES, REASON and TOTAL_GAP, by how much the row
    total differs from the sum of its parts.
    """
    root = (root or work_folder(spark, "clean-ledger")).rstrip("/")
    ledger, participants = (read_table(spark, folder, t) for t in ("ledger_entries", "participants"))
    postings = ledger.groupBy("entry_id").agg(F.min(F.struct(*ledger.columns)).alias("posting"),
                                              F.count(F.lit(1)).alias("copies"))
    known = participants.select(F.col("ssn").alias("known")).distinct()
    reason = (F.when(F.col("posting.post_date").isNull(), "no_date")
              .when(F.col("known").isNull(), "unknown_participant"))
    judged = materialize(
        postings.join(known, F.col("posting.part_ssn") == F.col("known"), "left")
        .select("posting", "copies", reason.alias("reason")), "postings")
    judged.where("reason is null").select("posting.*").write.parquet(f"{root}/ledger_entries.parquet")
    judged.where("reason is not null").select("posting.*", "reason").write.parquet(f"{root}/quarantine.parquet")

    def amount(name: str) -> Column:
        return F.coalesce(F.col(f"posting.{name}"), F.lit(0).cast(MONEY))

    gap = amount("row_total") - amount("employee") - amount("automatic") - amount("matching")
    return judged.select(F.col("posting.entry_id").alias("ENTRY_ID"), F.col("copies").alias("COPIES"),
                         F.col("reason").alias("REASON"), gap.cast(MONEY).alias("TOTAL_GAP"))


def _accepted(spark: SparkSession, folder: str) -> DataFrame:
    return materialize(requests.accepted_requests(read_table(spark, folder, "report_requests"),
                                                  read_table(spark, folder, "report_routes")), "accepted")


def _summed_for(accepted: DataFrame, ledger: DataFrame, keys: list[str], within: Column) -> DataFrame:
    """The ledger summed by participant and ``keys``, joined to each request for which ``within`` holds.

    Adds COPIES, the number of ledger rows.  Summing first keeps the rows of a large
    participant from being joined one by one.
    """
    rows = fill_keys_and_measures(ledger, [k for k in keys if k in ("ACTIVITY", "FUND")])
    summed = rows.groupBy("PART_SSN", *keys).agg(
        F.count(F.lit(1)).alias("COPIES"), *[F.sum(m).alias(m) for m in MEASURES])
    wanted = accepted.select("REQUEST_ID", "REQUESTED_AT", F.col("PART_SSN").alias("WANTED"), "POST_DATE_START", "POST_DATE_END")
    return wanted.join(summed, (F.col("PART_SSN") == F.col("WANTED")) & within)


def ledger_extract_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The extracts behind the plan-year and balance reports, computed from the ledger.

    For each accepted request: its contributions within the period by year and activity
    (EXTRACT 'plan_year'), and the balance of each fund at the period's end (EXTRACT
    'balance').  Both are also written below ``root`` as the tables that the report jobs
    read, ``plan_year_extract.parquet`` and ``balance_snapshots.parquet``, which must not
    exist yet.
    """
    root = (root or work_folder(spark, "extracts")).rstrip("/")
    accepted = _accepted(spark, folder)
    ledger = requests.scoped_ledger(accepted, read_table(spark, folder, "ledger_entries"), whole_past=True)
    rows = _summed_for(accepted, ledger, ["POST_DATE", "ACTIVITY", "FUND"], F.col("POST_DATE") <= F.col("POST_DATE_END"))
    no_text = F.lit(None).cast("string")
    kinds = F.array_compact(F.array(
        F.when(F.col("POST_DATE") >= F.col("POST_DATE_START"), F.struct(
            F.lit("plan_year").alias("EXTRACT"), F.year("POST_DATE").alias("PLAN_YEAR"), F.col("ACTIVITY"), no_text.alias("FUND"))),
        F.struct(F.lit("balance").alias("EXTRACT"), F.lit(None).cast("int").alias("PLAN_YEAR"), no_text.alias("ACTIVITY"),
                 F.col("FUND"))))
    keys = ["EXTRACT", "PLAN_YEAR", "ACTIVITY", "FUND"]
    summed = rows.select("REQUEST_ID", *MEASURES, F.explode(kinds).alias("_OF")).select("REQUEST_ID", "_OF.*", *MEASURES).groupBy(
        "REQUEST_ID", *keys).agg(*[F.sum(m).cast(MONEY).alias(m) for m in MEASURES])
    extracts = materialize(number_rows(summed, ["REQUEST_ID", "EXTRACT"], keys[1:], "SEQ").select(
        "REQUEST_ID", "EXTRACT", "SEQ", *keys[1:], *MEASURES), "extracts")
    key = [F.col("REQUEST_ID").alias("request_id"), F.col("SEQ").alias("seq")]
    extracts.where("EXTRACT = 'plan_year'").select(
        *key, F.col("PLAN_YEAR").alias("plan_year"), F.col("ACTIVITY").alias("activity"),
        *[F.col(m).cast("string").alias(a.lower()) for m, a in zip(MEASURES, PLAN_YEAR_AMOUNTS)],
    ).write.parquet(f"{root}/plan_year_extract.parquet")
    extracts.where("EXTRACT = 'balance'").select(
        *key, *[F.lit(None).cast("date").alias(c) for c in ("post_date1", "pay_date1")],
        *[no_text.alias(c) for c in ("activity1", "ae1", "rv1")], F.col("FUND").alias("fund_short_name"),
        *[F.col(m).alias(b.lower()) for m, b in zip(MEASURES, BALANCES)],
    ).write.parquet(f"{root}/balance_snapshots.parquet")
    return extracts


def statement_correction_job(spark: SparkSession, folder: str, root: str | None = None,
                             run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Find statements that later postings have made stale, and publish corrected ones.

    A statement was issued when it was requested, from the rows loaded by then.  Returns per
    accepted request its STATUS ('corrected' or 'current'), LATE_ROWS, what they change in
    each total, and the paths of the corrected documents.  Their names end in
    ``_corrected``, so the issued ones stay.
    """
    accepted = _accepted(spark, folder)
    ledger = read_table(spark, folder, "ledger_entries")
    late = _summed_for(accepted, requests.scoped_ledger(accepted, ledger), ["POST_DATE", "LOADED_AT"],
                       F.col("POST_DATE").between(F.col("POST_DATE_START"), F.col("POST_DATE_END"))
                       & (F.col("LOADED_AT") > F.col("REQUESTED_AT")))
    changes = materialize(late.groupBy("REQUEST_ID").agg(
        F.sum("COPIES").alias("LATE_ROWS"), *[F.sum(m).cast(MONEY).alias(c) for m, c in zip(MEASURES, CHANGES)]), "changes")
    stale = accepted.join(changes, "REQUEST_ID", "left_semi")
    parts = statement_parts(stale, read_table(spark, folder, "participants"), ledger, run_ts,
                            F.concat(F.col("REQUEST_ID").cast("string"), F.lit("_corrected")))
    parts = type(parts)(parts.requests, parts.headers, materialize(parts.lines, "statement-lines"))
    written = publish_statements(parts, (root or work_folder(spark, "documents")).rstrip("/"), session_zone(spark))
    out = accepted.select("REQUEST_ID").join(changes, "REQUEST_ID", "left")
    for kind, manifest in written.items():
        out = out.join(manifest.select("REQUEST_ID", F.col("PATH").alias(f"{kind.upper()}_PATH")), "REQUEST_ID", "left")
    return out.select(
        "REQUEST_ID", F.when(F.col("LATE_ROWS").isNull(), "current").otherwise("corrected").alias("STATUS"),
        F.coalesce("LATE_ROWS", F.lit(0)).cast("long").alias("LATE_ROWS"),
        *[F.coalesce(F.col(c), F.lit(0)).cast(MONEY).alias(c) for c in CHANGES], "HTML_PATH", "PDF_PATH")
