"""Statement totals reconcile with a plain Python pass over the ledger."""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from conftest import data_root
from ledgerprint.operators import requests, statements
from ledgerprint.plans import statement_queries
from ledgerprint.tables import read_table

MEASURES = ("employee", "automatic", "matching", "row_total")
CENT = Decimal("0.01")


def test_grand_totals_equal_ledger_sums_in_each_period(spark):
    folder = str(data_root() / "odd")
    routes = {r["report_code"] for r in read_table(spark, folder, "report_routes").collect()}
    ledger = defaultdict(list)
    for r in read_table(spark, folder, "ledger_entries").collect():
        ledger[r["part_ssn"]].append(r)
    expected = {}
    for q in read_table(spark, folder, "report_requests").collect():
        if (q["report_code"] not in routes or q["part_ssn"] is None
                or q["post_date_start"] is None or q["post_date_end"] is None):
            continue
        rows = [e for e in ledger.get(q["part_ssn"], [])
                if e["post_date"] is not None
                and q["post_date_start"] <= e["post_date"] <= q["post_date_end"]]
        if rows:
            expected[q["request_id"]] = tuple(
                sum((Decimal(e[m]) if e[m] is not None else Decimal(0) for e in rows),
                    Decimal(0)).quantize(CENT, rounding=ROUND_HALF_UP) for m in MEASURES)
    got = {r["REQUEST_ID"]: (r["EMPLOYEE_SUM"], r["AUTOMATIC_SUM"], r["MATCHING_SUM"],
                             r["ROW_TOTAL_SUM"])
           for r in statement_queries.statement_summary(spark, folder).collect()}
    assert got == expected


def test_scoped_ledger_keeps_exactly_what_requests_can_reach(spark):
    folder = str(data_root() / "odd")
    accepted = requests.accepted_requests(read_table(spark, folder, "report_requests"),
                                          read_table(spark, folder, "report_routes"))
    ledger = read_table(spark, folder, "ledger_entries")
    asked = accepted.collect()
    wanted, lo = {r.PART_SSN for r in asked}, min(r.POST_DATE_START for r in asked)
    hi = max(r.POST_DATE_END for r in asked)
    for whole_past in (False, True):
        expected = sorted(r.entry_id for r in ledger.collect() if r.part_ssn in wanted and r.post_date
                          and r.post_date <= hi and (whole_past or r.post_date >= lo))
        found = requests.scoped_ledger(accepted, ledger, whole_past).collect()
        assert sorted(r.ENTRY_ID for r in found) == expected
    assert requests.scoped_ledger(accepted.where(F.lit(False)), ledger).count() == 0


def _made_up_ledger(spark, rows: int = 4000):
    """One participant with most of the made-up ledger, a few others, and requests of any length."""
    import datetime as dt
    import random

    rng = random.Random(11)
    day = dt.date(2020, 1, 1)
    ledger = [(i, "1" if i % 4 else str(rng.randint(2, 9)), day + dt.timedelta(rng.randint(0, 900)) if i % 50 else None,
               rng.choice(["Loan", "Contribution", None]), rng.choice(["G", "F", None]), None, "", *[Decimal(rng.randint(-999, 999)) / 100] * 4)
              for i in range(rows)]
    periods = [(day, day), (dt.date(1, 1, 1), dt.date(9999, 12, 31)), (day + dt.timedelta(40), day + dt.timedelta(200)),
               (day + dt.timedelta(9), day), (dt.date(2040, 1, 1), dt.date(2041, 1, 1))]
    asked = [(10 * p + i, p and str(p), *period) for p in range(1, 12) for i, period in enumerate(periods)]
    led = spark.createDataFrame(ledger, "entry_id int, part_ssn string, post_date date, activity string, fund string, ae string, rv string, "
                                "employee decimal(18,2), automatic decimal(18,2), matching decimal(18,2), row_total decimal(18,2)")
    accepted = spark.createDataFrame(asked, "REQUEST_ID int, PART_SSN string, POST_DATE_START date, POST_DATE_END date")
    return led.repartition(6), accepted, ledger, asked


def test_ledger_join_equals_a_plain_loop(spark):
    led, accepted, ledger, asked = _made_up_ledger(spark)
    expected = sorted((q[0], e[0]) for q in asked for e in ledger if e[1] == q[1] and e[2] and q[2] <= e[2] <= q[3])
    assert sorted((r.REQUEST_ID, r.ENTRY_ID) for r in requests.join_ledger(accepted, led).collect()) == expected
    assert requests.join_ledger(accepted, led.limit(0)).count() == requests.join_ledger(accepted.limit(0), led).count() == 0


def test_a_large_participant_is_spread_over_tasks(spark):
    led, accepted, _, _ = _made_up_ledger(spark)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "8"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        joined = requests.join_ledger(accepted.where("REQUEST_ID = 11"), led)
        of_task = joined.groupBy(F.spark_partition_id()).count().collect()
        assert len(of_task) > 4 and max(r["count"] for r in of_task) < joined.count() / 2
        # The first exchange of the ledger comes after its partial sums.
        plan = statements.report_levels(accepted, led)._jdf.queryExecution().executedPlan().toString()
        above = [line for line in plan[:plan.rindex("entry_id")].splitlines() if "Exchange" in line or "HashAggregate" in line]
        summed = next(i for i, line in enumerate(reversed(above)) if "partial_sum(EMPLOYEE" in line)
        assert not any("hashpartitioning" in line for line in above[len(above) - summed:] if "POST_DATE" in line or "PART_SSN" in line)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
