"""Amount texts: one rounding, no text stops a job, what does not fit is null."""

from decimal import Decimal

from pyspark.sql import functions as F

from ledgerprint.functions.money import lenient_number, parse_amount


def test_amounts_are_read_exactly(spark):
    want = {"0.00499999999999999": "0.00", "12.345": "12.35", "-12.345": "-12.35", "1e2": "100.00", " 7. ": "7.00",
            "1e16": None, "1e30": None, "1,234.00": None, "": None, "9999999999999999.994": "9999999999999999.99",
            "1e-10000000": "0.00", "-1e-999999999": "0.00", "1e-99999999999999": "0.00", "0.0e999999999": "0.00", "1e999999999": None,
            "1" * 1_000_000: None, "0." + "0" * 999_999 + "5": "0.00", "0" * 999_999 + "12.3451": "12.35", "1" + "0" * 50 + "e-50": "1.00",
            "-." + "0" * 60 + "12345e61": "-1.23", "5e-3": "0.01", "4.999e-3": "0.00", "-.5e-2": "-0.01", "99999999999999999e-1": "9999999999999999.90",
            "1" * 100_000 + "x": None, "1.5E+2": "150.00", "9999999999999999.995e0": None}
    rows = spark.createDataFrame([(t,) for t in want], "t string").select(
        "t", parse_amount(F.col("t")).alias("exact"), lenient_number(F.col("t")).alias("lenient")).collect()
    for r in rows:
        exact = None if want[r.t] is None else Decimal(want[r.t])
        assert (r.exact, r.lenient) == (exact, exact or Decimal("0.00"))
