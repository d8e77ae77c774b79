"""Every query with reference SQL returns the same bag of rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from compare import diff, duckdb_rows, spark_rows
from conftest import data_root
from ledgerprint.operators import sequence
from ledgerprint.plans import intake_queries, ledger_jobs, oracle, report_queries, statement_queries

MODULES = (statement_queries, report_queries, intake_queries, ledger_jobs)


def query(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


FOLDERS = ("sf0.001", "odd", "sf0.01")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", oracle.available())
def test_matches_reference_sql(spark, name, folder):
    path = data_root() / folder
    if not path.exists():
        pytest.skip(f"no {folder} tables")
    df = query(name)(spark, str(path))
    expected = duckdb_rows(path, oracle.reference_sql(name))
    got = spark_rows(df)
    assert len(df.columns) == len(expected[0]) if expected else True
    message = diff(got, expected)
    assert not message, f"{name} at {folder}:\n{message}"
