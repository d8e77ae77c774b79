"""Reference SQL kept beside the queries: DuckDB SQL stating what a query returns."""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files("ledgerprint.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    """Text of ``sql/<name>.sql`` in this package.

    A query built on the statement lines names them as ``{statement_lines}``;
    that placeholder is replaced by the statement-lines SQL itself.
    """
    text = _read(name)
    if "{statement_lines}" in text:
        text = text.replace("{statement_lines}", _read("statement_lines").strip())
    return text


def available() -> list[str]:
    folder = resources.files("ledgerprint.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
