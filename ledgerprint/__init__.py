"""Distributed savings-plan statement reporting on Spark.

Statement requests are a table (or a stream).  Every request is joined to the
participant header and the contribution/loan ledger, totalled at four levels,
laid out as printable lines, rendered to HTML and PDF, and published under
run-date folders — all as DataFrame and Structured Streaming jobs.
"""

__all__ = ["functions", "operators", "sources", "sinks", "render", "plans", "streaming"]
