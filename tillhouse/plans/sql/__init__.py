"""Reference SQL for DuckDB that states what the warehouse queries return.

MODEL is a WITH-clause prelude that builds the staged and core tables over DuckDB views
named after the extracts; each query's SQL file holds the final SELECT. ``reference_sql``
joins the two. The tests run these statements with DuckDB over the same Parquet extracts and
compare their rows with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "model")
