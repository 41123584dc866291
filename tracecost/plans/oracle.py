"""Reference SQL for queries whose result plain SQL can state exactly.

Each `<query>.sql` file in this package, and each statement of
`attempts_sql`, computes a query's expected rows over the raw tables
registered as views under their own names, in a SQL dialect with list
functions (written for DuckDB). Tests compare the Spark query against it.
Statements that draw retries also read the hashes described in `attempts_sql`.
"""

from __future__ import annotations

from importlib import resources

from tracecost.plans.attempts_sql import CALL_HASHES, attempt_queries


def oracle_queries() -> dict[str, str]:
    """The `<query>.sql` files of this package and the attempt-based statements."""
    folder = resources.files("tracecost.plans")
    files = {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
    return {**files, **attempt_queries()}


def raw_table_queries() -> dict[str, str]:
    """The statements that need no table beside the raw ones."""
    return {name: sql for name, sql in oracle_queries().items() if CALL_HASHES not in sql}
