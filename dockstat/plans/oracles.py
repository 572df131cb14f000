"""SQL statements of query results, for testing the jobs against another engine.

Each ``sql/NAME.sql`` file beside this module states, in DuckDB SQL over
the tables registered as views under their names, what job ``NAME``
returns. Tests run both and compare.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def sql_for(name: str) -> str:
    """The SQL statement of job ``name``."""
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def all_sql() -> dict[str, str]:
    """Every stated query, by name."""
    out = {}
    for fname in sorted(os.listdir(SQL_DIR)):
        if fname.endswith(".sql") and not fname.startswith("_"):
            out[fname[:-4]] = sql_for(fname[:-4])
    return out
