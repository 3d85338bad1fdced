"""Named jobs over a folder of tables: ``job(spark, tables_dir, **params) -> DataFrame``.

Reference SQL for DuckDB lives beside the jobs as ``<what it computes>.sql``;
the test suite runs it over the same tables and compares results.
"""

from __future__ import annotations

import pkgutil


def reference_sql(name: str) -> str:
    """Text of the reference SQL file ``<name>.sql`` stored beside the jobs."""
    data = pkgutil.get_data(__name__, f"{name}.sql")
    if data is None:
        raise FileNotFoundError(name)
    return data.decode("utf-8")
