"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<job>.sql`` file beside this module is a plain query over the input
tables registered as views under their own names (``bronze_bookings`` and so
on). The tests run it with DuckDB and compare it with the Spark job's result.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> reference SQL text."""
    folder = resources.files(__name__)
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
