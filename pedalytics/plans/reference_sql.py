"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``sql/<name>.sql`` file runs over the stored tables registered as views
under their own names and computes the same rows as the job of that name.
The test suite compares the two.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """All reference statements, keyed by job name."""
    folder = resources.files("pedalytics.plans") / "sql"
    return {
        item.name[: -len(".sql")]: item.read_text(encoding="utf-8")
        for item in folder.iterdir()
        if item.name.endswith(".sql")
    }
