"""DataFrame -> DataFrame operators over order lines.

Several reports come with a DuckDB statement beside their code (``<report>.sql`` in
this folder) that states the same result in plain SQL over the tables registered as
views under their own names; the tests compare the Spark result with it.
"""

from __future__ import annotations

from importlib import resources


_SQL_PACKAGES = ("orderlens.operators", "orderlens.streaming")


def _sql_files() -> dict:
    found = {}
    for pkg in _SQL_PACKAGES:
        for p in resources.files(pkg).iterdir():
            if p.name.endswith(".sql"):
                found.setdefault(p.name[:-4], p)
    return found


def reference_sql(name: str) -> str:
    """The SQL statement stating what report ``name`` returns."""
    return _sql_files()[name].read_text()


def reference_sql_names() -> list[str]:
    return sorted(_sql_files())
