"""Reference SQL of the queries, for DuckDB over the same tables.

Each ``<query>.sql`` file beside this module states in plain SQL what the
query of the same name returns; the tests run it in DuckDB over the same
Parquet tables and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_queries() -> dict[str, str]:
    """Query name to reference SQL text."""
    folder = resources.files(__package__)
    return {p.name.removesuffix(".sql"): p.read_text(encoding="utf-8")
            for p in folder.iterdir() if p.name.endswith(".sql")}
