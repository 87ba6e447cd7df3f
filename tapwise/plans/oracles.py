"""SQL restatements of queries, used to check the Spark plans against an independent engine.

Each ``<query>.sql`` file beside the plan modules states what that query returns over the
input tables, registered as views under their table names (DuckDB dialect).
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    out = {}
    for item in sorted(resources.files(__package__).iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            out[item.name[: -len(".sql")]] = item.read_text(encoding="utf-8")
    return out
