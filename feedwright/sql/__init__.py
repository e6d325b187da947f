"""DuckDB statements of what some queries return, used to test them.

Each ``<query>.sql`` file in this folder is a DuckDB query over the tables
registered as views under their own names.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return out
