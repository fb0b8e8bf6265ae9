"""Reference SQL for DuckDB, one file per job under ``plans/sql``.

Each file states what its job returns over the landed tables registered as
views under their names; the tests compare the Spark job with it.
"""

from __future__ import annotations

from importlib import resources


def reference_queries() -> dict[str, str]:
    """Job name -> SQL text, for every ``plans/sql/<job>.sql`` file."""
    folder = resources.files("ledgerline.plans").joinpath("sql")
    out = {}
    for item in sorted(folder.iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text()
    return out
