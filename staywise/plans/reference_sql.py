"""Reference SQL for the jobs whose result plain SQL can state.

Each ``sql/<job>.sql`` file computes, over views named after the tables, what
the job of the same name returns. The tests run these files in DuckDB and
compare them with the Spark jobs; they are not used by the jobs themselves.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every ``.sql`` file in this package's ``sql`` folder."""
    folder = resources.files("staywise.plans").joinpath("sql")
    out = {}
    for item in sorted(folder.iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text()
    return out
