"""Expected results, written as SQL, for the jobs whose result plain SQL can state.

Each ``sql/<job>.sql`` file computes, in DuckDB's dialect over views named
after the tables, what the job of the same name returns with its default
parameters.  The tests compare every job with its SQL.
"""

from __future__ import annotations

from importlib import resources


def expected_sql() -> dict[str, str]:
    """Job name -> SQL text computing the job's expected result."""
    folder = resources.files("fieldsales.plans") / "sql"
    return {p.name[:-4]: p.read_text(encoding="utf-8")
            for p in sorted(folder.iterdir(), key=lambda p: p.name) if p.name.endswith(".sql")}
