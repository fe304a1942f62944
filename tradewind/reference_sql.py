"""Reference SQL for the jobs whose result plain SQL can state.

Each ``<package>/sql/<job>.sql`` file is an independent statement of what
the job of the same name returns, written for DuckDB over the tables
registered as views under their own names.  The tests run both and compare.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def reference_sql() -> dict[str, str]:
    """Job name -> reference SQL text."""
    out: dict[str, str] = {}
    for path in sorted(_ROOT.glob("*/sql/*.sql")):
        out[path.stem] = path.read_text(encoding="utf-8")
    return out
