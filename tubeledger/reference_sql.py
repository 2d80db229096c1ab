"""Reference SQL kept beside the jobs it describes.

Some jobs have a plain-SQL statement of their result (``<job name>.sql`` next
to the job's module).  The statements read the input tables as views under
their table names and are used to test the Spark jobs against an independent
SQL engine.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def reference_sql(name: str) -> str | None:
    """The reference statement for job ``name``, or None when it has none."""
    hits = sorted(_ROOT.rglob(f"{name}.sql"))
    return hits[0].read_text() if hits else None


def all_reference_sql() -> dict[str, str]:
    """Every reference statement in the package, keyed by job name."""
    return {p.stem: p.read_text() for p in sorted(_ROOT.rglob("*.sql"))}
