"""Reference SQL for the exact queries, used to test the jobs against DuckDB.

Each file in ``sql/`` is named for what it computes and may refer to two shared
relations: ``labelled`` (raw events with their quality reason) and ``clean``
(the valid, enriched rows). The tables are expected as views named
``machine_events``, ``telemetry_messages``, ``sensor_readings`` and ``machine_register``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
SHARED = ("labelled_events", "clean_events")


def names() -> list[str]:
    """Queries that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in SHARED)


def _body(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";")


def reference_sql(name: str) -> str:
    """One self-contained statement for query ``name``."""
    labelled, clean = _body("labelled_events"), _body("clean_events")
    shared = f"WITH labelled AS (\n{labelled}\n), clean AS (\n{clean}\n)"
    body = _body(name)
    lines = body.splitlines()
    first = next(i for i, line in enumerate(lines) if line.strip() and not line.lstrip().startswith("--"))
    if lines[first].lstrip().upper().startswith("WITH "):
        # The query has common table expressions of its own: extend the shared list.
        lines[first] = ", " + lines[first].lstrip()[5:]
        return shared + "\n" + "\n".join(lines[first:])
    return f"{shared}\n{body}"
