"""SQL statements of query results, kept beside the jobs as ``<query>.sql``.

Each states, in plain SQL over the input tables (registered as views under
their names), what the job of the same name returns. They are written
independently of the jobs and serve as their test oracles.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def statement(name: str) -> str | None:
    path = _HERE / f"{name}.sql"
    return path.read_text() if path.exists() else None


def statements() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
