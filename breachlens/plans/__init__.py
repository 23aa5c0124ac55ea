"""Jobs: each reads the tables under a base folder and returns a DataFrame.

A job that has a SQL statement of what it returns keeps it in a ``.sql`` file
beside its module, named after the job; :func:`sql_text` loads it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def sql_text(name: str) -> str:
    """The SQL statement stored for job ``name``."""
    return (_HERE / f"{name}.sql").read_text()


def sql_names() -> list[str]:
    """Names of all jobs with a stored SQL statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
