"""DuckDB SQL stating what a job returns, used to test the Spark jobs.

``models.sql`` defines the staging models and marts as common table
expressions over the raw tables; each ``{job}.sql`` file selects from them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def available() -> list[str]:
    """Names of the jobs that have expected-result SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "models")


def expected_sql(job: str) -> str:
    """Complete DuckDB query text for ``job``."""
    body = (SQL_DIR / f"{job}.sql").read_text()
    return (SQL_DIR / "models.sql").read_text() + "\n" + body
