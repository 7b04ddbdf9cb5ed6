"""Reference implementations of the jobs in DuckDB SQL, over views named after the input tables.

Each query is stored in the ``sql`` folder next to its job and named after it. It defines the expected result
independently of the Spark code, for tests and for validating a deployment on a small extract. Where SQL
cannot fit a job's model, parse its files or generate its report text, ``sql/partial`` covers the rest of the job.
"""

from pathlib import Path

_PACKAGE = Path(__file__).parent
_SHARED_VIEWS_PATH = _PACKAGE / "plans" / "sql" / "shared_views.sql"


def _build_statement(path: Path) -> str:
    return f"{_SHARED_VIEWS_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{path.read_text(encoding='utf-8')})"


def partial_statement(name: str) -> str:
    """Return a complete query for part of a job. The SQL file's first line names the part and any extra view needed."""
    return _build_statement(_SHARED_VIEWS_PATH.parent / "partial" / f"{name}.sql")


def sql_statements() -> dict[str, str]:
    """Return a complete query for each job that can be expressed in SQL, keyed by job name."""
    return {
        path.stem: _build_statement(path)
        for package in ("plans", "streaming")
        for path in sorted(_PACKAGE.glob(f"{package}/sql/*.sql"))
        if path != _SHARED_VIEWS_PATH
    }
