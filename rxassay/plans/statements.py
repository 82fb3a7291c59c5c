"""Reference DuckDB queries for the jobs whose results can be expressed concisely in SQL."""

from pathlib import Path

SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parents[1].glob("*/sql/*.sql"))
}


def read_job_sql(job_name: str) -> str:
    return SQL_FILES[job_name].read_text(encoding="utf-8")
