"""Named jobs over the stored tables.

Each job is a function of (spark, root) that reads the tables it needs from the
folder ``root`` and returns a DataFrame; nothing is collected. Where a job's
result can be stated in plain SQL, a ``.sql`` file of the same name beside the
job's module states it over views named after the tables; the tests run that
SQL in DuckDB and compare.
"""

from pathlib import Path

SQL_DIR = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The SQL statement of job ``name``, over views named after the tables."""
    return (SQL_DIR / f"{name}.sql").read_text()


def sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
