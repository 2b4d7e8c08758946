"""Reference SQL (DuckDB dialect) stating what each report returns.

The files in ``sql/`` are written independently of the Spark plans; tests run
them over the same raw tables, registered as views under their own names, and
compare the results.  ``warehouse_tables.sql`` defines the fact and dimension
tables once; every other file is one query over them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
SHARED = "warehouse_tables"


def reference_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != SHARED)


def reference_sql(name: str) -> str:
    """A complete DuckDB query: the shared table definitions, then the report."""
    shared = (SQL_DIR / f"{SHARED}.sql").read_text()
    shared = "\n".join(line for line in shared.splitlines() if not line.startswith("--"))
    body = (SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";")
    return f"WITH {shared},\n__result AS (\n{body}\n)\nSELECT * FROM __result"
