"""Reference SQL for DuckDB, used to test the Spark jobs.

Each ``sql/<name>.sql`` is one SELECT over relations named like the warehouse
tables. A first line ``-- uses: a, b`` names the tables it reads that are
themselves defined by other files; ``reference_sql`` prepends those as common
table expressions, in dependency order, so the query runs over the raw tables
alone.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _uses(text: str) -> list[str]:
    for line in text.splitlines():
        if line.startswith("-- uses:"):
            return [n.strip() for n in line[len("-- uses:"):].split(",") if n.strip()]
    return []


def reference_sql(name: str) -> str:
    """The self-contained DuckDB query for ``name``."""
    ordered: list[str] = []

    def visit(n: str) -> None:
        for dep in _uses(_read(n)):
            if dep not in ordered:
                visit(dep)
        if n not in ordered:
            ordered.append(n)

    visit(name)
    deps = ordered[:-1]
    body = _read(name).rstrip().rstrip(";")
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_read(d).rstrip().rstrip(';')}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n) AS result"
