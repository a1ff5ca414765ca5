"""Reference SQL of the queries, as plain DuckDB-dialect SELECT statements.

Each ``sql/<name>.sql`` file states what one query returns over the input
tables (registered as views under their own names). A file may build on other
files, named on its ``-- depends:`` line; ``reference_sql`` inlines those as
common table expressions so every statement stands alone. The statements are
test oracles: the Spark queries never run them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _read(name: str) -> tuple[list[str], str]:
    text = (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    deps: list[str] = []
    body = []
    for line in text.splitlines():
        if line.startswith("-- depends:"):
            deps = line.split(":", 1)[1].split()
        elif not line.startswith("--"):
            body.append(line)
    return deps, "\n".join(body).strip().rstrip(";")


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The standalone statement for query ``name``."""
    deps, body = _read(name)
    ordered: list[str] = []

    def visit(dep: str) -> None:
        if dep in ordered:
            return
        for sub in _read(dep)[0]:
            visit(sub)
        ordered.append(dep)

    for dep in deps:
        visit(dep)
    if not ordered:
        return body
    ctes = ",\n".join(f"{dep} AS (\n{_read(dep)[1]}\n)" for dep in ordered)
    if body.upper().startswith("WITH "):
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"
