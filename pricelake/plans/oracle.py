"""Independent DuckDB SQL for the queries, used to test them.

Each ``sql/NAME.sql`` file states one table. A file may start with a line
``-- uses: a, b`` naming the tables it reads that are themselves defined by other files;
those are put in front as common table expressions, so every query runs over the raw
tables alone.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


@cache
def _source(name: str) -> tuple[tuple[str, ...], str]:
    text = (SQL_DIR / f"{name}.sql").read_text()
    uses: tuple[str, ...] = ()
    lines = text.splitlines()
    if lines and lines[0].startswith("-- uses:"):
        uses = tuple(u.strip() for u in lines[0][len("-- uses:"):].split(",") if u.strip())
        lines = lines[1:]
    return uses, "\n".join(lines).strip().rstrip(";")


def _order(name: str, seen: list[str]) -> None:
    uses, _ = _source(name)
    for u in uses:
        _order(u, seen)
    if name not in seen:
        seen.append(name)


def query_sql(name: str) -> str:
    """The full SQL of one query, with the tables it builds on inlined as CTEs."""
    order: list[str] = []
    _order(name, order)
    ctes = [f"{n} AS (\n{_source(n)[1]}\n)" for n in order[:-1]]
    body = _source(name)[1]
    if not ctes:
        return body
    if body[:4].upper() == "WITH":
        return f"WITH {', '.join(ctes)},\n{body[4:].lstrip()}"
    return f"WITH {', '.join(ctes)}\n{body}"


def oracle_queries() -> dict[str, str]:
    names = sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
    return {n: query_sql(n) for n in names}
