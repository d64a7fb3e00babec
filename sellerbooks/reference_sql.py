"""Reference SQL: independent DuckDB statements of what jobs return, used to test them.

Each ``<name>.sql`` file beside a job's module is one SELECT over the landed
tables (registered as views under their table names) and over other reference
statements, referred to by file name.  :func:`reference_sql` inlines the
statements a query refers to as common table expressions, in dependency
order.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

SQL_DIRS = [Path(__file__).parent / "operators", Path(__file__).parent / "plans"]


@lru_cache(maxsize=1)
def _statements() -> dict[str, str]:
    out: dict[str, str] = {}
    for d in SQL_DIRS:
        for p in sorted(d.glob("*.sql")):
            out[p.stem] = p.read_text()
    return out


def _strip_comments(sql: str) -> str:
    return re.sub(r"--[^\n]*", "", sql)


def _refs(name: str, stmts: dict[str, str]) -> list[str]:
    body = _strip_comments(stmts[name])
    return [n for n in stmts if n != name and re.search(rf"\b{re.escape(n)}\b", body)]


def available() -> list[str]:
    return sorted(_statements())


def reference_sql(name: str) -> str:
    """The self-contained statement for ``name``, with the statements it refers to inlined."""
    stmts = _statements()
    order: list[str] = []
    seen: set[str] = set()

    def visit(n: str) -> None:
        if n in seen:
            return
        seen.add(n)
        for dep in _refs(n, stmts):
            visit(dep)
        order.append(n)

    visit(name)
    ctes = [f"{n} AS (\n{_strip_comments(stmts[n]).strip()}\n)" for n in order if n != name]
    body = _strip_comments(stmts[name]).strip()
    if not ctes:
        return body
    return "WITH " + ",\n".join(ctes) + "\nSELECT * FROM (\n" + body + "\n)"
