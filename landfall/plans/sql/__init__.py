"""SQL statements of what the queries return, for checking them on another engine.

Each ``<name>.sql`` file is one SELECT over the raw tables, which are expected as views under
their own names. A first line ``-- uses: a, b`` names shared building blocks (``fact``,
``weather``, ``states``, ``airports``, ``dates``, ``all_facts``, ``history``); their SELECTs are prepended as a WITH clause.
The statements are written for DuckDB.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_HERE = Path(__file__).parent
_BLOCKS = ("fact", "weather", "states", "airports", "dates", "all_facts", "history")


@cache
def _text(name: str) -> str | None:
    path = _HERE / f"{name}.sql"
    return path.read_text() if path.exists() else None


def _uses(text: str) -> list[str]:
    first = text.splitlines()[0] if text else ""
    if not first.startswith("-- uses:"):
        return []
    return [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]


def reference_sql(name: str) -> str | None:
    """The full statement for query ``name``, or None when it has no SQL statement."""
    body = _text(name)
    if body is None or name in _BLOCKS:
        return None
    needed: list[str] = []

    def visit(block: str) -> None:
        for dep in _uses(_text(block) or ""):
            visit(dep)
        if block not in needed:
            needed.append(block)

    for dep in _uses(body):
        visit(dep)
    if not needed:
        return body
    ctes = ",\n".join(f"{b} AS (\n{_strip_uses(_text(b))}\n)" for b in needed)
    rest = _strip_uses(body).lstrip()
    if rest[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{rest[5:]}"
    return f"WITH {ctes}\n{rest}"


def _strip_uses(text: str) -> str:
    lines = text.splitlines()
    if lines and lines[0].startswith("-- uses:"):
        lines = lines[1:]
    return "\n".join(lines)
