"""Reference SQL (DuckDB dialect) stating the result of queries SQL can state.

Each ``sql/<query>.sql`` file computes that query over the landed tables,
registered as views under their own names. A file may begin with
``-- uses: a, b``: the named fragments (``sql/a.sql``, ...) hold common table
expressions that are placed, in order, in a WITH clause ahead of the body; a
body that starts with a comma adds further expressions to that clause.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def compose(name: str) -> str:
    """The full SQL of query ``name`` with its fragments expanded."""
    body = _text(name)
    first, _, rest = body.partition("\n")
    if not first.startswith("-- uses:"):
        return body.strip()
    fragments = [f.strip() for f in first[len("-- uses:"):].split(",") if f.strip()]
    ctes = ",\n".join(_text(f).strip() for f in fragments)
    return f"WITH {ctes}\n{rest.strip()}"


def reference_queries() -> dict[str, str]:
    """Query name -> reference SQL, for every query with a SQL file."""
    return {p.stem: compose(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if not p.stem.startswith("_")}


def tables_used(sql: str, candidates) -> list[str]:
    """The candidate table names that appear in ``sql``."""
    import re

    return [t for t in candidates if re.search(rf"\b{re.escape(t)}\b", sql)]
