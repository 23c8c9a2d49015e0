"""DuckDB reference queries that let tests verify job results independently.

Each package stores its statements in `sql/NAME.sql`. Input tables are available as views of the
same name. A statement can declare `-- uses: a, b` on its first line to include other statements
as CTEs, and can call the macros below as `@macro(column)`.
"""

import re
from functools import cache
from pathlib import Path

_WHITESPACE_PATTERN = r"[\s\x{0b}\x{85}\p{Z}]"
_SQL_MACROS = {
    "trim": f"regexp_replace($, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+\\z', '', 'g')",
    "cell": "nullif(nullif(@trim($), ''), '-')",
    "integer": "CASE WHEN regexp_full_match(@trim($), '[+-]?[0-9]+') THEN try_cast(@trim($) AS INTEGER) END",
    "number": (
        r"CASE WHEN regexp_full_match(@trim($), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') "
        "AND isfinite(try_cast(@trim($) AS DOUBLE)) THEN try_cast(@trim($) AS DOUBLE) END"
    ),
    "date": "CASE WHEN regexp_full_match(@trim($), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(@trim($) AS DATE) END",
    "season": "CASE WHEN regexp_full_match($, 'S[0-9]+') THEN try_cast(substr($, 2) AS INTEGER) END",
}


@cache
def _files() -> dict[str, Path]:
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def list_statement_names() -> list[str]:
    return list(_files())


def build_statement(name: str) -> str:
    """Build the named SQL statement with its dependencies included as CTEs."""
    ctes = ",\n".join(
        f"{dep} AS (\n{_render_sql(dep)})" for dep in _resolve_dependencies(name)
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{_render_sql(name)})"
        if ctes
        else _render_sql(name)
    )


def _resolve_dependencies(name: str) -> list[str]:
    """Return a statement's transitive dependencies in topological order."""
    header = re.match(r"-- uses: (.*)", _files()[name].read_text("utf-8"))
    direct_deps = header[1].split(", ") if header else []
    return list(
        dict.fromkeys(
            dep
            for direct_dep in direct_deps
            for dep in (*_resolve_dependencies(direct_dep), direct_dep)
        )
    )


def _render_sql(name: str) -> str:
    sql = _files()[name].read_text("utf-8")
    num_expanded = 1
    while num_expanded:
        sql, num_expanded = re.subn(
            r"@(\w+)\(([\w.]+)\)",
            lambda match: f"({_SQL_MACROS[match[1]].replace('$', match[2])})",
            sql,
        )
    return sql
