"""Reference implementations of the queries in DuckDB SQL, used to cross-check results in tests.

Each query's statement is in ``sql/<query name>.sql`` next to its module. Statements are written for
clarity, not scale. They read the source tables as views and can reference each other by file name.
"""

import html
import html.entities
import inspect
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")

# HTML5 remaps some numeric entities below this value to different code points.
_REMAPPED_CODE_POINTS = 160


def _html_entities() -> str:
    numeric_entities = {
        f"#{code_point}": html.unescape(f"&#{code_point};")
        for code_point in range(_REMAPPED_CODE_POINTS)
    }
    entities = html.entities.html5 | numeric_entities
    rows = ", ".join(
        "('{}', '{}')".format(name, text.replace("'", "''"))
        for name, text in entities.items()
    )
    return f"SELECT * FROM (VALUES {rows}) AS entities(name, meaning)"


@cache
def _shared_statements() -> dict[str, str]:
    paths = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text("utf-8") for path in paths} | {
        "html_entities": _html_entities()
    }


def statement_path(query: Callable) -> Path:
    """Return the path to the query's SQL file, which may not exist."""
    return Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"


def build_statement(query: Callable) -> str:
    """Return the query's SQL with its dependencies prepended as common table expressions."""
    statements, ctes = _shared_statements(), {}

    def collect_dependencies(sql: str) -> None:
        for name in _TABLE_REFERENCE_PATTERN.findall(sql):
            if name in statements and name not in ctes:
                collect_dependencies(statements[name])
                ctes[name] = f"{name} AS (\n{statements[name]})"

    query_sql = statement_path(query).read_text("utf-8")
    collect_dependencies(query_sql)
    return (
        f"WITH {', '.join(ctes.values())}\nSELECT * FROM (\n{query_sql})"
        if ctes
        else query_sql
    )
