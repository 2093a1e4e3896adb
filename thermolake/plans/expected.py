"""Reference DuckDB queries that compute each plan's expected result for the tests.

``sql/<plan>.sql`` references the stored tables and the shared relations in ``sql/shared`` by name.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"

# Alternative implementations that share another plan's reference query.
_PLAN_ALIASES = {
    "average_changelog_stream": "average_changelog",
    "count_windows_stream": "count_windows",
    "moving_average_sql": "moving_average",
    "top_two_changelog_stream": "top_two_changelog",
    "tumbling_stats_sql": "tumbling_stats",
    "watermark_punctuated_stream": "watermark_punctuated",
}


def load_expected_sql(plan_name: str) -> str:
    """Load the self-contained reference query for the given plan."""
    sql_file = _SQL_FOLDER / f"{_PLAN_ALIASES.get(plan_name, plan_name)}.sql"
    return with_shared_relations(sql_file.read_text(encoding="utf-8"))


def list_plans_with_sql() -> list[str]:
    """Return the names of the plans that have an exact reference query."""
    plan_names = (
        entry.name.removesuffix(".sql")
        for entry in _SQL_FOLDER.iterdir()
        if entry.is_file()
    )
    return sorted([*plan_names, *_PLAN_ALIASES])


def with_shared_relations(query: str) -> str:
    """Prepend a CTE for each shared relation that ``query`` references."""
    ctes = []
    for entry in sorted(
        (_SQL_FOLDER / "shared").iterdir(), key=lambda entry: entry.name
    ):
        name = entry.name.removesuffix(".sql")
        if re.search(rf"\bFROM {name}\b", query):
            body = with_shared_relations(entry.read_text(encoding="utf-8"))
            ctes.append(f"{name} AS (\n{body})")
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{query})\n" if ctes else query
