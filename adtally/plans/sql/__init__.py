"""Reference DuckDB SQL queries for the plans, run against the same tables.

`NAME.sql` defines the expected output of plan NAME. The queries are unoptimized and independent of
the library code, and the tests compare the two. For approximate plans, `exact/NAME.sql` computes
the exact values. Any query may use the relations defined in `terms/relations.sql`.
"""

from importlib.resources import files
from string import Template

from adtally.schema import LOG_FIELDS

_SQL_DIR = files(__name__)
_COLUMN_LISTS = ("meaning", "reason", "eight_sums", "merged_sums", "delivery")


def load_query(name: str) -> str:
    """Load `name`.sql and expand it into a complete query."""
    return expand_sql_terms(_text(name))


def load_queries() -> dict[str, str]:
    """Load the queries for all plans with exact results, keyed by plan name."""
    names = sorted(
        entry.name[:-4] for entry in _SQL_DIR.iterdir() if entry.name.endswith(".sql")
    )
    return {name: load_query(name) for name in names}


def expand_sql_terms(query: str) -> str:
    """Prepend the shared CTEs and substitute the `$column_lists` defined in `terms/`."""
    fields = ", ".join(
        f"parts[{index}] AS {name}" for index, name in enumerate(LOG_FIELDS, 1)
    )
    fragments = {name: _text(f"terms/{name}") for name in _COLUMN_LISTS}
    statement = f"WITH {_text('terms/relations')}\nSELECT * FROM (\n{query}\n)"
    return Template(statement).safe_substitute(
        fragments, fields=fields, field_names=", ".join(LOG_FIELDS)
    )


def _text(name: str) -> str:
    return _SQL_DIR.joinpath(f"{name}.sql").read_text(encoding="utf-8").strip()
