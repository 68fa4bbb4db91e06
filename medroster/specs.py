"""Reference implementations of the job outputs in DuckDB SQL.

Each package's `sql` folder has one query per output, over views named after the input tables. The
tests compare each job with its reference query, which also serves as a concise summary of the job.
"""

from functools import cache
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


@cache
def _files() -> dict[str, Path]:
    return {file.stem: file for file in Path(__file__).parent.glob("*/sql/*.sql")}


def has_spec(name: str) -> bool:
    """Return whether the named output has a reference query."""
    return name in _files()


def spec_sql(name: str) -> str:
    """Return the self-contained reference query for the named output."""
    return expand_ctes(_files()[name].read_text(encoding="utf-8"))


def expand_ctes(sql: str) -> str:
    """Prepend the queries named in a leading `-- uses: a, b as c` line to `sql` as CTEs."""
    ctes: dict[str, str] = {}

    def collect_ctes(query: str) -> None:
        header = query.partition("\n")[0]
        for dependency in (
            header.removeprefix(_USES_DIRECTIVE).split(",")
            if header.startswith(_USES_DIRECTIVE)
            else ()
        ):
            name, _, alias = dependency.strip().partition(" as ")
            if (alias or name) not in ctes:
                cte_sql = _files()[name].read_text(encoding="utf-8")
                collect_ctes(cte_sql)
                ctes[alias or name] = cte_sql

    collect_ctes(sql)
    if not ctes:
        return sql
    cte_definitions = ",\n".join(
        f"{name} AS (\n{cte_sql})" for name, cte_sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{sql})"
