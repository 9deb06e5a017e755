"""Reference SQL that defines expected query results independently of Spark.

Each package stores its specs in ``sql/<name>.sql``, in the DuckDB dialect. A ``$name`` placeholder
expands to another spec as a subquery. Tests compare the Spark results against these specs.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _spec_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql_spec(name: str) -> bool:
    """Return whether the named query has a SQL spec. Estimates and fitted models have none."""
    return name in _spec_files()


def sql_spec(name: str) -> str:
    """Return the named spec as a self-contained query."""
    return expand_specs(_spec_files()[name].read_text(encoding="utf-8"))


def expand_specs(sql: str) -> str:
    """Replace each ``$name`` placeholder in ``sql`` with that spec as a subquery."""
    template = Template(sql)
    subqueries = {name: f"(\n{sql_spec(name)})" for name in template.get_identifiers()}
    return template.substitute(subqueries)
