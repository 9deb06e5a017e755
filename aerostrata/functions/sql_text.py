"""Quoting and escaping for SQL identifiers and literals."""


def quoted(name: str) -> str:
    """Return ``name`` as a quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int | float | None) -> str:
    """Return ``value`` as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return repr(value)
