"""Convert raw text records to typed rows. Only deduplication requires a shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from aerostrata.functions.parsing import (
    DEFAULT_DATE_FORMATS,
    try_parse_date,
    try_parse_number,
    parse_number_strict,
)
from aerostrata.functions.sql_text import quoted
from aerostrata.operators.ranking import max_row_per_key
from aerostrata.schemas import (
    CODE_ALIASES,
    DECIMAL_COMMA_COLUMNS,
    LENIENT_COLUMNS,
    NUMERIC_TYPES,
    SILVER_COLUMNS,
    SILVER_TYPES,
)
from aerostrata.sources.tables import RAW_FLIGHTS, read_table, require_columns

HAS_IDS = "id_basica IS NOT NULL AND id_empresa IS NOT NULL"

# Sort key for record versions: the version with the greatest values is the latest.
VERSION_ORDER = (
    "dt_sistema",
    *(name for name in SILVER_COLUMNS if name != "id_basica"),
)


def read_raw_with_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unparsed raw records that have both a record id and a carrier id."""
    return read_table(spark, data_dir, RAW_FLIGHTS).filter(HAS_IDS)


def cleaned_column_sql(
    column: str, date_formats: Sequence[str] = DEFAULT_DATE_FORMATS
) -> str:
    """Return the SQL expression that parses a raw column into its cleaned type."""
    if column in NUMERIC_TYPES:
        return parse_number_strict(
            column, NUMERIC_TYPES[column], column in DECIMAL_COMMA_COLUMNS
        )
    if column == "dt_referencia":
        return try_parse_date(column, date_formats)
    return quoted(column)


def is_bad_value(column: str) -> str:
    """Return a SQL predicate matching values of a raw numeric column that would fail cleaning."""
    parsed = try_parse_number(
        column, NUMERIC_TYPES[column], column in DECIMAL_COMMA_COLUMNS
    )
    return f"({column} IS NOT NULL AND {parsed} IS NULL)"


HAS_BAD_VALUE = f"({' OR '.join(map(is_bad_value, NUMERIC_TYPES))})"


def clean_flights(
    raw: DataFrame, date_formats: Sequence[str] = DEFAULT_DATE_FORMATS
) -> DataFrame:
    """Parse raw columns by name and drop rows missing a record or carrier id.

    Invalid numbers fail the job, while unparseable dates become null. Unknown columns pass through.
    """
    require_columns(raw, SILVER_COLUMNS, "The raw input")
    raw_cols = raw.columns
    casts = [
        f"{cleaned_column_sql(name, date_formats)} AS {quoted(name)}"
        for name in raw_cols
    ]
    aliases = [
        f"{code} AS {alias}" for code, alias in CODE_ALIASES.items() if code in raw_cols
    ]
    return raw.filter(HAS_IDS).selectExpr(*casts, *aliases)


def conformed_column_sql(column: str) -> str:
    """Return the SQL expression that casts a cleaned column to its silver type."""
    if column in LENIENT_COLUMNS:
        return try_parse_number(column, SILVER_TYPES[column])
    return f"CAST({column} AS {SILVER_TYPES[column]})"


def conform_flights(cleaned: DataFrame, *extra_cols: str) -> DataFrame:
    """Select and cast the 25 silver columns, then append ``extra_cols`` unchanged."""
    return cleaned.selectExpr(
        *(f"{conformed_column_sql(c)} AS {c}" for c in SILVER_COLUMNS), *extra_cols
    )


def raw_to_silver(
    raw: DataFrame, *extra_cols: str, date_formats: Sequence[str] = DEFAULT_DATE_FORMATS
) -> DataFrame:
    """Clean and conform raw records in one step.

    An invalid number fails the job even in a column that silver drops, as it does when loading via
    the daily dataset. Those columns are validated in a filter, which column pruning cannot remove.
    """
    require_columns(raw, [*SILVER_COLUMNS, *extra_cols], "The raw input")
    dropped_cols = [
        name
        for name in raw.columns
        if name in NUMERIC_TYPES and name not in SILVER_TYPES
    ]
    parse_checks = (
        f"({cleaned_column_sql(name)} IS NULL) = ({name} IS NULL)"
        for name in dropped_cols
    )
    validated = raw.filter(
        f"IF({HAS_IDS}, {' AND '.join(['true', *parse_checks])}, true)"
    )
    cleaned = clean_flights(
        validated.selectExpr(*SILVER_COLUMNS, *extra_cols), date_formats
    )
    return conform_flights(cleaned, *extra_cols)


def latest_versions(
    raw: DataFrame, date_formats: Sequence[str] = DEFAULT_DATE_FORMATS
) -> DataFrame:
    """Return the latest version of each record as a silver row, with its delivery count.

    Ties on delivery time are broken by column values, so the result does not depend on input
    order.
    """
    versions = raw_to_silver(raw, "dt_sistema", date_formats=date_formats)
    return max_row_per_key(versions, "id_basica", VERSION_ORDER, count_as="deliveries")


def latest_record_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw flights and deduplicate them to the latest version of each record."""
    return latest_versions(read_table(spark, data_dir, RAW_FLIGHTS))
