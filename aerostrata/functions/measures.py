"""Deterministic sums and ratios that do not depend on how the data is partitioned.

Arguments are column names or SQL expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_EXACT_DECIMAL_TYPE = "decimal(30,9)"


def exact_sum(value: str) -> Column:
    """Sum doubles as decimals with a scale of nine.

    Whole units and billionths are summed separately. Both are integers, which doubles represent
    exactly up to 2**53 and sum without overflow, so only the two totals need casting to decimal.
    This is about five times faster than casting every row.
    """
    units = f"CAST(sum(rint({value})) AS decimal(21,0))"
    billionths = f"CAST(sum(rint((({value}) - rint({value})) * 1e9)) AS decimal(24,0))"
    return F.expr(
        f"CAST({units} + {billionths} * 0.000000001 AS {_EXACT_DECIMAL_TYPE})"
    )


def rounded_ratio(numerator: str, denominator: str) -> Column:
    """Divide and round half away from zero to two decimals; return 0 if ``denominator <= 0``.

    Integer division avoids double rounding: decimal division would first round to its own scale.
    """
    n, d = (
        f"CAST({operand} AS {_EXACT_DECIMAL_TYPE})"
        for operand in (numerator, denominator)
    )
    hundredths = f"IF({d} <= 0, 0, (200 * {n} + IF({n} < 0, -{d}, {d})) div (2 * {d}))"
    return F.expr(f"CAST({hundredths} * 0.01 AS decimal(18,2))")


def load_factor(passengers: str, seats: str) -> Column:
    """Return passengers as a percentage of seats (not capped at 100), or 0 with no seats."""
    return rounded_ratio(f"100 * CAST({passengers} AS {_EXACT_DECIMAL_TYPE})", seats)


def ratio(numerator: str, denominator: str) -> Column:
    """Divide without rounding; return null unless the denominator is positive."""
    return F.expr(
        f"IF(({denominator}) > 0, double({numerator}) / double({denominator}), NULL)"
    )


def percentage(part: str, total: str) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or null if ``total <= 0``."""
    return ratio(f"100D * ({part})", total)
