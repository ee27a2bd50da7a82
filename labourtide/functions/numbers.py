"""Expressions for integer headcounts and two-decimal percentages. Invalid input yields null, never an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Below this threshold, a count times 20,000 fits in 64 bits.
_SMALL_COUNT = 10**14


def parse_figure(text: str) -> Column:
    """Parse a CSV field as a double; return null for placeholders such as ``-``, ``(x)`` and ``NaN``."""
    return F.expr(
        f"if({text} RLIKE r'{DECIMAL_PATTERN}', try_cast({text} AS double), NULL)"
    )


def truncate_whole(value: str) -> Column:
    """Truncate a double toward zero; return null if it is NaN or overflows a bigint."""
    return F.expr(f"if(abs({value}) < power(2, 63), try_cast({value} AS bigint), NULL)")


def round_whole(value: str) -> Column:
    """Round a double to the nearest integer, ties to even; return null if it is NaN or overflows a bigint."""
    return truncate_whole(f"rint({value})")


def null_safe_sort_key(count: str) -> Column:
    """Return a non-null sort key for a count. Unlike a struct, it lets ``max_by`` use hash aggregation."""
    return F.coalesce(count, F.lit(-(2**63)))


def difference_sql(left: str, right: str) -> str:
    """Build SQL for ``left - right``, casting both counts to decimal to avoid overflow."""
    return f"({_cast_decimal_sql(left)} - {_cast_decimal_sql(right)})"


def exact_percent(part: str, whole: str) -> Column:
    """Return one count as a percentage of another, rounded exactly to two decimals, ties away from zero.

    23 of 160 gives 14.38. Uses 64-bit integer arithmetic, falling back to slower decimals only for very large counts.
    """
    numerator, denominator = _rounding_fraction_sql(
        f"bigint({part})", f"bigint({whole})"
    )
    decimal_numerator, decimal_denominator = _rounding_fraction_sql(
        _cast_decimal_sql(part), _cast_decimal_sql(whole)
    )
    return F.expr(f"""CASE
            WHEN ({whole}) = 0 THEN NULL
            WHEN abs({part}) < {_SMALL_COUNT} AND abs({whole}) < {_SMALL_COUNT} THEN {numerator} DIV {denominator}
            ELSE double(({decimal_numerator} - {decimal_numerator} % {decimal_denominator}) / {decimal_denominator})
        END / 100""")


def _cast_decimal_sql(count: str) -> str:
    return f"CAST({count} AS decimal(20, 0))"


def _rounding_fraction_sql(part: str, whole: str) -> tuple[str, str]:
    """Build a SQL fraction that, when truncated, gives ``10000 * part / whole`` rounded half away from zero."""
    return f"({part} * 20000 + if({part} < 0, -1, 1) * abs({whole}))", f"({whole} * 2)"


def float_percent(part: str, whole: str) -> Column:
    """Return one count as a percentage of another, rounded to two decimals in binary floating point.

    23 of 160 gives 14.37, because the floating-point quotient is just below the rounding midpoint.
    """
    # Adding zero turns -0.0 into 0.0.
    return F.expr(
        f"rint(try_divide(double({part}), double({whole})) * 100 * 100) / 100 + 0"
    )


def mean_percent(percent: str) -> Column:
    """Aggregate two-decimal percentages into their mean, rounded to two decimals, ties away from zero.

    Summing integer hundredths avoids floating-point error, so the result doesn't depend on row order.
    """
    return F.expr(f"round(avg(rint(({percent}) * 100))) / 100")


def uniform_hash(*values: str) -> Column:
    """Hash the values to a pseudo-random number from 0 to 1 that is deterministic across task retries."""
    return F.expr(f"xxhash64({', '.join(values)}) / power(2, 64) + 0.5")
