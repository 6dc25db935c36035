"""Column helpers for integer arithmetic, boolean logic and hashing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def truncating_div(dividend: ColumnOrName, divisor: int) -> Column:
    """Divide using exact integer arithmetic, rounding toward zero."""
    return F.call_function("div", as_column(dividend), F.lit(divisor))


def floor_div(dividend: ColumnOrName, divisor: int) -> Column:
    """Divide using exact integer arithmetic, rounding toward negative infinity."""
    return truncating_div(
        as_column(dividend) - F.pmod(dividend, F.lit(divisor)), divisor
    )


def ceil_div(dividend: ColumnOrName, divisor: int) -> Column:
    """Divide using exact integer arithmetic, rounding toward positive infinity."""
    return -floor_div(-as_column(dividend), divisor)


def fingerprint(*cols: ColumnOrName, seed: int = 0) -> Column:
    """Compute a 64-bit hash of the columns that, unlike `xxhash64`, depends on null positions."""
    return F.xxhash64(F.lit(seed), *cols, *(F.isnull(col) for col in cols))


def any_of(conditions: list[Column]) -> Column:
    """Combine conditions with OR, using a balanced tree to minimize expression depth."""
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    return any_of(conditions[::2]) | any_of(conditions[1::2])
