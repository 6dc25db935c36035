"""Vector arithmetic on numeric array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tonelake.functions.numbers import ColumnOrName


def add(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Add two vectors element-wise."""
    return F.zip_with(left, right, lambda a, b: a + b)


def dot(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute the dot product of two vectors."""
    products = F.zip_with(left, right, lambda a, b: a * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def l2_normalize(vector: ColumnOrName) -> Column:
    """Scale a vector to unit L2 norm, leaving a zero vector unchanged."""

    def divide_by_norm(sum_of_squares: Column) -> Column:
        norm = F.when(sum_of_squares > 0, F.sqrt(sum_of_squares)).otherwise(1.0)
        return F.transform(vector, lambda x: x / norm)

    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x, divide_by_norm)
