"""Column helpers for parsing slash-separated paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tonelake.functions.numbers import ColumnOrName, as_column


def parent_path(path: ColumnOrName) -> Column:
    """Return the path before its last slash, or an empty string if it has no slash."""
    return F.left(path, F.length(path) - F.length(F.substring_index(path, "/", -1)) - 1)


def path_prefixes(path: ColumnOrName) -> Column:
    """Return an array of the prefix before each slash, followed by the full path."""
    depths = F.sequence(F.lit(1), F.size(F.split(path, "/")))
    return F.transform(
        depths,
        lambda depth: F.call_function(
            "substring_index", as_column(path), F.lit("/"), depth
        ),
    )


def is_hidden(path: ColumnOrName) -> Column:
    """Check whether any path segment starts with `_` or `.`; table readers skip such paths."""
    return as_column(path).rlike(r"(?:\A|/)[_.]")
