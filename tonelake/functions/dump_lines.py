"""Parse legacy dumps whose CSV cells contain Python bytes literals such as `b'caf\\xc3\\xa9'`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tonelake.functions.numbers import ColumnOrName, as_column

# Quantifiers are possessive so that a line of any length is matched without backtracking.
_CELL_PATTERN = r'("(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_CELL_PATTERN},{_CELL_PATTERN}\r?\n?\z"
_ESCAPE_PATTERN = r"\\x[0-9a-fA-F]{2}|\\[\\'tnr]"
_BYTES_LITERAL_PATTERN = rf"""\A(?:b'(?:[^'\\]++|{_ESCAPE_PATTERN})*+'|b"(?:[^"\\]++|{_ESCAPE_PATTERN})*+")?\z"""

# Maps each single-character escape sequence in a bytes literal to its hex byte value.
_ESCAPED_BYTES = {r"\\": "5C", r"\'": "27", r"\t": "09", r"\n": "0A", r"\r": "0D"}


def extract_csv_cell(line: ColumnOrName, position: int) -> Column:
    """Extract and unquote cell 1 or 2 of a two-cell CSV record; null if the line is malformed."""
    cell = F.get(F.regexp_extract_all(line, F.lit(_RECORD_PATTERN), position), 0)
    return F.replace(F.regexp_replace(cell, r'\A"|"\z', ""), F.lit('""'), F.lit('"'))


def is_bytes_literal(cell: ColumnOrName) -> Column:
    """Check whether a cell is a complete bytes literal or empty (which represents null)."""
    return F.isnotnull(cell) & as_column(cell).rlike(_BYTES_LITERAL_PATTERN)


def parse_bytes_literal(cell: ColumnOrName) -> Column:
    """Parse a well-formed bytes literal into binary; null for an empty cell."""

    def to_hex(token: Column) -> Column:
        hex_digits = F.when(token.startswith(r"\x"), F.substring(token, 3, 2))
        for escape, hex_byte in _ESCAPED_BYTES.items():
            hex_digits = hex_digits.when(token == escape, hex_byte)
        return hex_digits.otherwise(F.hex(token))

    body = F.substring(cell, 3, F.length(cell) - 3)
    tokens = F.regexp_extract_all(body, F.lit(rf"[^\\]++|{_ESCAPE_PATTERN}"), 0)
    return F.when(
        F.length(cell) > 0, F.unhex(F.array_join(F.transform(tokens, to_hex), ""))
    )
