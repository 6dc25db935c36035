"""Column helpers for cleaning and decoding text."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tonelake.functions.numbers import ColumnOrName, as_column


def decode_utf8(data: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return F.make_valid_utf8(as_column(data).cast("string"))


def normalize_label(text: ColumnOrName) -> Column:
    """Trim and lowercase a label, such as a level or a page."""
    return F.lower(F.trim(text))


def name_key(text: ColumnOrName) -> Column:
    """Build a matching key for a name by trimming, lowercasing and collapsing repeated spaces."""
    return F.regexp_replace(normalize_label(text), " {2,}", " ")


def normalize_text(text: Column) -> Column:
    """Normalize text to Unicode NFC, trim it and collapse spaces; null if the result is empty.

    Spark has no built-in Unicode normalization, so this uses a UDF. Only text with a character at
    or above U+0300 can need normalizing, so all other text stays in the JVM.
    """

    def to_nfc(texts: pa.Array) -> pa.Array:
        encoded = texts.dictionary_encode()
        nfc_values = [
            unicodedata.normalize("NFC", value)
            for value in encoded.dictionary.to_pylist()
        ]
        return pa.array(nfc_values, texts.type).take(encoded.indices)

    nfc_text = F.arrow_udf(to_nfc, "string")(
        F.when(text.rlike(r"[^\x00-\u02FF]"), text)
    )
    return F.nullif(
        F.regexp_replace(F.trim(F.coalesce(nfc_text, text)), " {2,}", " "), F.lit("")
    )


def device_platform(user_agent: ColumnOrName) -> Column:
    """Extract the first parenthesized item of a user agent, such as `Phone`; empty if absent."""
    return F.regexp_extract(user_agent, r"\(([^;)]*)", 1)
