"""Serialization and deserialization for the lossless CSV message archive."""

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tonelake.sources.messages import FileSource

# Archive location, relative to the lake root.
LOSSLESS_FOLDER = "archive/lossless"

# RFC 4180 quoting. Spark's defaults would escape with backslashes and trim surrounding whitespace.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_CSV_SCHEMA = (
    "topic string, msg_partition int, msg_offset bigint, broker_time_us bigint, "
    "timestamp_type int, key string, value string"
)
_BASE64_PREFIX = "b64:"


def lossless_csv_columns() -> list[Column]:
    """Return a message's CSV columns. Bytes are Base64, prefixed to distinguish empty from null."""

    def encode_base64(col_name: str) -> Column:
        return F.concat(
            F.lit(_BASE64_PREFIX), F.replace(F.base64(col_name), F.lit("\r\n"))
        )

    return [
        F.url_encode("topic").alias("topic"),
        "msg_partition",
        "msg_offset",
        F.unix_micros("broker_time").alias("broker_time_us"),
        "timestamp_type",
        encode_base64("msg_key").alias("key"),
        encode_base64("msg_value").alias("value"),
    ]


class ArchiveSource(FileSource):
    """Message source that restores the original broker messages from a lossless CSV archive."""

    def _load(self, reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
        def decode_base64(col_name: str) -> Column:
            return F.unbase64(F.substr(col_name, F.lit(len(_BASE64_PREFIX) + 1)))

        raw_df = reader.schema(_CSV_SCHEMA).options(**CSV_DIALECT).csv(path)
        return raw_df.select(
            F.url_decode(F.ifnull("topic", F.lit(""))).alias("topic"),
            "msg_partition",
            "msg_offset",
            F.timestamp_micros("broker_time_us").alias("broker_time"),
            "timestamp_type",
            decode_base64("key").alias("msg_key"),
            decode_base64("value").alias("msg_value"),
        )
