"""Backfill listens missed during an outage from archived topic dumps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonelake.feeds import LISTENS
from tonelake.functions.dump_lines import (
    is_bytes_literal,
    parse_bytes_literal,
    extract_csv_cell,
)
from tonelake.functions.events import EVENT_KEY, has
from tonelake.functions.payload import decode_fields
from tonelake.operators.joins import find_new_rows
from tonelake.operators.rows import first_per_group
from tonelake.sources.tables import read_dump_lines, read_feed
from tonelake.storage.lake import Lake
from tonelake.storage.scratch import cached, materialize
from tonelake.storage.versioned import VersionedTable

HEADER = "key,value"
CORRUPT_LINE_SCHEMA = "dump_id bigint, line_no bigint, damaged_line string"
_LINE_KEY = ["dump_id", "line_no"]


def parse_dump_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-header line into `msg_key` and `msg_value`, or `damaged_line` if corrupt."""
    cells = F.struct(
        *(extract_csv_cell("csv_line", n).alias(f"cell{n}") for n in (1, 2))
    )
    records = lines.filter(F.col("csv_line") != HEADER).select(
        "*", F.inline(F.array(cells))
    )
    is_valid = is_bytes_literal("cell1") & is_bytes_literal("cell2")
    return records.withColumn("is_intact", is_valid).select(
        *_LINE_KEY,
        F.when(F.col("is_intact"), parse_bytes_literal("cell1")).alias("msg_key"),
        F.when(F.col("is_intact"), parse_bytes_literal("cell2")).alias("msg_value"),
        F.when(~F.col("is_intact"), F.col("csv_line")).alias("damaged_line"),
    )


def recover_missing_listens(
    lines: DataFrame, listens: VersionedTable, corrupt_lines: VersionedTable
) -> DataFrame:
    """Insert archived listens missing from the table, and return them with their source line keys.

    Lines that cannot be parsed are quarantined in `corrupt_lines`.
    """
    parsed = materialize(parse_dump_lines(lines))
    corrupt_lines.replace(parsed.filter(has("damaged_line")))
    decoded = decode_fields(parsed, LISTENS, keep=_LINE_KEY).filter(has(*EVENT_KEY))
    with cached(first_per_group(decoded, EVENT_KEY, _LINE_KEY)) as candidates:
        missing = materialize(find_new_rows(candidates, listens.read(), EVENT_KEY))
    listens.append(missing)
    return missing


def recover_listens_from_archive(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Backfill a copy of the listens table from archived CSV dumps and return the added rows."""
    lake = Lake(spark, lake_root)
    listens = lake.table("repaired_listens", LISTENS.history_schema)
    corrupt_lines = lake.table("damaged_dump_lines", CORRUPT_LINE_SCHEMA)
    if not listens.exists():
        listens.replace(read_feed(spark, data_dir, LISTENS))
    recovered = recover_missing_listens(
        read_dump_lines(spark, data_dir), listens, corrupt_lines
    )
    return recovered.select(
        *EVENT_KEY, "userid", "artist", "song", "duration", *_LINE_KEY
    )
