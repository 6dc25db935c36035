"""Upsert new messages and corrections into a table with one row per listen."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tonelake.feeds import LISTENS
from tonelake.functions.events import EVENT_KEY, has
from tonelake.functions.payload import decode_fields
from tonelake.functions.times import utc_date
from tonelake.operators.rows import first_per_group
from tonelake.sources.tables import read_feed, read_messages
from tonelake.storage.keyed import KeyedTable
from tonelake.storage.lake import Lake
from tonelake.storage.versioned import MAX_WRITES

# When deduplicating historical rows, keep the first in ascending order of these columns.
_TIEBREAK_COLUMNS = ["userid", "artist", "song", "duration", "level"]
_ARRIVAL_ORDER = ["broker_time", "msg_partition", "msg_offset"]
_METADATA_SCHEMA = (
    "in_history boolean, broker_time timestamp, msg_partition int, msg_offset bigint, "
    "event_date date"
)


def _get_latest_records(rivals: DataFrame) -> DataFrame:
    """Return the latest message for each listen, falling back to its historical row.

    `in_history` indicates whether the listen had a historical row.
    """
    latest_first = [F.desc_nulls_last(name) for name in _ARRIVAL_ORDER]
    in_history = F.bool_or("in_history").over(Window.partitionBy(*EVENT_KEY))
    return first_per_group(
        rivals.withColumn("in_history", in_history), EVENT_KEY, latest_first
    )


class MergedListens:
    """A merge-on-read table of listens, partitioned by date. Each row tracks its source message.

    A message replaces a row only if it arrived later, so merging the same or older messages has
    no effect. A merge appends only the incoming rows, and duplicates are resolved on read. A
    partition is compacted once it spans more than `max_writes` directories.
    """

    def __init__(self, lake: Lake, max_writes: int = MAX_WRITES):
        schema = StructType(
            [*LISTENS.history_schema, *StructType.fromDDL(_METADATA_SCHEMA)]
        )
        self.table = lake.table("merged_listens", schema, ["event_date"])
        self._keyed = KeyedTable(self.table, _get_latest_records, max_writes)

    def load(self, history: DataFrame) -> None:
        """Initialise the table with historical listens, deduplicated by event key."""
        other_columns = [
            name
            for name in history.columns
            if name not in EVENT_KEY + _TIEBREAK_COLUMNS
        ]
        sort_order = [
            F.asc_nulls_last(name) for name in _TIEBREAK_COLUMNS + other_columns
        ]
        listens = first_per_group(
            history.filter(has(*EVENT_KEY)), EVENT_KEY, sort_order
        )
        metadata = {"in_history": F.lit(True), "event_date": utc_date()}
        self.table.replace(
            listens.withColumns(metadata | dict.fromkeys(_ARRIVAL_ORDER, F.lit(None)))
        )

    def merge(self, messages: DataFrame) -> None:
        """Upsert listen messages."""
        latest_first = [F.desc_nulls_last(name) for name in _ARRIVAL_ORDER]
        decoded = decode_fields(messages, LISTENS, keep=_ARRIVAL_ORDER).filter(
            has(*EVENT_KEY)
        )
        metadata = {"in_history": F.lit(False), "event_date": utc_date()}
        self.table.append(
            first_per_group(decoded, EVENT_KEY, latest_first).withColumns(metadata)
        )
        self._keyed.consolidate()

    def read(self) -> DataFrame:
        """Return the listens with their `origin`: `kept`, `inserted` or `replaced`."""
        origin = (
            F.when(F.isnull("msg_offset"), "kept")
            .when(F.col("in_history"), "replaced")
            .otherwise("inserted")
        )
        return self._keyed.read().select(
            *LISTENS.history_schema.names, origin.alias("origin")
        )


def merge_new_listens(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Load the history on the first run, upsert new messages, and return one row per listen."""
    listens = MergedListens(Lake(spark, lake_root))
    if not listens.table.exists():
        listens.load(read_feed(spark, data_dir, LISTENS))
    listens.merge(read_messages(spark, data_dir, LISTENS.topic))
    return listens.read().select(*EVENT_KEY, *_TIEBREAK_COLUMNS, "origin")
