"""The deduplicated listen stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tonelake.feeds import LISTENS
from tonelake.functions.events import has
from tonelake.functions.numbers import fingerprint
from tonelake.functions.payload import decode_fields
from tonelake.functions.times import utc_date
from tonelake.storage.lake import Lake
from tonelake.streaming.views.base import LiveView

_DEDUP_KEYS = ["ts", "sessionid", "event_hash"]


class UniqueListens(LiveView):
    """Deduplicated listens, regardless of how late a duplicate arrives.

    Spark's state store keeps three numeric key columns per event, so a batch costs one state
    lookup per row and never reads the table.
    """

    name = "unique_listens"
    feeds = (LISTENS,)

    def __init__(self, lake: Lake):
        schema = StructType(list(LISTENS.history_schema)).add("event_hash", "long")
        table = lake.table(self.name, schema.add("event_date", "date"), ["event_date"])
        super().__init__(table)

    def prepare(self, messages: DataFrame) -> DataFrame:
        listens = decode_fields(messages, LISTENS).filter(has("ts"))
        derived_cols = {
            "event_hash": fingerprint(*listens.columns),
            "event_date": utc_date(),
        }
        return listens.withColumns(derived_cols).dropDuplicates(_DEDUP_KEYS)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.table.append(batch, batch_id)
        self.table.merge_recent()

    def read(self) -> DataFrame:
        return self.table.read().drop("event_hash")


def stream_dedup_listens(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Deduplicate redelivered listens so that downstream jobs see each event once.

    Two messages are duplicates if all their decoded fields are equal. Messages without a `ts` are
    dropped.
    """
    listens = UniqueListens.replay(spark, data_dir, lake_root)
    return listens.select(
        "ts",
        "sessionid",
        "iteminsession",
        "userid",
        "level",
        "zip",
        "artist",
        "song",
        "duration",
    )
