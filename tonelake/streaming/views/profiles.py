"""One current profile per user."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonelake.feeds import PAGE_VIEWS
from tonelake.functions.events import has, has_valid_ts_and_fields
from tonelake.functions.payload import decode_fields
from tonelake.sources.tables import read_feed
from tonelake.storage.keyed import KeyedTable
from tonelake.storage.lake import Lake
from tonelake.storage.layout import empty_dataframe
from tonelake.streaming.views.base import LiveView

PROFILE_FIELDS = [
    "firstname",
    "lastname",
    "gender",
    "level",
    "city",
    "state",
    "registration",
]


def _extract_profiles(page_views: DataFrame) -> DataFrame:
    """Build profiles in their storage format, where each field is a struct of `ts` and `value`."""
    # Profile fields mostly repeat across a user's page views. Deduplicate before building structs.
    groups = page_views.filter(has_valid_ts_and_fields("userid")).groupBy(
        "userid", *PROFILE_FIELDS
    )
    versions = groups.agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    timestamped_fields = {
        name: F.when(
            has(name),
            F.struct(F.col("last_ts").alias("ts"), F.col(name).alias("value")),
        )
        for name in PROFILE_FIELDS
    }
    return _merge_profiles(versions.withColumns(timestamped_fields))


def _merge_profiles(profiles: DataFrame) -> DataFrame:
    return profiles.groupBy("userid").agg(
        *(F.max(name).alias(name) for name in PROFILE_FIELDS),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


class UserProfiles(LiveView):
    """User profiles, bootstrapped from historical page views and updated from the stream.

    Every value is stored with its event timestamp, so a late event can fill a null field but
    never overwrites a newer value.
    """

    name = "user_profiles"
    feeds = (PAGE_VIEWS,)

    def __init__(self, lake: Lake):
        schema = _extract_profiles(
            empty_dataframe(lake.spark, PAGE_VIEWS.history_schema)
        ).schema
        super().__init__(KeyedTable(lake.table(self.name, schema), _merge_profiles))

    def load_history(self, spark: SparkSession, history_dir: str) -> None:
        if not self.table.has_batches():
            self.table.table.replace(
                _extract_profiles(read_feed(spark, history_dir, PAGE_VIEWS))
            )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return decode_fields(messages, PAGE_VIEWS, "userid", "ts", *PROFILE_FIELDS)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(_extract_profiles(batch), batch_id)

    def read(self) -> DataFrame:
        values = [F.col(name)["value"].alias(name) for name in PROFILE_FIELDS]
        return self.table.read().select("userid", *values, "first_ts", "last_ts")


def upsert_user_profiles(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Upsert one profile per user from historical and streaming page views.

    Each field takes its latest non-null value. Timestamp ties are broken by the greatest value.
    """
    return UserProfiles.replay(spark, data_dir, lake_root)
