"""Time from login to first listen."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonelake.feeds import LISTENS, LOGINS
from tonelake.functions.events import has_valid_ts_and_fields
from tonelake.functions.numbers import floor_div
from tonelake.functions.payload import decode_fields
from tonelake.functions.times import MINUTE_MS, utc_date
from tonelake.operators.rows import union_all
from tonelake.storage.keyed import KeyedTable
from tonelake.storage.lake import Lake
from tonelake.streaming.views.base import LiveView

MATCH_WINDOW_MS = 10 * MINUTE_MS
_SESSION_KEYS = ["userid", "sessionid"]
_SLOT_KEYS = [*_SESSION_KEYS, "slot"]
_MATCH_SCHEMA = (
    "userid bigint, sessionid bigint, login_ts bigint, n_listens bigint, wait_ms bigint, "
    "login_date date"
)


def match_logins(slots: DataFrame) -> DataFrame:
    """Return each login's listen count and time to first listen within the next ten minutes.

    A range join would pair every login in a busy session with every listen. To avoid this, take
    the difference between reverse cumulative listen counts at the two ends of the match window.
    """

    def build_events(column: str, offset_ms: int = 0) -> Column:
        def to_event(ts: Column) -> Column:
            listen_ts, login_ts = (
                F.when(F.lit(column == side), ts) for side in ("listens", "logins")
            )
            return F.struct(
                (ts + offset_ms).alias("at"),
                listen_ts.alias("ts"),
                login_ts.alias("login_ts"),
            )

        return F.transform(column, to_event)

    events = F.concat(
        build_events("listens"),
        build_events("logins"),
        build_events("logins", MATCH_WINDOW_MS + 1),
    )
    reverse_window = Window.partitionBy(*_SLOT_KEYS).orderBy(F.desc("at"))
    timeline = slots.select(*_SLOT_KEYS, F.inline(events)).withColumns(
        {
            "to_come": F.count("ts").over(reverse_window),
            "next_ts": F.min("ts").over(reverse_window),
        }
    )
    n_listens = F.max("to_come") - F.min("to_come")
    wait_ms = F.when(n_listens > 0, F.min("next_ts") - F.col("login_ts"))
    logins = timeline.filter(F.isnotnull("login_ts")).groupBy(*_SLOT_KEYS, "login_ts")
    return logins.agg(n_listens.alias("n_listens"), wait_ms.alias("wait_ms"))


def _merge_login_matches(matches: DataFrame) -> DataFrame:
    """Merge matches per login. New events can only increase the count and decrease the wait."""
    return matches.groupBy(*_SESSION_KEYS, "login_ts", "login_date").agg(
        F.max("n_listens").alias("n_listens"), F.min("wait_ms").alias("wait_ms")
    )


class LoginToListen(LiveView):
    """One row per successful login, matched with listens regardless of arrival order.

    For each session and ten-minute slot, Spark's state store keeps the slot's login timestamps and
    the listen timestamps from that slot and the next. A batch recomputes only the slots it updates.
    Timestamps are distinct millisecond values, which bounds the state size per slot.
    """

    name = "login_to_listen"
    feeds = (LOGINS, LISTENS)

    def __init__(self, lake: Lake):
        table = lake.table(self.name, _MATCH_SCHEMA, ["login_date"])
        super().__init__(KeyedTable(table, _merge_login_matches))

    def prepare(
        self, login_messages: DataFrame, listen_messages: DataFrame
    ) -> DataFrame:
        slot = floor_div("ts", MATCH_WINDOW_MS)
        is_valid = has_valid_ts_and_fields(*_SESSION_KEYS)
        attempts = decode_fields(
            login_messages, LOGINS, *_SESSION_KEYS, "ts", "success"
        )
        logins = attempts.filter(is_valid & F.col("success"))
        listens = decode_fields(listen_messages, LISTENS, *_SESSION_KEYS, "ts").filter(
            is_valid
        )
        streams = [
            logins.select(
                *_SESSION_KEYS, slot.alias("slot"), F.col("ts").alias("login_ts")
            ),
            listens.withColumn("slot", F.explode(F.array(slot - 1, slot))),
        ]
        aggs = [
            F.collect_set("login_ts").alias("logins"),
            F.collect_set("ts").alias("listens"),
        ]
        return union_all(streams).groupBy(*_SLOT_KEYS).agg(*aggs)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        matches = match_logins(batch.filter(F.size("logins") > 0))
        self.table.upsert(
            matches.withColumn("login_date", utc_date("login_ts")), batch_id
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("login_date")


def stream_login_to_listen(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Join the login and listen streams to measure the time from login to first listen, if any.

    `n_listens` counts the session's distinct listen timestamps in the ten minutes from the login,
    and `wait_ms` is the time to the first of them.
    """
    return LoginToListen.replay(spark, data_dir, lake_root)
