"""Test helpers for building small inputs and comparing results."""

import csv
import io
import json
import math
from collections import Counter
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tonelake.feeds import FEEDS
from tonelake.functions.times import epoch_ms
from tonelake.sources.messages import FileSource
from tonelake.specs import expand_shared_sql, spec_sql
from tonelake.storage.lake import Lake
from tonelake.streaming.app import AVAILABLE_NOW, StreamApp

NOON_MS = epoch_ms(datetime(2025, 10, 28, 12))

SCHEMAS = {feed.topic: to_arrow_schema(feed.history_schema) for feed in FEEDS} | {
    "topic_messages": pa.schema(
        {
            "topic": pa.string(),
            "msg_partition": pa.int32(),
            "msg_offset": pa.int64(),
            "broker_time": pa.timestamp("us", "UTC"),
            "timestamp_type": pa.int32(),
            "msg_key": pa.binary(),
            "msg_value": pa.binary(),
        }
    ),
    "listen_archive": pa.schema(
        {"dump_id": pa.int64(), "line_no": pa.int64(), "csv_line": pa.string()}
    ),
    "lake_files": pa.schema(
        {
            "file_path": pa.string(),
            "size_bytes": pa.int64(),
            "modified_at": pa.timestamp("us", "UTC"),
        }
    ),
}

_offsets = count(1)


def ms_to_datetime(ms: float) -> datetime:
    """Convert epoch milliseconds to a UTC datetime."""
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(milliseconds=ms)


def message(
    topic: str, payload: dict | bytes | None, arrival_ms: float = NOON_MS, **columns
) -> dict:
    """Build a broker message with an auto-incrementing offset."""
    return {
        "topic": topic,
        "msg_partition": 0,
        "msg_offset": next(_offsets),
        "broker_time": ms_to_datetime(arrival_ms),
        "timestamp_type": 1,
        "msg_key": None,
        "msg_value": (
            json.dumps(payload).encode() if isinstance(payload, dict) else payload
        ),
    } | columns


def format_dump_line(key: bytes | None, value: bytes | None) -> str:
    """Format a line of a legacy CSV dump, which stores bytes as Python literals."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow([key, value])
    return buffer.getvalue()


def make_df(spark, table_name: str, records: list[dict]) -> DataFrame:
    """Create a DataFrame with the given table's schema, filling missing columns with null."""
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMAS[table_name]))


def write_data_dir(data_dir: Path, **tables: list[dict]) -> str:
    """Write one Parquet file per table and return the directory. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


class FakeBroker:
    """File-backed broker with an AvailableNow streaming app that ingests messages into a lake."""

    def __init__(self, lake: Lake, source_dir: Path, **source_options):
        source_dir.mkdir(parents=True)
        self.folder = source_dir
        self.app = StreamApp(
            FileSource(str(source_dir), **source_options), lake, AVAILABLE_NOW
        )
        self._files = count()

    def send(self, *messages: dict) -> None:
        """Atomically publish the messages as a single Parquet file."""
        temp_path = self.folder / ".draft"
        pq.write_table(
            pa.Table.from_pylist(list(messages), SCHEMAS["topic_messages"]), temp_path
        )
        temp_path.rename(self.folder / f"{next(self._files):04d}.parquet")


def delete_last_commit(lake: Lake, stream_name: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after the last batch write."""
    commits_dir = Path(lake.checkpoint(stream_name)) / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def run_sql(data_dir: Path | str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a data directory."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(expand_shared_sql(sql)).to_arrow_table()


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as sorted tuples, with timestamps as epoch microseconds."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    return sorted(zip(*(column.to_pylist() for column in columns)), key=_row_sort_key)


def _row_sort_key(row: tuple) -> tuple:
    """Return a sort key that compares floats last, so rounding errors do not reorder rows."""
    exact_key = [
        (v is None, 0 if v is None or isinstance(v, float) else v) for v in row
    ]
    return exact_key, [
        math.inf if math.isnan(v) else v for v in row if isinstance(v, float)
    ]


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two DataFrames, Arrow tables or lists of tuples match, ignoring row order."""
    left, right = (
        sorted(result, key=_row_sort_key) if isinstance(result, list) else rows(result)
        for result in (actual, expected)
    )
    extra = Counter(left) - Counter(right)
    missing = Counter(right) - Counter(left)
    assert len(left) == len(
        right
    ), f"extra {list(extra)[:3]}, missing {list(missing)[:3]}"
    for actual_row, expected_row in zip(left, right):
        assert all(
            _values_match(*pair, tolerance)
            for pair in zip(actual_row, expected_row, strict=True)
        ), (actual_row, expected_row)


def assert_matches_spec(df: DataFrame, job, data_dir: Path | str) -> None:
    """Assert that a DataFrame's column names, types and rows match the job's reference SQL."""
    actual = df.toArrow()
    expected = run_sql(data_dir, spec_sql(job))
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(actual, expected)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (f.name, str(f.type).removeprefix("large_").partition("[")[0])
        for f in table.schema
    ]


def physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's current or final physical plan, excluding the initial AQE plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )
