"""Tests that every job runs on empty tables and returns its documented columns."""

import re
from pathlib import Path

import pytest

from tests.support import rows, write_data_dir
from tonelake.catalog import all_jobs

# These jobs emit one row per rule, hour, directory or batch, even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "feed_quality_report": 28,
    "forecast_hourly_listens": 168,
    "lake_inventory": 6,
    "stream_progress_report": 12,
}


@pytest.fixture(scope="module")
def empty_data(tmp_path_factory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("empty"))


def documented_columns(job) -> list[str]:
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    return re.search(rf"^\| `{job.__name__}` .*\| (.*) \|$", job_docs, re.MULTILINE)[
        1
    ].split(", ")


@pytest.mark.parametrize("job", all_jobs().values())
def test_job_runs_on_empty_tables(spark, empty_data, job):
    result_df = job(spark, empty_data)
    assert len(rows(result_df)) == EMPTY_INPUT_ROW_COUNTS.get(job.__name__, 0)
    assert result_df.columns == documented_columns(job)
