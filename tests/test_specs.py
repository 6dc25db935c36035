"""Check that every job with a SQL spec returns the same rows as that spec run in DuckDB."""

import pytest

from tests.awkward import write_edge_case_data
from tests.support import assert_matches_spec
from tonelake.catalog import all_jobs
from tonelake.specs import spec_sql

parametrize_spec_jobs = pytest.mark.parametrize(
    "job", [job for job in all_jobs().values() if spec_sql(job)]
)


@pytest.fixture(scope="module")
def awkward_data(tmp_path_factory):
    return write_edge_case_data(tmp_path_factory.mktemp("awkward"), seed=1)


@parametrize_spec_jobs
def test_job_matches_sql_spec_on_realistic_data(spark, test_data, job):
    data_dir = str(test_data / "sf0.01")
    assert_matches_spec(job(spark, data_dir), job, data_dir)


@parametrize_spec_jobs
def test_job_matches_sql_spec_on_edge_case_data(spark, awkward_data, job):
    assert_matches_spec(job(spark, awkward_data), job, awkward_data)
