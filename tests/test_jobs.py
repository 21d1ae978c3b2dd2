"""Compare every job that has an exact result with its reference SQL, run in DuckDB."""

import inspect

import pytest

from tests.support import assert_same_rows, data_dir, expected_job_result
from viewlake.operators.skew import HOT_KEY_ROWS_SETTING
from viewlake.plans.registry import all_jobs
from viewlake.plans.statements import list_statement_names
from viewlake.session import temporary_settings

JOBS = all_jobs()

# Force the large-scale code paths on small data: split hot keys and disable automatic broadcast joins.
LARGE_SCALE_CONF = {
    HOT_KEY_ROWS_SETTING: 20,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.mark.parametrize("name", list_statement_names())
def test_job_matches_reference_sql(spark, name):
    dataset_dir = data_dir("sf0.01")
    assert_same_rows(
        JOBS[name](spark, dataset_dir), expected_job_result(dataset_dir, name)
    )


@pytest.mark.parametrize("name", list_statement_names())
def test_job_matches_reference_sql_on_edge_cases_with_hot_keys(spark, odd_data, name):
    with temporary_settings(spark, LARGE_SCALE_CONF):
        assert_same_rows(
            JOBS[name](spark, odd_data), expected_job_result(odd_data, name)
        )


def test_every_job_has_docstring_and_requires_only_session_and_data_dir():
    for job in JOBS.values():
        assert inspect.getdoc(job)
        inspect.signature(job).bind("session", "folder")
