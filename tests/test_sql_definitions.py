"""Every job with a SQL definition returns exactly the same result as that query."""

from functools import partial

import pytest

from railtally.catalog import JOBS
from railtally.plans import sql
from tests.support import assert_matches_sql

SQL_DEFINED_JOBS = [name for name in JOBS if (sql.FOLDER / f"{name}.sql").exists()]

SLICING_JOBS = [
    "station_summary",
    "station_concentration",
    "chart_series",
    "events_validate_repair",
    "ridership_validation",
    "weather_validation",
]


def compare(spark, folder, name):
    result = JOBS[name](spark, folder)
    assert_matches_sql(result, folder, sql.build_statement(name))
    return result


@pytest.mark.parametrize("name", SQL_DEFINED_JOBS)
def test_matches_sql_on_sample_tables(spark, sample_dir, with_its_siblings, name):
    with_its_siblings(partial(compare, spark, sample_dir))


@pytest.mark.parametrize("name", SQL_DEFINED_JOBS)
def test_matches_sql_on_edge_case_tables(
    spark, awkward_dir, scalable, with_its_siblings, name
):
    with_its_siblings(lambda job_name: scalable(compare(spark, awkward_dir, job_name)))


@pytest.mark.parametrize("name", SLICING_JOBS)
def test_matches_sql_with_sliced_groups(
    spark, awkward_dir, tiny_groups, with_its_siblings, name
):
    with_its_siblings(partial(compare, spark, awkward_dir))
