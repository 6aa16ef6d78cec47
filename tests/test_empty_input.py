"""Tests that every job succeeds on empty input and returns no rows."""

import pytest

from railtally.catalog import JOBS


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_produces_empty_output(
    spark, empty_dir, scalable, with_its_siblings, name
):
    def assert_empty_output(job):
        options = {"load_id": "first"} if job == "station_day_upsert" else {}
        assert scalable(JOBS[job](spark, empty_dir, **options)).collect() == []

    with_its_siblings(assert_empty_output)
