"""Tests that aggregations over sliced groups match plain window aggregations."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from railtally.operators import groups
from tests.support import assert_same_rows, make_df

SLICING_STRATEGIES = {
    "whole": lambda df: df,
    "by range": lambda df: groups.slice_by_range(df, ["key"], ["number"]),
    "by number": lambda df: groups.slice_by_row_number(df, "number"),
}


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which key 0 holds about half of the rows."""
    rng = random.Random(2)
    keys = [rng.choice([0, rng.randint(1, 40)]) for _ in range(400)]
    return make_df(
        spark,
        key=keys,
        number=rng.sample(range(-500, 500), 400),
        value=rng.choices(range(9), k=400),
    )


@pytest.mark.parametrize("slicing", SLICING_STRATEGIES)
def test_totals_and_running_sums(rows, tiny_groups, slicing):
    result = groups.with_group_totals(
        SLICING_STRATEGIES[slicing](rows), ["key"], {"greatest": "value"}, F.max
    )
    result = groups.with_exclusive_prefix_sums(
        result, ["key"], ["number"], {"earlier": "value"}
    )
    result = groups.with_exclusive_prefix_sums(
        result, ["key"], ["number"], {"later": "value"}, backwards=True
    )

    input_rows = rows.collect()
    expected = []
    for row in input_rows:
        group = [other for other in input_rows if other.key == row.key]
        preceding_sum = sum(other.value for other in group if other.number < row.number)
        following_sum = sum(other.value for other in group if other.number > row.number)
        expected.append(
            (
                row.number,
                max(other.value for other in group),
                preceding_sum,
                following_sum,
            )
        )
    assert_same_rows(
        result.select("number", "greatest", "earlier", "later").collect(), expected
    )


def test_skewed_group_is_split_when_all_values_tie(rows):
    sliced = groups.slice_by_range(
        rows.withColumn("value", lit(0)), ["key"], ["value", "number"]
    )
    assert (
        max(
            row["count"]
            for row in sliced.groupBy(groups.SLICE_COLUMN).count().collect()
        )
        < 400 / 4
    )
