"""Response parsing accepts any well-formed JSON and never drops data silently."""

import json
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from railtally.operators import response_pieces
from railtally.plans import events, weather
from railtally.streaming import event_registry
from tests.support import assert_same_rows, spark_settings, write_tables

# Synthetic bodies with duplicate keys at the top level, among the daily arrays, and in a list item.
WEATHER_BODY = '{"tz": "a", "tz": "a", "daily": {"rain_sum": [1.0, 2.0], "time": ["2024-06-01"], "rain_sum": [3.5]}}'
EVENTS_BODY = '{"list": [], "list": [{"colTitle": "옛 이름", "colTitle": "등불", "colSday": "2024-06-03"}]}'


@pytest.fixture
def folder(tmp_path):
    response = {
        "response_id": 1,
        "line_id": 1,
        "period": "2024-06",
        "fetched_at": datetime(2024, 7, 1),
    }
    return write_tables(
        tmp_path,
        rail_lines=[{"line_id": 1}],
        weather_responses=[
            {**response, "body": WEATHER_BODY},
            {**response, "period": "2024-07", "body": WEATHER_BODY[:-1]},
        ],
        event_responses=[{**response, "body": EVENTS_BODY}],
    )


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (weather.weather_ingest, {"weather_date": date(2024, 6, 1), "rain_sum": 3.5}),
        (events.events_ingest, {"event_title": "등불"}),
        (event_registry.stream_event_registry, {"event_title": "등불", "sightings": 1}),
    ],
)
def test_duplicate_json_keys_use_last_value_in_default_session(
    spark, folder, job, expected
):
    assert [
        row.asDict()
        for row in job(spark.newSession(), folder).select(*expected).collect()
    ] == [expected]


@pytest.mark.parametrize(
    "job",
    [
        weather.weather_ingest,
        events.events_ingest,
        event_registry.stream_event_registry,
    ],
)
def test_chunking_bodies_does_not_change_results(spark, awkward_dir, job):
    unchunked_rows = job(spark, awkward_dir).collect()
    with spark_settings(spark, {response_pieces.CHUNK_BYTES_CONF: "40"}):
        assert_same_rows(job(spark, awkward_dir).collect(), unchunked_rows)


def test_large_malformed_body_fails_only_its_month(spark, folder, tmp_path):
    with spark_settings(spark, {response_pieces.CHUNK_BYTES_CONF: "10"}):
        (day,) = weather.weather_ingest(spark, folder, tmp_path / "out").collect()
    (failure,) = spark.read.json(f"{tmp_path}/out/weather_errors.json").collect()
    assert (day.period, day.rain_sum, failure.period) == ("2024-06", 3.5, "2024-07")
    assert f"Expecting , or }}: line 1 column {len(WEATHER_BODY)}" in failure.error


JSON_ELEMENTS = [
    "1",
    "-0.5e3",
    "null",
    '"a],\\""',
    '{"colTitle": "}"}',
    "{ }",
    "[1, {}]",
]
JSON_CORRUPTIONS = ["", "", ",", "]", "}", '"', " x", "NaN", "\t", "0", "\x0b"]


@settings(deadline=None, derandomize=True, max_examples=500)
@given(
    st.lists(st.sampled_from(JSON_ELEMENTS)),
    st.sampled_from(JSON_CORRUPTIONS),
    st.integers(0, 120),
    st.integers(1, 30),
)
def test_chunked_parse_matches_full_parse_or_both_fail(
    elements, corruption, offset, chunk_size
):
    valid_body = f' {{"page": {{"list": 1}}, "list" : [ {" , ".join(elements)}\n] }} '
    body = valid_body[:offset] + corruption + valid_body[offset:]
    try:
        expected = json.loads(body, parse_constant=int)["list"]
    except (ValueError, KeyError):
        with pytest.raises(ValueError):
            response_pieces.cut_events(body, chunk_size)
        return
    actual = []
    for item_offset, chunk in response_pieces.cut_events(body, chunk_size):
        assert item_offset == sum(isinstance(element, dict) for element in actual)
        actual += json.loads(chunk)["list"]
    assert actual == expected
