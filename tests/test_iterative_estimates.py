"""Tests that compare the iterative jobs with naive reference implementations."""

import math
import random
import re
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from railtally.models import imputation, section_load
from railtally.models.kernels import find_segment_starts
from railtally.operators.components import find_connected_components
from railtally.plans import days, estimates, events, inputs, sql
from railtally.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    count_row,
    make_df,
    query_rows,
    station_rows,
    write_tables,
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def query_groups(folder, dependencies, query, *keys):
    groups = defaultdict(list)
    for row in query_rows(folder, sql.complete(f"-- uses: {dependencies}\n{query}")):
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def mean(values):
    return Fraction(sum(values), len(values))


def test_robust_baselines(spark, folder):
    expected = []
    for group in query_groups(
        folder, "day_anomalies", "FROM day_anomalies", "line_id", "period", "day_type"
    ).values():
        totals = [day["total_count"] for day in group]
        baseline = mean(totals)
        for _ in range(20):
            inliers = [
                total
                for total in totals
                if 85 * baseline < 100 * total < 115 * baseline
            ]
            baseline = mean(inliers) if inliers else baseline
        for day in group:
            percent = 100 * day["total_count"] / baseline if baseline else 100
            label = "급증" if percent >= 115 else "급감" if percent <= 85 else "정상"
            input_values = [
                day[name]
                for name in ("line_id", "service_date", "day_type", "total_count")
            ]
            expected.append((*input_values, float(baseline), label))
    assert_same_rows(days.robust_day_baselines(spark, folder).collect(), expected)


def reference_segments(totals, start=0, min_days=15):
    def squared_error(segment):
        return (
            sum(total * total for total in segment) - len(segment) * mean(segment) ** 2
        )

    splits = range(min_days, len(totals) - min_days + 1)
    split = min(
        splits,
        key=lambda i: squared_error(totals[:i]) + squared_error(totals[i:]),
        default=None,
    )
    if split and abs(mean(totals[split:]) / mean(totals[:split]) - 1) >= Fraction(
        15, 100
    ):
        return reference_segments(totals[:split], start, min_days) + reference_segments(
            totals[split:], start + split, min_days
        )
    return [(start, start + len(totals), float(mean(totals)))]


def test_level_shifts(spark, folder):
    workday_query = "FROM day_anomalies WHERE day_type = '평일' AND total_count > 0 ORDER BY service_date"
    expected = [
        (
            line,
            series[start]["service_date"],
            series[stop - 1]["service_date"],
            stop - start,
            level,
        )
        for (line,), series in query_groups(
            folder, "day_anomalies", workday_query, "line_id"
        ).items()
        for start, stop, level in reference_segments(
            [day["total_count"] for day in series]
        )
    ]
    assert len(expected) > len({row[0] for row in expected})
    assert_same_rows(
        estimates.ridership_level_shifts(spark, folder).collect(), expected
    )


@pytest.mark.parametrize("scale", [1, 10**17])
def test_level_shifts_handle_ties_and_threshold_exactly(scale):
    rng, totals, sizes, expected = random.Random(3), [], [], []
    for _ in range(300):
        series = [scale * rng.choice([17, 20, 23]) for _ in range(rng.randint(1, 12))]
        expected += [
            start for start, _, _ in reference_segments(series, len(totals), min_days=2)
        ]
        totals, sizes = totals + series, sizes + [len(series)]
    assert (
        find_segment_starts(np.array(totals), np.array(sizes), 2, 15).tolist()
        == expected
    )


def reference_imputation(folder, passes=10):
    query = "FROM station_days JOIN stations USING (line_id, station_name)"
    for month in query_groups(
        folder, "station_days", query, "line_id", "period"
    ).values():
        ids, dates = sorted({row["station_id"] for row in month}), sorted(
            {row["service_date"] for row in month}
        )
        totals, observed = np.zeros((2, len(ids), len(dates)))
        for row in month:
            index = ids.index(row["station_id"]), dates.index(row["service_date"])
            totals[index], observed[index] = row["total_count"], 1
        day_factors = np.ones(len(dates))
        for _ in range(passes):
            station_factors = safe_divide(totals.sum(axis=1), observed @ day_factors)
            day_factors = safe_divide(totals.sum(axis=0), station_factors @ observed)
        yield from (
            (ids[i], dates[j], float(station_factors[i] * day_factors[j]))
            for i, j in np.argwhere(observed == 0)
        )


def safe_divide(numerator, denominator):
    return np.divide(
        numerator, denominator, out=np.zeros(len(numerator)), where=denominator > 0
    )


def test_imputation(spark, folder):
    assert_same_rows(
        estimates.missing_day_imputation(spark, folder).collect(),
        reference_imputation(folder),
    )


def test_imputation_on_a_large_network(spark, awkward_dir, tiny_groups):
    tables = Tables(spark, awkward_dir)
    result = imputation.impute_missing_days(
        inputs.station_days(tables), tables.read("stations"), passes=3
    )
    assert_same_rows(result.collect(), reference_imputation(awkward_dir, passes=3))


def reference_loads(folder, passes=20):
    query = "FROM station_summary JOIN stations USING (line_id, station_name) ORDER BY line_order, station_id"
    for (_, period), stations in query_groups(
        folder, "station_summary", query, "line_id", "period"
    ).items():
        trips = 1 - np.eye(len(stations))
        for _ in range(passes):
            trips *= safe_divide(
                [station["alight_count"] for station in stations], trips.sum(axis=0)
            )
            trips *= safe_divide(
                [station["ride_count"] for station in stations], trips.sum(axis=1)
            )[:, None]
        for split in range(1, len(stations)):
            directional_loads = float(trips[:split, split:].sum()), float(
                trips[split:, :split].sum()
            )
            yield stations[split - 1]["station_id"], period, stations[split][
                "station_id"
            ], *directional_loads


def test_section_loads(spark, folder):
    assert_same_rows(
        estimates.section_load_estimate(spark, folder).collect(),
        reference_loads(folder),
    )


@pytest.fixture
def lopsided_dir(tmp_path):
    """Write lines whose per-station (boardings, alightings) marginals cannot both be satisfied."""
    lines = {
        1: [(3, 2), (9_000_000, 8_000_000), (1, 4), (2, 0)],
        2: [(50, 50), (0, 0), (0, 7)],
        3: [(10, 0), (5, 0)],
        4: [(4, 4)],
        5: [(10**12, 10**12), (1, 1)],
        6: [(10**17, 1), (3, 5), (1, 10**17), (2, 2)],
        7: [(1, 2), (10**18, 10**18), (2, 1)],
    }
    counts = [
        count_row("2024-03-04", riders, f"S{index}", direction, line=line)
        for line, flows in lines.items()
        for index, flow in enumerate(flows)
        for direction, riders in zip(["승차", "하차"], flow)
    ]
    names = {
        line: [f"S{index}" for index in range(len(flows))]
        for line, flows in lines.items()
    }
    stations = [row for line in lines for row in station_rows(*names[line], line=line)]
    return write_tables(tmp_path, hourly_counts=counts, stations=stations)


def test_section_loads_keep_precision_with_dominant_hub(spark, lopsided_dir):
    assert_same_rows(
        estimates.section_load_estimate(spark, lopsided_dir).collect(),
        reference_loads(lopsided_dir),
    )


def test_section_loads_on_a_large_network(spark, lopsided_dir, tiny_groups):
    tables = Tables(spark, lopsided_dir)
    result = section_load.estimate_section_loads(
        inputs.station_months(tables), tables.read("stations"), passes=4
    )
    assert_same_rows(result.collect(), reference_loads(lopsided_dir, passes=4))


def test_factor_model(spark, folder):
    training_query = """
        SELECT *, EXISTS (
            SELECT 1 FROM matched_events m
            WHERE m.line_id = a.line_id AND m.service_date = a.service_date AND category = '축제'
        ) AS festival, day_type <> '평일' AS day_off
        FROM day_anomalies a JOIN sound_day_weather USING (line_id, service_date) WHERE total_count > 0
    """
    features = [
        "day_off",
        "precipitation_sum",
        "temperature_2m_mean",
        "wind_speed_10m_max",
        "festival",
    ]
    expected = []
    for (line,), rows in query_groups(
        folder,
        "day_anomalies, sound_day_weather, matched_events",
        training_query,
        "line_id",
    ).items():
        design = np.array(
            [[1, *[row[name] for name in features]] for row in rows], dtype=float
        )
        target = np.log([row["total_count"] for row in rows])
        coefs = np.linalg.lstsq(
            np.vstack([design, np.eye(6)[1:]]), np.append(target, np.zeros(5))
        )[0]
        if len(rows) >= 30:
            expected.append(
                (
                    line,
                    len(rows),
                    *coefs.tolist(),
                    math.sqrt(np.mean((design @ coefs - target) ** 2)),
                )
            )
    assert expected
    assert_same_rows(
        estimates.ridership_factor_model(spark, folder).collect(), expected
    )


def components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def test_event_series(spark, folder):
    def is_linked(left, right):
        notice_ids = [
            re.findall(r"eventSeq=([0-9]+)\Z", listing["link"])
            for listing in (left, right)
        ]
        overlap = max(left["start_day"], right["start_day"]) <= min(
            left["end_day"], right["end_day"]
        )
        return (notice_ids[0] and notice_ids[0] == notice_ids[1]) or (
            overlap and left["title"] == right["title"]
        )

    expected = []
    listings_query = "FROM event_texts WHERE title <> '' AND start_day <= end_day"
    for (line,), rows in query_groups(
        folder, "event_texts", listings_query, "line_id"
    ).items():
        by_key = {(row["period"], row["row_no"]): row for row in rows}
        edges = [
            pair
            for pair in combinations(by_key, 2)
            if is_linked(*map(by_key.get, pair))
        ]
        for key, series in components(by_key, edges).items():
            span = min(by_key[k]["start_day"] for k in series), max(
                by_key[k]["end_day"] for k in series
            )
            expected.append((line, *key, *min(series), len(series), *span))
    assert_same_rows(events.event_series_linking(spark, folder).collect(), expected)


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(5).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *[(900, leaf) for leaf in range(300, 400)],
        (950, 950),
        (960, 961),
        (961, 960),
    ]
    expected = components({node for edge in edges for node in edge}, edges)
    roots = find_connected_components(
        make_df(
            spark, one=[edge[0] for edge in edges], other=[edge[1] for edge in edges]
        )
    )
    assert_same_rows(
        roots.collect(),
        [
            (node, min(members))
            for node, members in expected.items()
            if node != min(members)
        ],
    )
