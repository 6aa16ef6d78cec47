"""Hand-computed test cases covering ties, nulls and boundary values for each job. 4 March 2024 is a Monday."""

import json
from datetime import date, datetime, timedelta

import pytest

from railtally.catalog import JOBS
from tests.support import assert_same_rows, count_row, station_rows, write_tables

MARCH = {"line_id": 1, "period": "2024-03"}
STATIONS = station_rows("A", "B", "C")
A, B, C = (station["station_id"] for station in STATIONS)
CASES = {}


def register_case(job_name, tables, expected):
    CASES[job_name] = {"stations": STATIONS, **tables}, expected


def march_date(day):
    return date(2024, 3, 1) + timedelta(day - 1)


def totals(riders_by_day, station="A", line=1):
    return [
        count_row(
            march_date(day) if isinstance(day, int) else day, n, station, line=line
        )
        for day, n in riders_by_day.items()
    ]


def make_event_rows(*events):
    columns = "event_title", "start_date", "end_date", "category"
    return [
        {**MARCH, "row_no": row_no, **dict(zip(columns, event))}
        for row_no, event in enumerate(events, 1)
    ]


def make_delivery(file_id, as_of, *records):
    file_row = dict(
        file_id=file_id,
        line_id=1,
        file_name=f"{as_of}.csv",
        header_cells=["일자", "역명", "8시"],
    )
    return [file_row], [
        dict(file_id=file_id, row_no=row_no, cells=cells)
        for row_no, cells in enumerate(records, 2)
    ]


def delivered(*deliveries):
    return dict(
        zip(
            ["ridership_files", "ridership_rows"],
            (sum(rows, []) for rows in zip(*deliveries)),
        )
    )


# Weekday totals average 100, with a surge and a drop exactly at the anomaly threshold. Saturday has zero riders.
WEEK_TABLES = {
    "hourly_counts": totals({4: 100, 5: 115, 6: 85, 7: 100, 8: 100, 9: 0, 11: 100}),
    "weather_days": [
        {
            **MARCH,
            "row_no": day,
            "weather_date": march_date(day),
            "precipitation_sum": rain,
        }
        for day, rain in {4: 0.0, 5: 0.1, 6: 5.0, 7: 30.0, 8: -1.0, 9: None}.items()
    ],
    "city_events": make_event_rows(
        ("등불", "2024-03-04", "2024-03-05", " 축제 "),
        ("장터", "2024-03-05", None, "축제"),
        ("고요", "2024-03-09", "", None),
        (" ", "2024-03-06", None, "무효"),
    ),
}
register_case(
    "rain_effect",
    WEEK_TABLES,
    [
        (1, "평일", "dry", 1, 0, 1.0),
        (1, "평일", "light", 1, 0, 1.15),
        (1, "평일", "rain", 1, 1, 0.85),
        (1, "평일", "heavy", 1, 0, 1.0),
        (1, "평일", "unknown", 2, 0, 1.0),
        (1, "주말", "unknown", 1, 0, None),
    ],
)
register_case(
    "event_uplift",
    WEEK_TABLES,
    [
        (1, "2024-03", 1, "등불", 2, 1, 1, 215, 1.075),
        (1, "2024-03", 2, "장터", 1, 0, 1, 115, 1.15),
        (1, "2024-03", 3, "고요", 1, 1, 0, 0, None),
    ],
)
register_case(
    "event_category_effect",
    WEEK_TABLES,
    [
        ("축제", 1, 2, 1, 1.075),
        ("기타", 1, 1, 0, None),
        ("진행 행사 없음", 1, 4, 0, 0.9625),
    ],
)
register_case(
    "shared_anomaly_days",
    {
        **WEEK_TABLES,
        "hourly_counts": WEEK_TABLES["hourly_counts"] + totals({5: 30, 6: 10}, line=2),
    },
    [
        (march_date(5), 2, 2, 0, 0, 1),
        (march_date(6), 2, 0, 2, 1, 0),
        *[(march_date(day), 1, 0, 0, 0, 0) for day in (4, 7, 8, 9, 11)],
    ],
)
register_case(
    "holiday_effect",
    {
        "hourly_counts": totals({4: 9, 5: 50, 12: 70, 19: 100, 33: 300, 40: 1100}),
        "public_holidays": [
            {"holiday_date": march_date(day), "holiday_name": f"휴일 {day}"}
            for day in (5, 12)
        ],
    },
    [
        (1, march_date(5), -1, "휴일 5", 9, 0, None),
        (1, march_date(5), 0, "휴일 5", 50, 2, 0.25),
        (1, march_date(12), 0, "휴일 12", 70, 3, 0.14),
    ],
)

TEN_WORKING_DAYS = [4, 5, 6, 7, 8, 11, 12, 13, 14, 15]
STEADY_WEATHER = dict(
    temperature_2m_max=50.0,
    temperature_2m_min=-40.0,
    weather_code=0,
    wind_speed_10m_max=2.0,
)
register_case(
    "station_weather_correlation",
    {
        "hourly_counts": totals(
            {9: 9999, **{day: 10 * day for day in TEN_WORKING_DAYS}}
        )
        + totals({day: day for day in TEN_WORKING_DAYS[1:]}, "B"),
        "weather_days": [
            dict(
                MARCH,
                row_no=day,
                weather_date=march_date(day),
                precipitation_sum=day,
                temperature_2m_mean=-day,
            )
            | STEADY_WEATHER
            for day in range(1, 16)
        ],
    },
    [(A, 10, 1.0, -1.0, None)],
)

EVE = date(2023, 12, 31)
LEAP_DAY = date(2024, 2, 29)
register_case(
    "season_half_year_rollup",
    {"hourly_counts": totals({EVE: 5, LEAP_DAY: 5, **dict.fromkeys(range(1, 93), 1)})},
    [
        (1, "season", date(2023, 12, 1), 2, 10, 5.0, False, EVE),
        (1, "season", march_date(1), 92, 92, 1.0, True, march_date(1)),
        (1, "half", date(2023, 7, 1), 1, 5, 5.0, False, EVE),
        (1, "half", date(2024, 1, 1), 93, 97, 97 / 93, False, LEAP_DAY),
        (1, "year", date(2023, 1, 1), 1, 5, 5.0, False, EVE),
        (1, "year", date(2024, 1, 1), 93, 97, 97 / 93, False, LEAP_DAY),
    ],
)
register_case(
    "monthly_trend",
    {
        "hourly_counts": totals(
            {"2023-03-01": 10, EVE: 0, "2024-01-01": 6, 1: 10, 2: 30, "2024-04-01": 5}
        )
    },
    [
        (1, "2023-03", 10, 10.0, None, None, 10),
        (1, "2023-12", 0, 0.0, None, None, 10),
        (1, "2024-01", 6, 6.0, None, None, 6),
        (1, "2024-03", 40, 20.0, None, 2.0, 46),
        (1, "2024-04", 5, 5.0, 0.25, None, 51),
    ],
)
register_case(
    "station_rolling_average",
    {"hourly_counts": totals({"2024-02-26": 10, 3: 20, 4: 20, 25: 50})},
    [
        (1, "A", date(2024, 2, 26), 10, 10.0, 10.0, 1, False),
        (1, "A", march_date(3), 20, 15.0, 15.0, 2, True),
        (1, "A", march_date(4), 20, 20.0, 50 / 3, 3, False),
        (1, "A", march_date(25), 50, 50.0, 30.0, 3, True),
    ],
)
register_case(
    "weekly_pattern_decomposition",
    {"hourly_counts": totals({4: 6, 5: 6, 6: 6, 7: 34, 8: 6, 9: 6, 10: 6, 14: 5})},
    [(1, march_date(7), 34, 10.0, 3.4, 1.0), (1, march_date(14), 5, None, 3.4, None)]
    + [(1, march_date(day), 6, None, None, None) for day in (4, 5, 6, 8, 9, 10)],
)

# A duplicate loaded in April, a conflicting count, a blank station name after midnight, a combined total and a zero.
DIRTY_TABLES = {
    "hourly_counts": [
        count_row(march_date(4), 5),
        count_row(march_date(4), 5, days_late=40),
        count_row(march_date(4), 7),
        count_row(march_date(7), 11, "", "하차", hour=24),
        count_row(march_date(7), 13, direction="합계"),
        count_row(march_date(5), 0, "B", days_late=2),
    ]
}
register_case(
    "totals_reconciliation", DIRTY_TABLES, [(1, "2024-03", 41, 28, 13, 17, 11, 17, 11)]
)
register_case(
    "unlisted_stations",
    {**DIRTY_TABLES, "stations": STATIONS + station_rows("", line=2)},
    [(1, "", 1, 11, 1, march_date(7), march_date(7))],
)
register_case(
    "load_timeliness",
    DIRTY_TABLES,
    [(1, "2024-03", 6, 2, 40, date(2024, 4, 13), 41, 5)],
)
register_case("repeated_counts_audit", DIRTY_TABLES, [(1, "2024-03", 6, 4, 1, 1, 1, 5)])
register_case(
    "station_coverage_gaps",
    DIRTY_TABLES,
    [
        (A, march_date(5), march_date(6), 2, 1),
        (B, march_date(4), march_date(4), 1, 0),
        (B, march_date(6), march_date(7), 2, 1),
        (C, march_date(4), march_date(7), 4, 1),
    ],
)

# Station B ranks first in January and ties with A in February. March has no data and April has only a zero count.
MULTI_MONTH_TABLES = {
    "hourly_counts": totals({"2024-01-02": 10, "2024-02-02": 20, "2024-04-02": 0})
    + totals({"2024-01-02": 30, "2024-02-02": 20}, "B")
}
register_case(
    "station_rank_movement",
    {**MULTI_MONTH_TABLES, "stations": STATIONS[:2]},
    [
        (1, "2024-01", "A", 2, 10, None, None, None, 2),
        (1, "2024-01", "B", 1, 30, None, None, None, 1),
        (1, "2024-02", "A", 1, 20, 2, 10, 1, 1),
        (1, "2024-02", "B", 2, 20, 1, 30, -1, 1),
        (1, "2024-04", "A", 1, 0, None, None, None, 1),
        (1, "2024-04", "B", 2, 0, None, None, None, 1),
    ],
)
register_case(
    "station_concentration",
    MULTI_MONTH_TABLES,
    [
        (1, "2024-01", 3, 0.75, 1, 0.5),
        (1, "2024-02", 3, 0.5, 1, 1 / 3),
        (1, "2024-04", 3, None, None, None),
    ],
)
register_case(
    "zone_summary",
    MULTI_MONTH_TABLES,
    [
        (1, "2024-01", "zone 0", 2, 40, 0, 40, 1.0, "B"),
        (1, "2024-02", "zone 0", 2, 40, 0, 40, 1.0, "A"),
        (1, "2024-04", "zone 0", 2, 0, 0, 0, 0.0, "A"),
        *[
            (1, period, "zone 1", 1, 0, 0, 0, 0.0, "C")
            for period in ("2024-01", "2024-02", "2024-04")
        ],
    ],
)
register_case(
    "station_hour_profile",
    {
        "hourly_counts": [
            count_row(march_date(4), 5),
            count_row(march_date(5), 9, hour=24),
            count_row(march_date(9), 4, "A", "하차", 23),
        ],
        "public_holidays": [{"holiday_date": march_date(9)}],
    },
    [(A, "평일", hour, 2, 2.5 if hour == 8 else 0.0, 0.0) for hour in range(24)]
    + [(A, "공휴일", hour, 1, 0.0, 4.0 if hour == 23 else 0.0) for hour in range(24)],
)
COMMUTE_COUNTS = [
    (5, "A", "승차", 7),
    (4, "A", "하차", 19),
    (99, "A", "하차", 10),
    (3, "B", "하차", 9),
    (2, "B", "승차", 17),
]
register_case(
    "station_commute_balance",
    {
        "hourly_counts": [
            count_row(march_date(4), *values) for values in COMMUTE_COUNTS
        ]
        + totals({4: 1, 9: 50}, "C")
    },
    [
        (A, "2024-03", 5, 0, 0, 4, "home"),
        (B, "2024-03", 0, 3, 2, 0, "work"),
        (C, "2024-03", 1, 0, 0, 0, "mixed"),
    ],
)
BUSIEST_COUNTS = [
    ("Z", 5, 24, 8),
    ("B", 4, 7, 5),
    ("B", 4, 8, 5),
    ("a", 4, 8, 5),
    *[("A", day, 6, 0) for day in range(5, 11)],
]
register_case(
    "busiest_station_hours",
    {
        "hourly_counts": [
            count_row(march_date(day), riders, name, hour=hour)
            for name, day, hour, riders in BUSIEST_COUNTS[1:]
        ]
        + [
            count_row(march_date(5), 4, "Z", direction, 24)
            for direction in ("승차", "하차", "합계")
        ]
        + totals({11: 0})
    },
    [
        (1, "2024-03", rank, name, march_date(day), *rest)
        for rank, (name, day, *rest) in enumerate(BUSIEST_COUNTS, 1)
    ],
)

register_case(
    "anomaly_station_drivers",
    {
        "hourly_counts": totals({4: 10, 5: 20})
        + totals({4: 10, 5: 20}, "B")
        + totals({5: 5}, "X")
        + totals({5: 0}, "C")
    },
    [
        (1, march_date(4), 1, "급감", "A", 10, 15.0),
        (1, march_date(4), 2, "급감", "B", 10, 15.0),
        (1, march_date(4), 3, "급감", "X", 0, 2.5),
        (1, march_date(5), 1, "급증", "A", 20, 15.0),
        (1, march_date(5), 2, "급증", "B", 20, 15.0),
        (1, march_date(5), 3, "급증", "X", 5, 2.5),
    ],
)
register_case(
    "station_day_anomalies",
    {
        "hourly_counts": totals({4: 85, 5: 115})
        + totals({4: 860, 5: 1140, 9: 1}, "B")
        + totals({4: 1, 5: 2}, line=2)
    },
    [
        (1, "A", march_date(4), "평일", 85, 100, -15.0, "급감", False),
        (1, "A", march_date(5), "평일", 115, 100, 15.0, "급증", False),
        (2, "A", march_date(4), "평일", 1, 1, -33.3, "급감", True),
        (2, "A", march_date(5), "평일", 2, 1, 33.3, "급증", True),
    ],
)
register_case(
    "anomaly_streaks",
    {"hourly_counts": totals({-2: 50, -1: 120, 0: 130, 1: 150, 4: 130, 5: 20})},
    [
        (1, date(2024, 2, 27), date(2024, 2, 27), "급감", 1, 50, -50.0),
        (1, date(2024, 2, 28), march_date(1), "급증", 3, 400, 50.0),
        (1, march_date(4), march_date(4), "급증", 1, 130, 30.0),
        (1, march_date(5), march_date(5), "급감", 1, 20, -80.0),
    ],
)

RAIL_LINE = {
    "line_id": 1,
    "city": "솔빛",
    "latitude": 37.5,
    "longitude": 127.0,
    "portal_url": "https://example.org",
}
EVENT_ITEMS = [
    {"idx": 7, "colTitle": " 등불", "colSday": "2024-03-04", "colCate": None},
    5,
    {"idx": "x", "colEday": None},
]
NOTICE_URL_PREFIX = "https://example.org/notice?eventSeq="
register_case(
    "events_ingest",
    {
        "rail_lines": [RAIL_LINE],
        "public_holidays": [{"holiday_date": march_date(1), "holiday_name": "삼일절"}],
        "event_responses": [
            dict(
                line_id=1,
                period=period,
                response_id=response_id,
                fetched_at=datetime(2024, 5, day),
                body=body,
            )
            for response_id, period, day, body in [
                (1, "2024-03", 1, json.dumps({"list": EVENT_ITEMS})),
                (2, "2024-03", 1, None),
                (3, "2024-04", 2, json.dumps({"list": EVENT_ITEMS})),
                (4, "2024-04", 1, "<html>"),
            ]
        ],
    },
    [
        (
            1,
            "2024-03",
            1,
            "HOL_20240301",
            "삼일절",
            "2024-03-01",
            "2024-03-01",
            "전국",
            "법정공휴일",
            "공휴일",
            "",
        ),
        (
            1,
            "2024-03",
            2,
            "EVT_202403_001",
            " 등불",
            "2024-03-04",
            "",
            "솔빛 관내",
            "시청 부서",
            "",
            NOTICE_URL_PREFIX + "7",
        ),
        (
            1,
            "2024-03",
            3,
            "EVT_202403_002",
            "",
            "",
            "",
            "솔빛 관내",
            "시청 부서",
            "기타",
            NOTICE_URL_PREFIX + "x",
        ),
    ],
)
register_case(
    "event_month_coverage",
    {
        "hourly_counts": totals({LEAP_DAY: 1, 4: 1, "2024-05-01": 1}),
        "city_events": make_event_rows(
            ("상설", "2024-02-29", "9999-12-31"),
            (" 상설 ", "2024-02-29", "9999-12-31"),
            ("하루", "2024-03-31", " "),
            ("거꾸로", "2024-03-05", "2024-03-04"),
        ),
    },
    [
        (1, "상설", LEAP_DAY, date.max, "2024-02", 1, False),
        (1, "상설", LEAP_DAY, date.max, "2024-03", 31, True),
        (1, "상설", LEAP_DAY, date.max, "2024-05", 31, False),
        (1, "하루", march_date(31), march_date(31), "2024-03", 1, True),
    ],
)
register_case(
    "weather_fetch_plan",
    {
        "rail_lines": [RAIL_LINE],
        "hourly_counts": totals({LEAP_DAY: 1, 4: 1, "2024-04-01": 1})
        + totals({4: 1}, line=2),
        **delivered(make_delivery(1, "20240515")),
        "weather_days": [{**MARCH, "row_no": 1}],
        "weather_responses": [
            dict(line_id=1, period=period, response_id=response_id, body=body)
            for response_id, (period, body) in enumerate(
                [
                    ("2024-02", None),
                    ("2024-02", "{}"),
                    ("2024-04", '{"daily": {"time": []}}'),
                ]
            )
        ],
    },
    [
        (1, "2024-02", 37.5, 127.0, date(2024, 2, 1), LEAP_DAY, 2),
        (1, "2024-05", 37.5, 127.0, date(2024, 5, 1), date(2024, 5, 31), 0),
    ],
)
register_case(
    "ridership_redelivery_diff",
    delivered(
        make_delivery(
            1,
            "20240331",
            ["20240304", " A ", "2"],
            ["2024-03-04", "A", "3"],
            ["20240304", "B", "9"],
            ["20240305", "A", ""],
        ),
        make_delivery(
            2,
            "20240315",
            ["20240304", "A", "5"],
            ["20240304", "B", "8"],
            ["20240304", "C", "0"],
        ),
        make_delivery(3, "20240301", ["20240301", "A", "99"]),
    ),
    [
        (1, march_date(4), "B", "하차", 8, "changed", 8, 9),
        (1, march_date(4), "C", "하차", 8, "removed", 0, None),
        (1, march_date(5), "A", "하차", 8, "added", None, 0),
    ],
)
register_case(
    "redelivery_impact",
    {
        "hourly_counts": totals({4: 10, 5: 10, 9: 3}),
        **delivered(
            make_delivery(
                1,
                "20240331",
                ["20240304", "A", "10"],
                ["20240306", "A", "20"],
                ["20240309", "A", "3"],
            )
        ),
    },
    [
        (1, march_date(4), 10, "정상", 10, "급감"),
        (1, march_date(5), 10, "정상", None, None),
        (1, march_date(6), None, None, 20, "급증"),
    ],
)
STATION_NAME_VARIANTS = [
    "솔빛중앙",
    "물걸공원",
    "물걸공원",
    "city\thall",
    "물걸공윈",
    "솔빛",
]
register_case(
    "station_name_suggestions",
    {
        "stations": station_rows(
            "솔빛", "솔빛중앙", "물결공원", "물길공원", "CityHall"
        ),
        **delivered(
            make_delivery(
                1, "20240331", *[["20240304", name] for name in STATION_NAME_VARIANTS]
            )
        ),
    },
    [
        (1, "솔빛중앙", 1, "솔빛", True, "솔빛중앙", 0),
        (1, "물걸공원", 2, "물걸공원", False, "물결공원", 1),
        (1, "city\thall", 1, "city\thall", False, "CityHall", 0),
    ],
)

register_case(
    "narrative_facts",
    {
        **WEEK_TABLES,
        "hourly_counts": [*WEEK_TABLES["hourly_counts"], *totals({4: 9, 5: 1}, line=2)],
    },
    [
        (1, "2024-03", "A", 600, "C", 0, 8, 17, ["06일"], ["05일(등불, 장터)"]),
        (2, "2024-03", None, 0, None, 0, 8, 17, [], []),
    ],
)
register_case(
    "ridership_header_roles",
    {
        "ridership_files": [
            {
                "file_id": 1,
                "header_cells": [
                    "1차 일자",
                    "역 명",
                    "역명 날짜",
                    "승하차",
                    "06~07",
                    "2024년 누계",
                    None,
                ],
            },
            {"file_id": 2, "header_cells": ["역명 구분", "８시"]},
            {"file_id": 3, "header_cells": []},
            {"file_id": 4},
        ]
    },
    [
        (1, 1, "1차 일자", "hour", 1, True),
        (1, 2, "역 명", "station", None, True),
        (1, 3, "역명 날짜", "date", None, True),
        (1, 4, "승하차", "direction", None, True),
        (1, 5, "06~07", "hour", 6, True),
        (1, 6, "2024년 누계", "hour", 20, True),
        (1, 7, None, "ignored", None, True),
        (2, 1, "역명 구분", "station", None, False),
        (2, 2, "８시", "ignored", None, False),
    ],
)
register_case(
    "station_name_resolution",
    {
        "stations": station_rows("솔빛중앙", "솔빛", "Park"),
        **delivered(
            make_delivery(
                1,
                "20240331",
                *[
                    ["", name]
                    for name in [
                        "솔빛",
                        "솔빛",
                        "\t솔 빛역",
                        "New Park",
                        "park",
                        "산역",
                        None,
                    ]
                ],
            ),
            make_delivery(2, "undated", [""]),
        ),
    },
    [
        (1, "솔빛", "솔빛중앙", True, "S0", "zone 0", 0, 2),
        (1, "\t솔 빛역", "솔빛중앙", True, "S0", "zone 0", 0, 1),
        (1, "New Park", "Park", True, "S2", "zone 1", 2, 1),
        (1, "park", "park", False, "LRT999", "기타권역", 999, 1),
        (1, "산역", "산역", False, "LRT999", "기타권역", 999, 1),
        (1, "", "", False, "LRT999", "기타권역", 999, 2),
    ],
)
register_case(
    "ridership_row_issues",
    delivered(
        make_delivery(1, "20240315", ["displaced", "A", "-1"]),
        make_delivery(
            2,
            "20240331",
            ["2024-03-31", "A", "-1,200"],
            ["20240401", "A", " -0.5"],
            ["20240230", "Z", "-0"],
            [],
        ),
    ),
    [
        (2, 3, 1, "other_month", "warning", "20240401"),
        (2, 3, 3, "negative_value", "error", " -0.5"),
        (2, 4, 1, "bad_date", "error", "20240230"),
        (2, 4, 2, "unlisted_station", "warning", "Z"),
        (2, 5, 1, "bad_date", "error", ""),
        (2, 5, 2, "unlisted_station", "warning", ""),
    ],
)


def make_weather_rows(*readings):
    columns = [f"temperature_2m_{stat}" for stat in ("mean", "max", "min")]
    columns += ["precipitation_sum", "weather_code", "wind_speed_10m_max"]
    return [
        {
            **MARCH,
            "row_no": n,
            "weather_date": march_date(4),
            **dict(zip(columns, reading)),
        }
        for n, reading in enumerate(readings, 1)
    ]


register_case(
    "weather_row_issues",
    {
        "weather_days": make_weather_rows(
            (0, 50, -40, 0, 99, -5), (None, 50.1, -40.1, 0, 0), (0, 0, 0, -0.1, 100)
        )
    },
    [
        (1, "2024-03", 2, "temperature_2m_mean", march_date(4), None, "missing"),
        (1, "2024-03", 2, "temperature_2m_max", march_date(4), 50.1, "out_of_range"),
        (1, "2024-03", 2, "temperature_2m_min", march_date(4), -40.1, "out_of_range"),
        (1, "2024-03", 3, "precipitation_sum", march_date(4), -0.1, "out_of_range"),
        (1, "2024-03", 3, "weather_code", march_date(4), 100.0, "out_of_range"),
    ],
)
register_case(
    "weather_monthly_summary",
    {
        "weather_days": [
            *make_weather_rows(
                (0.2, 9, 1, 0.1, 7, 8),
                (0.3, None, -2, 30, 3, 7.9),
                *[(None, None, None, None, -1)] * 2,
            ),
            {**MARCH, "line_id": 2, "row_no": 1},
        ],
        "weather_codes": [{"weather_code": 3, "weather_name": "흐림"}],
        "hourly_counts": totals({4: 1}, line=3),
    },
    [
        (1, "2024-03", 0.2, 9.0, -2.0, 30.1, 2, 2, 1, 1, "알 수 없음(코드:7)"),
        (2, "2024-03", None, None, None, 0.0, 0, 1, 0, 0, "알 수 없음"),
        (3, "2024-03", 0.0, 0.0, 0.0, 0.0, 0, 0, 0, 0, "데이터 없음"),
    ],
)
register_case(
    "peak_hours",
    {
        "hourly_counts": [
            *[
                count_row(march_date(4), n, hour=hour)
                for hour, n in [(6, 99), (8, 5), (9, 5), (10, 99), (19, 2), (19, 2)]
            ],
            count_row(march_date(5), 3, "unlisted", "하차", 18),
            *[
                count_row(march_date(4), 99, direction="합계", hour=9, line=line)
                for line in (1, 2)
            ],
        ]
    },
    [(1, "2024-03", 8, 5, 19, 4), (2, "2024-03", 7, 0, 17, 0)],
)
RANKING = [
    ("F", 6, 60.0),
    ("B", 2, 20.0),
    ("C", 2, 20.0),
    ("A", 0, 0.0),
    ("D", 0, 0.0),
    ("E", 0, 0.0),
]
register_case(
    "top_bottom_stations",
    {
        "stations": station_rows(*"ABCDEF"),
        "hourly_counts": [
            count_row(march_date(4), n, name)
            for name, n in {"C": 2, "B": 2, "F": 6, "unlisted": 90}.items()
        ],
    },
    [
        (
            1,
            "2024-03",
            side,
            position,
            RANKING[rank - 1][0],
            rank,
            *RANKING[rank - 1][1:],
        )
        for side, ranks in {"top": [1, 2, 3, 4, 5], "bottom": [6, 5, 4, 3, 2]}.items()
        for position, rank in enumerate(ranks, 1)
    ],
)
register_case(
    "calendar_flags",
    {
        "hourly_counts": totals({-1: 1, 0: 2, 1: 3, 2: 4, 31: 0}),
        "public_holidays": [
            {"holiday_date": march_date(day), "holiday_name": "쉼"} for day in (1, 2)
        ],
    },
    [
        (1, date(2024, 2, 28), 1, 2, "수", "평일", False, False, False),
        (1, date(2024, 2, 29), 2, 3, "목", "평일", False, False, True),
        (1, march_date(1), 3, 4, "금", "공휴일", True, True, False),
        (1, march_date(2), 4, 5, "토", "공휴일", True, False, False),
        (1, march_date(31), 0, 6, "일", "주말", True, False, True),
    ],
)
register_case(
    "day_type_baselines",
    {
        "hourly_counts": totals({2: 7, 3: 1, 4: 0, 5: 10, 6: 20, 9: 2}),
        "public_holidays": [{"holiday_date": march_date(2), "holiday_name": "쉼"}],
    },
    [
        (1, "2024-03", "평일", 3, 10.0, 10.0),
        (1, "2024-03", "주말", 2, 1.5, 0.5**0.5),
        (1, "2024-03", "공휴일", 1, 7.0, 0.0),
    ],
)
register_case(
    "day_event_matches",
    {
        "hourly_counts": totals({3: 1, 4: 1, 5: 1, 6: 1, 32: 1}),
        "city_events": make_event_rows(
            (" 장터", "2024-03-05", "9999-12-31"),
            *[("등불", " 2024-03-04", "2024-03-05\t")] * 2,
            ("하루", "2024-03-04", ""),
            *[
                ("거꾸로", "2024-03-06", "2024-03-03"),
                ("없는 날", "2024-02-30", "2024-03-09"),
                (None, "2024-03-03"),
            ],
        ),
    },
    [
        (1, march_date(3), 0, "진행 행사 없음"),
        (1, march_date(4), 3, "등불, 등불, 하루"),
        (1, march_date(5), 3, " 장터, 등불, 등불"),
        (1, march_date(6), 1, " 장터"),
        (1, date(2024, 4, 1), 0, "진행 행사 없음"),
    ],
)


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows(spark, tmp_path, with_its_siblings, name):
    def assert_job_output(job_name):
        tables, expected = CASES[job_name]
        assert_same_rows(
            JOBS[job_name](
                spark, write_tables(tmp_path / job_name, **tables)
            ).collect(),
            expected,
        )

    with_its_siblings(assert_job_output)
