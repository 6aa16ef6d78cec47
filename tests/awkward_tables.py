"""Generate small test tables with many ties, boundary values and malformed records. All data is synthetic."""

import json
import random
import unicodedata
from datetime import date, datetime, timedelta

from railtally.sources.schemas import WEATHER_MEASURES
from tests.support import count_row, station_rows

WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"

# Line 3 has no stations, line 4 has no counts, and line 9 is missing from rail_lines.
STATION_NAMES = {
    1: [
        "솔빛중앙",
        "솔빛",
        "중앙시장",
        "가역",
        "Depot",
        "한들",
        "별%_",
        "🚉앞",
        "ｚ",
        "물결",
        "새터",
        "없는곳",
    ],
    2: ["솔빛", "한들", "나루"],
    4: ["외딴"],
    9: ["홀로"],
}
LINE_IDS = [1, 2, 3, 9]
STORED_PERIODS = ["2023-02", "2023-12", "2024-01", "2024-02", "2024-03", "2024-05"]
DELIVERED_PERIODS = ["2024-02", "2024-05", "2024-06", "2024-07"]
HOLIDAYS = "2023-12-25 2024-01-01 2024-02-09 2024-02-10 2024-02-11 2024-03-01 2024-05-05 2024-06-06".split()
WEATHER_CODES = {0: "맑음", 3: "흐림", 61: "비"}

HEADERS = [
    ["일자", "역명", "구분", "07시~08시", "08시~09시", "18~19", "24시"],
    [
        "\N{ZERO WIDTH NO-BREAK SPACE}역 명",
        "운행 날짜",
        "승하차 구분",
        "7시",
        "7시",
        "2024년 누계",
        "비고",
    ],
    ["연번", "사용일", "역명", "8시", None, "17시"],
    ["1차 일자", "역명", "날짜", "구분 2", "승하차", "9시", "옛 역명"],
]
INVALID_HEADERS = [
    None,
    [],
    [""],
    ["일자", "정거장", "5시"],
    ["일자 역명", "5시"],
    ["일자", "역명"],
]
COUNT_TEXTS = [
    *[
        "1,234",
        " 12 ",
        f"{WIDE_SPACE}7",
        "12.0",
        "12.7",
        ".5",
        "12.",
        "+5",
        "007",
        "1e2",
        "15E-1",
        "1,2,",
        "5\n",
    ],
    *[
        "",
        "  ",
        ",",
        None,
        "-3",
        " -0.5 ",
        "-0",
        "-1,200",
        "-1e30",
        "1e30",
        "x",
        "inf",
        "NaN",
        "1_000",
        "1.0d",
        ".",
    ],
    *["-", "e5", "１２", "0x1F", '"9"'],
]
RAW_STATION_NAMES = [
    *[
        "솔빛역",
        " 솔 빛 ",
        "솔빛중앙역",
        "중앙",
        "시장역",
        "가역",
        "가역역",
        "역",
        "한들(환승)",
        f"{WIDE_SPACE}한들\t",
        "한\t들",
    ],
    *[
        "depot",
        "Depot역",
        "별%_",
        "별",
        "🚉",
        "🚉역",
        "",
        None,
        "  ",
        "나루",
        "홀로역",
        "먼데역",
        "줄\n바꿈역",
    ],
    unicodedata.normalize("NFD", "솔빛"),
]
EVENT_TITLES = [
    *[
        "등불 축제",
        "등불 축제",
        f" 등불 축제{NO_BREAK_SPACE}",
        "Jazz",
        "jazz",
        '"마당", 둘째',
        "줄\r\n바꿈",
        "행사 없음의 날",
    ],
    *["역\\", "", " ", None, unicodedata.normalize("NFD", "등불 축제")],
]
INVALID_DATES = [
    "",
    " ",
    None,
    "미정",
    "2024.02.03",
    "2024-2-3",
    "2024-02-30",
    "2023-02-29",
    "0000-01-01",
    "2024-13-01",
]
WEATHER_READINGS = {
    "temperature": [-40.0, 50.0, -40.1, 50.1, -999.0, None],
    "rain": [
        0.0,
        0.0,
        0.0,
        0.0,
        0.1,
        0.2,
        4.9,
        5.0,
        12.3,
        29.9,
        30.0,
        81.5,
        -0.1,
        None,
    ],
    "code": [0, 0, 0, 3, 3, 3, 61, 61, 7, 99, 100, -1, None],
    "wind": [0.0, 3.3, 5.1, 7.9, 8.0, 12.5, None],
    "degrees": [
        0.0,
        22.4,
        22.5,
        337.4,
        337.5,
        360.0,
        -10.0,
        -22.5,
        -22.6,
        725.0,
        180.0,
        292.5,
        None,
    ],
}


def generate_edge_case_tables(seed):
    chance = random.Random(seed)
    files, rows = _generate_deliveries(chance)
    stations = [
        station
        for line_id, names in STATION_NAMES.items()
        for station in station_rows(*names, line=line_id)
    ]
    return {
        "rail_lines": [_make_line_row(line_id) for line_id in (1, 2, 3, 4)],
        "stations": [
            {**station, "line_order": chance.randrange(0, 20, 2)}
            for station in stations
        ],
        "public_holidays": [
            {"holiday_date": date.fromisoformat(day), "holiday_name": "쉬는 날"}
            for day in HOLIDAYS
        ],
        "weather_codes": [
            {"weather_code": code, "weather_name": name}
            for code, name in WEATHER_CODES.items()
        ],
        "ridership_files": files,
        "ridership_rows": rows,
        "weather_responses": _generate_responses(chance, _generate_weather_body),
        "event_responses": _generate_responses(chance, _generate_event_body),
        "hourly_counts": _generate_counts(chance),
        "weather_days": _generate_monthly_rows(chance, _generate_weather_month),
        "city_events": _generate_monthly_rows(chance, _generate_event_month),
    }


def _make_line_row(line_id):
    location = {
        "city": f"{line_id}시",
        "latitude": 30.5 + line_id,
        "longitude": 120.5 + line_id,
    }
    return {
        "line_id": line_id,
        "line_name": "경전철",
        **location,
        "portal_url": f"https://city{line_id}.example",
    }


def _days_in_period(period):
    first_day = date.fromisoformat(f"{period}-01")
    return [
        day
        for day in (first_day + timedelta(offset) for offset in range(31))
        if day.month == first_day.month
    ]


def _random_timestamp(chance):
    return datetime(2024, 8, chance.randint(1, 3), microsecond=123456)


def _usual_or_edge_case(chance, normal_value, edge_cases, share=0.85):
    return normal_value if chance.random() < share else chance.choice(edge_cases)


def _generate_counts(chance):
    """Generate a few small counts to produce tied totals, zero baselines and ratios on rounding midpoints."""
    rows = []
    for line_id in LINE_IDS:
        names = [*STATION_NAMES.get(line_id, [])[:11], "", "임시"]
        for period in STORED_PERIODS:
            scale = (
                0 if (line_id, period) == (2, "2024-01") else chance.choice([1, 1, 2])
            )
            for day in chance.sample(_days_in_period(period), 27):
                for name in chance.sample(names, len(names) - chance.randint(0, 1)):
                    first_hour = chance.choice([0, 5, 7, 16, 19, 22, 95])
                    for _ in range(chance.randint(3, 9)):
                        direction = chance.choice(
                            ["승차", "승차", "하차", "하차", "합계"]
                        )
                        riders = scale * chance.choice([0, 0, 5, 10])
                        hour = first_hour + chance.randint(0, 4)
                        days_late = chance.choice([0, 1, 1, 2, 70])
                        rows.append(
                            count_row(
                                day, riders, name, direction, hour, line_id, days_late
                            )
                        )
    return rows + chance.sample(rows, 300)


def _generate_deliveries(chance):
    months = [(line_id, period) for line_id in LINE_IDS for period in DELIVERED_PERIODS]
    suffixes = ["15.csv", "28.csv", "28.csv", "289.csv", "29.CSV", "29.tmp"]
    file_specs = [
        (*month, chance.choice(HEADERS), chance.choice(suffixes))
        for month in months
        for _ in range(3)
    ]
    file_specs += [
        (line_id, period, header, "29.csv")
        for (line_id, period), header in zip(months[5::2], INVALID_HEADERS)
    ]
    file_specs += [
        (1, "2024-02", HEADERS[0], undated_suffix)
        for undated_suffix in ("30.csv", ".csv")
    ]
    file_specs.append((4, "2024-06", HEADERS[0], "30.csv"))

    files, rows = [], []
    for file_id, (line_id, period, header, suffix) in zip(
        chance.sample(range(1000), len(file_specs)), file_specs
    ):
        file = {
            "file_id": file_id,
            "line_id": line_id,
            "file_name": f"2호선_{period.replace('-', '')}{suffix}",
        }
        files.append(
            {**file, "received_at": _random_timestamp(chance), "header_cells": header}
        )
        records = [
            _generate_record(chance, header or ["일자"], period)
            for _ in range(0 if line_id == 4 else 60)
        ]
        records += records[:3]
        rows += [
            {"file_id": file_id, "row_no": 2 + 3 * n, "cells": cells}
            for n, cells in enumerate(records)
        ]
    rows.append(
        {"file_id": 5000, "row_no": 2, "cells": ["2024-06-01", "솔빛", "승차", "1"]}
    )
    return files, chance.sample(rows, len(rows))


def _generate_record(chance, header, period):
    def generate_cell(column_name):
        column_name = (column_name or "").replace(" ", "")
        if any(keyword in column_name for keyword in ("일자", "날짜", "사용일")):
            date_text = chance.choice(_days_in_period(period)).strftime(
                chance.choice(["%Y-%m-%d", "%Y%m%d", " %Y/%m/%d\n"])
            )
            return _usual_or_edge_case(
                chance,
                date_text,
                [
                    *INVALID_DATES,
                    period,
                    "2024-1-1",
                    "2014-06-05",
                    "00010101",
                    "20240605.0",
                ],
            )
        if "역명" in column_name:
            return chance.choice(RAW_STATION_NAMES)
        if "구분" in column_name or "승하차" in column_name:
            return _usual_or_edge_case(
                chance,
                chance.choice(["승차", "하차인원"]),
                ["승하차", "하차/승차", "계", "승 차", "", None],
            )
        return _usual_or_edge_case(chance, str(chance.randint(0, 30)), COUNT_TEXTS)

    cells = [generate_cell(column_name) for column_name in header]
    return _usual_or_edge_case(
        chance,
        cells,
        [cells[:-2], cells[:1], [], [*cells, "-9"], [*[""] * len(cells), "x"]],
        share=0.9,
    )


def _generate_responses(chance, generate_body):
    months = [
        (line_id, period) for line_id in [*LINE_IDS, 4] for period in DELIVERED_PERIODS
    ]
    requests = [
        month for month in months for _ in range(chance.choice([0, 2, 2, 3, 3, 4, 4]))
    ]
    return [
        dict(
            response_id=response_id,
            line_id=line_id,
            period=period,
            fetched_at=_random_timestamp(chance),
            body=generate_body(chance, period),
        )
        for response_id, (line_id, period) in zip(
            chance.sample(range(1000), len(requests)), requests
        )
    ]


def _damaged(chance, payload, invalid_payloads):
    text = json.dumps(
        payload, ensure_ascii=chance.random() < 0.5, indent=chance.choice([None, 1])
    )
    malformed_bodies = [
        None,
        "",
        "<html>점검</html>",
        text[:-9],
        f"{text} x",
        f"{text},{text}",
        f"{text}]",
        f"[{text}]",
        "null",
    ]
    return _usual_or_edge_case(
        chance,
        text,
        [*malformed_bodies, text.replace('"', "'"), *map(json.dumps, invalid_payloads)],
        share=0.6,
    )


def _generate_weather_body(chance, period):
    rows = _generate_weather_month(chance, period) if chance.random() < 0.9 else []
    daily = {
        "time": [
            _usual_or_edge_case(
                chance, str(row["weather_date"]), [*INVALID_DATES, 20240605], 0.95
            )
            for row in rows
        ]
    }
    for measure in WEATHER_MEASURES:
        if chance.random() < 0.95:
            daily[measure] = [
                _usual_or_edge_case(
                    chance, row[measure], ["1.5", True, [1], 61.9, -0.5], 0.97
                )
                for row in rows
            ]
    invalid_values = [
        {"time": None},
        {"rain_sum": [1]},
        {**daily, "extra": [1] * 40},
        {**daily, "unit": "[]"},
        [daily],
        "x",
        {},
    ]
    return _damaged(
        chance,
        {"daily": daily},
        [{"error": True}, *({"daily": value} for value in invalid_values)],
    )


def _generate_event_body(chance, period):
    def generate_item(row):
        fields = {
            "idx": chance.choice([7, "7", 12345678901234, "a-1", None]),
            "colTitle": row["event_title"],
            "colSday": row["start_date"],
            "colEday": row["end_date"],
            "colCate": row["category"],
        }
        sampled_fields = {
            key: value for key, value in fields.items() if chance.random() < 0.9
        }
        return _usual_or_edge_case(chance, sampled_fields, [3, None, "{}", [], {}])

    items = [generate_item(row) for row in _generate_event_month(chance, period)]
    return _damaged(
        chance,
        {"list": items + items[:2]},
        [{"list": []}, {"list": {"idx": 1}}, {"list": "[{}]"}, {}],
    )


def _generate_monthly_rows(chance, generate_month):
    return [
        {"line_id": line_id, "period": period, "row_no": 1 + 2 * n, **row}
        for line_id in [*LINE_IDS, 4]
        for period in STORED_PERIODS
        if chance.random() < 0.85
        for n, row in enumerate(generate_month(chance, period))
    ]


def _generate_weather_month(chance, period):
    days, is_clean = _days_in_period(period), chance.random() < 0.3
    days = chance.choice(
        [
            days,
            days,
            days[3:],
            days[:1],
            [*days, None, days[-1] + timedelta(1), *days[:6]],
        ]
    )

    def generate_reading(kind, normal_value):
        return normal_value if is_clean else chance.choice(WEATHER_READINGS[kind])

    def generate_temperature():
        return _usual_or_edge_case(
            chance,
            chance.randint(-50, 300) / 10,
            WEATHER_READINGS["temperature"],
            1 if is_clean else 0.95,
        )

    def generate_row(day):
        temperatures = [generate_temperature() for _ in range(3)]
        rain = generate_reading("rain", 0.1)
        values = [
            *temperatures,
            rain,
            rain,
            generate_reading("code", 3),
            generate_reading("wind", 2.2),
            generate_reading("degrees", 90.0),
        ]
        return {"weather_date": day, **dict(zip(WEATHER_MEASURES, values))}

    rows = [generate_row(day) for day in chance.sample(days, len(days))]
    return _usual_or_edge_case(
        chance,
        rows,
        [[{**dict.fromkeys(WEATHER_MEASURES), "weather_date": days[0]}]],
        0.93,
    )


def _generate_event_month(chance, period):
    def generate_row(index):
        start = _days_in_period(period)[0] + timedelta(
            chance.choice([-40, -1, 0, 0, 3, 5, 9, 14, 20, 28, 31])
        )
        end = start + timedelta(chance.choice([0, 0, 1, 2, 5, 45, -1]))
        url_prefix = chance.choice(["/n?", " /n?", "https://city.example/n?"])
        url = f"{url_prefix}eventSeq={chance.choice(['', '0'])}{chance.randint(1, 40)}"
        return {
            "event_id": f"EVT_{period.replace('-', '')}_{index:03d}",
            "event_title": chance.choice(EVENT_TITLES),
            "start_date": _usual_or_edge_case(
                chance, str(start), [*INVALID_DATES, f" {start}\n", "0001-01-01"]
            ),
            "end_date": _usual_or_edge_case(
                chance,
                str(end),
                [*INVALID_DATES, f"{WIDE_SPACE}{end}", "9999-12-31"],
                0.7,
            ),
            "place": chance.choice(["광장", " 광장", "", None]),
            "category": chance.choice(
                ["축제", "축제", " 축제", "공연", "Expo", "expo", " ", None]
            ),
            "detail_url": _usual_or_edge_case(
                chance, url, [None, "", f"{url} ", f"{url}&page=1", "/n?eventSeq="]
            ),
            "collected_at": _random_timestamp(chance),
        }

    return [generate_row(index) for index in range(chance.choice([1, 2, 12, 25]))]
