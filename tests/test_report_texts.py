"""Report documents and narratives generated from two hand-written monthly datasets."""

import json
from datetime import date
from html.parser import HTMLParser
from xml.etree import ElementTree

import pytest

from railtally.plans import reports
from railtally.sources.schemas import NARRATIVE_SECTIONS
from tests.support import count_row, station_rows, write_tables


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write input tables: line 1 has a rainy-day drop and an event surge; line 2 has only counts not split by direction."""
    daily_riders = {4: 1000, 5: 500, 6: 1000, 7: 1500, 8: 1000, 9: 400}
    counts = [
        count_row(date(2024, 3, day), riders - 100, "솔빛")
        for day, riders in daily_riders.items()
    ]
    counts += [
        count_row(date(2024, 3, day), 100, "나루", "하차", hour=18)
        for day in daily_riders
    ]
    base_row = {"line_id": 1, "period": "2024-03", "row_no": 1}
    return write_tables(
        tmp_path_factory.mktemp("texts"),
        hourly_counts=[*counts, count_row("2024-03-04", 70, direction="합계", line=2)],
        stations=station_rows("솔빛", "나루", "한들", "물결"),
        ridership_files=[{"file_id": 1, "line_id": 1, "file_name": "20240331.csv"}],
        weather_codes=[{"weather_code": 63, "weather_name": "비"}],
        weather_days=[
            {
                **base_row,
                "weather_date": date(2024, 3, 5),
                "precipitation_sum": 31.0,
                "weather_code": 63,
            }
        ],
        city_events=[
            {**base_row, "event_title": "등불\n<축제>", "start_date": "2024-03-07"}
        ],
    )


def test_report_data(spark, folder):
    full, minimal = sorted(reports.report_data(spark, folder).collect())
    assert (full.period_ko, full.total_ridership) == ("2024년 3월", 5400)
    assert (full.weekday_average, full.weekend_average) == (1000, 400)
    assert [station.station_name for station in full.top_stations] == [
        "솔빛",
        "나루",
        "한들",
        "물결",
    ]
    assert [station.station_rank for station in full.bottom_stations] == [4, 3, 2, 1]
    assert [day.weekday_ko for day in full.weekday_data] == list("월화수목금토")
    assert [
        (day.deviation_percent, day.weather_summary, day.matching_events)
        for day in full.anomalies
    ] == [
        (-50.0, "비(강수량:31.0mm)", "진행 행사 없음"),
        (50.0, "날씨 정보 없음", "등불\n<축제>"),
    ]
    assert (
        minimal.total_ridership,
        minimal.weekday_average,
        minimal.top_stations,
        minimal.anomalies,
    ) == (70, 0, [], [])


def test_external_context(spark, folder, tmp_path):
    full, minimal = sorted(reports.external_context(spark, folder, tmp_path).collect())
    written = [
        json.loads(path.read_bytes())
        for path in sorted(tmp_path.glob("external_context.json/*/*/*.json"))
    ]
    assert written[1]["ridership_validation"] is None
    assert written[0]["ridership_validation"]["errors"] == [
        full.ridership_validation.file_error
    ]
    assert (
        full.weather_summary.heavy_rain_days,
        full.weather_summary.representative_weather,
    ) == (1, "비")
    assert full.weather_validation[:5] == ("FAIL", 31, 1, 0, 4)
    assert written[0]["weather_validation"]["errors"][:2] == [
        "Expected 31 daily rows, found 1",
        "2024-03-05: temperature_2m_mean is missing",
    ]
    assert (full.event_validation.status, full.event_validation.valid_events) == (
        "PASS",
        1,
    )
    assert (full.ridership_validation.file_name, full.ridership_validation.status) == (
        "20240331.csv",
        "FAIL",
    )
    assert (
        minimal.weather_summary.representative_weather,
        minimal.ridership_validation,
    ) == ("데이터 없음", None)


class ReportPageParser(HTMLParser):
    """Validate a page's tag nesting and collect its table rows as cell text and bar widths."""

    def __init__(self, html):
        super().__init__()
        self.open_tags, self.rows = [], []
        self.feed(html)
        assert self.open_tags == []

    def handle_starttag(self, tag, attributes):
        if tag != "meta":
            self.open_tags.append(tag)
        if tag == "tr":
            self.rows.append([])
        if tag == "i":
            self.rows[-1].append(dict(attributes)["style"])

    def handle_endtag(self, tag):
        assert self.open_tags.pop() == tag

    def handle_data(self, text):
        if self.open_tags[-1:] == ["td"]:
            self.rows[-1].append(text)


def test_pages_render_metrics_and_escape_html(spark, folder, tmp_path):
    pages = sorted(reports.report_pages(spark, folder, tmp_path).collect())
    full, minimal = ((tmp_path / row.file).read_text(encoding="utf-8") for row in pages)
    assert pages[0].file == "pages/period=2024-03/lines=0..63/line-1.html"
    assert [(row.top_station, row.surge_count, row.drop_count) for row in pages] == [
        ("솔빛", 1, 1),
        (None, 0, 0),
    ]
    assert (
        pages[0].total_ridership,
        pages[0].morning_peak_hour,
        pages[0].evening_peak_hour,
    ) == (5400, 8, 18)
    assert "<축제>" not in full and full.count("<svg") == minimal.count("<svg") == 4

    rows = ReportPageParser(full).rows
    assert ["2위 나루", "11.11%", "600", "width:12.5%"] in rows
    assert ["2024-03-05 평일", "500", "width:33.3%", "31.0", "width:100.0%"] in rows
    assert ["2024-03-07 평일", "1,500", "width:100.0%", "-", "width:0.0%"] in rows
    assert ["2024-03-07 평일", "+50.0% 급증", "날씨 정보 없음", "등불\n<축제>"] in rows
    assert rows[-3:] == [
        ["승하차", "FAIL", "0", "0", "1", "0"],
        ["날씨", "FAIL", "1", "0", "4", "-"],
        ["행사", "PASS", "1", "1", "0", "0"],
    ]
    assert f"작성일 {spark.sql('SELECT current_date()').first()[0]}" in full
    assert [row[0] for row in ReportPageParser(minimal).rows[-2:]] == [
        "날씨",
        "행사",
    ] and "승하차</td>" not in minimal


def test_pages_and_rankings_show_every_station(spark, tmp_path, tiny_groups):
    names = [f"역<{index}>" for index in range(13)]
    counts = [
        count_row("2024-03-04", 100 - index, name) for index, name in enumerate(names)
    ]
    folder = write_tables(tmp_path, hourly_counts=counts, stations=station_rows(*names))
    (page,) = reports.report_pages(spark, folder, tmp_path / "out").collect()
    rows = ReportPageParser(
        (tmp_path / "out" / page.file).read_text(encoding="utf-8")
    ).rows
    ranks = [row[0] for row in rows if row and "위" in row[0]]
    assert page.chart_points == 13 + 24 + 1 + 1
    assert ranks == [f"{index + 1}위 {name}" for index, name in enumerate(names)]
    (svg_path,) = tmp_path.glob("out/charts/*/*/line-1-station_rank.svg")
    bars = parse_svg_bars(svg_path.read_text(encoding="utf-8"))
    sorted_titles = sorted(bars, key=lambda title: float(bars[title]["y"]))
    assert sorted_titles == [
        f"{name}: {100 - index}명" for index, name in enumerate(names)
    ]
    assert [bars[title]["class"] for title in sorted_titles] == ["second"] + [
        "first"
    ] * 12


def parse_svg_bars(svg):
    """Return each bar's attributes keyed by title, asserting that all bars are within the SVG bounds."""
    root = ElementTree.fromstring(svg)
    bars = {rect[0].text: rect.attrib for rect in root.iterfind("{*}g/{*}rect")}
    for axis, size in [("x", "width"), ("y", "height")]:
        assert all(
            0 <= float(bar[axis]) <= float(root.get(size)) - float(bar[size])
            for bar in bars.values()
        )
    return bars


def test_writes_four_chart_files_per_month(spark, folder, tmp_path):
    chart_rows = reports.report_chart_files(spark, folder, tmp_path).collect()
    images = {
        (row.line_id, row.chart): (tmp_path / row.file).read_text(encoding="utf-8")
        for row in chart_rows
    }
    assert len(images) == len(list(tmp_path.glob("charts/period=2024-03/*/*.svg"))) == 8
    assert {row.point_count for row in chart_rows if row.chart == "hourly"} == {24}
    for (line, chart), svg in images.items():
        assert bool(parse_svg_bars(svg)) == ((line, chart) != (2, "station_rank"))
    days = parse_svg_bars(images[1, "daily_weather"])
    hours = parse_svg_bars(images[1, "hourly"])
    assert [
        days[title]["height"] for title in ("7: 1,500명", "5: 500명", "5: 31.0mm")
    ] == ["240.0", "80.0", "69.8"]
    assert (hours["8: 4,800명"]["class"], hours["18: 600명"]["class"]) == (
        "first",
        "second",
    )
    assert parse_svg_bars(images[1, "weekday"])["토: 400명"]["class"] == "second"


def test_only_valid_narratives_replace_rule_based_text(spark, tmp_path):
    # Synthetic strings chosen to expose escaping bugs.
    findings = ["", " a\r\n\t&amp; <li>b</li> ", "\"한\u1100\u1161' \\"]
    valid = {**dict.fromkeys(NARRATIVE_SECTIONS, findings[1]), "key_findings": findings}
    overrides = {
        1: [{}, {}],
        2: [{"limitations": 5}],
        3: [{"key_findings": ["a", "b"], "hourly_analysis": None}],
        4: [{"key_findings": ["a", "b", 3]}],
        5: [{}, {"limitations": "another"}],
        7: [{}],
    }
    narratives = [
        {"line_id": line, "period": "2024-03", **valid, **override}
        for line in overrides
        for override in overrides[line]
    ]
    folder = write_tables(
        tmp_path,
        hourly_counts=[count_row("2024-03-04", 5, line=line) for line in range(1, 7)],
    )
    (tmp_path / "supplied_narratives.json").write_text(
        "\n".join(map(json.dumps, narratives))
    )

    supplied, *others = sorted(
        reports.supplied_narrative_publish(spark, folder, tmp_path / "out").collect()
    )
    assert supplied[2:] == ("supplied", findings[1], findings)
    assert [row[2:] for row in others] == [
        (outcome, None, None) for outcome in ["rejected"] * 4 + ["missing", "no_report"]
    ]
    problems = {
        row.line_id: row.problems
        for row in spark.read.json(f"{tmp_path}/out/rejected_narratives.json").collect()
    }
    assert problems[3] == [
        "key_findings must be a list of at least 3 texts",
        "hourly_analysis must be a text",
    ]
    assert problems.keys() == {2, 3, 4, 5}
    pages = [
        path.read_text(encoding="utf-8")
        for path in sorted(tmp_path.glob("out/pages/*/*/*.html"))
    ]
    assert [page.count("&lt;li&gt;b") for page in pages] == [8, 0, 0, 0, 0, 0]
    assert all(ReportPageParser(page).rows for page in pages)


def test_narrative_contains_only_claims_supported_by_metrics(spark, folder):
    full, minimal = sorted(reports.report_narrative(spark, folder).collect())
    assert all(
        narrative[section]
        for narrative in (full, minimal)
        for section in NARRATIVE_SECTIONS
    )
    assert (
        "5,400명" in full.executive_summary
        and "급증 1일, 급감 1일" in full.executive_summary
    )
    assert (
        "솔빛이며 4,800명" in full.station_analysis
        and "88.89%" in full.station_analysis
    )
    assert (
        "8시(4,800명)" in full.hourly_analysis and "오전의 집중" in full.hourly_analysis
    )
    assert (
        "평일이 휴일의 2.50배" in full.weekday_analysis
        and "목요일(1,500명)" in full.weekday_analysis
    )
    assert (
        "05일에는 급감" in full.weather_event_context
        and "07일(등불\n<축제>)에는 급증" in full.weather_event_context
    )
    assert "평균 기온" not in full.weather_event_context
    assert "폭우가 1일" in full.operational_notes

    assert len(minimal.key_findings) >= 3
    assert (
        "기상 자료는 없음" in minimal.weather_event_context
        and "승하차가 없" in minimal.station_analysis
    )
    assert "-" not in "".join(str(minimal[section]) for section in NARRATIVE_SECTIONS)


def test_report_writer_brief(spark, folder):
    full, minimal = (
        row.brief.splitlines()
        for row in sorted(reports.report_writer_brief(spark, folder).collect())
    )
    assert [line.split()[1] for line in full if "위 " in line and "명" in line] == [
        "1위",
        "2위",
        "3위",
        "4위",
        "3위",
        "2위",
    ]
    assert (
        "- 2024-03-07 평일 급증: 1,500명, 평균 1,000명 대비 +50.0% / 날씨: 날씨 정보 없음 / 행사: 등불 <축제>"
        in full
    )
    assert "- 강수: 1일, 합계 31.0mm" in full
    assert minimal.count("- 해당 없음") == 3 and "- 기상 자료 없음" in minimal
