"""Reruns of published tables and monthly files: which files are rewritten, and the state after an interrupted write."""

import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import (
    array,
    assert_true,
    col,
    format_string,
    lit,
    octet_length,
)

from railtally.operators.fragments import (
    RepeatedSection,
    assemble_documents,
    json_array_section,
)
from railtally.sources import published, task_files
from railtally.sources.outputs import Outputs
from tests.support import Stopped, assert_same_rows, snapshot_files, spark_settings

LINE_IDS = range(-2, 10)


def make_line_rows(spark, line_ids, value):
    df = spark.range(LINE_IDS.start, LINE_IDS.stop, numPartitions=1).where(
        col("id").isin(list(line_ids))
    )
    return df.selectExpr("id AS line_id", "'2024-05' AS period", f"'{value}' AS value")


def first_run(spark, output_dir, name):
    with spark_settings(spark, {published.LINES_PER_RANGE_CONF: "4"}):
        Outputs(spark, output_dir).write(name, make_line_rows(spark, LINE_IDS, "old"))


def content(spark, output_dir, name):
    return (
        Outputs(spark, output_dir)
        .table(name)
        .read(make_line_rows(spark, [], ""))
        .select("line_id", "value")
        .collect()
    )


@pytest.mark.parametrize("name", ["table.parquet", "table.csv", "table.json"])
def test_single_line_rerun_rewrites_only_affected_files(spark, tmp_path, name):
    def rerun(value):
        before = snapshot_files(tmp_path, "*/*/*/part-*")
        Outputs(spark, tmp_path).write(name, make_line_rows(spark, [5], value))
        assert_same_rows(
            content(spark, tmp_path, name),
            [(line, value if line == 5 else "old") for line in LINE_IDS],
        )
        after = snapshot_files(tmp_path, "*/*/*/part-*")
        assert before.keys() <= after.keys()
        return [path.parent.name for path in after if after[path] != before.get(path)]

    first_run(spark, tmp_path, name)
    partitions = {path.name for path in tmp_path.glob("*/period=2024-05/*")}
    assert partitions == {"lines=-4..-1", "lines=0..3", "lines=4..7", "lines=8..11"}
    assert rerun("new") == ["lines=4..7"] * 2
    assert rerun("newer") == ["lines=4..7"]


def test_interrupted_commit_preserves_other_lines(spark, tmp_path, monkeypatch):
    name = "table.parquet"
    updates_df = make_line_rows(spark, [1, 5], "new")
    first_run(spark, tmp_path, name)
    moves, make_moves = [], published._make_moves

    def move_with_retries(staging_dir, plan):
        """Run each move twice, as a retried task would, and check the table after every attempt."""
        for batch in plan:
            for index in range(len(batch)):
                for _ in range(2):
                    yield from make_moves(staging_dir, [batch.slice(index, 1)])
                    line_ids = pq.read_table(tmp_path / name)["line_id"].to_pylist()
                    assert sorted(line for line in line_ids if line not in (1, 5)) == [
                        -2,
                        -1,
                        0,
                        2,
                        3,
                        4,
                        6,
                        7,
                        8,
                        9,
                    ]
                if index == 2:
                    return

    def collect_then_fail(plan):
        moves.extend(plan.collect())
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(published, "_make_moves", move_with_retries)
        patch.setattr(published, "run_through", collect_then_fail)
        Outputs(spark, tmp_path).write(name, updates_df)
    assert len(set(moves)) == 3
    unchanged_rows = [(line, "old") for line in LINE_IDS if line not in (1, 5)]
    assert_same_rows(
        [row for row in content(spark, tmp_path, name) if row.line_id not in (1, 5)],
        unchanged_rows,
    )

    Outputs(spark, tmp_path).write(name, updates_df)
    assert_same_rows(
        content(spark, tmp_path, name), [*unchanged_rows, (1, "new"), (5, "new")]
    )


def test_file_stays_readable_when_interrupted_before_checksum_move(spark, tmp_path):
    for folder, value in [("table", "old"), ("draft", "a longer, new value")]:
        make_line_rows(spark, [1], value).write.csv(str(tmp_path / folder))
    fs, _ = task_files.file_system("file:///")
    (staged,), (target,) = (
        task_files.list_data_files(fs, str(tmp_path / folder))
        for folder in ("draft", "table")
    )

    class FailingFileSystem:
        def __getattr__(self, name):
            return getattr(fs, name)

        def move(self, source, destination):
            fs.move(source, destination)
            raise Stopped

    with pytest.raises(Stopped):
        task_files.commit_file(FailingFileSystem(), staged, target)
    assert spark.read.csv(str(tmp_path / "table")).first()[2] == "a longer, new value"


def test_table_with_emptied_file_is_readable_by_external_tools(spark, tmp_path):
    first_run(spark, tmp_path, "table.parquet")
    Outputs(spark, tmp_path, make_line_rows(spark, [8, 9], "")).write(
        "table.parquet", make_line_rows(spark, [], "")
    )
    assert sorted(
        pq.read_table(tmp_path / "table.parquet")["line_id"].to_pylist()
    ) == list(range(-2, 8))


def test_overwrites_null_line_id_and_rejects_path_traversal_in_period(spark, tmp_path):
    for value in ("old", "new"):
        null_line_df = make_line_rows(spark, [1], value).withColumn(
            "line_id", lit(None).cast("long")
        )
        Outputs(spark, tmp_path).write("table.json", null_line_df)
    assert content(spark, tmp_path, "table.json") == [(None, "new")]
    with pytest.raises(ValueError, match="can't be the period"):
        Outputs(spark, tmp_path).write(
            "table.json", null_line_df.withColumn("period", lit("x/../.."))
        )


def test_large_document_is_streamed_in_order_without_materializing_as_one_row(
    spark, tmp_path, monkeypatch
):
    count, df_class = 300_000, type(spark.range(0))
    entries = spark.range(count).selectExpr(
        "id % 2 + 1 AS line_id", "'2024-05' AS period", "-id AS position"
    )
    entries = entries.withColumn(
        "notes", array(format_string('"%d"\n', "position"), lit(None))
    ).repartition(5)
    parts = [
        '{"notes":[',
        json_array_section(entries, "notes"),
        '],"none":[',
        RepeatedSection(entries, lit(None), ","),
        "]}",
    ]

    def write_documents(line_ids):
        documents = assemble_documents(
            make_line_rows(spark, line_ids, ""), parts, [".json"]
        )
        Outputs(spark, tmp_path, make_line_rows(spark, [1, 2], "")).write_files(
            {"long.json": documents}
        )
        return {
            path.name: path.read_text() for path in tmp_path.glob("long.json/*/*/*")
        }

    map_in_arrow = df_class.mapInArrow
    size_check = assert_true(octet_length("content") < 10_000).isNull()
    monkeypatch.setattr(
        df_class,
        "mapInArrow",
        lambda df, *args: map_in_arrow(df.where(size_check), *args),
    )
    written = write_documents([1, 3])
    assert (
        written.keys() == {"line-1.json", "line-3.json"}
        and written["line-3.json"] == '{"notes":[],"none":[]}'
    )
    notes = [
        note
        for position in range(2 - count, 1, 2)
        for note in (f'"{position}"\n', None)
    ]
    assert json.loads(written["line-1.json"]) == {"notes": notes, "none": []}
    assert write_documents([]) == {
        "line-1.json": "",
        "line-3.json": written["line-3.json"],
    }
