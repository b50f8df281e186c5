"""Tests for reading and writing CSV files. The malformed files in this module are synthetic test data."""

import csv
import io
import random

import pytest

from clipledger.filesystem import Location
from clipledger.plans.ordered import SLICE_ROWS_SETTING
from clipledger.queries.files import audit_catalog_files
from clipledger.schemas import VIDEO_HEADERS
from clipledger.sources import csv_writer
from clipledger.sources.csv_reader import (
    WHOLE_FILE_BYTES_SETTING,
    parse_csv,
    read_csv_folder,
)
from clipledger.sources.video_csv import parse_video_records
from tests.comparing import (
    STATEMENTS,
    assert_matches_sql,
    collect_sorted_tuples,
    values,
)
from tests.rows import read_table_rows, make_table_df, write_files

HEADERS = {"a": "A", "b": "B"}


@pytest.fixture(params=["whole", "in_splits"])
def read(request, spark, configure, tmp_path):
    """Return a helper that writes test files and reads them back, either whole or in splits as for large files."""
    if request.param == "in_splits":
        configure(
            {
                WHOLE_FILE_BYTES_SETTING: 0,
                SLICE_ROWS_SETTING: 25,
                "spark.sql.files.maxPartitionBytes": 2000,
            }
        )

    def read_files(contents: dict[str, str], headers=HEADERS, folder="in"):
        write_files(tmp_path, contents)
        return read_csv_folder(Location(spark, tmp_path / folder), headers)

    return read_files


def test_each_file_is_parsed_with_its_own_header_or_skipped_entirely(read):
    files = read(
        {
            "in/plain.csv": "A,B\n1,2\n",
            "in/swapped.csv": "\ufeff B ,Notes,A,A\r\n\r\n2,x,1,other\r\n",
            "in/narrow.csv": "A\n1",
            "in/short.csv": "A,B\n1\n",
            "in/text.csv": 'A,B\n"x,""y""\r\n\n z ",5" \\ NA\r\n',
            "in/header.csv": "A,B\n",
            "in/long.csv": "A,B\n1,2\n1,2,\n",
            "in/open.csv": 'A,B\n1,2\n"cut"",\n3,4\n',
            "in/blank.csv": "\n\r\n",
            "in/other.CSV": "A,B\n8,8\n",
            "in/below/deep.csv": "A,B\n9,9\n",
            "in/sub.csv/part-0-x.csv": "A,B\n9,9\n",
            "in/_b.csv": "A,B\n3,4\n",
            "in/_b=1 %20+é.csv": "A,B\n5,6\n",
            "in/.c.csv": "A,B\n7,8\n",
            "in/.no [bytes] %é+.csv": "",
            "in/lone_cr.csv": "A,B\r\n1,\r2\r\n3,4\r",
            "in/only_cr.csv": "\ufeffA,B\r\n1,2\r\n\r",
        }
    )
    assert collect_sorted_tuples(files.rows()) == [
        ("in/.c.csv", 0, "7", "8"),
        ("in/_b.csv", 0, "3", "4"),
        ("in/_b=1 %20+é.csv", 0, "5", "6"),
        ("in/lone_cr.csv", 0, "1", "\r2"),
        ("in/lone_cr.csv", 1, "3", "4\r"),
        ("in/narrow.csv", 0, "1", None),
        ("in/only_cr.csv", 0, "1", "2"),
        ("in/only_cr.csv", 1, "\r", None),
        ("in/plain.csv", 0, "1", "2"),
        ("in/short.csv", 0, "1", None),
        ("in/swapped.csv", 0, "1", "2"),
        ("in/text.csv", 0, 'x,"y"\r\n\n z ', '5" \\ NA'),
    ]
    expected_skipped = [
        ("in/.no [bytes] %é+.csv", "empty"),
        ("in/blank.csv", "empty"),
        ("in/long.csv", "long_record"),
        ("in/open.csv", "open_quote"),
    ]
    assert collect_sorted_tuples(files.skipped()) == expected_skipped
    assert collect_sorted_tuples(files.requiring("b").skipped()) == sorted(
        [*expected_skipped, ("in/narrow.csv", "missing_column")]
    )
    assert "in/narrow.csv" not in values(files.requiring("b").rows(), "path")


def _parse_with_python_csv(text: str) -> tuple[str, list[list[str]]]:
    """Return a file's status and records using Python's CSV module. A sentinel line detects unclosed quotes."""
    *records, last_record = [
        record
        for record in csv.reader(io.StringIO(f"{text}\nend", newline=""))
        if record
    ]
    if last_record != ["end"]:
        return "open_quote", []
    return (
        ("long_record", [])
        if max(map(len, records)) > len(records[0])
        else ("ok", records[1:])
    )


def test_reader_matches_python_csv_on_random_text(read):
    rng = random.Random(0)
    tokens = ['"', '"', '""', ",", "\n", "\r\n", "\n", "x", "é ", "\\"]
    header = "A,B" + ",more" * 4 + "\n"
    contents = {
        f"in/{n}.csv": header + "".join(rng.choices(tokens, k=rng.randrange(40)))
        for n in range(60)
    }
    contents["in/long.csv"] = (
        "A,B" + ",more" * 40 + "\n" + "".join(rng.choices(tokens, k=9000))
    )
    contents["in/long_and_closed.csv"] = contents["in/long.csv"] + 'x"'
    expected = {path: _parse_with_python_csv(text) for path, text in contents.items()}

    files = read(contents)
    assert dict(collect_sorted_tuples(files.summaries(), "path", "status")) == {
        path: parsed[0] for path, parsed in expected.items()
    }
    assert collect_sorted_tuples(files.rows().fillna("")) == sorted(
        (path, row_seq, *[*record, ""][:2])
        for path, (_, records) in expected.items()
        for row_seq, record in enumerate(records)
    )


def test_folder_records_match_reference_sql(read, odd_dir):
    contents = {
        file["path"]: file["content"]
        for file in read_table_rows(odd_dir, "catalog_files")
    }
    records = parse_video_records(read(contents, VIDEO_HEADERS, "metadata"))
    assert_matches_sql(records, STATEMENTS["batch_file_rows"], odd_dir)


def test_audit_matches_reference_sql_above_whole_file_threshold(
    spark, configure, odd_dir
):
    configure({WHOLE_FILE_BYTES_SETTING: 3})
    assert_matches_sql(
        audit_catalog_files(spark, odd_dir), STATEMENTS["audit_catalog_files"], odd_dir
    )


def test_very_long_field_is_not_truncated(spark):
    field = 'line, "quoted"\r\n' * 100_000
    content = 'A,B\n"' + field.replace('"', '""') + '",end\n'
    files = parse_csv(
        make_table_df(spark, "catalog_files", [{"path": "f", "content": content}]),
        HEADERS,
    )
    assert collect_sorted_tuples(files.rows(), "a", "b") == [(field, "end")]


def test_skipped_files_log_warning_or_raise_in_strict_mode(spark, caplog):
    files = parse_csv(
        make_table_df(
            spark, "catalog_files", [{"path": "cut.csv", "content": 'A\n"x'}]
        ),
        HEADERS,
    )
    files.loaded()
    assert caplog.messages == ["skipped cut.csv: open_quote"]
    with pytest.raises(ValueError, match="cut.csv"):
        files.loaded(strict=True)


def test_missing_or_empty_folder_returns_no_rows(spark, tmp_path):
    for folder in (tmp_path, tmp_path / "missing"):
        df = read_csv_folder(Location(spark, folder), HEADERS).rows()
        assert (df.columns, df.count()) == (["path", "row_seq", "a", "b"], 0)


@pytest.mark.parametrize("partitions", [1, 3])
def test_csv_round_trip_preserves_text(spark, tmp_path, partitions):
    texts = [
        None,
        "",
        " x ",
        "NA",
        "#1",
        'a"b',
        '""',
        "a,b",
        "a\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "a\r",
        "\t",
        "\ufeff😀",
    ]
    df = spark.createDataFrame(
        [(a, b) for a in texts for b in texts], "a STRING, b STRING"
    ).repartition(partitions)
    csv_writer.write_csv(df, HEADERS, Location(spark, tmp_path), "out")

    assert [file.is_file() for file in tmp_path.glob("[!.]*")] == [True] * partitions
    assert collect_sorted_tuples(
        read_csv_folder(Location(spark, tmp_path), HEADERS).rows(), "a", "b"
    ) == collect_sorted_tuples(df)
    python_csv_rows = []
    for file in tmp_path.glob("out_*.csv"):
        header, *records = csv.reader(
            io.StringIO(file.read_bytes().decode(), newline="")
        )
        assert header == ["A", "B"]
        python_csv_rows += map(tuple, records)
    assert sorted(python_csv_rows) == collect_sorted_tuples(df.fillna(""))


def test_partially_published_batch_is_skipped_until_complete(
    spark, tmp_path, monkeypatch
):
    df = spark.range(9, numPartitions=3).selectExpr("id AS a", "id AS b")
    folder = Location(spark, tmp_path)
    allowed_moves = [Location.move_to] * 3
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(
            Location,
            "move_to",
            lambda source, target: allowed_moves.pop()(source, target),
        )
        csv_writer.write_csv(df, HEADERS, folder, "out")
    assert len(list(tmp_path.glob("out_*.csv"))) == 2
    assert read_csv_folder(
        folder, HEADERS
    ).rows().isEmpty() and not csv_writer.is_batch_published(folder, "out")

    csv_writer.write_csv(df, HEADERS, folder, "out")
    assert values(read_csv_folder(folder, HEADERS).rows(), "a") == list("012345678")
