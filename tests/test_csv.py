"""Tests for parsing CSV files and deliveries. The malformed lines are synthetic test data."""

import csv
import io

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cellcast import cli
from cellcast.runtime import create_local_df
from cellcast.schema import DELIVERY_SCHEMA, TRAIN_SCHEMA
from cellcast.sources.deliveries import (
    get_accepted_readings,
    parse_deliveries,
    parse_lines,
    read_deliveries,
    get_rejected_lines,
)
from cellcast.sources.tables import load

TEXT_COLUMNS = [
    field.name for field in TRAIN_SCHEMA if field.dataType.simpleString() == "string"
]


def parse(spark, *contents, **options):
    files_df = create_local_df(
        spark,
        [(file_id, "readings.csv", text) for file_id, text in enumerate(contents)],
        DELIVERY_SCHEMA,
    )
    return parse_deliveries(files_df, **options)


def get_non_null_fields(row):
    return {
        name: value
        for name, value in row.asDict().items()
        if value is not None and name != "file_id"
    }


def test_quoted_newline_does_not_split_record(spark, tmp_path):
    (tmp_path / "train.csv").write_text(
        'Index,Landmarks,Temperature\n1,"near school\nand park",20\n2,No,21\n'
    )
    df = load(spark, str(tmp_path / "train.csv"), TRAIN_SCHEMA).select(
        "row_index", "landmarks", "temperature"
    )
    assert list(map(tuple, df.collect())) == [
        (1, "near school\nand park", "20"),
        (2, "No", "21"),
    ]


@pytest.mark.parametrize(
    ("line", "error"),
    [
        ("2,21,5,Rainy", "wrong number of fields: 2,21,5,Rainy"),
        ("2,21,5,", "wrong number of fields"),
        ("2,21", "wrong number of fields"),
        ('2,"two\nlines",5,Rainy', "wrong number of fields"),
        (",21,Rainy", "without a readable id"),
        ("x,21,Rainy", "without a readable id"),
        ('2,21,"Rainy', "never closed"),
    ],
)
def test_forecast_raises_on_malformed_record(spark, tmp_path, line, error):
    (tmp_path / "train.csv").write_text(
        f"Index,Temperature,Weather\n1,20,Sunny\n{line}\n3,22,Foggy\n"
    )
    with pytest.raises(ValueError, match=error):
        cli.main(
            [
                "forecast",
                f"--train={tmp_path}/train.csv",
                f"--test={tmp_path}/train.csv",
                f"--output={tmp_path}",
            ]
        )


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines = [
        "\N{ZERO WIDTH NO-BREAK SPACE}Index,Weather",
        *(f"{n},Sunny" if n % 7 else "" for n in range(2, 400)),
    ]
    (tmp_path / "large.csv").write_bytes("\r\n".join(lines).encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        readings = get_accepted_readings(
            parse_lines(read_deliveries(spark, str(tmp_path)))
        ).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    actual = sorted((row.line_no, row.row_index, row.weather) for row in readings)
    assert actual == [(n, n, "Sunny") for n in range(2, 400) if n % 7]


def test_lines_after_malformed_header_are_rejected_as_bad_header(spark):
    parsed_df = parse(spark, 'Index,We"ather\n1,Sunny\n2')
    assert [(row.problem, row.line) for row in parsed_df.collect()] == [
        ("bad_header", "1,Sunny"),
        ("bad_header", "2"),
    ]


def test_each_delivery_has_its_own_header(spark):
    train_csv = '\N{ZERO WIDTH NO-BREAK SPACE}"demand",Source,"Index"\r\n0.5,loop,1\r\n\r\n"",,"2"\r\n0.25\r\n'
    parsed_df = parse(
        spark, train_csv, "Index,weather,Weather\n3,x, NA\n3,x,NA", "Index,demand\n", ""
    )
    assert [
        get_non_null_fields(row)
        for row in sorted(get_accepted_readings(parsed_df).collect())
    ] == [
        {"line_no": 2, "is_train": 1, "row_index": 1, "demand": 0.5},
        {"line_no": 4, "is_train": 1, "row_index": 2},
        {"line_no": 5, "is_train": 1, "demand": 0.25},
        {"line_no": 2, "is_train": 0, "row_index": 3, "weather": " NA"},
        {"line_no": 3, "is_train": 0, "row_index": 3},
    ]


def test_rejects_only_malformed_lines(spark):
    malformed_lines = {
        '1,"open': "bad_quotes",
        '2,a"b': "bad_quotes",
        '3,"a"b': "bad_quotes",
        "4,a,": "surplus_fields",
    }
    parsed_df = parse(
        spark,
        "\n".join(["Index,Landmarks", *malformed_lines, '5,"' + 'a,""' * 50_000 + '"']),
    )
    assert {
        row.line: row.problem for row in get_rejected_lines(parsed_df).collect()
    } == malformed_lines
    assert [
        (row.row_index, row.landmarks)
        for row in get_accepted_readings(parsed_df).collect()
    ] == [(5, 'a,"' * 50_000)]


@given(
    st.lists(
        st.lists(st.text('ab," \\é', min_size=1), min_size=2, max_size=2), min_size=20
    )
)
def test_large_file_parsing_round_trips_csv_writer_output(spark, rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows([["RoadType", "Weather"], *rows])
    parsed_df = parse(spark, buffer.getvalue(), large_file_bytes=10)
    assert [
        [row.roadtype, row.weather]
        for row in sorted(get_accepted_readings(parsed_df).collect())
    ] == rows
