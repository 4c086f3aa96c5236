"""Tests for CSV parsing and landing directory I/O. The malformed lines are synthetic."""

from datetime import date

import pytest

from ordermill.operators.csv_orders import validate_lines, parse_lines
from ordermill.sources.landing import write_landing_files, read_lines
from ordermill.sources.schemas import FILE_LINES, ORDER_COLUMNS
from tests.compare import assert_rows_equal
from tests.samples import HEADER, JAN, frame, land, lines


@pytest.fixture
def tiny_blocks(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_columns_are_resolved_from_each_file_header(spark):
    lines_df = lines(
        spark,
        usual=[
            HEADER,
            ' +01 ,2," Old ""Kiln"", East",2026-01-15T09:30,1.5e2,surplus',
            "",
            "3",
        ],
        other=['"AMOUNT",note,Id,order_date', '-.5,"a, b",4,2024-02-29'],
    )
    assert_rows_equal(
        parse_lines(lines_df).select(*ORDER_COLUMNS, "bad_columns"),
        [
            (1, 2, JAN, 150.0, ' Old "Kiln", East', ""),
            (3, None, None, None, None, ""),
            (4, None, date(2024, 2, 29), -0.5, None, ""),
        ],
    )


def test_strict_validation_reports_reason_and_bad_columns(spark):
    expected_by_line = {
        "1,2,Ash,2026-01-15,5": (None, None),
        "9223372036854775808,guest,Ash,2026-01-15,5": ("unreadable", "id,customer_id"),
        "1,2,Ash,2026-02-30,NaN": ("unreadable", "order_date,amount"),
        "1;2;Ash;2026-01-15;5": ("unreadable", "id"),
        '1,,"",2026-01-15,-5': ("incomplete", "customer_id,city"),
        "1,2,Ash,2026-01-15,0": ("non_positive_amount", "amount"),
    }
    validated_df = validate_lines(
        parse_lines(lines(spark, export=[HEADER, *expected_by_line])), strict=True
    )
    assert_rows_equal(
        validated_df.select("line_no", "reason", "bad_columns"),
        [
            (line_no, *expected)
            for line_no, expected in enumerate(expected_by_line.values(), start=2)
        ],
    )


def test_long_quoted_field_is_not_truncated(spark):
    city = 'a,"' * 40_000
    line = '1,2,"' + city.replace('"', '""') + '",2026-01-15,5'
    parsed_df = parse_lines(lines(spark, export=[HEADER, line]))
    assert_rows_equal(parsed_df.select(*ORDER_COLUMNS), [(1, 2, JAN, 5.0, city)])


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, tiny_blocks):
    file_lines = [
        HEADER,
        *(f"{i},7,Öl,2026-01-15,5" if i % 9 else "" for i in range(150)),
    ]
    landing = land(tmp_path / "a b+c", windows="\r\n".join(file_lines))
    expected = [
        ("windows.csv", line_no, line)
        for line_no, line in enumerate(file_lines, start=1)
    ]
    assert_rows_equal(read_lines(spark, landing), expected)


def test_landing_part_files_read_back_as_source_files(spark, tmp_path):
    rows = [
        ("x/100% ü=[1].csv", line_no, f"line {line_no}") for line_no in range(1, 12)
    ] + [("_h", 1, HEADER)]
    write_landing_files(frame(spark, rows, FILE_LINES), str(tmp_path), lines_per_part=4)
    repeated_headers = [rows[0]] * 2
    assert_rows_equal(read_lines(spark, str(tmp_path)), rows + repeated_headers)
