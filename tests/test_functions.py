"""Tests for distance, timestamp, cell casting and CSV parsing expressions, using synthetic inputs."""

import csv
import itertools
import math
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from spokeflow.functions import cells, csv_lines, geo, times
from spokeflow.functions.names import quoted, sql_text
from tests.made_up import LONG_MAX, LONG_MIN

HALF_CIRCUMFERENCE_KM = math.pi * geo.EARTH_RADIUS_KM


def evaluate_expression(spark: SparkSession, inputs, expression: Column | str) -> dict:
    """Evaluate an expression over the ``text`` column and map each input string to its result."""
    df = spark.createDataFrame([(text,) for text in inputs], "text string")
    result_col = F.expr(expression) if isinstance(expression, str) else expression
    return dict(df.select("text", result_col).collect())


def compute_distances(
    spark: SparkSession, point_pairs: list[tuple], **options
) -> list[float | None]:
    rows = [tuple(x if x is None else float(x) for x in pair) for pair in point_pairs]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    return [
        km for (km,) in df.select(geo.great_circle_km(*"abcd", **options)).collect()
    ]


def test_known_distances(spark):
    point_pairs = [
        (0, 0, 90, 0),
        (0, 0, 0, 180),
        (0, 179.5, 0, -179.5),
        (40.7, -74, 40.71, -74),
    ]
    expected = [10007.5434, 20015.0868, 111.1949, 1.1119]
    assert compute_distances(spark, point_pairs) == pytest.approx(expected, abs=1e-4)


def test_distance_is_null_for_null_or_non_finite_coordinates(spark):
    point_pairs = [
        tuple(invalid_value if index == invalid_index else 1 for index in range(4))
        for invalid_value in (None, math.nan, math.inf, -math.inf)
        for invalid_index in range(4)
    ]
    assert set(compute_distances(spark, point_pairs)) == {None}


def test_guard_prevents_nan_distance_for_identical_points(spark):
    identical_pairs = [(40 + step / 1_000, -74) * 2 for step in range(1_000)]
    assert set(compute_distances(spark, identical_pairs)) == {0.0}
    assert any(map(math.isnan, compute_distances(spark, identical_pairs, guard=False)))


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.tuples(*[st.floats(-720, 720)] * 4), min_size=20))
def test_distance_is_symmetric_and_bounded(spark, points):
    distances = compute_distances(
        spark, points + [(c, d, a, b) for a, b, c, d in points]
    )
    assert distances[: len(points)] == distances[len(points) :]
    assert all(0 <= km <= HALF_CIRCUMFERENCE_KM for km in distances)


def test_date_parsing_uses_only_iso_date_prefix(spark):
    invalid_inputs = [
        "",
        "soon",
        "2019",
        "2019-1-5 08:00",
        "2019-02-30",
        "1/1/2017",
        "\t2019-06-01",
    ]
    expected = dict.fromkeys(invalid_inputs) | {
        "2019-12-31T23:30:00-03:00": date(2019, 12, 31),
        "  2020-02-29 whenever": date(2020, 2, 29),
    }
    assert (
        evaluate_expression(spark, expected, times.parse_iso_date_prefix("text"))
        == expected
    )


def test_timestamps_ignore_session_time_zone(spark):
    expected = {
        "2019-03-10 02:30:00.9": datetime(2019, 3, 10, 2, 30),
        "2019-11-03T01:30:00+09:00": datetime(2019, 11, 3, 1, 30),
        "2019-06-01 24:00:00": None,
        "2019-06-01 8:00:00": None,
    }
    timestamp_col = times.parse_iso_timestamp_prefix("text")
    assert evaluate_expression(spark, expected, timestamp_col) == expected
    dst_gap_result = evaluate_expression(
        spark, ["2019-03-10 02:30:00"], times.truncate_to_hour(timestamp_col)
    )
    assert list(dst_gap_result.values()) == [datetime(2019, 3, 10, 2)]


def test_strict_timestamp_parsing_requires_full_format_match(spark):
    invalid_inputs = [
        "2019-06-01 08:00:00 ish",
        "2019-06-01 08:00:00.1234567",
        "2/30/2019 7:05",
    ]
    expected = dict.fromkeys(invalid_inputs) | {
        " 2019-06-01T08:00:00.25Z ": datetime(2019, 6, 1, 8, 0, 0, 250_000),
        "2/1/2017 7:05": datetime(2017, 2, 1, 7, 5),
        "11/1/2016 06:18:44": datetime(2016, 11, 1, 6, 18, 44),
    }
    assert (
        evaluate_expression(spark, expected, times.parse_timestamp_strict("text"))
        == expected
    )


def test_bigint_cast_accepts_only_in_range_integers(spark):
    invalid_inputs = [
        None,
        "",
        " ",
        "1985.0",
        "1e3",
        "412 s",
        "\t12",
        "12\n",
        "١٢",
        str(LONG_MAX + 1),
    ]
    expected = dict.fromkeys(invalid_inputs) | {
        " +7 ": 7,
        "007": 7,
        str(LONG_MIN): LONG_MIN,
    }
    assert (
        evaluate_expression(spark, expected, cells.cast_cell_sql("text", "bigint"))
        == expected
    )


def test_double_cast_rejects_java_specific_literals(spark):
    invalid_inputs = ["3,5", "1d", "1f", "0x1p3", "Infinity", "-inf", ".", "1e"]
    expected = dict.fromkeys(invalid_inputs) | {
        "1985.0": 1985.0,
        " -.5e1 ": -5.0,
        "1.": 1.0,
    }
    actual = evaluate_expression(
        spark, [*expected, "NaN"], cells.cast_cell_sql("text", "double")
    )
    assert math.isnan(actual.pop("NaN"))
    assert actual == expected


def test_cell_classes(spark):
    examples = {
        "long": [" -12 ", "9" * 18],
        "double": ["9" * 19, "1.", "1e5"],
        "string": ["", " ", "NaN", "12:30", "1 Ave", "é"],
        "null": [None],
    }
    expected = {
        text: cell_class for cell_class, inputs in examples.items() for text in inputs
    }
    actual = evaluate_expression(spark, expected, cells.cell_class_sql("text"))
    assert {text: cells.CELL_CLASSES[code] for text, code in actual.items()} == expected


def _parse_csv_strict(line: str) -> list[str | None] | None:
    """Parse a CSV line into cells, or return None if no mix of quoted and unquoted cells reproduces it."""
    (values,) = csv.reader([line])
    quoting_variants = [
        [
            '"' + value.replace('"', '""') + '"',
            *([] if set(value) & set(',"') else [value]),
        ]
        for value in values
    ]
    is_well_formed = line in map(",".join, itertools.product(*quoting_variants))
    return [value or None for value in values] if is_well_formed else None


def test_csv_parsing_matches_strict_reference_for_all_short_lines(spark):
    lines = [
        "".join(c) for n in range(1, 8) for c in itertools.product('a," ', repeat=n)
    ]
    expected = {line: _parse_csv_strict(line) for line in lines}
    cells_col = F.transform(csv_lines.split_cells("text"), csv_lines.cell_text)
    assert evaluate_expression(spark, lines, cells_col) == expected

    columns = ["x", "y", "z"]
    row_col = F.when(
        F.expr(csv_lines.is_data_row_sql("text", columns)),
        F.expr(csv_lines.parse_row_sql("text", columns)),
    )
    actual = {
        line: list(values)
        for line, values in evaluate_expression(spark, lines, row_col).items()
        if values
    }
    assert actual == {
        line: values for line, values in expected.items() if len(values or ()) == 3
    }


def test_long_quoted_cell_is_parsed_without_truncation(spark):
    line = '"' + 'ab""' * 100_000 + '",1'
    row_sql = f"if({csv_lines.is_data_row_sql('text', 'xy')}, {csv_lines.parse_row_sql('text', 'xy')}, NULL)"
    assert evaluate_expression(spark, [line], row_sql)[line] == ('ab"' * 100_000, "1")


def test_identifiers_and_literals_escape_special_characters(spark):
    special_chars = "it's a `b`.c \\ %"
    row = (
        spark.range(1)
        .selectExpr(f"{sql_text(special_chars)} AS {quoted(special_chars)}")
        .first()
    )
    assert row.asDict() == {special_chars: special_chars}
