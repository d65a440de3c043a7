"""Test column functions against hand-computed values and pure Python reference implementations."""

import math
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import array, col

from cellcast.functions import geohash, numbers, text
from cellcast.operators.parsing import with_time_features, with_dayparts
from cellcast.runtime import create_local_df
from tests.support import index_by_key, evaluate_expression


def assert_function_results(spark, function, cases, data_type="string"):
    assert evaluate_expression(spark, function(col("value")), cases, data_type) == list(
        cases.values()
    )


def test_parse_number_accepts_only_decimal_numbers(spark):
    valid_cases = {
        " 3": 3.0,
        "2.5\t": 2.5,
        "+1.85e+01": 18.5,
        "5.": 5.0,
        ".5": 0.5,
        "-0": 0.0,
        "1E-2": 0.01,
    }
    invalid_inputs = [
        None,
        "",
        ".",
        "21,5",
        "17d",
        "64f",
        "4+",
        "nan",
        "inf",
        "Infinity",
        "0x1p3",
        "1e999",
        "1e",
        "٣",
        "3\x00",
    ]
    assert_function_results(
        spark, numbers.parse_number, {**valid_cases, **dict.fromkeys(invalid_inputs)}
    )


def test_parse_whole_number_rejects_fractions_and_overflow(spark):
    int_cases = {
        "48": 48,
        "48.0": 48,
        " 4.8e1 ": 48,
        "48.5": None,
        "3000000000": None,
        "x": None,
        "1e-999999999": 0,
    }
    assert_function_results(
        spark, lambda value: numbers.parse_whole_number(value, "int"), int_cases
    )
    bigint_cases = {
        str(2**53 + 1): 2**53 + 1,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        f"{2**60}.5": None,
        "1e30": None,
    }
    assert_function_results(
        spark, lambda value: numbers.parse_whole_number(value, "bigint"), bigint_cases
    )


def test_clip_returns_null_for_missing_values(spark):
    assert_function_results(
        spark,
        numbers.clip,
        {-0.5: 0.0, 0.25: 0.25, 3.0: 1.0, math.inf: 1.0, math.nan: None, None: None},
        "double",
    )


def test_percentages_round_half_to_even(spark):
    assert_function_results(
        spark,
        lambda count: numbers.rounded_percentage(count, 800),
        {1: 0.12, 3: 0.38, 5: 0.62, 800: 100.0},
        "bigint",
    )


def test_clean_category_trims_only_surrounding_whitespace(spark):
    cases = {
        None: "Unknown",
        "\t": "",
        "": "",
        " Service Road\N{NO-BREAK SPACE}": "Service Road",
        "\N{EM SPACE}sunny\N{IDEOGRAPHIC SPACE}": "sunny",
        "\N{ZERO WIDTH SPACE}x": "\N{ZERO WIDTH SPACE}x",
        "voilà": "voilà",
    }
    assert_function_results(spark, text.clean_category, cases)


def test_word_flag_matches_full_string_ignoring_case(spark):
    cases = {"ALLOWED": 1, "allowed": 1, "Not Allowed": 0, "Allowed\n": 0, "": 0}
    assert_function_results(
        spark, lambda value: text.word_flag(value, "allowed"), cases
    )


def test_invalid_time_components_default_to_zero_independently(spark):
    expected = {
        "0:0": (0, 0, 0, 0),
        "23:45": (23, 45, 95, 0),
        "07:15:30": (7, 15, 29, 0),
        "25:70": (25, 70, 104, 0),
        "7:-1": (7, -1, 27, 0),
        "7.5:0": (7, 0, 28, 0),
        "7": (7, 0, 28, 1),
        "x:30": (0, 30, 2, 1),
        "1000000:30": (0, 30, 2, 1),
        None: (0, 0, 0, 1),
    }
    parsed_df = with_time_features(
        create_local_df(spark, [(clock,) for clock in expected], "clock string")
    )
    actual = {
        row.clock: (row.hour, row.minute, row.time_index, row.timestamp_invalid)
        for row in parsed_df.collect()
    }
    assert actual == expected


def test_daypart_ranges_are_inclusive_and_do_not_wrap(spark):
    times_df = create_local_df(
        spark, [(f"{hour}:0",) for hour in range(32)], "clock string"
    )
    rows_by_hour = index_by_key(with_dayparts(with_time_features(times_df)), "hour")
    assert {hour for hour, row in rows_by_hour.items() if row.is_peak_hour} == {
        7,
        8,
        9,
        10,
        16,
        17,
        18,
        19,
    }
    assert {hour for hour, row in rows_by_hour.items() if row.is_late_night} == {
        0,
        1,
        2,
        3,
        4,
        5,
    }
    assert (
        rows_by_hour[12].hour_sin,
        rows_by_hour[12].hour_cos,
        rows_by_hour[6].time_index_sin,
        rows_by_hour[6].time_index_cos,
    ) == (0, -1, 1, 0)


def compute_cell_centres(spark, geohashes):
    return [
        tuple(centre)
        for centre in evaluate_expression(
            spark, array(*geohash.cell_centre(col("value"))), geohashes
        )
    ]


def test_cell_centres_match_known_coordinates(spark):
    expected = {
        "ezs42": (42.60498046875, -5.60302734375),
        "EZS42": (42.60498046875, -5.60302734375),
        "u4pruydqqvj": (57.64911063015461, 10.407439693808556),
        "s": (22.5, 22.5),
        "0": (-67.5, -157.5),
        "": (0, 0),
        "\N{KELVIN SIGN}": (-22.5, 22.5),
        **dict.fromkeys(["qp 2", "nan", "s\n", "s" * 40 + "a", None], (None, None)),
    }
    assert compute_cell_centres(spark, expected) == list(expected.values())


@given(st.lists(st.text(geohash.ALPHABET, max_size=45), min_size=30, max_size=60))
def test_cell_centres_match_exact_arithmetic(spark, geohashes):
    def decode_coordinate(bits, half_width):
        offsets = (
            Fraction(half_width * (2 * int(bit) - 1), 2**depth)
            for depth, bit in enumerate(bits, start=1)
        )
        return float(sum(offsets))

    geohashes = [*geohashes, "s" + "0" * 30 + "z"]
    for cell, centre in zip(
        geohashes, compute_cell_centres(spark, geohashes), strict=True
    ):
        bits = "".join(f"{geohash.ALPHABET.index(character):05b}" for character in cell)
        assert centre == pytest.approx(
            (decode_coordinate(bits[1::2], 90), decode_coordinate(bits[::2], 180)),
            rel=1e-12,
            abs=0,
        )
