import math
import random
import unicodedata
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lanewise.functions import numbers, text
from lanewise.functions.calendar import parse_order_time
from lanewise.functions.geo import haversine_km, to_e4
from lanewise.operators.weather import with_estimate
from lanewise.sources.tables import small_table


def apply_column_function(spark, function, values):
    df = small_table(spark, [{"value": value} for value in values])
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def assert_function_outputs(spark, function, cases):
    assert (
        dict(zip(cases, apply_column_function(spark, function, cases), strict=True))
        == cases
    )


def test_strip_removes_only_leading_and_trailing_whitespace(spark):
    cases = {
        "\t a  b\xa0\n": "a  b",
        "\N{IDEOGRAPHIC SPACE}港": "港",
        " ": "",
        None: None,
    }
    assert_function_outputs(
        spark, text.strip, {**cases, "\N{ZERO WIDTH SPACE}a": "\N{ZERO WIDTH SPACE}a"}
    )


def test_fold_matches_unicode_decomposition(spark):
    words = [
        "Côte d'Ivoire",
        "İSTANBUL",
        "Ελλάς",
        "Việt Nam",
        "Łódź ß ø",
        "대한민국 힣",
        "がЙ🚚",
    ]
    words += ["e\N{COMBINING ACUTE ACCENT}", "".join(map(chr, range(0xC0, 0x250)))]
    decomposed = [unicodedata.normalize("NFD", word.lower()) for word in words]
    expected = [
        "".join(c for c in d if unicodedata.category(c)[0] != "M") for d in decomposed
    ]
    assert apply_column_function(spark, text.fold, words) == expected


def test_parse_decimal_accepts_only_plain_finite_values(spark):
    invalid_cases = dict.fromkeys(
        ["", ".", "12d", "NaN", "inf", "1e999", "4,1", "0x10", "1\n", "٣"]
    )
    assert_function_outputs(
        spark,
        numbers.parse_decimal,
        {".5": 0.5, "5.": 5.0, "-1E2": -100.0, **invalid_cases},
    )


def test_parse_integer_accepts_only_32_bit_integers(spark):
    invalid_cases = dict.fromkeys(["2147483648", "2.0", "1e1", "two"])
    assert_function_outputs(
        spark,
        numbers.parse_integer,
        {"+007": 7, "2147483647": 2147483647, **invalid_cases},
    )


def test_round_to_tenth_matches_python_round(spark):
    rng = random.Random(1)
    values = [k / 100 for k in range(-4000, 4000, 5)]
    values += [rng.uniform(-40, 40) for _ in range(500)]
    assert apply_column_function(spark, numbers.round_to_tenth, values) == [
        round(value, 1) for value in values
    ]


def test_coordinate_keys_match_four_decimal_formatting(spark):
    midpoints = [
        float(f"{degrees}.{k:04d}5")
        for degrees in (0, 46, -179)
        for k in range(0, 9999, 37)
    ]
    values = [*midpoints, 0.03125, -0.09375, 48.8566]
    expected = [int(f"{value:.4f}".replace(".", "")) for value in values]
    assert apply_column_function(spark, to_e4, values) == expected


def test_parse_order_time_accepts_only_one_format(spark):
    invalid_inputs = [
        "2/30/2018 1:00",
        "13/1/2018 1:00",
        "1/1/2018 24:00",
        "1/1/2018 1:60",
        None,
    ]
    invalid_inputs += [
        " 1/1/2018 1:00",
        "1/1/2018 1:00\n",
        "1/1/18 1:00",
        "1/1/2018",
        "1/1/0000 1:00",
    ]
    valid_cases = {
        "3/7/2017 9:05": datetime(2017, 3, 7, 9, 5),
        "02/29/2016 23:59": datetime(2016, 2, 29, 23, 59),
    }
    assert_function_outputs(
        spark, parse_order_time, {**valid_cases, **dict.fromkeys(invalid_inputs)}
    )


def test_great_circle_distances(spark):
    routes = [
        [0, 0, 0, 1],
        [0, 0, 0, 180],
        [12.3, 4.5, -12.3, -175.5],
        [1, 2, 3, 4],
        [3, 4, 1, 2],
    ]
    routes += [[38.1, -97.3, 38.1, -97.3], [None, 0, 0, 0]]
    distances = apply_column_function(
        spark, lambda r: haversine_km(r[0], r[1], r[2], r[3]), routes
    )
    one_degree, half_equator, antipode, forward, reverse, same_point, null_input = (
        distances
    )
    assert (one_degree, half_equator) == pytest.approx((111.194927, 20015.086796))
    assert antipode == pytest.approx(math.pi * 6371)
    assert forward == pytest.approx(reverse, rel=1e-14)
    assert (same_point, null_input) == (0.0, None)


def test_climate_estimate_edge_cases(spark):
    expected = {
        (0.0, 8): (29.7, 8.0),
        (-5.0, 2): (28.6, 8.0),
        (15.0, 8): (26.3, 4.8),
        (30.0, 8): (22.8, 2.4),
        (80.0, 1): (-20.0, 0.5),
        (10.0, 4): (23.8, 4.2),
        (10.0, 6): (27.4, 6.8),
        (None, 4): (None, None),
        (10.0, None): (None, None),
    }
    df = small_table(spark, [{"lat": lat, "month": month} for lat, month in expected])
    estimates = with_estimate(df, F.col("lat"), F.col("month")).collect()
    assert {row[:2]: row[2:] for row in estimates} == expected
