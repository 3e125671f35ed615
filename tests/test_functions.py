"""Tests for column functions on literal inputs. All inputs are synthetic, and many are deliberately malformed."""

import math
from datetime import date, datetime
from decimal import Decimal
from hashlib import sha1

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, format_string, lit

from recordflow.functions import boundaries, numbers, points, text, times
from recordflow.functions.geocoder import parse_geocoder_response, parse_boundary
from tests.odd_tables import square
from recordflow.sources.workspace import session_settings


@pytest.fixture
def apply(spark):
    def apply_to_values(function, values: list) -> list:
        df = spark.createDataFrame(pa.table({"value": list(values)}))
        return df.select(function(col("value"))).toArrow().column(0).to_pylist()

    return apply_to_values


@pytest.fixture
def check(apply):
    def assert_cases(function, cases: dict) -> None:
        assert dict(zip(cases, apply(function, cases), strict=True)) == cases

    return assert_cases


def test_prices_are_rounded_half_up_exactly(check):
    cases = {
        "USD 120,000": 120000,
        "₲ 1500.50": 1501,
        "Gs. 900": 1,
        "2.5 USD": 3,
        "3.5 USD": 4,
        "-500 ₲": 500,
        "0.4" + "9" * 80: 0,
        "0" * 80 + "7.": 7,
        "9223372036854775807.49": 2**63 - 1,
        "9223372036854775807.5": None,
        "9" * 500_000: None,
        "1." + "5" * 500_000: 2,
        **dict.fromkeys(
            ["1.500.000 Gs", "1.5000000000.0", "abc", "", ".", "１２", None]
        ),
    }
    check(lambda value: numbers.to_bigint(numbers.clean_numeric_text(value)), cases)


def test_currency_detection(apply):
    price_texts = [
        "USD 1",
        "$1",
        "₲ 1,500",
        "₲ 1.5",
        "Gs. 900",
        "(5)",
        "usd 1",
        "",
        None,
    ]
    assert (
        apply(numbers.currency_code, price_texts)
        == "USD USD PYG USD USD USD PYG PYG PYG".split()
    )
    assert apply(numbers.strict_currency_code, price_texts) == ["USD"] * 2 + ["PYG"] * 7


def test_integer_validation(check):
    check(
        numbers.is_integer,
        {
            " +3\n": True,
            "-0": True,
            **dict.fromkeys(["3.5", "2+", "", "３", "1_0"], False),
        },
    )


def test_coordinate_parsing(check):
    invalid_values = [
        "",
        "0,5",
        "1e400",
        "NaN",
        "Infinity",
        "1d",
        "0x1p3",
        "1\n",
        "1.2.3",
        "e5",
    ]
    check(
        points.coordinate,
        {
            " -57.5 ": -57.5,
            "+.5": 0.5,
            "5.": 5.0,
            "25E-1": 2.5,
            **dict.fromkeys(invalid_values),
        },
    )


def test_point_text_round_trip(check):
    check(
        lambda value: points.point_text(value, lit("-25.3")),
        {"-57.6": "POINT(-57.6 -25.3)", None: None},
    )
    cases = {
        "POINT(-57.6 -25.3)": {"lng": -57.6, "lat": -25.3},
        "POINT( 1e1  2 )": {"lng": 10.0, "lat": 2.0},
    }
    check(
        points.parse_point,
        cases
        | dict.fromkeys(
            ["POINT(1)", "POINT(1,5 2)", "POINT(1 2 3)", "LINE(1 2)", None]
        ),
    )


def test_asset_paths(check):
    extensions = {
        "a.jpg": ".jpg",
        "a.JPG": ".jpg",
        "ñ b.jpeg": ".jpeg",
        "a.tiff": ".tiff",
    }
    extensions |= dict.fromkeys(
        ["a.jpg?w=640", "a", "a.weird", "ajpg", "a.jpg\n", ""], ""
    )
    cases = {
        url: f"L/{sha1(url.encode()).hexdigest()}{extension}"
        for url, extension in extensions.items()
    }
    check(lambda url: text.asset_path(lit("L"), url), cases)


def test_title_normalization_and_tokenization(check):
    check(text.normal_title, {" CAFÉ  View\t": "café view", " ": "", None: None})
    check(text.title_words, {"Straße, STRASSE 2": ["strasse", "2"], None: []})


def test_geocoder_response_requires_valid_json_object_with_properties(check):
    valid_json = '{"properties": {"dpto": "01"}}'
    invalid_bodies = [
        valid_json[:-1],
        valid_json + "x",
        valid_json + "]",
        valid_json + valid_json,
        f"{valid_json},{valid_json}",
        f"[{valid_json}]",
        valid_json.replace('"', "'"),
    ]
    invalid_bodies += [
        '{"properties": null}',
        '{"properties": "{}"}',
        '{"properties": []}',
        "{}",
        "",
        "<html>",
        None,
    ]
    invalid_bodies += [
        '{"properties": {}, "x": NaN}',
        '{"properties": {},}',
        '{"properties": {}, "geometry": [1,,2]}',
    ]
    invalid_bodies += [
        '{"properties": {}, "geometry": {"coordinates": [1, x]}}',
        '{"properties": {"dpto": 01}}',
    ]
    valid_bodies = [
        valid_json,
        f" {valid_json}\n",
        '{"properties": {}}',
        '{"geometry": [5], "properties": {}}',
    ]
    check(
        lambda body: parse_geocoder_response(body).isNotNull(),
        dict.fromkeys(invalid_bodies, False) | dict.fromkeys(valid_bodies, True),
    )


def test_geocoder_properties_preserve_source_text(check):
    values = {
        '" 01"': " 01",
        '""': "",
        '"\\u00f1"': "ñ",
        "7": "7",
        "true": "true",
        "[1, 2]": "[1,2]",
        "null": None,
    }
    values |= {
        number: number
        for number in (
            "1.50",
            "12345678.5",
            "1e2",
            "-0",
            "123456789012345678901234567890",
        )
    }
    cases = {
        f'{{"geometry": 5, "properties": {{"dpto": {value}}}}}': code
        for value, code in values.items()
    }
    check(lambda body: parse_geocoder_response(body)["region_code"], cases)


def test_parse_boundary_accepts_only_well_formed_multipolygons(check):
    invalid_coordinates = [
        "[[[1,2]]]",
        "[[[[1]]]]",
        '[[[["1",2]]]]',
        "[[[[1,null]]]]",
        "[null]",
        "[[[null]]]",
        "null",
        '"[]"',
    ]
    cases = {
        "[[[[1,2],[3,4,5]]]]": [[[[1, 2], [3, 4]]]],
        "[]": [],
        "[[],[[]]]": [[], [[]]],
        **dict.fromkeys(invalid_coordinates),
    }
    body_template = '{"geometry": {"coordinates": %s, "type": "MultiPolygon"}}'
    check(
        lambda coordinates: parse_boundary(format_string(body_template, coordinates)),
        cases,
    )


def test_contains_point_excludes_holes_and_uses_half_open_boundaries(check):
    edges = boundaries.edges(
        lit([[square(0.0, 0.0, 4.0), square(1.0, 1.0, 1.0)], [square(6.0, 0.0, 2.0)]])
    )
    cases = dict.fromkeys([0.0, 0.5, 2.0, 7.0], True) | dict.fromkeys(
        [-1.0, 1.0, 1.5, 4.0, 5.0, math.nan], False
    )
    check(lambda lng: boundaries.contains_point(edges, lng, lit(1.5)), cases)


def test_surface_area_of_spherical_octant(apply):
    octant = square(0.0, 0.0, 90.0)
    expected = math.pi / 2 * 6371.0088**2
    assert apply(
        boundaries.surface_km2, [[[octant]], [[octant[::-1]]], [[octant, octant]]]
    ) == pytest.approx([expected, expected, 0])


def test_time_functions_are_independent_of_session_time_zone(spark, check):
    # Daylight saving time began in America/New_York on this Sunday, skipping from 02:00 to 03:00.
    sunday = times.timestamp_literal(datetime(2024, 3, 10))
    week_start_cases = {
        "2024-03-10 00:00": date(2024, 3, 10),
        "2024-03-09 23:59:59.999999": date(2024, 3, 3),
    }
    elapsed_cases = {"2024-03-10 02:30:00.000001": Decimal("9000.000001")}
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        check(
            lambda timestamp: times.week_start(timestamp.cast("timestamp_ntz")),
            week_start_cases,
        )
        check(
            lambda timestamp: times.seconds_between(
                sunday, timestamp.cast("timestamp_ntz")
            ),
            elapsed_cases,
        )
