"""Test the column functions on boundary values and missing values."""

import math
import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from glidepath.functions import aviation, geo, numbers, utc
from glidepath.functions.text import WHITE_SPACE, trim_white_space
from glidepath.settings import MONITORED_BOX, Box, Settings
from tests.builders import NAN, evaluate_expression, make_df


@pytest.fixture
def check(spark):
    """Provide a helper that asserts a column function maps each input to its expected value."""

    def assert_outputs(column_fn, schema: str, expected: dict) -> None:
        input_columns = [F.col(field.split()[0]) for field in schema.split(", ")]
        assert (
            dict(
                zip(
                    expected,
                    evaluate_expression(
                        spark, column_fn(*input_columns), schema, expected
                    ),
                )
            )
            == expected
        )

    return assert_outputs


def test_altitude_bands(check):
    expected = {
        (True, 9000.0): "ground",
        (True, None): "ground",
        (False, None): "unknown",
        (None, None): "unknown",
        (False, -50.0): "approach_departure",
        (False, 299.9): "approach_departure",
        (False, 300.0): "low_altitude",
        (None, 2999.9): "low_altitude",
        (False, 3000.0): "mid_altitude",
        (False, 7499.9): "mid_altitude",
        (False, 7500.0): "cruise",
    }
    check(aviation.altitude_band, "on_ground boolean, metres double", expected)


def test_peak_period_bounds_are_inclusive(check):
    periods = (
        ["off_peak"] * 4
        + ["morning_peak"] * 7
        + ["off_peak"] * 3
        + ["evening_peak"] * 9
        + ["off_peak"]
    )
    check(aviation.traffic_period, "hour bigint", dict(enumerate(periods)))
    check(
        aviation.is_peak_hour,
        "hour bigint",
        {hour: name != "off_peak" for hour, name in enumerate(periods)},
    )


def test_hold_classes(check):
    expected = {
        0: "brief_hold",
        4: "brief_hold",
        5: "standard_hold",
        19: "standard_hold",
        20: "extended_hold",
        59: "extended_hold",
        60: "significant_delay_proxy",
    }
    check(aviation.hold_class, "minutes bigint", expected)


def test_vertical_trend(check):
    expected = {
        2.0: "level",
        2.01: "climbing",
        -2.0: "level",
        -2.01: "descending",
        None: "level",
    }
    check(aviation.vertical_trend, "rate double", expected)


def test_unit_conversions(check):
    check(
        aviation.feet,
        "metres double",
        {1000.0: 3281.0, 12500.0: 41011.0, -12500.0: -41011.0, None: None},
    )
    check(
        aviation.knots,
        "speed double",
        {100.0: 194.4, 312.5: 607.5, -312.5: -607.5, None: None},
    )


@pytest.mark.parametrize("digits", [0, 1, 2, 3])
def test_rounding_matches_decimal_round_half_up(check, digits):
    rng = random.Random(digits)
    decimals = [
        Decimal(rng.randint(-(10**7), 10**7)).scaleb(-digits - 1) for _ in range(2000)
    ]
    step = Decimal(1).scaleb(-digits)
    expected = {
        float(number): float(number.quantize(step, ROUND_HALF_UP))
        for number in decimals
    }
    check(
        lambda value: numbers.round_half_away(value, digits), "value double", expected
    )


def test_rounding_does_not_return_negative_zero(spark):
    [rounded] = evaluate_expression(
        spark, numbers.round_half_away(F.col("value")), "value double", [-0.2]
    )
    assert math.copysign(1, rounded) == 1


@pytest.mark.parametrize("tasks", [1, 7])
def test_mean_rounds_half_up_regardless_of_partitioning(spark, tasks):
    readings_df = make_df(
        spark, [(0.1,), (0.2,), (None,)] * 500, "value double"
    ).repartition(tasks)
    assert readings_df.agg(numbers.rounded_mean("value", 1)).first()[0] == 0.2


def test_percent_is_null_for_zero_denominator(check):
    check(
        lambda *columns: numbers.percent(*columns, 1),
        "part bigint, whole bigint",
        {(1, 16): 6.3, (0, 0): None},
    )


def test_trim_removes_only_leading_and_trailing_whitespace(check):
    expected = {f"{space} A{space}B {space}": f"A{space}B" for space in WHITE_SPACE}
    expected |= {
        "": "",
        " \t ": "",
        None: None,
        "Éire ": "Éire",
        "~x~": "~x~",
        "\u200bA\x1f": "\u200bA\x1f",
    }
    check(trim_white_space, "text string", expected)


def test_distances(check):
    expected = {
        (0.0, 0.0, 0.0, 0.0): 0.0,
        (0.0, 10.0, 1.0, 10.0): 111.195,
        (0.0, 179.5, 0.0, -179.5): 111.195,
        (10.0, 20.0, -10.0, -160.0): 20015.118,
        (None, 0.0, 0.0, 0.0): None,
        (0.0, 0.0, NAN, 0.0): None,
    }
    check(
        geo.distance_km, "lat1 double, lon1 double, lat2 double, lon2 double", expected
    )


def test_turn_degrees_returns_shortest_signed_angle(check):
    check(
        geo.turn_degrees,
        "before bigint, after bigint",
        {(350, 10): 20, (10, 350): -20, (0, 180): -180},
    )


def test_bounding_box_edges_are_inclusive(check):
    expected = {
        (-2.5, 35.5): True,
        (1.5, 38.5): True,
        (1.5001, 37.0): False,
        (NAN, 37.0): False,
        (None, 37.0): None,
    }
    check(
        lambda *_: geo.in_bounding_box(MONITORED_BOX),
        "latitude double, longitude double",
        expected,
    )


def test_empty_bounding_box_is_rejected():
    with pytest.raises(ValueError, match="empty"):
        Box(south=1, north=0, west=0, east=1)


def test_settings_load_from_toml(tmp_path):
    path = tmp_path / "airport.toml"
    path.write_text('radius_km = 80\nholding_bands = ["mid_altitude"]\n')
    assert Settings.from_toml(path) == Settings(
        radius_km=80, holding_bands=("mid_altitude",)
    )


def test_parse_iso_accepts_only_valid_timestamps_with_time_zone(check):
    expected = {
        "2025-03-01T07:08:09Z": datetime(2025, 3, 1, 7, 8, 9),
        "2025-03-01T07:08:09.000060+00:00": datetime(2025, 3, 1, 7, 8, 9, 60),
        "2025-03-01T01:00:00.5+03:00": datetime(2025, 2, 28, 22, 0, 0, 500_000),
        "2025-03-01T23:00:00.123456789-01:30": datetime(2025, 3, 2, 0, 30, 0, 123_456),
        "0001-01-01T00:00:00Z": datetime(1, 1, 1),
        "9999-12-31T23:59:59Z": datetime(9999, 12, 31, 23, 59, 59),
    }
    invalid_inputs = [
        None,
        "",
        "now",
        "2025-03-01",
        "2025-03-01T07:08:09",
        "2025-03-01 07:08:09Z",
        "2025-03-01T07:08:09Z\n",
        "2025-02-30T07:08:09Z",
        "2025-03-01T24:00:00Z",
        "2025-03-01T07:08:60Z",
        "0000-01-01T00:00:00Z",
        "9999-12-31T23:59:59-03:00",
    ]
    check(utc.parse_iso, "text string", expected | dict.fromkeys(invalid_inputs))


def test_format_iso_writes_six_fractional_digits_or_none(check):
    expected = {
        datetime(2025, 1, 2, 3, 4, 5, 60): "2025-01-02T03:04:05.000060+00:00",
        datetime(2025, 1, 2, 23, 59, 0, 500_000): "2025-01-02T23:59:00.500000+00:00",
        datetime(2025, 1, 2): "2025-01-02T00:00:00+00:00",
        datetime(1969, 12, 31, 23, 59, 59, 1): "1969-12-31T23:59:59.000001+00:00",
        None: None,
    }
    check(utc.format_iso, "moment timestamp", expected)


def test_date_functions_use_utc_regardless_of_session_time_zone(check):
    saturday_night = datetime(2025, 3, 1, 23, 59, 59, 999_999)
    sunday = datetime(2025, 3, 2)
    check(
        utc.date_of,
        "moment timestamp",
        {saturday_night: date(2025, 3, 1), sunday: date(2025, 3, 2)},
    )
    check(utc.hour_of, "moment timestamp", {saturday_night: 23, sunday: 0})
    check(utc.weekday_of, "moment timestamp", {saturday_night: 7, sunday: 1})
    expected_hours = {saturday_night: datetime(2025, 3, 1, 23), sunday: sunday}
    check(
        lambda timestamp: utc.floor_to(timestamp, utc.HOUR),
        "moment timestamp",
        expected_hours,
    )


def test_out_of_range_epoch_seconds_become_null(check):
    check(
        utc.from_epoch,
        "seconds bigint",
        {-1: datetime(1969, 12, 31, 23, 59, 59), 2**62: None, None: None},
    )
