"""Column functions on small hand-built rows, boundary values included."""

import math

import pytest
from pyspark.sql import functions as F

from urbanheat.functions import classify, dates, mollweide, numeric, text


def _one(spark, expr, rows, schema):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr).collect()]


def test_zone_bins_are_left_closed_and_null_is_dense(spark):
    got = _one(spark, classify.classify_zone(F.col("v")), [(0.1999,), (0.2,), (0.4,), (0.6,), (None,)], "v double")
    assert got == ["High Urban", "Urban-Suburban", "Vegetated", "Dense Vegetation", "Dense Vegetation"]


def test_zone_missing_label_can_be_null(spark):
    got = _one(spark, classify.classify_zone(F.col("v"), missing=None), [(0.7,), (None,)], "v double")
    assert got == ["Dense Vegetation", None]


def test_built_up_bins_are_right_closed(spark):
    vals = [(-1.0,), (-0.5,), (0.0,), (0.01,), (500.0,), (500.01,), (2500.0,), (2500.01,), (float("nan"),)]
    got = _one(spark, classify.classify_built_up(F.col("v")), vals, "v double")
    assert got == [None, "Rural", "Rural", "Suburban", "Suburban", "Urban", "Urban", "High Urban", None]


def test_urban_flag_treats_nan_as_not_built(spark):
    got = _one(spark, classify.flag_urban(F.col("v")), [(0.0,), (0.01,), (float("nan"),), (None,)], "v double")
    assert got == [0, 1, 0, 0]


def test_seasons(spark):
    got = _one(spark, classify.classify_season(F.col("m")), [(m,) for m in (12, 1, 3, 6, 9, 11)], "m int")
    assert got == [
        "Dry Season (Dec-Feb)",
        "Dry Season (Dec-Feb)",
        "Early Rains (Mar-May)",
        "Peak Rains (Jun-Aug)",
        "Late Rains (Sep-Nov)",
        "Late Rains (Sep-Nov)",
    ]


def test_measure_parsing_accepts_only_finite_decimals(spark):
    # Junk values made up for the test, in the forms the exports carry.
    rows = [(" 301.00  ",), ("1e3",), ("NaN",), ("Infinity",), ("n/a",), ("--",), ("",), (None,), ("1.5d",), ("3.5e39",)]
    got = _one(spark, numeric.parse_float32(F.col("s")), rows, "s string")
    assert got[:2] == [301.0, 1000.0]
    assert got[2:] == [None] * 8


def test_iso_dates_must_be_real_days(spark):
    rows = [("2020-02-29",), ("2021-02-30",), ("2020-13-01",), ("0000-00-00",), ("2021-1-5",), (" 2020-01-01",), ("N/A",), (None,)]
    got = _one(spark, numeric.parse_iso_date(F.col("s")), rows, "s string")
    assert str(got[0]) == "2020-02-29"
    assert got[1:] == [None] * 7


def test_kelvin_conversion_goes_through_float32(spark):
    from urbanheat.operators.ingest import kelvin_to_celsius

    got = _one(spark, kelvin_to_celsius(F.col("s")), [("300.15",), ("273.15",)], "s string")
    assert got == [27.0, 0.0]


def test_exact_mean_of_two_decimal_values(spark):
    vals = [27.87, 29.2, 30.12, 31.18, 29.21, 26.29, 25.3, 26.86, 26.51, 28.25, 27.61, 26.99]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    assert df.agg(numeric.mean_of_decimals(F.col("v"), 2)).first()[0] == 27.95


def test_mean_of_no_values_is_null(spark):
    df = spark.createDataFrame([(None,)], "v double")
    assert df.agg(numeric.mean_of_decimals(F.col("v"), 2)).first()[0] is None


def test_float32_mean_matches_single_precision_rounding(spark):
    df = spark.createDataFrame([(0.9614,), (0.9479,)], "v float")
    assert df.agg(numeric.mean_rounded(F.col("v"), 4)).first()[0] == 0.9546


def test_half_even_rounding_of_the_scaled_value(spark):
    # 2.675 * 100 is exactly 267.5 in binary, so it rounds to even 268.
    got = _one(spark, numeric.round_half_even(F.col("v"), 2), [(0.125,), (2.675,), (1.005,), (0.135,)], "v double")
    assert got == [0.12, 2.68, 1.0, 0.14]


def test_labels(spark):
    df = spark.createDataFrame([(2020, 4)], "y int, m int")
    r = df.select(
        dates.period_key(F.col("y"), F.col("m")),
        dates.short_label(F.col("y"), F.col("m")),
        dates.long_label(F.col("y"), F.col("m")),
    ).first()
    assert tuple(r) == ("2020-04", "Apr 2020", "April 2020")


def test_format_measure(spark):
    rows = [(27.95, -1.05, 56.97, 60500)]
    df = spark.createDataFrame(rows, "t double, u double, p double, n long")
    r = df.select(
        text.format_measure(F.col("t"), 1, "°C"),
        text.format_measure(F.col("u"), 2, "°C"),
        text.format_measure(F.col("p"), 2, "%"),
        text.format_measure(F.col("n"), 0),
    ).first()
    assert tuple(r) == ("27.9°C", "-1.05°C", "56.97%", "60,500")


def test_forward_projection_point(spark):
    df = spark.createDataFrame([(7.0, 4.825)], "lon double, lat double")
    t = mollweide.forward_theta(F.col("lat"))
    r = df.select(mollweide.forward_x(F.col("lon"), t), mollweide.forward_y(t)).first()
    assert r[0] == pytest.approx(700024.50, abs=0.01)
    assert r[1] == pytest.approx(596316.25, abs=0.01)


def test_projection_round_trip(spark):
    pts = [(lon, lat) for lon in (-170.0, -7.5, 0.0, 81.3) for lat in (-80.0, -2.2, 0.0, 4.825, 60.0, 89.9)]
    df = spark.createDataFrame(pts, "lon double, lat double")
    t = mollweide.forward_theta(F.col("lat"))
    fwd = df.select("lon", "lat", mollweide.forward_x(F.col("lon"), t).alias("x"), mollweide.forward_y(t).alias("y"))
    th = mollweide.inverse_theta(F.col("y"))
    back = fwd.select("lon", "lat", mollweide.inverse_lon(F.col("x"), th).alias("lon2"), mollweide.inverse_lat(th).alias("lat2"))
    for r in back.collect():
        assert math.isclose(r.lat, r.lat2, abs_tol=1e-9)
        assert math.isclose(r.lon, r.lon2, abs_tol=1e-6)


def test_projection_poles(spark):
    df = spark.createDataFrame([(90.0,), (-90.0,)], "lat double")
    got = [r[0] for r in df.select(mollweide.forward_theta(F.col("lat"))).collect()]
    assert got == pytest.approx([math.pi / 2, -math.pi / 2])
