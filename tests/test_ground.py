"""Heat cells, patches, raster releases, station checks, gapless months and the forecast."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from urbanheat.operators import change, forecast, heat_cells, series, stations
from urbanheat.operators.components import connected_components

AREAS = "aid string, lon_min double, lon_max double, lat_min double, lat_max double"
READINGS = "granule string, dataset string, date date, row int, col int, kelvin float"
DAY = dt.date(2024, 1, 1)


def box(aid, rows, cols):
    """An area whose box holds the centres of these lattice rows and columns."""
    return (aid, cols[0] / 128 - 180, (cols[1] + 1) / 128 - 180, 90 - (rows[1] + 1) / 128, 90 - rows[0] / 128)


def flood(cells):
    """Patches by flood fill: first cell to size."""
    found, left = {}, set(cells)
    while left:
        start = min(left)
        todo, patch = [start], set()
        while todo:
            r, c = todo.pop()
            if (r, c) in left:
                left.remove((r, c))
                patch.add((r, c))
                todo += [(r + 1, c), (r - 1, c), (r, c + 1), (r, c - 1)]
        found[start] = len(patch)
    return found


def test_patches_match_a_flood_fill(spark):
    rng = random.Random(3)
    spiral = {(r, c) for r in range(0, 20, 2) for c in range(20)} | {(r, 19 * (r // 2 % 2)) for r in range(1, 19, 2)}
    scattered = {(r, c) for r in range(30, 60) for c in range(30) if rng.random() < 0.6}
    hot = spiral | scattered
    rows = [("g", "LST_Day_1km", DAY, 1000 + r, 2000 + c, 305.0) for r, c in hot]
    rows += rows[:50] + [("g", "LST_Day_1km", DAY, 1025, 2000, 290.0), ("g", "LST_Day_1km", DAY, 1026, 2000, None)]
    areas = spark.createDataFrame([box("a", (1000, 1070), (2000, 2040)), ("b", None, None, None, None)], AREAS)
    got = heat_cells.heat_patches(spark.createDataFrame(rows, READINGS), areas).collect()
    assert {(p.patch_row - 1000, p.patch_col - 2000): p.cells for p in got} == flood(hot)
    snake = next(p for p in got if p.patch_row == 1000)
    assert snake.cells == len(spiral) and snake.peak_temp_C == 31.85


def test_patch_centre_and_no_hot_cells(spark):
    areas = spark.createDataFrame([box("a", (100, 110), (200, 210))], AREAS)
    rows = [("g", "LST_Day_1km", DAY, 101, c, 304.0) for c in (201, 202, 203)]
    patch = heat_cells.heat_patches(spark.createDataFrame(rows, READINGS), areas).first()
    assert (patch.centre_lon, patch.centre_lat) == (202.5 / 128 - 180, 90 - 101.5 / 128)
    assert heat_cells.heat_patches(spark.createDataFrame([], READINGS), areas).count() == 0


def test_a_point_on_an_edge_belongs_to_the_cell_south_east_of_it(spark):
    row, col = heat_cells.lattice_cell(F.col("lon"), F.col("lat"))
    at = spark.createDataFrame([(1 / 128, 1 / 128), (-1e-17, -1e-17)], "lon double, lat double").select(row, col).collect()
    assert [tuple(p) for p in at] == [(11519, 23041), (11520, 23039)]


def test_components_keep_groups_apart(spark):
    links = [("x", 1, 2), ("x", 2, 3), ("y", 3, 9), ("y", 9, 9), ("y", None, 3), ("x", 1, 2)]
    found = connected_components(spark.createDataFrame(links, "g string, a long, b long"), ("g",)).collect()
    assert sorted(map(tuple, found)) == [("x", 2, 1), ("x", 3, 1), ("y", 9, 3)]


CELLS = "raster_id string, row int, col int, value float"


@pytest.fixture()
def tile(spark):
    """A tile of 2 x 4 cells at the origin of the projection, and an area around it."""
    grid = "raster_id string, width int, height int, x0 double, y0 double, dx double, dy double, nodata double"
    grids = spark.createDataFrame([("t", 4, 2, 0.0, 200.0, 100.0, 100.0, 65535.0)], grid)
    return grids, spark.createDataFrame([("a", -1.0, 1.0, -1.0, 1.0), ("b", None, None, None, None)], AREAS)


def test_changes_count_only_cells_known_in_both_releases(spark, tile):
    def release(values):
        rows = [("t", i // 4, i % 4, v) for i, v in enumerate(values) if v is not None]
        return spark.createDataFrame(rows + rows[:2], CELLS)

    nan = float("nan")
    earlier = release([0.0, 0.0, 600.0, 3000.0, nan, 5.0, 65535.0, 7.0])
    later = release([0.0, 400.0, 0.0, 3000.5, 9.0, None, 8.0, nan])
    got = {tuple(r) for r in change.built_up_transitions(earlier, later, *tile).collect()}
    assert got == {
        ("a", "Rural", "Rural", 1, 0.0),
        ("a", "Rural", "Suburban", 1, 0.0004),
        ("a", "Urban", "Rural", 1, -0.0006),
        ("a", "High Urban", "High Urban", 1, 0.0000005),
    }
    trend = {r.aid: r for r in change.coverage_trend(earlier, later, *tile).collect()}
    back = {r.aid: r for r in change.coverage_trend(later, earlier, *tile).collect()}
    assert trend["a"].newly_built == back["a"].cleared > 0 and trend["a"].change_points == -back["a"].change_points
    assert tuple(trend["b"]) == ("b", 0, None, None, 0, 0, None)


def test_station_check_by_hand(spark):
    lst = [("a", "LST_Day_1km", dt.date(2023, 12, 27), 30.0), ("a", "LST_Day_1km", dt.date(2023, 1, 1), 20.0)]
    air = [
        ("s1", "a", dt.date(2023, 12, 31), 28.0, 9.0),
        ("s1", "a", dt.date(2023, 12, 31), 28.0, 9.0),
        ("s2", "a", dt.date(2023, 12, 27), 26.0, None),
        ("s1", "a", dt.date(2024, 1, 1), 50.0, 9.0),  # the next year
        ("s1", "a", dt.date(2023, 1, 8), 21.0, 9.0),
        ("s2", "a", dt.date(2023, 1, 8), -99.9, float("nan")),
        ("s1", "a", dt.date(2023, 1, 9), 60.0, 9.0),  # a day too late
    ]
    clean = spark.createDataFrame(lst, "aid string, band string, date date, lst_celsius double")
    readings = spark.createDataFrame(air, "station_id string, aid string, day date, air_max double, air_min double")
    row = stations.station_validation(clean, readings).collect()
    assert [tuple(r)[:4] for r in row] == [("a", "LST_Day_1km", 2, 1.0)]
    assert row[0].rmse_C == pytest.approx(5**0.5) and row[0].r == pytest.approx(1.0)


LST = "aid string, year int, month int, avg_lst_day double, avg_lst_night double, day_records long"
NDVI = "aid string, year int, month int, avg_ndvi double"


def test_gaps_lie_on_the_line_between_known_months(spark):
    lst = spark.createDataFrame(
        [("a", 2020, 11, 10.0, None, 1), ("a", 2021, 2, 16.0, 5.0, 1), ("a", 2021, 4, None, 7.0, 0), ("b", 2020, 1, None, 1.0, 0)], LST
    )
    ndvi = spark.createDataFrame([("a", 2020, 10, 0.1), ("a", 2021, 3, 0.6)], NDVI)
    got = [tuple(r) for r in series.gap_filled(lst, ndvi).orderBy("year", "month").collect()]
    assert [r[:4] for r in got] == [("a", 2020, 11, 10.0), ("a", 2020, 12, 12.0), ("a", 2021, 1, 14.0), ("a", 2021, 2, 16.0)]
    assert [r[4] for r in got] == [None, None, None, 5.0]
    assert [r[5] for r in got] == pytest.approx([0.2, 0.3, 0.4, 0.5])
    assert [r[6:9] for r in got] == [(False, False, True), (True, False, True), (True, False, True), (False, False, True)]


def test_decomposition_finds_a_planted_trend_and_season(spark):
    season = [5, 3, 1, 0, -1, -3, -5, -3, -1, 0, 1, 3]
    rows = [("a", 2018 + k // 12, k % 12 + 1, 20 + 0.1 * k + season[k % 12]) for k in range(48)]
    rows += [("short", 2018 + k // 12, k % 12 + 1, 20.0) for k in range(23)]
    parts = series.decomposition(spark.createDataFrame(rows, "aid string, year int, month int, day_temp_C double"))
    got = parts.orderBy("aid", "year", "month").collect()
    long, short = got[:48], got[48:]
    assert [r.seasonal_C for r in long[:12]] == pytest.approx(season)
    assert all(r.trend_C is None for r in long[:6] + long[-6:])
    assert all(abs(r.remainder_C) < 1e-9 and r.trend_C == pytest.approx(20 + 0.1 * k) for k, r in enumerate(long) if 6 <= k < 42)
    assert len(short) == 23 and all(r.seasonal_C is None for r in short)


MONTHLY = "aid string, year int, month int, avg_lst_day double"


def test_forecast_ignores_the_forecast_year_and_later(spark):
    rng = random.Random(5)
    rows = [
        (f"a{a}", y, m, 20.0 + a + abs(m - 6) + 0.3 * (y - 2018) + rng.gauss(0, 1))
        for a in range(8)
        for y in range(2018, 2026)
        for m in range(1, 13)
    ]
    new = [("new", 2024, 5, 21.0)]
    changed = [r if r[1] < 2024 else (*r[:3], -50.0) for r in rows]
    first, second = (
        {(r.aid, r.month): r for r in forecast.day_temp_forecast(spark.createDataFrame(x + new, MONTHLY), 2024).collect()}
        for x in (rows, changed)
    )
    assert {k: r.predicted for k, r in first.items()} == pytest.approx({k: r.predicted for k, r in second.items()})
    assert len(first) == 97 and first["new", 5].baseline is None and 15 < first["new", 5].predicted < 35
    errors = forecast.mean_errors(forecast.day_temp_forecast(spark.createDataFrame(rows, MONTHLY), 2024)).first()
    assert errors.rows == 96 and errors.forecast_error < errors.baseline_error


def test_forecast_with_little_or_no_history(spark):
    one_year = spark.createDataFrame([("a", 2023, 1, 9.0), ("a", 2024, 1, 8.0), ("b", 2024, 7, 30.0)], MONTHLY)
    got = {r.aid: r.predicted for r in forecast.day_temp_forecast(one_year, 2024).collect()}
    assert got == {"a": 9.0, "b": 9.0}
    none = forecast.day_temp_forecast(spark.createDataFrame([("a", 2024, 1, 8.0)], MONTHLY), 2024).collect()
    assert [r.predicted for r in none] == [None]
