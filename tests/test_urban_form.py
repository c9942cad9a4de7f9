"""Density, map pyramid, pruning by area, hot spots, raster statistics, level breaks and restatements."""

import itertools
import math
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.test_ground import AREAS, DAY, READINGS, box
from urbanheat.operators import heat_cells, hot_spots, raster, restatements, series, urban_form
from urbanheat.sources.results import write_stats_csv
from urbanheat.sources.tables import CELLS_SCHEMA, GRIDS_SCHEMA, read_stats_csv


def grid(name, width, height, x0, y0, nodata=None, size=100.0):
    return (name, "ESRI:54009", width, height, x0, y0, size, size, nodata)


@pytest.fixture(scope="module")
def town():
    """Two tiles side by side and a coarser one across their edge, with gaps, over a block edge."""
    rng = random.Random(8)
    grids = [grid("a", 12, 25, 25_000.0, 1_000.0, 65535.0), grid("b", 14, 25, 26_200.0, 1_000.0), grid("c", 5, 4, 25_830.0, 420.0, size=250.0)]
    cells = []
    for name, _, width, height, *_ in grids:
        for row, col in itertools.product(range(height), range(width)):
            if rng.random() < 0.9:
                cells.append((name, row, col, rng.choice([0.0, 2500.0, 10000.0, float("nan"), 65535.0 if name == "a" else 7.5])))
    return grids, cells


def frames(spark, town):
    grids, cells = town
    return spark.createDataFrame(cells + cells[:40], CELLS_SCHEMA), spark.createDataFrame(grids, GRIDS_SCHEMA)


@pytest.mark.parametrize("reach", [0.0, 550.0, 1200.0])
def test_density_matches_brute_force(spark, town, reach):
    tiles = {g[0]: g for g in town[0]}
    known = []
    for name, row, col, value in town[1]:
        _, _, _, _, x0, y0, dx, dy, nodata = tiles[name]
        if not math.isnan(value) and value != nodata:
            known.append((name, row, col, x0 + (col + 0.5) * dx, y0 - (row + 0.5) * dy, value, dx * dy))
    want = {}
    for name, row, col, x, y, *_ in known:
        near = [(v, g) for *_, a, b, v, g in known if abs(a - x) <= reach and abs(b - y) <= reach]
        want[name, row, col] = (len(near), sum(v for v, _ in near) / sum(g for _, g in near))
    got = urban_form.built_density(*frames(spark, town), reach).collect()
    assert len(got) == len(want)
    for r in got:
        cells, share = want[r.raster_id, r.row, r.col]
        assert r.cells == cells and r.built_share == pytest.approx(share, abs=1e-12)


def test_density_of_no_cells(spark, town):
    cells, grids = frames(spark, town)
    assert urban_form.built_density(cells.where("false"), grids).count() == 0


def test_every_zoom_sums_to_the_one_below(spark, town):
    got = {(r.zoom, r.tile_x, r.tile_y): r for r in urban_form.built_up_pyramid(*frames(spark, town)).collect()}
    assert {z for z, _, _ in got} == set(range(17))
    for (zoom, x, y), square in got.items():
        if zoom < 16:
            parts = [got[k] for k in itertools.product([zoom + 1], (2 * x, 2 * x + 1), (2 * y, 2 * y + 1)) if k in got]
            assert square.cells == sum(p.cells for p in parts)
            assert square.built_km2 == pytest.approx(sum(p.built_km2 for p in parts))


def test_ground_without_areas_is_dropped_before_the_shuffle(spark):
    areas = spark.createDataFrame([box("a", (100, 130), (200, 300)), ("b", None, None, None, None)], AREAS)
    everywhere = spark.range(0, 1000, 10).select(F.col("id").cast("int").alias("row")).join(
        spark.range(0, 1000, 10).select(F.col("id").cast("int").alias("col"))
    )
    kept = {(r.row // 64, r.col // 64) for r in heat_cells.near_areas(everywhere, areas).collect()}
    assert kept == {(r, c) for r in (1, 2) for c in (3, 4)}
    readings = spark.createDataFrame([("g", "LST_Day_1km", DAY, 101, 201, 300.0)], READINGS)
    plan = heat_cells.area_temperatures(readings, areas)._jdf.queryExecution().optimizedPlan().toString()
    lines = plan.splitlines()
    shuffle = next(i for i, line in enumerate(lines) if "RepartitionByExpression [row" in line)
    assert any("LeftSemi" in line for line in lines[shuffle:])


def test_heat_map_by_hand(spark):
    """One built cell under one of two heat cells; a night reading under the other; one cell outside."""
    lon, lat = 10.0, 0.0
    row, col = 90 * 128, (180 + 10) * 128
    x = 6378137.0 * 2 * math.sqrt(2) / math.pi * math.radians(lon + 0.001)
    grids = spark.createDataFrame([grid("t", 1, 1, x, lat - 50.0)], GRIDS_SCHEMA)
    cells = spark.createDataFrame([("t", 0, 0, 2500.0)] * 2, CELLS_SCHEMA)
    day, night = "LST_Day_1km", "LST_Night_1km"
    rows = [("g", day, DAY, row, col, 300.15), ("h", day, DAY, row, col, 302.15), ("g", day, DAY, row, col + 1, 295.15)]
    rows += [("g", night, DAY, row, col + 1, 290.15), ("g", night, DAY, row, col, None), ("g", day, DAY, row, col + 9, 310.15)]
    areas = spark.createDataFrame([box("a", (row, row), (col, col + 1))], AREAS)
    readings = spark.createDataFrame(rows, READINGS)
    got = {r.col - col: r for r in heat_cells.heat_map(readings, cells, grids, areas).collect()}
    assert set(got) == {0, 1}
    assert (got[0].day_temp_C, got[0].night_temp_C, got[0].day_anomaly_C, got[0].built_share) == (28.0, None, 3.0, 0.25)
    assert (got[1].day_temp_C, got[1].night_temp_C, got[1].day_anomaly_C, got[1].built_share) == (22.0, 17.0, -3.0, None)
    sharp = heat_cells.sharpened_day_temp(readings, cells, grids, areas).collect()
    assert [(r.raster_id, r.heat_col - col, r.sharp_temp_C) for r in sharp] == [("t", 0, 28.0)]


def test_hot_spots_match_a_plain_version(spark):
    rng = random.Random(5)
    temps = {}
    for area, (r0, hot) in {"noise": (100, False), "town": (400, True)}.items():
        for r, c in itertools.product(range(25), range(25)):
            if rng.random() < 0.9:
                temps[area, r0 + r, 500 + c] = 20 + rng.gauss(0, 1) + (6 if hot and 8 <= r < 12 and 8 <= c < 12 else 0)
    rows = [("g", "LST_Day_1km", DAY, r, c, t + 273.15) for (_, r, c), t in temps.items()]
    rows += [("g", "LST_Day_1km", DAY, 800, 500 + c, 300.0) for c in range(3)]
    boxes = [box("noise", (100, 124), (500, 524)), box("town", (400, 424), (500, 524)), box("even", (800, 800), (500, 502))]
    got = hot_spots.heat_significance(spark.createDataFrame(rows, READINGS), spark.createDataFrame(boxes, AREAS)).collect()
    even = [r for r in got if r.aid == "even"]
    assert len(even) == 3 and all((r.z, r.p_value, r.is_hot) == (None, None, False) for r in even)
    temps = {k: round(float(np.float32(t + 273.15)) - 273.15, 2) for k, t in temps.items()}
    p = {}
    for area in ("noise", "town"):
        own = {(r, c): t for (a, r, c), t in temps.items() if a == area}
        n, mean, s = len(own), statistics.fmean(own.values()), statistics.pstdev(own.values())
        for r, c in own:
            near = [own[q] for q in itertools.product((r - 1, r, r + 1), (c - 1, c, c + 1)) if q in own]
            w = len(near)
            z = (sum(near) - w * mean) / (s * math.sqrt(w * (n - w) / (n - 1)))
            p[area, r, c] = math.erfc(z / math.sqrt(2)) / 2
    ranked = sorted(p.values())
    limit = max(v for k, v in enumerate(ranked, 1) if v <= 0.05 * k / len(ranked))
    found = {(r.aid, r.row, r.col): r for r in got if r.aid != "even"}
    assert set(found) == set(p)
    for key, r in found.items():
        assert r.p_value == pytest.approx(p[key], rel=1e-6) and r.is_hot == (p[key] <= limit)
    assert all(found["town", 400 + r, 500 + c].is_hot for r in (9, 10) for c in (9, 10) if ("town", 400 + r, 500 + c) in found)


def test_no_hot_spots_without_readings(spark):
    areas = spark.createDataFrame([box("a", (100, 110), (200, 210))], AREAS)
    assert hot_spots.heat_significance(spark.createDataFrame([], READINGS), areas).count() == 0


def test_raster_statistics_can_be_read_as_a_download(spark, scratch):
    kelvins = [280.0, 290.0, 291.0, 292.0, 293.0]
    rows = [("g", "LST_Day_1km", DAY, 101, 201 + i, k) for i, k in enumerate(kelvins)]
    rows += rows[:2] + [("g", "LST_Day_1km", DAY, 102, 201, None), ("g", "LST_Day_1km", DAY, 400, 201, 250.0)]
    areas = spark.createDataFrame([box("a", (100, 110), (200, 210))], AREAS)
    stats = heat_cells.raster_statistics(spark.createDataFrame(rows, READINGS), areas)
    (r,) = stats.collect()
    assert (r.aid, r["count"], r.minimum, r.maximum, r.mean, r.median) == ("a", 5, 280.0, 293.0, 289.2, 291.0)
    assert (r.lower_quartile, r.upper_quartile, r.lower_1_5_iqr, r.upper_1_5_iqr) == (290.0, 292.0, 290.0, 293.0)
    write_stats_csv(stats, f"{scratch}/csv")
    (back,) = read_stats_csv(spark, f"{scratch}/csv").collect()
    assert (back.aid, back.dataset, back.date, back.range) == ("a", "LST_Day_1km", "2024-01-01", "(280.0,293.0)")
    assert float(back.mean) == r.mean and float(back.lower_quartile) == r.lower_quartile


def every_division(n, least):
    for k in range(n // least):
        for cuts in itertools.combinations(range(least, n), k):
            edges = [0, *cuts, n]
            if all(b - a >= least for a, b in itertools.pairwise(edges)):
                yield edges


def test_breaks_match_every_division():
    rng = np.random.default_rng(4)
    for trial in range(30):
        x = rng.normal(size=20) + np.repeat(rng.normal(scale=trial / 5, size=4), 5)
        penalty = 3 * math.log(20) * np.sum(np.diff(x) ** 2) / 38

        def cost(edges):
            return sum(np.sum((x[a:b] - x[a:b].mean()) ** 2) for a, b in itertools.pairwise(edges)) + penalty * (len(edges) - 2)

        assert series._segment_starts(x, 4) == min(every_division(20, 4), key=cost)[:-1]


def test_breaks_of_planted_and_constant_series(spark):
    rng = random.Random(2)
    rows = [("shift", 2018 + m // 12, m % 12 + 1, 20 + 5 * (m >= 30) + rng.gauss(0, 0.3), 0.0) for m in range(60)]
    rows += [("flat", 2018 + m // 12, m % 12 + 1, 20.0 + m % 12, float(m % 12)) for m in range(60)]
    rows += [("short", 2018, m, 20.0, None) for m in range(1, 6)]
    months = spark.createDataFrame(rows, "aid string, year int, month int, day_temp_C double, seasonal_C double")
    got = {(r.aid, r.segment): r for r in series.level_breaks(months).collect()}
    assert set(got) == {("shift", 1), ("shift", 2), ("flat", 1)}
    assert (got["shift", 2].first_month, got["shift", 2].months, got["shift", 1].shift_C) == ("2020-07", 30, None)
    assert got["shift", 2].shift_C == pytest.approx(5, abs=0.3)
    assert (got["flat", 1].first_month, got["flat", 1].last_month, got["flat", 1].level_C) == ("2018-01", "2022-12", 20.0)


def test_restated_months_by_hand(spark):
    schema = "aid string, year int, month int, avg_lst_day double, avg_lst_night double, avg_ndvi double, zone string"
    same, gone = ("a", 2023, 1, 20.0, None, 0.3, "z"), ("a", 2023, 2, 21.0, None, None, None)
    before = spark.createDataFrame([same, gone, ("a", 2023, 3, 22.0, None, None, None), ("a", 2024, 1, 1.0, None, None, None)], schema)
    after = spark.createDataFrame([same, ("a", 2023, 3, 22.0, 15.0, None, None), ("a", 2023, 4, 9.0, None, None, None)], schema)
    got = restatements.restatements(before, after, "2024-01-01 00:00:00").collect()
    assert {(r.month, r.status) for r in got} == {(2, "removed"), (3, "changed"), (4, "added")}
    changed = next(r for r in got if r.month == 3)
    assert (changed.published_night_C, changed.current_night_C) == (None, 15.0)


def test_more_readings_make_more_tasks(spark, monkeypatch):
    readings = spark.createDataFrame([("g", "LST_Day_1km", DAY, 101, col, 300.0) for col in range(200)], READINGS)
    areas = spark.createDataFrame([box("a", (100, 102), (0, 200))], AREAS)
    monkeypatch.setattr(heat_cells, "TASK_READINGS", 2)
    assert heat_cells.finite_readings(readings, areas).rdd.getNumPartitions() == 100


def test_more_hot_spot_cells_make_more_tasks(spark, monkeypatch):
    readings = spark.createDataFrame([("g", "LST_Day_1km", DAY, 101, col, 300.0 + col % 7) for col in range(200)], READINGS)
    areas = spark.createDataFrame([box("a", (101, 101), (0, 199))], AREAS)
    monkeypatch.setattr(heat_cells, "TASK_READINGS", 2)
    assert hot_spots.heat_significance(readings, areas).rdd.getNumPartitions() == 100


@pytest.mark.parametrize("find", [raster.source_pixels_in_areas, raster.target_pixels_in_areas])
def test_raster_cells_beside_areas_are_not_shuffled(spark, monkeypatch, find):
    """Two small areas at opposite corners of a tile: neither the ground between their rows nor that between their columns."""
    grids = spark.createDataFrame([grid("t", 400, 400, 5_000_000.0, 3_020_000.0)], GRIDS_SCHEMA)
    cells = spark.range(160_000).selectExpr("'t' raster_id", "int(id div 400) row", "int(id % 400) col", "float(1) value")
    corners = raster.pixel_centres(cells, grids).where("(row, col) IN ((20, 20), (379, 379))").collect()
    areas = spark.createDataFrame([(f"a{c.row}", c.lon - 0.05, c.lon + 0.05, c.lat - 0.05, c.lat + 0.05) for c in corners], AREAS)
    shuffled, distinct_cells = [], raster.distinct_cells

    def counted(some, *rest):
        shuffled.append(some.count())
        return distinct_cells(some, *rest)

    monkeypatch.setattr(raster, "distinct_cells", counted)
    pixels = find(cells, grids, areas).groupBy("aid").count().collect()
    assert len(pixels) == 2 and sum(p["count"] for p in pixels) > 4000
    assert shuffled[0] < 20_000


def test_areas_over_the_equator_and_the_prime_meridian_keep_all_their_pixels(spark):
    grids = spark.createDataFrame([grid("t", 100, 100, -500_000.0, 500_000.0, size=10_000.0)], GRIDS_SCHEMA)
    cells = spark.range(10_000).selectExpr("'t' raster_id", "int(id div 100) row", "int(id % 100) col", "float(id) value")
    boxes = [("w", -4.0, -1.0, -3.0, 4.0), ("e", 1.0, 4.0, -4.4, -0.5), ("both", -2.0, 3.5, -1.0, 1.0), ("all", -90.0, 90.0, -90.0, 90.0)]
    found = raster.source_pixels_in_areas(cells, grids, spark.createDataFrame(boxes, AREAS))
    got = {(p.aid, p.row, p.col) for p in found.collect()}
    centres = raster.pixel_centres(cells, grids).collect()
    assert got == {(a, c.row, c.col) for a, w, e, s, n in boxes for c in centres if w <= c.lon <= e and s <= c.lat <= n}


def test_cells_are_dealt_to_no_more_tasks_than_are_written_unsorted(spark):
    cells = spark.createDataFrame([("t", 0, col, 1.0) for col in (0, 0, 1)], CELLS_SCHEMA)
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 500)
    try:
        assert raster.distinct_cells(cells, cells, ("value",)).rdd.getNumPartitions() == 200
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)


def test_neighbouring_cells_are_shuffled_as_one_row_and_found_again(spark):
    there = [(row, col) for row in (0, 3) for col in range(100) if col % 7]
    cells = spark.createDataFrame([("t", row, col, float(col)) for row, col in there * 2], CELLS_SCHEMA)
    packed = raster.distinct_cells(cells, cells, ("value",), raster.TASK_CELLS, True)
    assert packed.count() == 14  # seven packs of sixteen columns in each of two rows
    rows = spark.createDataFrame([("t", 3, 15, 33), ("t", 0, 98, 200), ("t", 1, 0, 99)], "raster_id string, row int, a int, b int")
    found = raster.join_rows(rows, packed, F.col("a"), F.col("b")).collect()
    want = [(r, c, c) for r, c in there if (r == 3 and 15 <= c <= 33) or (r == 0 and c >= 98)]
    assert sorted((c.row, c.col, c.value) for c in found) == sorted(want)


def test_repeated_cells_of_two_releases_are_paired_once(spark):
    earlier = spark.createDataFrame([("t", 0, 0, 1.0)] * 3 + [("t", 0, 1, 2.0), ("t", 0, 2, 3.0)], CELLS_SCHEMA)
    later = spark.createDataFrame([("t", 0, 0, 5.0)] * 2 + [("t", 0, 2, 0.0), ("t", 0, 3, 7.0)], CELLS_SCHEMA)
    both = raster.paired_cells(earlier, later)
    got = sorted(tuple(r) for r in raster.distinct_cells(both, both, ("value", "later_value")).collect())
    assert got == [("t", 0, 0, 1.0, 5.0), ("t", 0, 2, 3.0, 0.0)]


def test_built_ground_far_from_areas_is_dropped(spark):
    grids = spark.createDataFrame([grid("t", 400, 400, 5_000_000.0, 3_020_000.0)], GRIDS_SCHEMA)
    cells = spark.range(160_000).selectExpr("'t' raster_id", "int(id div 400) row", "int(id % 400) col", "float(1) value")
    c = raster.pixel_centres(cells, grids).where("row = 200 AND col = 200").first()
    areas = spark.createDataFrame([("a", c.lon - 0.02, c.lon + 0.02, c.lat - 0.02, c.lat + 0.02)], AREAS)
    assert 0 < heat_cells.built_ground(cells, grids, areas, "raster_id", "raster_row").count() < 10_000
