"""Operators on small hand-built tables, checked against brute force or by hand."""

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from urbanheat.operators import composites, heat_index, ingest, kpis, monthly, pixels, quality, raster, statistics, summaries
from urbanheat.sources.tables import STATS_COLUMNS, STATS_SCHEMA


def _rec(aid="a1", dataset="LST_Day_1km", date="2020-01-05", mean="300.15", received=(2020, 2, 1), **kw):
    base = {c: "1.0" for c in STATS_COLUMNS if c != "received_at"}
    base.update(file_name=f"f_{aid}_{date}", dataset=dataset, aid=aid, date=date, mean=mean)
    base.update(kw)
    base["received_at"] = dt.datetime(*received)
    return tuple(base[c] for c in STATS_COLUMNS)


def _landing(spark, rows):
    return spark.createDataFrame(rows, STATS_SCHEMA)


# ---------------------------------------------------------------------------
# Current composites


def test_latest_delivery_wins_and_copies_count_once(spark):
    rows = [
        _rec(mean="300.0", received=(2020, 2, 1)),
        _rec(mean="301.0", received=(2021, 3, 1)),
        _rec(mean="301.0", received=(2021, 3, 1)),
    ]
    cur = composites.current_composites(_landing(spark, rows)).collect()
    assert [r["mean"] for r in cur] == ["301.0"]


def test_ambiguous_latest_delivery_drops_the_composite(spark):
    rows = [
        _rec(mean="300.0", received=(2020, 2, 1)),
        _rec(mean="301.0", received=(2021, 3, 1)),
        _rec(mean="302.0", received=(2021, 3, 1)),
        _rec(aid="a2", mean="299.0"),
    ]
    cur = composites.current_composites(_landing(spark, rows)).collect()
    assert [r["aid"] for r in cur] == ["a2"]


def test_current_composites_laws(spark):
    rows = [
        _rec(mean="300.0", received=(2020, 2, 1)),
        _rec(mean="301.0", received=(2021, 3, 1)),
        _rec(date="2020-01-13", mean=" 302.5 ", received=(2020, 2, 3)),
        _rec(date=None, mean="303.0"),
    ]
    once = sorted(map(tuple, composites.current_composites(_landing(spark, rows)).collect()))
    twice = sorted(map(tuple, composites.current_composites(_landing(spark, rows + rows)).collect()))
    older = rows + [_rec(mean="250.0", received=(2019, 1, 1))]
    with_older = sorted(map(tuple, composites.current_composites(_landing(spark, older)).collect()))
    assert once == twice == with_older
    assert len(once) == 3


def test_store_merge_is_idempotent_and_incremental(spark, scratch):
    first = [_rec(mean="300.0", received=(2020, 2, 1)), _rec(date="2020-02-05", mean="301.0")]
    second = [_rec(mean="305.0", received=(2022, 1, 1)), _rec(date="2020-03-05", mean="302.0")]
    store = composites.CompositeStore(spark, f"{scratch}/store")
    store.merge(_landing(spark, first))
    store.merge(_landing(spark, second))
    store.merge(_landing(spark, second))
    got = sorted((r["date"], r["mean"]) for r in store.current().collect())
    want = sorted(
        (r["date"], r["mean"]) for r in composites.current_composites(_landing(spark, first + second)).collect()
    )
    assert got == want == [("2020-01-05", "305.0"), ("2020-02-05", "301.0"), ("2020-03-05", "302.0")]


# ---------------------------------------------------------------------------
# Monthly table


def test_month_keeps_day_rows_only(spark):
    from urbanheat.operators import ingest

    rows = [
        _rec(date="2020-10-31", mean="300.15"),
        _rec(dataset="LST_Night_1km", date="2020-10-31", mean="290.15"),
        _rec(dataset="LST_Night_1km", date="2020-11-05", mean="290.15"),
        _rec(dataset="LST_Day_1km", date="2020-12-05", mean="301.15"),
        _rec(dataset="Other_band", date="2020-12-06", mean="350.0"),
    ]
    clean = ingest.clean_lst(composites.current_composites(_landing(spark, rows)))
    ndvi = spark.createDataFrame([], "aid string, year int, month int, avg_ndvi double, avg_ndvi_min double, avg_ndvi_max double")
    m = monthly.monthly_table(monthly.monthly_lst(clean), ndvi).orderBy("month").collect()
    assert [(r.month, r.avg_lst_day, r.avg_lst_night, r.zone) for r in m] == [
        (10, 27.0, 17.0, "Dense Vegetation"),
        (12, 28.0, None, "Dense Vegetation"),
    ]


def _monthly(spark, rows):
    schema = "aid string, year int, month int, avg_lst_day double, avg_lst_night double, avg_ndvi double, zone string"
    return spark.createDataFrame(rows, schema)


def test_uhi_index_groups_and_zero_mean(spark):
    m = _monthly(
        spark,
        [
            ("a", 2020, 1, 0.0, None, 0.1, "High Urban"),
            ("a", 2020, 2, 1.0, None, 0.7, "Dense Vegetation"),
            ("b", 2020, 1, 30.0, None, 0.5, "Vegetated"),
        ],
    )
    got = {r.aid: r for r in heat_index.uhi_index(m).collect()}
    assert got["a"].uhi_index == -1.0 and got["a"].urban_temp == 0.0
    assert got["b"].uhi_index is None and got["b"].urban_months == 0


def test_hotspot_ties_go_to_the_earlier_month(spark):
    m = _monthly(spark, [("a", 2021, 1, 30.0, None, None, "x"), ("a", 2020, 5, 30.0, None, None, "x"), ("a", 2020, 3, 31.0, None, None, "x")])
    got = [(r["rank"], r.year, r.month) for r in summaries.top_hotspots(m, k=2).orderBy("rank").collect()]
    assert got == [(1, 2020, 3), (2, 2020, 5)]


def test_extreme_months_with_ties_and_single_month(spark):
    m = _monthly(spark, [("a", 2021, 1, 30.0, 20.0, None, "x"), ("a", 2020, 5, 30.0, 21.0, None, "x"), ("b", 2020, 1, 25.0, None, 0.3, "y")])
    got = {(r.aid, r.kind): (r.year, r.month) for r in statistics.extreme_months(m).collect()}
    assert got == {("a", "hottest"): (2020, 5), ("a", "coolest"): (2020, 5), ("b", "hottest"): (2020, 1), ("b", "coolest"): (2020, 1)}


def test_calendar_always_has_twelve_months(spark):
    m = _monthly(spark, [("a", 2020, 4, 31.18, None, None, "x")])
    r = statistics.heat_calendar(m).first()
    assert r.apr == 31.18 and [r[c] for c in statistics.MONTH_COLUMNS].count(None) == 11


def test_regression_and_correlation_are_null_when_degenerate(spark):
    m = _monthly(spark, [("a", 2020, 1, 30.0, None, 0.3, "x"), ("a", 2020, 2, 31.0, None, 0.3, "x"), ("b", 2020, 1, 29.0, None, 0.5, "x")])
    reg = {r.aid: r for r in statistics.temp_ndvi_regression(m).collect()}
    cor = {r.aid: r for r in statistics.temp_ndvi_correlation(m).collect()}
    assert reg["a"].slope is None and reg["a"].n_pairs == 2
    assert reg["b"].slope is None and cor["b"].r is None and cor["a"].r is None


def test_regression_matches_brute_force(spark):
    pts = [(0.2, 30.1), (0.35, 29.0), (0.5, 27.4), (0.61, 26.0), (None, 31.0)]
    m = _monthly(spark, [("a", 2020, i + 1, y, None, x, "x") for i, (x, y) in enumerate(pts)])
    r = statistics.temp_ndvi_regression(m).first()
    c = statistics.temp_ndvi_correlation(m).first()
    xs, ys = zip(*[(x, y) for x, y in pts if x is not None])
    mx, my = sum(xs) / len(xs), sum(ys) / len(ys)
    sxy = sum((x - mx) * (y - my) for x, y in zip(xs, ys))
    sxx = sum((x - mx) ** 2 for x in xs)
    syy = sum((y - my) ** 2 for y in ys)
    assert r.slope == pytest.approx(sxy / sxx) and r.intercept == pytest.approx(my - sxy / sxx * mx)
    assert c.r == pytest.approx(sxy / (sxx * syy) ** 0.5) and c.n_pairs == 4


def test_endpoint_change(spark):
    y = spark.createDataFrame(
        [("a", 2019, 29.57, 21.7, 0.5635), ("a", 2024, 27.05, 22.63, 0.4174), ("a", 2022, 28.0, None, None)],
        "aid string, year int, avg_day_temp_C double, avg_night_temp_C double, avg_ndvi double",
    )
    got = {r.metric: r for r in statistics.endpoint_change(y).collect()}
    assert got["day_temp"].change == pytest.approx(-2.52)
    assert got["ndvi"].pct_change == pytest.approx(-25.93, abs=0.01)
    assert got["spread"].first_value == pytest.approx(7.87) and got["spread"].last_value == pytest.approx(4.42)


def test_global_rank_matches_brute_force(spark):
    import random

    rnd = random.Random(7)
    rows = [(f"a{i:04d}", float(rnd.randint(-50, 50)) / 10) for i in range(500)]
    df = spark.createDataFrame(rows, "aid string, v double").repartition(13)
    got = {r.aid: r["rank"] for r in heat_index.global_rank(df, [F.col("v").desc(), F.col("aid")]).collect()}
    want = {aid: i + 1 for i, (aid, _) in enumerate(sorted(rows, key=lambda t: (-t[1], t[0])))}
    assert got == want


# ---------------------------------------------------------------------------
# Rasters and pixels


def _tile(spark, width=40, height=30, x0=700000.0, y0=600000.0, nodata=65535.0):
    grids = spark.createDataFrame(
        [Row(raster_id="t1", crs="ESRI:54009", width=width, height=height, x0=x0, y0=y0, dx=100.0, dy=100.0, nodata=nodata)]
    )
    cells = []
    for r in range(height):
        for c in range(width):
            if (r * 7 + c) % 11 == 0:
                continue  # absent cell
            v = float("nan") if (r + c) % 17 == 0 else (nodata if (r * c) % 23 == 5 else float((r * 31 + c * 7) % 3000))
            cells.append(("t1", r, c, v))
    cells += cells[:50]  # a repeated strip
    cell_df = spark.createDataFrame(cells, "raster_id string, row int, col int, value float")
    return grids, cell_df


def test_source_pixels_match_brute_force(spark):
    grids, cells = _tile(spark)
    areas = spark.createDataFrame(
        [("a1", 7.005, 7.03, 4.83, 4.845), ("a2", None, None, None, None), ("a3", 6.99, 7.01, 4.84, 4.9), ("a4", 8.0, 8.1, 4.8, 4.9)],
        "aid string, lon_min double, lon_max double, lat_min double, lat_max double",
    ).withColumn("area_name", F.col("aid")).withColumn("registered_at", F.current_timestamp())
    got = sorted((r.aid, r.row, r.col) for r in pixels.source_pixels(cells, grids, areas).collect())
    centres = raster.pixel_centres(cells, grids).join(cells.dropDuplicates(["raster_id", "row", "col"]), ["raster_id", "row", "col"])
    want = []
    for a in areas.collect():
        if a.lon_min is None:
            continue
        for c in centres.collect():
            ok = c.value == c.value and c.value != 65535.0
            if ok and a.lon_min <= c.lon <= a.lon_max and a.lat_min <= c.lat <= a.lat_max:
                want.append((a.aid, c.row, c.col))
    assert got == sorted(want) and len(got) > 100


def test_reprojection_matches_brute_force(spark):
    import math

    grids, cells = _tile(spark, width=25, height=20)
    got = {(r.trow, r.tcol): r.value for r in raster.reproject_nearest(cells, grids).collect()}
    tg = raster.target_grid(grids).first()
    src = {(r.row, r.col): r.value for r in cells.collect()}
    R = 6378137.0
    want = {}
    for trow in range(tg.target_height):
        lat = tg.lat_max - (trow + 0.5) * tg.cell_deg
        phi = math.radians(lat)
        t = phi
        for _ in range(60):
            t -= (2 * t + math.sin(2 * t) - math.pi * math.sin(phi)) / (2 + 2 * math.cos(2 * t))
        y = math.sqrt(2) * R * math.sin(t)
        row = math.floor((600000.0 - y) / 100.0)
        for tcol in range(tg.target_width):
            lon = tg.lon_min + (tcol + 0.5) * tg.cell_deg
            x = 2 * math.sqrt(2) / math.pi * R * math.radians(lon) * math.cos(t)
            col = math.floor((x - 700000.0) / 100.0)
            if (row, col) in src:
                want[(trow, tcol)] = src[(row, col)]
    assert set(got) == set(want)
    assert all((got[k] == want[k]) or (got[k] != got[k] and want[k] != want[k]) for k in got)


def test_tile_summary_and_approximate_counts(spark):
    grids, cells = _tile(spark)
    s = raster.tile_summary(cells, grids).first()
    distinct = cells.dropDuplicates(["raster_id", "row", "col"]).collect()
    valid = [r for r in distinct if r.value == r.value and r.value != 65535.0]
    assert s.delivered_rows == cells.count() and s.distinct_cells == len(distinct)
    assert s.missing_cells == 40 * 30 - len(distinct)
    assert s.nodata_cells == len(distinct) - len(valid)
    assert s.built_cells == sum(1 for r in valid if r.value > 0)
    assert s.built_km2 == pytest.approx(sum(r.value for r in valid) / 1e6)
    a = raster.distinct_cells_approx(cells, grids).first()
    assert abs(a.approx_cells - s.distinct_cells) <= 0.05 * s.distinct_cells
    assert abs(a.approx_built_cells - s.built_cells) <= 0.05 * s.built_cells


def test_coverage_and_class_counts_without_pixels(spark):
    empty = spark.createDataFrame([], "aid string, urban_class string, is_urban int, built_up double")
    areas = spark.createDataFrame([("a1",)], "aid string")
    cov = pixels.urban_coverage(empty, areas).first()
    assert (cov.total_pixels, cov.urban_pixels, cov.urban_pct) == (0, 0, None)
    counts = sorted((r.urban_class, r.pixels) for r in pixels.class_counts(empty, areas).collect())
    assert counts == [("High Urban", 0), ("Rural", 0), ("Suburban", 0), ("Urban", 0)]


def test_class_share_and_coverage_spot_values(spark):
    rows = [("a", "High Urban", 18156), ("a", "Urban", 8756), ("a", "Suburban", 7556), ("a", "Rural", 26032)]
    s = spark.createDataFrame(rows, "aid string, urban_class string, pixel_count long")
    got = {r.urban_class: r.percentage for r in pixels.class_share(s).collect()}
    assert got["High Urban"] == 30.01
    px = spark.createDataFrame([("a", 1)] * 34468 + [("a", 0)] * 26032, "aid string, is_urban int")
    assert pixels.urban_coverage(px, spark.createDataFrame([("a",)], "aid string")).first().urban_pct == 56.97


def test_quantiles_are_within_rank_tolerance(spark):
    vals = [float(v % 97) for v in range(5000)]
    px = spark.createDataFrame([("a", v) for v in vals], "aid string, built_up double")
    r = pixels.built_up_quantiles_approx(px).first()
    ordered = sorted(vals)
    n = len(vals)
    for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.9, r.p90)):
        ranks = [i + 1 for i, v in enumerate(ordered) if v == got]
        target = -(-q * n // 1)
        assert any(abs(k - target) <= 0.01 * n for k in ranks)


def test_global_rank_of_nothing_is_empty(spark):
    df = spark.createDataFrame([], "aid string, v double")
    assert heat_index.global_rank(df, [F.col("v").desc(), F.col("aid")]).count() == 0


# ---------------------------------------------------------------------------
# Worked by hand


def test_every_landing_row_has_one_reason(spark):
    rows = [
        _rec(mean="300.0", received=(2020, 2, 1)),
        _rec(mean="301.0", received=(2020, 3, 1)),
        _rec(mean="301.0", received=(2020, 3, 1)),
        _rec(date="2020-01-13", mean="n/a"),
        _rec(date="2020-02-30"),
        _rec(dataset="LST_Quality"),
        _rec(aid="lost"),
    ]
    areas = spark.createDataFrame([("a1",), ("a2",)], "aid string")
    report = quality.ingest_quality(_landing(spark, rows), "lst", areas, ingest.LST_MEASURES, band_filter=True)
    assert {(r.aid, r.reason): r["rows"] for r in report.collect()} == {
        ("a1", "kept"): 1,
        ("a1", "superseded"): 1,
        ("a1", "repeat"): 1,
        ("a1", "invalid"): 2,
        ("a1", "other_band"): 1,
        ("lost", "unknown_area"): 1,
    }
    aside = ingest.quarantine_records(composites.current_composites(_landing(spark, rows)), ingest.LST_MEASURES, "lst")
    assert {(r.date, r["mean"], r.reason) for r in aside.collect()} == {
        ("2020-01-13", "n/a", "bad_measure"),
        ("2020-02-30", "300.15", "bad_date"),
    }


def test_area_status_by_hand(spark):
    box = "aid string, area_name string, lon_min double, lon_max double, lat_min double, lat_max double"
    areas = spark.createDataFrame([("a", "  Two   Words ", 0.0, 1.0, 0.0, 1.0), ("b", "B", None, None, None, None)], box)
    lst = spark.createDataFrame([("a", "LST_Day_1km"), ("a", "LST_Night_1km"), ("b", "LST_Day_1km")], "aid string, band string")
    ndvi = spark.createDataFrame([("b",), ("b",)], "aid string")
    px = spark.createDataFrame([("a",)] * 3, "aid string")
    got = sorted(map(tuple, quality.area_catalog_status(areas, lst, ndvi, px).collect()))
    assert got == [("a", "Two Words", 1, 1, 0, True, 3, True), ("b", "B", 1, 0, 2, False, 0, False)]


YEARLY = "aid string, year int, avg_day_temp_C double, avg_night_temp_C double, avg_ndvi double"


def test_yearly_trend_and_extreme_groups_by_hand(spark):
    yearly = spark.createDataFrame(
        [("a", 2019, 20.0, 9.0, 0.5), ("a", 2020, 21.0, 8.0, 0.3), ("a", 2021, 22.0, 8.0, 0.3), ("b", 2020, 5.0, None, None)], YEARLY
    )
    trend = {r.aid: r for r in statistics.day_temp_trend(yearly).collect()}
    assert trend["a"].slope_per_year == pytest.approx(1.0) and trend["a"].ndvi_slope_per_year == pytest.approx(-0.1)
    assert tuple(trend["b"]) == ("b", 1, None, None)
    seasonal = spark.createDataFrame([("a", "S1", 30.0), ("a", "S2", 30.0), ("a", "S3", 10.0)], "aid string, season string, avg_day_temp_C double")
    groups = {r.aid: tuple(r)[1:] for r in statistics.extreme_groups(seasonal, yearly).collect()}
    assert groups == {"a": ("S1", "S3", 2020, 2020), "b": (None, None, None, None)}


def test_cover_and_heat_across_areas_by_hand(spark):
    cover = spark.createDataFrame([("a", 10.0), ("b", 20.0), ("c", 30.0), ("d", None)], "aid string, urban_pct double")
    heat = spark.createDataFrame([("a", 21.0), ("b", 22.0), ("c", 23.0), ("d", 99.0), ("e", 99.0)], "aid string, mean_day_temp double")
    row = statistics.coverage_vs_heat(cover, heat).first()
    assert row.n_areas == 3 and tuple(row)[1:] == pytest.approx((1.0, 0.1, 20.0))


def test_headline_figures_and_headings_by_hand(spark):
    one = spark.createDataFrame
    figures = kpis.headline_kpis(
        one([("a",), ("a",), ("b",)], "aid string"),
        one([("a", "hottest", 2020, 4, 33.5), ("a", "coolest", 2021, 1, 20.0)], "aid string, kind string, year int, month int, avg_lst_day double"),
        one([("a", 1.5)], "aid string, uhi_index double"),
        one([("a", 56.97), ("c", 1.0)], "aid string, urban_pct double"),
        one([("a", 0.31)], "aid string, mean_ndvi double"),
        one([("a", "S1")], "aid string, hottest_season string"),
        one([("a", "ndvi", 9.0), ("a", "day_temp", -0.4)], "aid string, metric string, change double"),
    )
    assert sorted(map(tuple, figures.collect())) == [
        ("a", "2020-04", 33.5, 1.5, 56.97, 0.31, "S1", -0.4),
        ("b", None, None, None, None, None, None, None),
    ]
    assert kpis.display_columns(figures, {"uhi_index": "Heat island (°C)", "aid": "Area"}).columns == ["Heat island (°C)", "Area"]


def test_built_area_and_preview_by_hand(spark):
    px = spark.createDataFrame(
        [("a", "t", 0, i, float(i), lat, 1000.0 * i, "Urban", 1) for i, lat in enumerate((1.0, 3.0, 3.0))],
        "aid string, raster_id string, trow int, tcol int, lon double, lat double, built_up double, urban_class string, is_urban int",
    )
    areas = spark.createDataFrame([("a",), ("b",)], "aid string")
    assert sorted(map(tuple, pixels.area_built_area(px, areas).collect())) == [("a", 3, 0.003, 1000.0), ("b", 0, 0.0, None)]
    first = pixels.preview_pixels(px, 2).orderBy("position").collect()
    assert [(r.position, r.lat, r.lon) for r in first] == [(1, 3.0, 1.0), (2, 3.0, 2.0)]


def test_anomalies_night_index_and_zones_by_hand(spark):
    zones = {0.1: "High Urban", 0.5: "Vegetated", None: "Dense Vegetation"}
    months = [(2020, 1, 30.0, 20.0, 0.1), (2020, 2, 28.0, 18.0, 0.1), (2020, 3, 27.0, 17.0, None), (2021, 1, 32.0, 16.0, 0.5)]
    table = spark.createDataFrame(
        [("a", *m, zones[m[-1]]) for m in months],
        "aid string, year int, month int, avg_lst_day double, avg_lst_night double, avg_ndvi double, zone string",
    )
    anomalies = {(r.year, r.month): r.day_anomaly for r in summaries.monthly_anomalies(table).collect()}
    assert anomalies == {(2020, 1): -1.0, (2021, 1): 1.0, (2020, 2): 0.0, (2020, 3): 0.0}
    night = heat_index.night_uhi_index(table).first()
    assert (night.urban_temp, night.rural_temp, night.uhi_index) == (19.0, 16.5, 2.5)
    change = summaries.zone_transitions(table).collect()
    assert [(r.year, r.month, r.from_zone, r.to_zone) for r in change] == [(2021, 1, "High Urban", "Vegetated")]
    runs = {r.zone: (r.runs, r.longest_run, r.longest_start, r.longest_end) for r in summaries.zone_persistence(table).collect()}
    assert runs == {"High Urban": (1, 2, "2020-01", "2020-02"), "Vegetated": (1, 1, "2021-01", "2021-01")}


def test_vegetation_loss_ranking_by_hand(spark):
    changes = spark.createDataFrame(
        [("a", "ndvi", 2019, 2021, 0.5, 0.4, -0.1, -20.0), ("b", "ndvi", 2019, 2021, 0.5, 0.25, -0.25, -50.0), ("c", "ndvi", 2020, 2020, 0.5, 0.5, 0.0, 0.0)],
        "aid string, metric string, first_year int, last_year int, first_value double, last_value double, change double, pct_change double",
    )
    areas = spark.createDataFrame([("a", " A "), ("b", "B"), ("c", "C")], "aid string, area_name string")
    ranked = heat_index.vegetation_loss_ranking(changes, areas).collect()
    assert sorted((r["rank"], r.aid, r.area_name) for r in ranked) == [(1, "b", "B"), (2, "a", "A")]
