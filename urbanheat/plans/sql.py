"""Reference SQL (DuckDB dialect) for the jobs in ``jobs.py``.

Each ``*_SQL`` constant states, independently of the Spark code, what one job
returns, over the input tables registered as views under their own names
(``lst_stats``, ``ndvi_stats``, ``areas``, ``raster_grids``, ``raster_cells``).
The tests run both and compare. The constants share common table expressions
(current composites, validation, the monthly table, pixels), written once
below.

Rounding follows the library: ``round half up`` applies to the shortest
decimal form of a double (``_round_up``); means of values that already carry
d decimals are exact integer means.
"""

from __future__ import annotations

# A plain decimal number (optional sign, point and exponent).
_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
R = "6378137.0"


def _isnan(x: str) -> str:
    # DuckDB's isnan() misses some stored float NaNs; their text form is reliable.
    return f"(lower(CAST({x} AS VARCHAR)) LIKE '%nan%')"


def _trim(c: str) -> str:
    return rf"regexp_replace({c}, '^\s+|\s+$', '', 'g')"


def _f32(c: str) -> str:
    t = _trim(c)
    return f"(CASE WHEN regexp_full_match({t}, '{_DECIMAL}') AND isfinite(TRY_CAST({t} AS FLOAT)) THEN TRY_CAST({t} AS FLOAT) END)"


def _num_ok(c: str) -> str:
    return f"({_f32(c)} IS NOT NULL)"


def _date(c: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"AND year(try_strptime({c}, '%Y-%m-%d')) >= 1 THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END)"
    )


def _round_up(x: str, d: int) -> str:
    return f"CAST(round(CAST(CAST(({x}) AS VARCHAR) AS DECIMAL(38, 18)), {d}) AS DOUBLE)"


def _mean_dec(x: str, d: int) -> str:
    s = 10**d
    return f"(round(sum(CAST(round(({x}) * {s}) AS BIGINT)) / count({x})) / {s})"


def _reason(measures, p: str = "") -> str:
    ok = " AND ".join(_num_ok(p + m) for m in measures)
    return f"(CASE WHEN {_date(p + 'date')} IS NULL THEN 'bad_date' WHEN NOT ({ok}) THEN 'bad_measure' END)"


LST_MEASURES = ("mean", "minimum", "maximum", "standard_deviation")
NDVI_MEASURES = ("mean", "minimum", "maximum")


def _current(table: str, p: str) -> str:
    return f"""
{p}_d AS (SELECT DISTINCT * FROM {table}),
{p}_latest AS (SELECT aid, dataset, date, max(received_at) AS mx FROM {p}_d GROUP BY aid, dataset, date),
{p}_top AS (
  SELECT d.* FROM {p}_d d JOIN {p}_latest l
    ON d.aid = l.aid AND d.dataset = l.dataset AND d.date IS NOT DISTINCT FROM l.date AND d.received_at = l.mx),
{p}_cur AS (SELECT * FROM {p}_top QUALIFY count(*) OVER (PARTITION BY aid, dataset, date) = 1)"""


def _celsius(c: str) -> str:
    return _round_up(f"CAST({_f32(c)} AS DOUBLE) - 273.15", 2)


STATS_CTE = (
    _current("lst_stats", "lst")
    + ","
    + _current("ndvi_stats", "ndvi")
    + f""",
lst_clean AS (
  SELECT aid, dataset AS band, {_date('date')} AS date,
         {_celsius('mean')} AS lst_celsius, {_celsius('minimum')} AS lst_min_celsius,
         {_celsius('maximum')} AS lst_max_celsius, {_f32('standard_deviation')} AS lst_std
  FROM lst_cur WHERE {_reason(LST_MEASURES)} IS NULL AND dataset IN ('LST_Day_1km', 'LST_Night_1km')),
ndvi_clean AS (
  SELECT aid, {_date('date')} AS date, {_f32('mean')} AS ndvi_mean, {_f32('minimum')} AS ndvi_min, {_f32('maximum')} AS ndvi_max
  FROM ndvi_cur WHERE {_reason(NDVI_MEASURES)} IS NULL),
lst_m AS (
  SELECT aid, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
    {_mean_dec("CASE WHEN band = 'LST_Day_1km' THEN lst_celsius END", 2)} AS avg_lst_day,
    {_mean_dec("CASE WHEN band = 'LST_Day_1km' THEN lst_min_celsius END", 2)} AS avg_lst_day_min,
    {_mean_dec("CASE WHEN band = 'LST_Day_1km' THEN lst_max_celsius END", 2)} AS avg_lst_day_max,
    {_mean_dec("CASE WHEN band = 'LST_Night_1km' THEN lst_celsius END", 2)} AS avg_lst_night,
    count(CASE WHEN band = 'LST_Day_1km' THEN 1 END) AS day_n,
    count(CASE WHEN band = 'LST_Night_1km' THEN 1 END) AS night_n
  FROM lst_clean GROUP BY ALL),
ndvi_m AS (
  SELECT aid, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
    {_round_up("avg(CAST(ndvi_mean AS DOUBLE))", 4)} AS avg_ndvi,
    {_round_up("avg(CAST(ndvi_min AS DOUBLE))", 4)} AS avg_ndvi_min,
    {_round_up("avg(CAST(ndvi_max AS DOUBLE))", 4)} AS avg_ndvi_max
  FROM ndvi_clean GROUP BY ALL),
monthly AS (
  SELECT l.aid, l.year, l.month, l.avg_lst_day, l.avg_lst_day_min, l.avg_lst_day_max, l.avg_lst_night,
    n.avg_ndvi, n.avg_ndvi_min, n.avg_ndvi_max,
    CASE WHEN n.avg_ndvi < 0.2 THEN 'High Urban' WHEN n.avg_ndvi < 0.4 THEN 'Urban-Suburban'
         WHEN n.avg_ndvi < 0.6 THEN 'Vegetated' ELSE 'Dense Vegetation' END AS zone
  FROM lst_m l LEFT JOIN ndvi_m n ON l.aid = n.aid AND l.year = n.year AND l.month = n.month
  WHERE l.day_n > 0)"""
)


def _with(cte: str, body: str) -> str:
    return f"WITH {cte.strip()}\n{body}"


def _stats(body: str) -> str:
    return _with(STATS_CTE, body)


# Mollweide (spherical, R = 6378137 m) written with the same constants as the library.
def _inv_theta(y: str) -> str:
    return f"asin(({y}) / (sqrt(2) * {R}))"


def _inv_lat(t: str) -> str:
    return f"(asin((2.0 * ({t}) + sin(2.0 * ({t}))) / pi()) * (180.0 / pi()))"


def _inv_lon(x: str, t: str) -> str:
    return f"((pi() * ({x}) / (2.0 * sqrt(2) * {R} * cos({t}))) * (180.0 / pi()))"


def _fwd_theta(lat: str) -> str:
    phi = f"(({lat}) * (pi() / 180.0))"
    step = (
        f"least(greatest(CASE WHEN 2.0 + 2.0 * cos(2.0 * t) > 1e-300 "
        f"THEN t - (2.0 * t + sin(2.0 * t) - pi() * sin({phi})) / (2.0 + 2.0 * cos(2.0 * t)) ELSE t END, -pi() / 2), pi() / 2)"
    )
    return f"(CASE WHEN abs({phi}) >= pi() / 2 THEN {phi} ELSE list_reduce(range(40), lambda t, i: {step}, {phi}) END)"


def _fwd_x(lon: str, t: str) -> str:
    return f"((2.0 * sqrt(2) / pi() * {R}) * (({lon}) * (pi() / 180.0)) * cos({t}))"


def _fwd_y(t: str) -> str:
    return f"((sqrt(2) * {R}) * sin({t}))"


def _corner(x: str, y: str):
    t = _inv_theta(y)
    return _inv_lon(x, t), _inv_lat(t)


_X1 = "(x0 + width * dx)"
_Y1 = "(y0 - height * dy)"
_CORNERS = [_corner(x, y) for x in ("x0", _X1) for y in ("y0", _Y1)]

RASTER_CTE = f"""
cells AS (SELECT DISTINCT ON (raster_id, "row", col) raster_id, "row", col, value FROM raster_cells),
tg0 AS (
  SELECT raster_id, width, height, x0, y0, dx, dy, nodata,
    least({', '.join(c[0] for c in _CORNERS)}) AS lon_min,
    greatest({', '.join(c[0] for c in _CORNERS)}) AS lon_max,
    least({', '.join(c[1] for c in _CORNERS)}) AS lat_min,
    greatest({', '.join(c[1] for c in _CORNERS)}) AS lat_max
  FROM raster_grids),
tg1 AS (
  SELECT *, sqrt((lon_max - lon_min) ** 2 + (lat_max - lat_min) ** 2)
            / sqrt(CAST(width AS DOUBLE) ** 2 + CAST(height AS DOUBLE) ** 2) AS cell_deg FROM tg0),
tgrid AS (
  SELECT *, CAST({_round_up('(lon_max - lon_min) / cell_deg', 0)} AS INTEGER) AS target_width,
            CAST({_round_up('(lat_max - lat_min) / cell_deg', 0)} AS INTEGER) AS target_height FROM tg1),
trows AS (
  SELECT g.*, r.trow, lat_max - (r.trow + 0.5) * cell_deg AS lat
  FROM tgrid g, LATERAL (SELECT unnest(range(0, g.target_height)) AS trow) r),
trows2 AS (SELECT *, {_fwd_theta('lat')} AS theta FROM trows),
trows3 AS (SELECT *, CAST(floor((y0 - {_fwd_y('theta')}) / dy) AS INTEGER) AS src_row FROM trows2),
tcells AS (
  SELECT t.*, c.tcol, lon_min + (c.tcol + 0.5) * cell_deg AS lon
  FROM trows3 t, LATERAL (SELECT unnest(range(0, t.target_width)) AS tcol) c),
tcells2 AS (SELECT *, CAST(floor(({_fwd_x('lon', 'theta')} - x0) / dx) AS INTEGER) AS src_col FROM tcells),
reprojected AS (
  SELECT t.raster_id, CAST(t.trow AS INTEGER) AS trow, CAST(t.tcol AS INTEGER) AS tcol, t.lon, t.lat, c.value, t.nodata
  FROM tcells2 t JOIN cells c ON c.raster_id = t.raster_id AND c."row" = t.src_row AND c.col = t.src_col),
pixels AS (
  SELECT a.aid, p.raster_id, p.trow, p.tcol,
    round_even(p.lon * 1000000.0, 0) / 1000000.0 AS lon,
    round_even(p.lat * 1000000.0, 0) / 1000000.0 AS lat,
    round_even(CAST(p.value AS DOUBLE) * 100.0, 0) / 100.0 AS built_up
  FROM reprojected p JOIN areas a
    ON p.lon >= a.lon_min AND p.lon <= a.lon_max AND p.lat >= a.lat_min AND p.lat <= a.lat_max
  WHERE NOT {_isnan('p.value')} AND (p.nodata IS NULL OR CAST(p.value AS DOUBLE) <> p.nodata)),
pixels_c AS (
  SELECT *,
    CASE WHEN {_isnan('built_up')} OR built_up <= -1 THEN NULL WHEN built_up <= 0 THEN 'Rural'
         WHEN built_up <= 500 THEN 'Suburban' WHEN built_up <= 2500 THEN 'Urban' ELSE 'High Urban' END AS urban_class,
    CASE WHEN built_up > 0 THEN 1 ELSE 0 END AS is_urban
  FROM pixels),
coverage AS (
  SELECT a.aid, count(p.aid) AS total_pixels, count(CASE WHEN p.is_urban = 1 THEN 1 END) AS urban_pixels,
    CASE WHEN count(p.aid) > 0 THEN
      {_round_up("count(CASE WHEN p.is_urban = 1 THEN 1 END) / count(p.aid) * 100.0", 2)} END AS urban_pct
  FROM areas a LEFT JOIN pixels_c p ON a.aid = p.aid GROUP BY a.aid)"""


def _all(body: str) -> str:
    return _with(STATS_CTE + "," + RASTER_CTE, body)


def _raster(body: str) -> str:
    return _with(RASTER_CTE, body)


_THREE_MEANS = (
    f"{_mean_dec('avg_lst_day', 2)} AS avg_day_temp_C, {_mean_dec('avg_lst_night', 2)} AS avg_night_temp_C, "
    f"{_mean_dec('avg_ndvi', 4)} AS avg_ndvi"
)
_SEASON = (
    "CASE WHEN month IN (12, 1, 2) THEN 'Dry Season (Dec-Feb)' WHEN month IN (3, 4, 5) THEN 'Early Rains (Mar-May)' "
    "WHEN month IN (6, 7, 8) THEN 'Peak Rains (Jun-Aug)' ELSE 'Late Rains (Sep-Nov)' END"
)
_URBAN = "zone IN ('High Urban', 'Urban-Suburban')"
_RURAL = "zone IN ('Vegetated', 'Dense Vegetation')"


def _index_cols(v: str = "avg_lst_day") -> str:
    su = f"sum(CASE WHEN {_URBAN} THEN CAST(round({v} * 100) AS BIGINT) END)"
    sr = f"sum(CASE WHEN {_RURAL} THEN CAST(round({v} * 100) AS BIGINT) END)"
    nu = f"count(CASE WHEN {_URBAN} THEN {v} END)"
    nr = f"count(CASE WHEN {_RURAL} THEN {v} END)"
    return (
        f"{su} / nullif({nu}, 0) / 100 AS urban_temp, {sr} / nullif({nr}, 0) / 100 AS rural_temp, "
        f"round(({su} * {nr} - {sr} * {nu}) / nullif({nu} * {nr}, 0)) / 100 + 0.0 AS uhi_index, "
        f"{nu} AS urban_months, {nr} AS rural_months"
    )


MONTHLY_ANALYSIS_SQL = _all(
    """SELECT m.*, c.urban_pct AS ghsl_urban_pct FROM monthly m LEFT JOIN coverage c ON m.aid = c.aid"""
)

CURRENT_LST_COMPOSITES_SQL = _with(_current("lst_stats", "lst"), "SELECT * FROM lst_cur")
CURRENT_NDVI_COMPOSITES_SQL = _with(_current("ndvi_stats", "ndvi"), "SELECT * FROM ndvi_cur")
INGEST_LST_STATS_SQL = _stats("SELECT * FROM lst_clean")
INGEST_NDVI_STATS_SQL = _stats("SELECT * FROM ndvi_clean")

STATS_QUARANTINE_SQL = _stats(
    f"""SELECT 'lst' AS source, aid, dataset, date, file_name, received_at, {_reason(LST_MEASURES)} AS reason
FROM lst_cur WHERE {_reason(LST_MEASURES)} IS NOT NULL
UNION ALL
SELECT 'ndvi', aid, dataset, date, file_name, received_at, {_reason(NDVI_MEASURES)}
FROM ndvi_cur WHERE {_reason(NDVI_MEASURES)} IS NOT NULL"""
)

MONTHLY_DAY_LST_SQL = _stats("SELECT aid, year, month, avg_lst_day, avg_lst_day_min, avg_lst_day_max FROM lst_m WHERE day_n > 0")
MONTHLY_NIGHT_LST_SQL = _stats("SELECT aid, year, month, avg_lst_night FROM lst_m WHERE night_n > 0")
MONTHLY_NDVI_SQL = _stats("SELECT * FROM ndvi_m")

MONTHLY_GAPS_SQL = _stats(
    """SELECT aid, count(*) AS months, count(*) FILTER (WHERE avg_lst_night IS NULL) AS months_without_night,
  count(*) FILTER (WHERE avg_ndvi IS NULL) AS months_without_ndvi,
  printf('%04d-%02d', min(year * 100 + month) // 100, min(year * 100 + month) % 100) AS first_month,
  printf('%04d-%02d', max(year * 100 + month) // 100, max(year * 100 + month) % 100) AS last_month
FROM monthly GROUP BY aid"""
)

SEASONAL_SUMMARY_SQL = _stats(f"SELECT aid, {_SEASON} AS season, {_THREE_MEANS} FROM monthly GROUP BY ALL")
YEARLY_TREND_SQL = _stats(f"SELECT aid, year, {_THREE_MEANS} FROM monthly GROUP BY ALL")
ZONE_SUMMARY_SQL = _stats(f"SELECT aid, zone, {_THREE_MEANS} FROM monthly GROUP BY ALL")
DISTINCT_ZONES_SQL = _stats("SELECT aid, zone, count(*) AS months FROM monthly GROUP BY ALL")

TOP_HOTSPOTS_SQL = _stats(
    """SELECT aid, CAST(rank AS INTEGER) AS rank, year, month, avg_lst_day, avg_ndvi, zone FROM (
  SELECT *, row_number() OVER (PARTITION BY aid ORDER BY avg_lst_day DESC, year, month) AS rank FROM monthly)
WHERE rank <= 10"""
)

HOTSPOT_CLUSTERS_SQL = _stats(
    """SELECT aid, year, count(*) AS hotspot_months, count(*) FILTER (WHERE avg_lst_day >= 30) AS at_or_above_threshold,
  year = 2020 AS is_focus_year FROM (
  SELECT *, row_number() OVER (PARTITION BY aid ORDER BY avg_lst_day DESC, year, month) AS rank FROM monthly)
WHERE rank <= 10 GROUP BY aid, year"""
)

HOT_MONTHS_SQL = _stats(
    "SELECT aid, year, month, avg_lst_day, avg_ndvi, avg_ndvi < 0.4 AS below_guide FROM monthly WHERE avg_lst_day >= 30"
)

PERIOD_LABELS_SQL = _stats(
    """SELECT aid, year, month, make_date(year, month, 1) AS month_start, printf('%04d-%02d', year, month) AS period_key,
  strftime(make_date(year, month, 1), '%b %Y') AS short_label, strftime(make_date(year, month, 1), '%B %Y') AS long_label
FROM monthly"""
)

FILTER_YEARS_SQL = _stats(f"SELECT aid, year, {_THREE_MEANS} FROM monthly WHERE year IN (2020, 2021, 2022) GROUP BY ALL")

STUDY_OVERVIEW_SQL = _stats(
    f"""SELECT aid, count(*) AS months,
  printf('%04d-%02d', min(year * 100 + month) // 100, min(year * 100 + month) % 100) AS first_month,
  printf('%04d-%02d', max(year * 100 + month) // 100, max(year * 100 + month) % 100) AS last_month,
  {_mean_dec('avg_lst_day', 2)} AS mean_day_temp, min(avg_lst_day) AS min_day_temp, max(avg_lst_day) AS max_day_temp,
  {_mean_dec('avg_ndvi', 4)} AS mean_ndvi
FROM monthly GROUP BY aid"""
)

REGIONAL_MONTHLY_MEANS_SQL = _stats(
    """SELECT year, month, count(*) AS areas, avg(avg_lst_day) AS mean_day, avg(avg_ndvi) AS mean_ndvi,
  count(*) FILTER (WHERE zone = 'High Urban') AS high_urban_areas FROM monthly GROUP BY year, month"""
)

_FIT = """regr_count(avg_lst_day, avg_ndvi) AS n, regr_sxx(avg_lst_day, avg_ndvi) AS sxx,
  regr_syy(avg_lst_day, avg_ndvi) AS syy, regr_sxy(avg_lst_day, avg_ndvi) AS sxy,
  regr_avgx(avg_lst_day, avg_ndvi) AS ax, regr_avgy(avg_lst_day, avg_ndvi) AS ay"""
_SLOPE = "CASE WHEN n >= 2 AND sxx > 0 THEN sxy / sxx END"

TEMP_NDVI_REGRESSION_SQL = _stats(
    f"""SELECT aid, {_SLOPE} AS slope, ay - ({_SLOPE}) * ax AS intercept, n AS n_pairs
FROM (SELECT aid, {_FIT} FROM monthly GROUP BY aid)"""
)

TEMP_NDVI_FITTED_SQL = _stats(
    f"""SELECT m.aid, m.year, m.month, m.avg_ndvi, m.avg_lst_day, f.intercept + f.slope * m.avg_ndvi AS fitted,
  m.avg_lst_day - (f.intercept + f.slope * m.avg_ndvi) AS residual
FROM monthly m LEFT JOIN (
  SELECT aid, {_SLOPE} AS slope, ay - ({_SLOPE}) * ax AS intercept FROM (SELECT aid, {_FIT} FROM monthly GROUP BY aid)) f
  ON m.aid = f.aid
WHERE m.avg_lst_day IS NOT NULL AND m.avg_ndvi IS NOT NULL"""
)

TEMP_NDVI_CORRELATION_SQL = _stats(
    f"""SELECT aid, CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN least(greatest(sxy / sqrt(sxx * syy), -1.0), 1.0) END AS r,
  n AS n_pairs FROM (SELECT aid, {_FIT} FROM monthly GROUP BY aid)"""
)

EXTREME_MONTHS_SQL = _stats(
    """SELECT aid, kind, year, month, avg_lst_day, avg_lst_night, avg_ndvi, zone FROM (
  SELECT *, 'hottest' AS kind, row_number() OVER (PARTITION BY aid ORDER BY avg_lst_day DESC, year, month) AS k FROM monthly
  UNION ALL
  SELECT *, 'coolest' AS kind, row_number() OVER (PARTITION BY aid ORDER BY avg_lst_day ASC, year, month) AS k FROM monthly)
WHERE k = 1"""
)

_MONTH_NAMES = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")
HEAT_CALENDAR_SQL = _stats(
    "SELECT aid, year, "
    + ", ".join(f"max(CASE WHEN month = {i + 1} THEN avg_lst_day END) AS {n}" for i, n in enumerate(_MONTH_NAMES))
    + " FROM monthly GROUP BY aid, year"
)

_YEARLY = f"yearly AS (SELECT aid, year, {_THREE_MEANS} FROM monthly GROUP BY ALL)"
_SEASONAL = f"seasonal AS (SELECT aid, {_SEASON} AS season, {_THREE_MEANS} FROM monthly GROUP BY ALL)"

DIURNAL_RANGE_SQL = _with(
    STATS_CTE + "," + _YEARLY,
    "SELECT aid, year, avg_day_temp_C, avg_night_temp_C, avg_day_temp_C - avg_night_temp_C AS spread FROM yearly",
)

_ENDPOINT = """endpoint AS (
  SELECT aid, metric, min(year) AS first_year, max(year) AS last_year, arg_min(value, year) AS first_value,
    arg_max(value, year) AS last_value, arg_max(value, year) - arg_min(value, year) AS change,
    CASE WHEN arg_min(value, year) <> 0 THEN (arg_max(value, year) - arg_min(value, year)) / arg_min(value, year) * 100 END
      AS pct_change
  FROM (
    SELECT aid, year, 'day_temp' AS metric, avg_day_temp_C AS value FROM yearly
    UNION ALL SELECT aid, year, 'ndvi', avg_ndvi FROM yearly
    UNION ALL SELECT aid, year, 'spread', avg_day_temp_C - avg_night_temp_C FROM yearly)
  WHERE value IS NOT NULL GROUP BY aid, metric)"""

ENDPOINT_CHANGE_SQL = _with(STATS_CTE + "," + _YEARLY + "," + _ENDPOINT, "SELECT * FROM endpoint")

_GROUPS = """groups AS (
  SELECT s.aid, s.hottest_season, s.coolest_season, y.lowest_ndvi_year, y.lowest_night_year FROM
  (SELECT aid, arg_min(season, (-avg_day_temp_C, season)) AS hottest_season,
          arg_min(season, (avg_day_temp_C, season)) AS coolest_season FROM seasonal GROUP BY aid) s
  FULL JOIN
  (SELECT aid, arg_min(year, CASE WHEN avg_ndvi IS NOT NULL THEN (avg_ndvi, year) END) AS lowest_ndvi_year,
          arg_min(year, CASE WHEN avg_night_temp_C IS NOT NULL THEN (avg_night_temp_C, year) END) AS lowest_night_year
   FROM yearly GROUP BY aid) y ON s.aid = y.aid)"""

EXTREME_GROUPS_SQL = _with(STATS_CTE + "," + _YEARLY + "," + _SEASONAL + "," + _GROUPS, "SELECT * FROM groups")

DAY_TEMP_TREND_SQL = _with(
    STATS_CTE + "," + _YEARLY,
    """SELECT aid, count(*) AS years,
  CASE WHEN regr_count(avg_day_temp_C, year) >= 2 AND regr_sxx(avg_day_temp_C, year) > 0
       THEN regr_sxy(avg_day_temp_C, year) / regr_sxx(avg_day_temp_C, year) END AS slope_per_year,
  CASE WHEN regr_count(avg_ndvi, year) >= 2 AND regr_sxx(avg_ndvi, year) > 0
       THEN regr_sxy(avg_ndvi, year) / regr_sxx(avg_ndvi, year) END AS ndvi_slope_per_year
FROM yearly GROUP BY aid""",
)

UHI_INDEX_SQL = _stats(f"SELECT aid, {_index_cols()} FROM monthly GROUP BY aid")
UHI_INDEX_BY_YEAR_SQL = _stats(f"SELECT aid, year, {_index_cols()} FROM monthly GROUP BY aid, year")
UHI_INDEX_BY_SEASON_SQL = _stats(
    f"""SELECT aid, season, urban_temp, rural_temp, uhi_index FROM (
  SELECT aid, season, {_index_cols()} FROM (SELECT *, {_SEASON} AS season FROM monthly) GROUP BY aid, season)"""
)

AREA_UHI_RANKING_SQL = _stats(
    rf"""SELECT CAST(row_number() OVER (ORDER BY u.uhi_index DESC, u.aid) AS INTEGER) AS rank, u.aid,
  regexp_replace(a.area_name, '^\s+|\s+$', '', 'g') AS area_name, u.uhi_index
FROM (SELECT aid, {_index_cols()} FROM monthly GROUP BY aid) u LEFT JOIN areas a ON u.aid = a.aid
WHERE u.uhi_index IS NOT NULL"""
)

VEGETATION_LOSS_RANKING_SQL = _with(
    STATS_CTE + "," + _YEARLY + "," + _ENDPOINT,
    r"""SELECT CAST(row_number() OVER (ORDER BY e.pct_change, e.aid) AS INTEGER) AS rank, e.aid,
  regexp_replace(a.area_name, '^\s+|\s+$', '', 'g') AS area_name, e.first_value, e.last_value, e.pct_change
FROM endpoint e LEFT JOIN areas a ON e.aid = a.aid
WHERE e.metric = 'ndvi' AND e.pct_change IS NOT NULL AND e.first_year <> e.last_year""",
)

PIXEL_CENTRES_SQL = _raster(
    f"""SELECT c.raster_id, c."row", c.col, x, y, {_inv_lon('x', _inv_theta('y'))} AS lon, {_inv_lat(_inv_theta('y'))} AS lat
FROM (SELECT c.raster_id, c."row", c.col, g.x0 + (c.col + 0.5) * g.dx AS x, g.y0 - (c."row" + 0.5) * g.dy AS y
      FROM cells c JOIN raster_grids g ON c.raster_id = g.raster_id) c"""
)

TARGET_GRID_SQL = _raster(
    "SELECT raster_id, lon_min, lon_max, lat_min, lat_max, cell_deg, target_width, target_height FROM tgrid"
)

REPROJECT_NEAREST_SQL = _raster("SELECT raster_id, trow, tcol, lon, lat, value FROM reprojected")

BUILT_UP_PIXELS_SQL = _raster(
    "SELECT aid, raster_id, trow, tcol, lon, lat, built_up, urban_class, is_urban FROM pixels_c"
)

SOURCE_PIXELS_SQL = _raster(
    f"""SELECT a.aid, p.raster_id, p."row", p.col,
  round_even(p.lon * 1000000.0, 0) / 1000000.0 AS lon, round_even(p.lat * 1000000.0, 0) / 1000000.0 AS lat,
  round_even(CAST(p.value AS DOUBLE) * 100.0, 0) / 100.0 AS built_up,
  CASE WHEN round_even(CAST(p.value AS DOUBLE) * 100.0, 0) / 100.0 <= 0 THEN 'Rural'
       WHEN round_even(CAST(p.value AS DOUBLE) * 100.0, 0) / 100.0 <= 500 THEN 'Suburban'
       WHEN round_even(CAST(p.value AS DOUBLE) * 100.0, 0) / 100.0 <= 2500 THEN 'Urban' ELSE 'High Urban' END AS urban_class,
  CASE WHEN p.value > 0 THEN 1 ELSE 0 END AS is_urban
FROM (SELECT c.raster_id, c."row", c.col, c.value, g.nodata,
        {_inv_lon('g.x0 + (c.col + 0.5) * g.dx', _inv_theta('g.y0 - (c."row" + 0.5) * g.dy'))} AS lon,
        {_inv_lat(_inv_theta('g.y0 - (c."row" + 0.5) * g.dy'))} AS lat
      FROM cells c JOIN raster_grids g ON c.raster_id = g.raster_id) p
JOIN areas a ON p.lon >= a.lon_min AND p.lon <= a.lon_max AND p.lat >= a.lat_min AND p.lat <= a.lat_max
WHERE NOT {_isnan('p.value')} AND (p.nodata IS NULL OR CAST(p.value AS DOUBLE) <> p.nodata)
  AND round_even(CAST(p.value AS DOUBLE) * 100.0, 0) / 100.0 > -1"""
)

URBAN_STRUCTURE_SQL = _raster(
    f"""SELECT aid, urban_class, count(*) AS pixel_count, {_round_up('avg(built_up)', 2)} AS avg_built_up_m2
FROM pixels_c GROUP BY aid, urban_class"""
)

URBAN_COVERAGE_SQL = _raster("SELECT * FROM coverage")

CLASS_COUNTS_SQL = _raster(
    """SELECT a.aid, k.urban_class, count(p.aid) AS pixels
FROM areas a CROSS JOIN (VALUES ('Rural'), ('Suburban'), ('Urban'), ('High Urban')) k(urban_class)
LEFT JOIN pixels_c p ON p.aid = a.aid AND p.urban_class = k.urban_class
GROUP BY a.aid, k.urban_class"""
)

CLASS_SHARE_SQL = _raster(
    """SELECT aid, urban_class, pixel_count,
  round_even(pixel_count / sum(pixel_count) OVER (PARTITION BY aid) * 100.0 * 100.0, 0) / 100.0 AS percentage
FROM (SELECT aid, urban_class, count(*) AS pixel_count FROM pixels_c GROUP BY aid, urban_class)"""
)

PREVIEW_PIXELS_SQL = _raster(
    """SELECT aid, CAST(position AS INTEGER) AS position, lon, lat, built_up, urban_class, is_urban FROM (
  SELECT *, row_number() OVER (PARTITION BY aid ORDER BY lat DESC, lon, raster_id, trow, tcol) AS position FROM pixels_c)
WHERE position <= 10"""
)

TILE_SUMMARY_SQL = f"""WITH per_cell AS (
  SELECT raster_id, "row", col, count(*) AS copies, any_value(value) AS value FROM raster_cells GROUP BY ALL),
per_tile AS (
  SELECT c.raster_id, sum(copies) AS delivered_rows, count(*) AS distinct_cells,
    count(*) FILTER (WHERE {_isnan('value')} OR (g.nodata IS NOT NULL AND CAST(value AS DOUBLE) = g.nodata)) AS nodata_cells,
    count(*) FILTER (WHERE NOT {_isnan('value')} AND (g.nodata IS NULL OR CAST(value AS DOUBLE) <> g.nodata) AND value > 0)
      AS built_cells,
    sum(CASE WHEN NOT {_isnan('value')} AND (g.nodata IS NULL OR CAST(value AS DOUBLE) <> g.nodata)
             THEN CAST(value AS DOUBLE) END) AS built_m2
  FROM per_cell c JOIN raster_grids g ON c.raster_id = g.raster_id GROUP BY c.raster_id)
SELECT g.raster_id, coalesce(delivered_rows, 0) AS delivered_rows, coalesce(distinct_cells, 0) AS distinct_cells,
  CAST(g.width AS BIGINT) * g.height - coalesce(distinct_cells, 0) AS missing_cells,
  coalesce(nodata_cells, 0) AS nodata_cells, coalesce(built_cells, 0) AS built_cells,
  coalesce(built_m2, 0) / 1e6 AS built_km2
FROM raster_grids g LEFT JOIN per_tile t ON g.raster_id = t.raster_id"""

AREA_BUILT_AREA_SQL = (
    SOURCE_PIXELS_SQL.replace("WITH ", "WITH sp AS (WITH ", 1)
    + """)
SELECT a.aid, count(sp.aid) AS cells, coalesce(sum(sp.built_up), 0) / 1e6 AS built_km2, avg(sp.built_up) AS mean_m2_per_cell
FROM areas a LEFT JOIN sp ON a.aid = sp.aid GROUP BY a.aid"""
)

AREA_CATALOG_STATUS_SQL = _all(
    r"""SELECT a.aid, regexp_replace(regexp_replace(a.area_name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS name,
  coalesce(l.day_records, 0) AS day_records, coalesce(l.night_records, 0) AS night_records,
  coalesce(n.ndvi_records, 0) AS ndvi_records,
  (a.lon_min IS NOT NULL AND a.lon_max IS NOT NULL AND a.lat_min IS NOT NULL AND a.lat_max IS NOT NULL) AS has_box,
  coalesce(p.pixels, 0) AS pixels, coalesce(l.day_records, 0) > 0 AND coalesce(p.pixels, 0) > 0 AS usable
FROM areas a
LEFT JOIN (SELECT aid, count(*) FILTER (WHERE band = 'LST_Day_1km') AS day_records,
                  count(*) FILTER (WHERE band = 'LST_Night_1km') AS night_records FROM lst_clean GROUP BY aid) l
  ON a.aid = l.aid
LEFT JOIN (SELECT aid, count(*) AS ndvi_records FROM ndvi_clean GROUP BY aid) n ON a.aid = n.aid
LEFT JOIN (SELECT aid, count(*) AS pixels FROM pixels_c GROUP BY aid) p ON a.aid = p.aid"""
)

_OVERVIEW = f"""overview AS (SELECT aid, {_mean_dec('avg_lst_day', 2)} AS mean_day_temp,
  {_mean_dec('avg_ndvi', 4)} AS mean_ndvi FROM monthly GROUP BY aid)"""

COVERAGE_VS_HEAT_SQL = _with(
    STATS_CTE + "," + RASTER_CTE + "," + _OVERVIEW,
    """SELECT n AS n_areas, CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN least(greatest(sxy / sqrt(sxx * syy), -1.0), 1.0) END AS r,
  CASE WHEN n >= 2 AND sxx > 0 THEN sxy / sxx END AS slope,
  ay - (CASE WHEN n >= 2 AND sxx > 0 THEN sxy / sxx END) * ax AS intercept
FROM (SELECT regr_count(mean_day_temp, urban_pct) AS n, regr_sxx(mean_day_temp, urban_pct) AS sxx,
        regr_syy(mean_day_temp, urban_pct) AS syy, regr_sxy(mean_day_temp, urban_pct) AS sxy,
        regr_avgx(mean_day_temp, urban_pct) AS ax, regr_avgy(mean_day_temp, urban_pct) AS ay
      FROM coverage c JOIN overview o ON c.aid = o.aid)""",
)

_HEADLINE = f"""headline AS (
  SELECT m.aid, printf('%04d-%02d', h.year, h.month) AS peak_period, h.avg_lst_day AS peak_temp, u.uhi_index,
    c.urban_pct, o.mean_ndvi, g.hottest_season, e.change AS day_temp_change
  FROM (SELECT DISTINCT aid FROM monthly) m
  LEFT JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY aid ORDER BY avg_lst_day DESC, year, month) AS k
             FROM monthly) WHERE k = 1) h ON m.aid = h.aid
  LEFT JOIN (SELECT aid, {_index_cols()} FROM monthly GROUP BY aid) u ON m.aid = u.aid
  LEFT JOIN coverage c ON m.aid = c.aid
  LEFT JOIN overview o ON m.aid = o.aid
  LEFT JOIN groups g ON m.aid = g.aid
  LEFT JOIN endpoint e ON m.aid = e.aid AND e.metric = 'day_temp')"""

_HEADLINE_CTE = STATS_CTE + "," + RASTER_CTE + "," + ",".join([_YEARLY, _SEASONAL, _GROUPS, _ENDPOINT, _OVERVIEW, _HEADLINE])

HEADLINE_KPIS_SQL = _with(_HEADLINE_CTE, "SELECT * FROM headline")

ROW_COUNTS_SQL = _all(
    """SELECT 'lst_raw' AS stage, (SELECT count(*) FROM lst_stats) AS rows
UNION ALL SELECT 'ndvi_raw', (SELECT count(*) FROM ndvi_stats)
UNION ALL SELECT 'lst_current', (SELECT count(*) FROM lst_cur)
UNION ALL SELECT 'ndvi_current', (SELECT count(*) FROM ndvi_cur)
UNION ALL SELECT 'lst_clean', (SELECT count(*) FROM lst_clean)
UNION ALL SELECT 'ndvi_clean', (SELECT count(*) FROM ndvi_clean)
UNION ALL SELECT 'monthly', (SELECT count(*) FROM monthly)
UNION ALL SELECT 'cells_raw', (SELECT count(*) FROM raster_cells)
UNION ALL SELECT 'pixels', (SELECT count(*) FROM pixels_c)"""
)


def _quality(table: str, p: str, source: str, measures, band_filter: bool) -> str:
    other = "WHEN dataset NOT IN ('LST_Day_1km', 'LST_Night_1km') THEN 'other_band' " if band_filter else ""
    return f"""{p}_q AS (
  SELECT d.aid, d.copies, CASE
    WHEN c.aid IS NULL THEN 'superseded'
    WHEN {_reason(measures, 'd.')} IS NOT NULL THEN 'invalid'
    {other.replace('dataset', 'd.dataset')}WHEN a.aid IS NULL THEN 'unknown_area' ELSE 'kept' END AS reason
  FROM (SELECT *, count(*) AS copies FROM {table} GROUP BY ALL) d
  LEFT JOIN {p}_cur c ON c.aid = d.aid AND c.dataset = d.dataset AND c.date IS NOT DISTINCT FROM d.date
    AND c.received_at = d.received_at AND c.file_name IS NOT DISTINCT FROM d.file_name
    AND c.count IS NOT DISTINCT FROM d.count AND c.minimum IS NOT DISTINCT FROM d.minimum
    AND c.maximum IS NOT DISTINCT FROM d.maximum AND c.range IS NOT DISTINCT FROM d.range
    AND c.mean IS NOT DISTINCT FROM d.mean AND c.standard_deviation IS NOT DISTINCT FROM d.standard_deviation
    AND c.variance IS NOT DISTINCT FROM d.variance AND c.upper_quartile IS NOT DISTINCT FROM d.upper_quartile
    AND c.upper_1_5_iqr IS NOT DISTINCT FROM d.upper_1_5_iqr AND c.median IS NOT DISTINCT FROM d.median
    AND c.lower_1_5_iqr IS NOT DISTINCT FROM d.lower_1_5_iqr AND c.lower_quartile IS NOT DISTINCT FROM d.lower_quartile
  LEFT JOIN areas a ON a.aid = d.aid),
{p}_qr AS (
  SELECT '{source}' AS source, aid, reason, sum(n) AS rows FROM (
    SELECT aid, reason, 1 AS n FROM {p}_q UNION ALL SELECT aid, 'repeat', copies - 1 FROM {p}_q)
  GROUP BY aid, reason HAVING sum(n) > 0)"""


INGEST_QUALITY_REPORT_SQL = _with(
    STATS_CTE
    + ","
    + _quality("lst_stats", "lst", "lst", LST_MEASURES, True)
    + ","
    + _quality("ndvi_stats", "ndvi", "ndvi", NDVI_MEASURES, False),
    "SELECT source, aid, reason, CAST(rows AS BIGINT) AS rows FROM lst_qr UNION ALL "
    "SELECT source, aid, reason, CAST(rows AS BIGINT) FROM ndvi_qr",
)

# Query name -> reference SQL, for every job that has one.
REFERENCE_SQL = {
    "monthly_analysis": MONTHLY_ANALYSIS_SQL,
    "current_lst_composites": CURRENT_LST_COMPOSITES_SQL,
    "current_ndvi_composites": CURRENT_NDVI_COMPOSITES_SQL,
    "ingest_lst_stats": INGEST_LST_STATS_SQL,
    "ingest_ndvi_stats": INGEST_NDVI_STATS_SQL,
    "stats_quarantine": STATS_QUARANTINE_SQL,
    "ingest_quality_report": INGEST_QUALITY_REPORT_SQL,
    "monthly_day_lst": MONTHLY_DAY_LST_SQL,
    "monthly_night_lst": MONTHLY_NIGHT_LST_SQL,
    "monthly_ndvi": MONTHLY_NDVI_SQL,
    "monthly_gaps": MONTHLY_GAPS_SQL,
    "seasonal_summary": SEASONAL_SUMMARY_SQL,
    "yearly_trend": YEARLY_TREND_SQL,
    "zone_summary": ZONE_SUMMARY_SQL,
    "distinct_zones": DISTINCT_ZONES_SQL,
    "top_hotspots": TOP_HOTSPOTS_SQL,
    "hotspot_clusters": HOTSPOT_CLUSTERS_SQL,
    "hot_months": HOT_MONTHS_SQL,
    "period_labels": PERIOD_LABELS_SQL,
    "filter_years": FILTER_YEARS_SQL,
    "study_overview": STUDY_OVERVIEW_SQL,
    "regional_monthly_means": REGIONAL_MONTHLY_MEANS_SQL,
    "temp_ndvi_regression": TEMP_NDVI_REGRESSION_SQL,
    "temp_ndvi_fitted": TEMP_NDVI_FITTED_SQL,
    "temp_ndvi_correlation": TEMP_NDVI_CORRELATION_SQL,
    "extreme_months": EXTREME_MONTHS_SQL,
    "heat_calendar": HEAT_CALENDAR_SQL,
    "diurnal_range": DIURNAL_RANGE_SQL,
    "endpoint_change": ENDPOINT_CHANGE_SQL,
    "extreme_groups": EXTREME_GROUPS_SQL,
    "day_temp_trend": DAY_TEMP_TREND_SQL,
    "uhi_index": UHI_INDEX_SQL,
    "uhi_index_by_year": UHI_INDEX_BY_YEAR_SQL,
    "uhi_index_by_season": UHI_INDEX_BY_SEASON_SQL,
    "area_uhi_ranking": AREA_UHI_RANKING_SQL,
    "vegetation_loss_ranking": VEGETATION_LOSS_RANKING_SQL,
    "pixel_centres": PIXEL_CENTRES_SQL,
    "target_grid": TARGET_GRID_SQL,
    "reproject_nearest": REPROJECT_NEAREST_SQL,
    "built_up_pixels": BUILT_UP_PIXELS_SQL,
    "source_pixels": SOURCE_PIXELS_SQL,
    "urban_structure": URBAN_STRUCTURE_SQL,
    "urban_coverage": URBAN_COVERAGE_SQL,
    "class_counts": CLASS_COUNTS_SQL,
    "class_share": CLASS_SHARE_SQL,
    "preview_pixels": PREVIEW_PIXELS_SQL,
    "tile_summary": TILE_SUMMARY_SQL,
    "area_built_area": AREA_BUILT_AREA_SQL,
    "area_catalog_status": AREA_CATALOG_STATUS_SQL,
    "coverage_vs_heat": COVERAGE_VS_HEAT_SQL,
    "headline_kpis": HEADLINE_KPIS_SQL,
    "row_counts": ROW_COUNTS_SQL,
}

LATE_COMPOSITES_STREAM_SQL = _stats(
    f"""SELECT aid, year, month, {_mean_dec("CASE WHEN on_time THEN lst_celsius END", 2)} AS avg_lst_day_on_time,
  count(*) FILTER (WHERE NOT on_time) AS late_records
FROM (
  SELECT aid, CAST(year({_date('date')}) AS INTEGER) AS year, CAST(month({_date('date')}) AS INTEGER) AS month,
    {_celsius('mean')} AS lst_celsius,
    received_at < CAST(date_trunc('month', {_date('date')}) + INTERVAL 1 MONTH + INTERVAL 45 DAY AS TIMESTAMPTZ) AS on_time
  FROM lst_cur WHERE {_reason(LST_MEASURES)} IS NULL AND dataset = 'LST_Day_1km')
GROUP BY aid, year, month HAVING count(*) FILTER (WHERE on_time) > 0"""
)

FORMATTED_KPIS_SQL = _with(
    _HEADLINE_CTE,
    """SELECT h.aid,
  CASE WHEN peak_temp IS NOT NULL THEN format('{:,.1f}', peak_temp) || '°C' END AS peak_temp_text,
  CASE WHEN uhi_index IS NOT NULL THEN format('{:,.2f}', uhi_index) || '°C' END AS uhi_text,
  CASE WHEN h.urban_pct IS NOT NULL THEN format('{:,.2f}', h.urban_pct) || '%' END AS urban_pct_text,
  CASE WHEN c.total_pixels IS NOT NULL THEN format('{:,d}', c.total_pixels) END AS pixels_text
FROM headline h LEFT JOIN coverage c ON h.aid = c.aid""",
)

MONTHLY_INCREMENTAL_MERGE_SQL = MONTHLY_ANALYSIS_SQL
MONTHLY_FROM_STREAM_SQL = MONTHLY_ANALYSIS_SQL
HOTSPOTS_STREAM_SQL = TOP_HOTSPOTS_SQL

REFERENCE_SQL.update(
    {
        "late_composites_stream": LATE_COMPOSITES_STREAM_SQL,
        "formatted_kpis": FORMATTED_KPIS_SQL,
        "monthly_incremental_merge": MONTHLY_INCREMENTAL_MERGE_SQL,
        "monthly_from_stream": MONTHLY_FROM_STREAM_SQL,
        "hotspots_stream": HOTSPOTS_STREAM_SQL,
    }
)

NIGHT_UHI_INDEX_SQL = _stats(f"SELECT aid, {_index_cols('avg_lst_night')} FROM monthly GROUP BY aid")

MONTHLY_ANOMALIES_SQL = _stats(
    """SELECT aid, year, month, avg_lst_day, avg(avg_lst_day) OVER w AS climatology_day,
  avg_lst_day - avg(avg_lst_day) OVER w AS day_anomaly, avg_ndvi - avg(avg_ndvi) OVER w AS ndvi_anomaly,
  count(*) OVER w AS years_in_climatology
FROM monthly WINDOW w AS (PARTITION BY aid, month)"""
)

ZONE_TRANSITIONS_SQL = _stats(
    """SELECT aid, year, month, from_zone, to_zone, ndvi_change FROM (
  SELECT aid, year, month, lag(zone) OVER w AS from_zone, zone AS to_zone,
    avg_ndvi - lag(avg_ndvi) OVER w AS ndvi_change
  FROM monthly WHERE avg_ndvi IS NOT NULL WINDOW w AS (PARTITION BY aid ORDER BY year, month))
WHERE from_zone IS NOT NULL AND from_zone <> to_zone"""
)

REFERENCE_SQL.update(
    {
        "night_uhi_index": NIGHT_UHI_INDEX_SQL,
        "monthly_anomalies": MONTHLY_ANOMALIES_SQL,
        "zone_transitions": ZONE_TRANSITIONS_SQL,
    }
)

ZONE_PERSISTENCE_SQL = _stats(
    """SELECT aid, zone, count(*) AS runs, max(len) AS longest_run,
  printf('%04d-%02d', arg_min(st, (-len, st)) // 12, arg_min(st, (-len, st)) % 12 + 1) AS longest_start,
  printf('%04d-%02d', arg_min(en, (-len, st)) // 12, arg_min(en, (-len, st)) % 12 + 1) AS longest_end
FROM (
  SELECT aid, zone, island, count(*) AS len, min(k) AS st, max(k) AS en FROM (
    SELECT aid, zone, year * 12 + month - 1 AS k,
      year * 12 + month - 1 - unzoned - row_number() OVER (PARTITION BY aid, zone ORDER BY year, month) AS island
    FROM (SELECT *, count(*) FILTER (WHERE avg_ndvi IS NULL) OVER (PARTITION BY aid ORDER BY year, month) AS unzoned FROM monthly)
    WHERE avg_ndvi IS NOT NULL)
  GROUP BY aid, zone, island)
GROUP BY aid, zone"""
)

REFERENCE_SQL["zone_persistence"] = ZONE_PERSISTENCE_SQL


def _later(sql: str) -> str:
    """The same SQL over the later release of the built-up raster."""
    return sql.replace("FROM raster_cells", "FROM later_raster_cells")


_COVERED = _raster("SELECT aid, raster_id, trow, tcol, is_urban FROM pixels_c")

COVERAGE_TREND_SQL = f"""WITH earlier AS ({_COVERED}), later AS ({_later(_COVERED)}),
both_releases AS (
  SELECT aid, e.is_urban AS was, l.is_urban AS now FROM earlier e JOIN later l USING (aid, raster_id, trow, tcol))
SELECT a.aid, count(b.aid) AS common_pixels,
  {_round_up("sum(was) / nullif(count(b.aid), 0) * 100.0", 2)} AS earlier_pct,
  {_round_up("sum(now) / nullif(count(b.aid), 0) * 100.0", 2)} AS later_pct,
  count(*) FILTER (WHERE now > was) AS newly_built, count(*) FILTER (WHERE now < was) AS cleared,
  sum(now - was) / nullif(count(b.aid), 0) * 100.0 AS change_points
FROM areas a LEFT JOIN both_releases b ON a.aid = b.aid GROUP BY a.aid"""

BUILT_UP_TRANSITIONS_SQL = f"""WITH earlier AS ({SOURCE_PIXELS_SQL}), later AS ({_later(SOURCE_PIXELS_SQL)})
SELECT aid, e.urban_class AS earlier_class, l.urban_class AS later_class, count(*) AS pixels,
  sum(l.built_up - e.built_up) / 1e6 AS built_change_km2
FROM earlier e JOIN later l USING (aid, raster_id, "row", col) GROUP BY ALL"""

# Clean readings of the temperature rasters; the covering cell of a point (lon, lat).
_READINGS = f"""readings AS (
  SELECT dataset, date, "row", col, {_round_up("CAST(kelvin AS DOUBLE) - 273.15", 2)} AS temp
  FROM (SELECT DISTINCT * FROM heat_cells WHERE isfinite(kelvin) AND NOT {_isnan("kelvin")}))"""
_HEAT_ROW = "CAST(floor(11520 - lat * 128) AS INTEGER)"
_HEAT_COL = "CAST(floor(lon * 128) + 23040 AS INTEGER)"

PIXEL_HEAT_JOIN_SQL = f"""WITH {_READINGS}, px AS ({SOURCE_PIXELS_SQL}), centres AS ({PIXEL_CENTRES_SQL}),
temps AS (SELECT "row", col, avg(temp) AS temp FROM readings WHERE dataset = 'LST_Day_1km' GROUP BY ALL),
placed AS (
  SELECT p.aid, p.urban_class, {_HEAT_ROW.replace("lat", "c.lat")} AS hrow, {_HEAT_COL.replace("lon", "c.lon")} AS hcol
  FROM px p JOIN centres c USING (raster_id, "row", col))
SELECT aid, urban_class, count(*) AS pixels, count(temp) AS pixels_with_temp, avg(temp) AS avg_day_temp_C
FROM placed LEFT JOIN temps t ON t."row" = hrow AND t.col = hcol GROUP BY aid, urban_class"""

HEAT_MAP_SQL = f"""WITH {_READINGS}, centres AS ({PIXEL_CENTRES_SQL}),
shares AS (
  SELECT {_HEAT_ROW} AS "row", {_HEAT_COL} AS col, avg(CAST(value AS DOUBLE) / (dx * dy)) AS built_share
  FROM centres c JOIN (SELECT DISTINCT ON (raster_id, "row", col) * FROM raster_cells) v USING (raster_id, "row", col)
    JOIN raster_grids g USING (raster_id)
  WHERE NOT {_isnan("value")} AND (nodata IS NULL OR CAST(value AS DOUBLE) <> nodata) GROUP BY 1, 2),
temps AS (
  SELECT "row", col, (col + 0.5) / 128 - 180 AS lon, 90 - ("row" + 0.5) / 128 AS lat,
    avg(temp) FILTER (WHERE dataset = 'LST_Day_1km') AS day, avg(temp) FILTER (WHERE dataset = 'LST_Night_1km') AS night
  FROM readings GROUP BY ALL)
SELECT aid, t."row", t.col, lon, lat, day AS day_temp_C, night AS night_temp_C,
  day - avg(day) OVER (PARTITION BY aid) AS day_anomaly_C, built_share
FROM temps t JOIN areas ON lon BETWEEN lon_min AND lon_max AND lat BETWEEN lat_min AND lat_max
  LEFT JOIN shares s ON s."row" = t."row" AND s.col = t.col
WHERE day IS NOT NULL"""

STATION_VALIDATION_SQL = _stats(
    """SELECT aid, band, count(*) AS pairs, avg(gap) AS bias_C, sqrt(avg(gap * gap)) AS rmse_C,
  CASE WHEN min(air) < max(air) AND min(lst_celsius) < max(lst_celsius) THEN corr(lst_celsius, air) END AS r
FROM (
  SELECT l.aid, band, lst_celsius, avg(a.air) AS air, lst_celsius - avg(a.air) AS gap
  FROM lst_clean l JOIN (
    SELECT aid, day, unnest(['LST_Day_1km', 'LST_Night_1km']) AS air_band, unnest([air_max, air_min]) AS air
    FROM (SELECT DISTINCT * FROM stations)) a
    ON a.aid = l.aid AND air_band = band AND a.day BETWEEN l.date AND l.date + 7 AND year(a.day) = year(l.date)
  WHERE isfinite(a.air) AND a.air <> -99.9
  GROUP BY l.aid, band, l.date, lst_celsius)
GROUP BY aid, band"""
)


def _filled(measure: str) -> str:
    """A measure at month k: its own value, else the line between its neighbours."""
    before = f"last_value(CASE WHEN {measure} IS NOT NULL THEN k END IGNORE NULLS) OVER past"
    after = f"first_value(CASE WHEN {measure} IS NOT NULL THEN k END IGNORE NULLS) OVER future"
    v0 = f"last_value({measure} IGNORE NULLS) OVER past"
    v1 = f"first_value({measure} IGNORE NULLS) OVER future"
    return f"coalesce({measure}, {v0} + ({v1} - {v0}) * (k - {before}) / ({after} - {before}))"


_FILLED = f"""known AS (
  SELECT aid, year * 12 + month - 1 AS k, avg_lst_day, avg_lst_night, avg_ndvi, coalesce(day_n, 0) > 0 AS daytime
  FROM lst_m FULL JOIN ndvi_m USING (aid, year, month)),
ends AS (SELECT aid, min(k) AS k0, max(k) AS k1 FROM known GROUP BY aid),
days AS (SELECT aid, min(k) AS d0, max(k) AS d1 FROM known WHERE daytime GROUP BY aid),
every_month AS (SELECT aid, k FROM ends, LATERAL (SELECT unnest(range(k0, k1 + 1)) AS k)),
lines AS (
  SELECT aid, k, {_filled('avg_lst_day')} AS day_temp_C, {_filled('avg_lst_night')} AS night_temp_C, {_filled('avg_ndvi')} AS ndvi,
    avg_lst_day, avg_lst_night, avg_ndvi
  FROM every_month LEFT JOIN known USING (aid, k)
  WINDOW past AS (PARTITION BY aid ORDER BY k ROWS UNBOUNDED PRECEDING),
    future AS (PARTITION BY aid ORDER BY k ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
filled AS (
  SELECT aid, CAST(k // 12 AS INTEGER) AS year, CAST(k % 12 + 1 AS INTEGER) AS month, day_temp_C, night_temp_C, ndvi,
    avg_lst_day IS NULL AND day_temp_C IS NOT NULL AS day_filled,
    avg_lst_night IS NULL AND night_temp_C IS NOT NULL AS night_filled,
    avg_ndvi IS NULL AND ndvi IS NOT NULL AS ndvi_filled,
    CASE WHEN ndvi < 0.2 THEN 'High Urban' WHEN ndvi < 0.4 THEN 'Urban-Suburban' WHEN ndvi < 0.6 THEN 'Vegetated'
         WHEN ndvi IS NOT NULL THEN 'Dense Vegetation' END AS zone
  FROM lines JOIN days USING (aid) WHERE k BETWEEN d0 AND d1)"""

MONTHLY_GAP_FILLED_SQL = _with(STATS_CTE + "," + _FILLED, "SELECT * FROM filled")

DAY_TEMP_DECOMPOSITION_SQL = _with(
    STATS_CTE
    + ","
    + _FILLED
    + """,
months AS (SELECT aid, year, month, year * 12 + month AS k, day_temp_C FROM filled),
trends AS (
  SELECT m.aid, m.k, sum(n.day_temp_C * CASE WHEN abs(n.k - m.k) = 6 THEN 0.5 ELSE 1 END) / 12 AS trend_C
  FROM months m JOIN months n ON n.aid = m.aid AND n.k BETWEEN m.k - 6 AND m.k + 6
  GROUP BY m.aid, m.k HAVING count(*) = 13),
raw AS (SELECT aid, month, avg(day_temp_C - trend_C) AS season FROM months JOIN trends USING (aid, k) GROUP BY ALL),
centred AS (
  SELECT aid, month, season - avg(season) OVER w AS seasonal_C, count(*) OVER w AS n FROM raw WINDOW w AS (PARTITION BY aid))""",
    """SELECT aid, year, month, day_temp_C, trend_C, seasonal_C, day_temp_C - trend_C - seasonal_C AS remainder_C
FROM months LEFT JOIN trends USING (aid, k) LEFT JOIN (SELECT * FROM centred WHERE n = 12) USING (aid, month)""",
)

REFERENCE_SQL.update(
    {
        "coverage_trend": COVERAGE_TREND_SQL,
        "built_up_transitions": BUILT_UP_TRANSITIONS_SQL,
        "pixel_heat_join": PIXEL_HEAT_JOIN_SQL,
        "heat_map": HEAT_MAP_SQL,
        "station_validation": STATION_VALIDATION_SQL,
        "monthly_gap_filled": MONTHLY_GAP_FILLED_SQL,
        "day_temp_decomposition": DAY_TEMP_DECOMPOSITION_SQL,
    }
)

NDVI_AT_COMPOSITE_SQL = _stats(
    """SELECT aid, band, date, lst_celsius, ndvi_date, CAST(date_diff('day', date, ndvi_date) AS INTEGER) AS days_apart, ndvi
FROM (
  SELECT l.aid, l.band, l.date, l.lst_celsius, n.ndvi_date, n.ndvi,
    row_number() OVER (PARTITION BY l.aid, l.band, l.date ORDER BY abs(date_diff('day', l.date, n.ndvi_date)), n.ndvi_date) AS place
  FROM lst_clean l LEFT JOIN (
    SELECT aid, date AS ndvi_date, avg(CAST(ndvi_mean AS DOUBLE)) AS ndvi FROM ndvi_clean GROUP BY ALL
  ) n ON n.aid = l.aid AND abs(date_diff('day', l.date, n.ndvi_date)) <= 16
)
WHERE place = 1"""
)
REFERENCE_SQL["ndvi_at_composite"] = NDVI_AT_COMPOSITE_SQL

_VALID_CELLS = f"""centres AS ({PIXEL_CENTRES_SQL}), valid AS (
  SELECT raster_id, "row", col, lon, lat, CAST(value AS DOUBLE) AS value, dx * dy AS ground
  FROM centres JOIN (SELECT DISTINCT ON (raster_id, "row", col) * FROM raster_cells) USING (raster_id, "row", col)
    JOIN raster_grids USING (raster_id)
  WHERE NOT {_isnan("value")} AND (nodata IS NULL OR CAST(value AS DOUBLE) <> nodata))"""

BUILT_UP_PYRAMID_SQL = f"""WITH {_VALID_CELLS}
SELECT CAST(zoom AS INTEGER) AS zoom, CAST(floor((lon + 180) / 360 * 2 ** zoom) AS INTEGER) AS tile_x,
  CAST(floor((1 - ln(tan(radians(lat)) + 1 / cos(radians(lat))) / pi()) / 2 * 2 ** zoom) AS INTEGER) AS tile_y,
  count(*) AS cells, sum(value) / 1e6 AS built_km2, sum(value) / sum(ground) AS built_share
FROM valid, range(17) AS zooms(zoom) WHERE abs(lat) <= 85.0511 GROUP BY 1, 2, 3"""

SHARPENED_DAY_TEMP_SQL = f"""WITH {_VALID_CELLS},
coarse AS (SELECT aid, "row" AS heat_row, col AS heat_col, day_temp_C, built_share FROM ({HEAT_MAP_SQL}) WHERE built_share IS NOT NULL),
departures AS (
  SELECT day_temp_C - avg(day_temp_C) OVER w AS t, built_share - avg(built_share) OVER w AS b FROM coarse WINDOW w AS (PARTITION BY aid)),
slope AS (SELECT CASE WHEN sum(b * b) > 0 THEN sum(t * b) / sum(b * b) ELSE 0 END AS k FROM departures)
SELECT aid, raster_id, "row", col, heat_row, heat_col, day_temp_C, day_temp_C + k * (value / ground - built_share) AS sharp_temp_C
FROM valid JOIN coarse ON heat_row = {_HEAT_ROW} AND heat_col = {_HEAT_COL}, slope"""

RASTER_STATISTICS_SQL = f"""WITH means AS (
  SELECT dataset, date, "row", col, avg(CAST(kelvin AS DOUBLE)) AS v
  FROM (SELECT DISTINCT * FROM heat_cells WHERE isfinite(kelvin) AND NOT {_isnan("kelvin")}) GROUP BY ALL),
placed AS (
  SELECT aid, dataset, date, v FROM means JOIN areas
    ON (col + 0.5) / 128 - 180 BETWEEN lon_min AND lon_max AND 90 - ("row" + 0.5) / 128 BETWEEN lat_min AND lat_max),
quartiles AS (
  SELECT aid, dataset, date, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS q2, quantile_cont(v, 0.75) AS q3
  FROM placed GROUP BY ALL)
SELECT aid, dataset, date, count(*) AS count, min(v) AS minimum, max(v) AS maximum, avg(v) AS mean,
  stddev_pop(v) AS standard_deviation, var_pop(v) AS variance, any_value(q3) AS upper_quartile,
  max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_1_5_iqr, any_value(q2) AS median,
  min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_1_5_iqr, any_value(q1) AS lower_quartile
FROM placed JOIN quartiles USING (aid, dataset, date) GROUP BY aid, dataset, date"""

_MONTHS = _stats("SELECT aid, year, month, avg_lst_day, avg_lst_night, avg_ndvi, zone FROM monthly")
_PUBLISHED = "TIMESTAMPTZ '2024-01-01 00:00:00+00'"

REPORT_RESTATEMENTS_SQL = f"""WITH lst_then AS (SELECT * FROM lst_stats WHERE received_at < {_PUBLISHED}),
ndvi_then AS (SELECT * FROM ndvi_stats WHERE received_at < {_PUBLISHED}),
p AS ({_MONTHS.replace("lst_stats", "lst_then").replace("ndvi_stats", "ndvi_then")}), c AS ({_MONTHS})
SELECT aid, year, month,
  CASE WHEN p.year IS NULL THEN 'added' WHEN c.year IS NULL THEN 'removed' ELSE 'changed' END AS status,
  p.avg_lst_day AS published_day_C, c.avg_lst_day AS current_day_C, p.avg_lst_night AS published_night_C,
  c.avg_lst_night AS current_night_C, p.avg_ndvi AS published_ndvi, c.avg_ndvi AS current_ndvi,
  p.zone AS published_zone, c.zone AS current_zone
FROM p FULL JOIN c USING (aid, year, month)
WHERE year < 2024 AND (p.year IS NULL OR c.year IS NULL OR p.avg_lst_day IS DISTINCT FROM c.avg_lst_day
  OR p.avg_lst_night IS DISTINCT FROM c.avg_lst_night OR p.avg_ndvi IS DISTINCT FROM c.avg_ndvi OR p.zone IS DISTINCT FROM c.zone)"""

ZONE_REPORT_TABLE_SQL = f"""SELECT aid AS "Area", zone AS "Zone", avg_day_temp_C AS "Mean day temperature (°C)",
  avg_night_temp_C AS "Mean night temperature (°C)", avg_ndvi AS "Mean NDVI" FROM ({ZONE_SUMMARY_SQL})"""

REFERENCE_SQL.update(
    {
        "built_up_pyramid": BUILT_UP_PYRAMID_SQL,
        "sharpened_day_temp": SHARPENED_DAY_TEMP_SQL,
        "raster_statistics": RASTER_STATISTICS_SQL,
        "report_restatements": REPORT_RESTATEMENTS_SQL,
        "zone_report_table": ZONE_REPORT_TABLE_SQL,
    }
)

HEATWAVE_STREAM_SQL = """WITH hot AS (
  SELECT DISTINCT station_id, aid, day, air_max FROM stations WHERE air_max >= 30 AND isfinite(air_max)),
runs AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY station_id ORDER BY day) AS INTEGER) AS run FROM hot)
SELECT station_id, min(day) AS first_day, arg_min(aid, day) AS aid, max(day) AS last_day, count(*) AS days,
  max(air_max) AS peak_C, avg(air_max) AS mean_C
FROM runs GROUP BY station_id, run HAVING count(*) >= 3"""
REFERENCE_SQL["heatwave_stream"] = HEATWAVE_STREAM_SQL
