"""Shared test helpers: the data folder, DuckDB views and table comparison."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = (
    "lst_stats",
    "ndvi_stats",
    "areas",
    "raster_grids",
    "raster_cells",
    "later_raster_cells",
    "heat_cells",
    "stations",
)


def data_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duckdb_frame(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        elif str(s.dtype).startswith("datetime64"):
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object:
            sample = s.dropna()
            if len(sample) and hasattr(sample.iloc[0], "isoformat") and not isinstance(sample.iloc[0], str):
                out[c] = pd.to_datetime(s).astype("datetime64[us]")
    return out


def _key(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return (0, "")
    if isinstance(v, float):
        return (1, round(v, 6))
    return (1, str(v))


def _same(a, b, rel: float, abs_: float) -> bool:
    a_null = a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NaT
    b_null = b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NaT
    if a_null or b_null:
        return a_null and b_null
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return str(a) == str(b)


def compare_frames(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-9) -> list[str]:
    """Order-insensitive comparison; returns a list of differences (empty when equal)."""
    problems = []
    if list(got.columns) != list(want.columns):
        return [f"columns differ: {list(got.columns)} vs {list(want.columns)}"]
    if len(got) != len(want):
        problems.append(f"row counts differ: {len(got)} vs {len(want)}")
    g = _normalise(got).astype(object).where(pd.notna(got), None).values.tolist()
    w = _normalise(want).astype(object).where(pd.notna(want), None).values.tolist()
    g.sort(key=lambda r: [_key(v) for v in r])
    w.sort(key=lambda r: [_key(v) for v in r])
    for i, (a, b) in enumerate(zip(g, w)):
        for j, (x, y) in enumerate(zip(a, b)):
            if not _same(x, y, rel, abs_):
                problems.append(f"row {i} col {got.columns[j]}: {x!r} vs {y!r}")
                break
        if len(problems) > 10:
            break
    return problems
