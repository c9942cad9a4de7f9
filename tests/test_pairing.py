"""Nearest vegetation record by date against a search through all of them."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from urbanheat.operators.pairing import nearest_ndvi


@pytest.mark.parametrize("tolerance", [0, 1, 16])
def test_nearest_date_equals_a_search_through_all(spark, tolerance):
    rng, start = random.Random(tolerance), date(1969, 11, 1)
    lst = [(f"a{rng.randrange(3)}", band, start + timedelta(days=k), float(k)) for band in "DN" for k in range(0, 200, 3)]
    ndvi = [(f"a{rng.randrange(4)}", start + timedelta(days=rng.randrange(-40, 240)), rng.random()) for _ in range(60)]
    ndvi += ndvi[:5]
    tables = (
        spark.createDataFrame(lst, "aid string, band string, date date, lst_celsius double"),
        spark.createDataFrame(ndvi, "aid string, date date, ndvi_mean double"),
    )
    want = {}
    for aid, band, day, _ in lst:
        near = sorted((abs((d - day).days), d) for a, d, _ in ndvi if a == aid and abs((d - day).days) <= tolerance)
        values = [v for a, d, v in ndvi if near and a == aid and d == near[0][1]]
        want[aid, band, day] = (near[0][1], (near[0][1] - day).days, pytest.approx(sum(values) / len(values))) if near else (None,) * 3
    got = nearest_ndvi(*tables, tolerance).collect()
    assert len(got) == len(lst)
    assert {(r.aid, r.band, r.date): (r.ndvi_date, r.days_apart, r.ndvi) for r in got} == want
    assert nearest_ndvi(tables[0], tables[1].where(F.lit(False)), tolerance).where("ndvi_date IS NULL").count() == len(lst)
