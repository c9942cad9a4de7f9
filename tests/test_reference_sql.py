"""Every job with reference SQL returns the same rows as DuckDB running it."""

import os

import pytest

from tests.helpers import compare_frames, data_dir, duckdb_frame
from urbanheat.plans import jobs
from urbanheat.plans.sql import REFERENCE_SQL

HEAVY = {"pixel_centres", "reproject_nearest"}


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sf001(spark, name):
    folder = data_dir("sf0.01")
    got = getattr(jobs, name)(spark, folder).toPandas()
    want = duckdb_frame(REFERENCE_SQL[name], folder)
    assert compare_frames(got, want) == []


@pytest.mark.parametrize("name", sorted(set(REFERENCE_SQL) - HEAVY))
def test_matches_reference_odd_rows(spark, name):
    """The odd tables carry nulls, repeated rows and repeated keys."""
    folder = data_dir("odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables")
    got = getattr(jobs, name)(spark, folder).toPandas()
    want = duckdb_frame(REFERENCE_SQL[name], folder)
    assert compare_frames(got, want) == []
