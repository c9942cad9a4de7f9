"""Report runs, incremental merges and streams against the batch jobs."""

import os
import random

import pytest
from pyspark.sql import functions as F

from tests.helpers import compare_frames, data_dir
from urbanheat.plans import jobs
from urbanheat.plans.incremental import MonthlyMaintainer, split_at
from urbanheat.plans.study import Study
from urbanheat.session import list_names
from urbanheat.streaming import deliveries


def _folder_without_cells(src: str, dst: str) -> str:
    os.makedirs(dst, exist_ok=True)
    for t in ("lst_stats", "ndvi_stats", "areas", "raster_grids"):
        os.symlink(os.path.join(src, f"{t}.parquet"), os.path.join(dst, f"{t}.parquet"))
    return dst


def test_incremental_merge_equals_batch_for_any_cutoff(spark):
    folder = data_dir("sf0.001")
    want = jobs.monthly_analysis(spark, folder).toPandas()
    for cutoff in ("2018-06-01T00:00:00Z", "2023-03-01T00:00:00Z"):
        got = jobs.monthly_incremental_merge(spark, folder, cutoff=cutoff).toPandas()
        assert compare_frames(got, want) == []


def test_incremental_merge_resumes_after_a_stop(spark, scratch):
    folder = data_dir("sf0.001")
    s = Study(spark, folder)
    root = os.path.join(scratch, "keeper")
    cutoff = "2021-01-01T00:00:00Z"
    lst1, lst2 = split_at(s.lst_landing, cutoff)
    ndvi1, ndvi2 = split_at(s.ndvi_landing, cutoff)
    cov = s.coverage
    # First run stops after its first batch.
    MonthlyMaintainer(spark, root, coverage=cov).apply_batches([("batch-0001", lst1, ndvi1)])
    # The first batch is applied again by hand (a replay after a failure).
    MonthlyMaintainer(spark, root, coverage=cov).apply(lst1, ndvi1)
    keeper = MonthlyMaintainer(spark, root, coverage=cov)
    keeper.apply_batches([("batch-0001", lst1, ndvi1), ("batch-0002", lst2, ndvi2)])
    assert sorted(list_names(spark, f"{root}/_committed")) == ["batch-0001", "batch-0002"]
    want = jobs.monthly_analysis(spark, folder).toPandas()
    assert compare_frames(keeper.monthly().toPandas(), want) == []


def _split_into_files(spark, df, folder, n, seed):
    """Write the rows of ``df`` as ``n`` Parquet files in shuffled order."""
    rows = df.withColumn("_f", (F.rand(seed) * n).cast("int"))
    order = list(range(n))
    random.Random(seed).shuffle(order)
    for i, f in enumerate(order):
        rows.where(F.col("_f") == f).drop("_f").coalesce(1).write.parquet(os.path.join(folder, f"part-{i:03d}"))
    return folder


def test_monthly_stream_any_order_and_restart(spark, scratch):
    folder = data_dir("sf0.001")
    s = Study(spark, folder)
    lst_dir = os.path.join(scratch, "lst")
    ndvi_dir = os.path.join(scratch, "ndvi")
    os.makedirs(lst_dir)
    os.makedirs(ndvi_dir)
    staged = os.path.join(scratch, "staged")
    _split_into_files(spark, s.lst_landing, os.path.join(staged, "lst"), 6, 11)
    _split_into_files(spark, s.ndvi_landing, os.path.join(staged, "ndvi"), 3, 5)

    def land(kind, names):
        for name in names:
            src = os.path.join(staged, kind, name)
            for f in os.listdir(src):
                if f.endswith(".parquet"):
                    os.symlink(os.path.join(src, f), os.path.join(scratch, kind, f"{name}-{f}"))

    root = os.path.join(scratch, "stream")
    lst_parts = sorted(os.listdir(os.path.join(staged, "lst")))
    ndvi_parts = sorted(os.listdir(os.path.join(staged, "ndvi")))
    land("lst", lst_parts[:3])
    land("ndvi", ndvi_parts[:1])
    deliveries.maintain_monthly(spark, lst_dir, ndvi_dir, root, hotspots=True, max_files_per_trigger=1)
    # The stream stops; more deliveries land; it restarts from its checkpoint.
    land("lst", lst_parts[3:])
    land("ndvi", ndvi_parts[1:])
    keeper = deliveries.maintain_monthly(
        spark, lst_dir, ndvi_dir, root, hotspots=True, max_files_per_trigger=2
    )
    want = jobs.monthly_analysis(spark, folder).drop("ghsl_urban_pct").toPandas()
    assert compare_frames(keeper.monthly().toPandas(), want) == []
    want_top = jobs.top_hotspots(spark, folder).toPandas()
    assert compare_frames(keeper.top_hotspots().toPandas(), want_top) == []


def test_late_stream_depends_only_on_record_columns(spark, scratch):
    folder = data_dir("sf0.001")
    s = Study(spark, folder)
    staged = _split_into_files(spark, s.lst_landing, os.path.join(scratch, "staged"), 4, 3)
    lst_dir = os.path.join(scratch, "lst")
    os.makedirs(lst_dir)
    for name in sorted(os.listdir(staged)):
        for f in os.listdir(os.path.join(staged, name)):
            if f.endswith(".parquet"):
                os.symlink(os.path.join(staged, name, f), os.path.join(lst_dir, f"{name}-{f}"))
    one = deliveries.late_composites(spark, lst_dir, os.path.join(scratch, "a"), max_files_per_trigger=1)
    batch = jobs.late_composites_stream(spark, folder)
    assert compare_frames(one.closed_means().toPandas(), batch.toPandas()) == []
    late = one.late_records()
    assert late.where(F.col("received_at").isNull()).count() == 0


def test_pixel_table_keeps_no_raw_copy_of_its_cells(spark, scratch, monkeypatch):
    """Cropped cells are needed twice; a checkpoint would store them uncompressed."""
    monkeypatch.setattr(type(spark.range(1)), "checkpoint", lambda *_: pytest.fail("checkpointed"))
    stored = jobs.built_up_pixels(spark, data_dir("sf0.001"), scratch)
    counted = spark.read.parquet(f"{scratch}/report").agg({"rows_valid": "sum"}).first()[0]
    assert stored.count() == counted > 0
