"""Persisted tables after stops and replays."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.helpers import compare_frames, data_dir
from urbanheat.operators.composites import CompositeStore, composite_state, current_composites, month_part
from urbanheat.plans import incremental
from urbanheat.plans.study import Study
from urbanheat.sources.months import append_rows, read_months, replace_months

SCHEMA = T.StructType().add("id", "long")


def test_store_survives_stops_and_replays(spark, scratch):
    landing = Study(spark, data_dir("sf0.001")).lst_landing
    early = landing.where("received_at < '2021-01-01'")
    late = landing.where("received_at >= '2021-01-01'")
    store = CompositeStore(spark, os.path.join(scratch, "store"))
    assert store.current().isEmpty()
    store.merge(early)
    assert compare_frames(store.current().toPandas(), current_composites(early).toPandas()) == []
    # A stopped merge may have written the state of some composites.
    half = composite_state(late).where(F.xxhash64("date") % 2 == 0)
    append_rows(half.withColumn("part", month_part(F.col("date"))), store.path)
    for _ in range(2):
        store.merge(late)
        assert compare_frames(store.current().toPandas(), current_composites(landing).toPandas()) == []


def test_store_of_an_empty_table(spark, scratch):
    landing = Study(spark, data_dir("sf0.001")).lst_landing.limit(0)
    store = CompositeStore(spark, os.path.join(scratch, "store"))
    assert store.merge(landing) == [] and store.current().isEmpty()


def test_months_are_replaced_and_emptied(spark, scratch):
    path = os.path.join(scratch, "table")
    for number in range(5):
        month = f"2020-0{number % 3 + 1}"
        replace_months(spark.range(number, number + 2).withColumn("part", F.lit(month)), path, [month])
    assert sorted(r.id for r in read_months(spark, path, SCHEMA).collect()) == [2, 3, 3, 4, 4, 5]
    assert sorted(r.id for r in read_months(spark, path, SCHEMA, ["2020-03"]).collect()) == [2, 3]
    replace_months(spark.range(0).withColumn("part", F.lit("2020-02")), path, ["2020-02"])
    assert sorted(r.id for r in read_months(spark, path, SCHEMA).collect()) == [2, 3, 3, 4]


def test_a_batch_stopped_before_its_months_are_written_is_repeated(spark, scratch, monkeypatch):
    study = Study(spark, data_dir("sf0.001"))
    early, late = incremental.split_at(study.lst_landing, "2022-01-01")
    none = study.ndvi_landing.limit(0)
    keeper = incremental.MonthlyMaintainer(spark, os.path.join(scratch, "kept"), hotspots=True)
    keeper.apply_batches([("first", early, none)])
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):

        def stop(*_):
            raise InterruptedError

        patched.setattr(incremental, "replace_months", stop)
        keeper.apply_batches([("first", early, none), ("second", late, none)])
    keeper.apply_batches([("first", early, none), ("second", late, none)])
    whole = incremental.MonthlyMaintainer(spark, os.path.join(scratch, "whole"), hotspots=True)
    whole.apply(study.lst_landing, none)
    assert compare_frames(keeper.monthly().toPandas(), whole.monthly().toPandas()) == []
    assert compare_frames(keeper.top_hotspots().toPandas(), whole.top_hotspots().toPandas()) == []


def test_a_busy_month_is_written_by_many_tasks(spark, scratch):
    path = os.path.join(scratch, "busy")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    try:
        append_rows(spark.range(0, 400_000, 1, 8).select(F.xxhash64("id").alias("id"), F.lit("2020-01").alias("part")), path)
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len([name for name in os.listdir(os.path.join(path, "part=2020-01")) if name.endswith(".parquet")]) > 3
