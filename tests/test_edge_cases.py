"""Hand-worked cases at the edges of statistics, zones and streams."""

import os

from pyspark.sql import functions as F

from tests.helpers import compare_frames, data_dir
from urbanheat import session
from urbanheat.operators import statistics, summaries
from urbanheat.plans import jobs
from urbanheat.streaming import deliveries


def test_constant_series_have_no_line_or_correlation(spark):
    rows = spark.range(0, 12, 1, 4).select(
        F.lit("a").alias("aid"), F.lit(2020).alias("year"), (F.col("id") + 1).cast("int").alias("month"),
        (F.col("id") * 1.7).alias("rising"), F.lit(0.2014).alias("flat"),
    )
    flat_ndvi = rows.withColumnRenamed("rising", "avg_lst_day").withColumnRenamed("flat", "avg_ndvi")
    line = statistics.temp_ndvi_regression(flat_ndvi)
    assert tuple(line.first()) == ("a", None, None, 12)
    assert statistics.temp_ndvi_fitted(flat_ndvi, line).where("fitted IS NOT NULL").count() == 0
    assert tuple(statistics.temp_ndvi_correlation(flat_ndvi).first()) == ("a", None, 12)
    flat_temp = rows.withColumnRenamed("flat", "avg_lst_day").withColumnRenamed("rising", "avg_ndvi")
    assert tuple(statistics.temp_ndvi_correlation(flat_temp).first()) == ("a", None, 12)


def test_months_without_ndvi_have_no_zone(spark):
    months = [(1, "Urban", 0.3), (2, "Urban", 0.35), (3, "Dense Vegetation", None), (4, "Urban", 0.3), (6, "Vegetated", 0.5)]
    monthly = spark.createDataFrame([("a", 2020, m, z, n) for m, z, n in months], "aid string, year int, month int, zone string, avg_ndvi double")
    moves = [tuple(r)[1:5] for r in summaries.zone_transitions(monthly).collect()]
    assert moves == [(2020, 6, "Urban", "Vegetated")]
    runs = {r["zone"]: tuple(r)[2:] for r in summaries.zone_persistence(monthly).collect()}
    assert runs == {"Urban": (1, 3, "2020-01", "2020-04"), "Vegetated": (1, 1, "2020-06", "2020-06")}


def test_lateness_is_counted_in_utc(spark):
    day = dict(aid="a", file_name="f", dataset="LST_Day_1km", date="2020-02-02", minimum="290", maximum="310", mean="300", standard_deviation="1")
    rows = [{**day, "received_at": t} for t in ("2020-04-14 23:59:59", "2020-04-15 00:00:00")]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        records = spark.createDataFrame(rows).withColumn("received_at", F.col("received_at").cast("timestamp")).checkpoint()
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        on_time = [r["on_time"] for r in deliveries.day_records_with_lateness(records, 45).orderBy("received_at").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert on_time == [True, False]


def test_streams_read_tables_stored_as_folders(spark, scratch):
    for name in ("lst_stats", "ndvi_stats"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    for name in ("areas", "raster_grids", "raster_cells"):
        os.symlink(f"{data_dir('sf0.001')}/{name}.parquet", f"{scratch}/{name}.parquet")
    want = jobs.top_hotspots(spark, scratch).toPandas()
    root = f"{scratch}/state"
    assert len(want) and compare_frames(jobs.hotspots_stream(spark, scratch, root).toPandas(), want) == []
    assert compare_frames(jobs.hotspots_stream(spark, scratch, root).toPandas(), want) == []
    assert jobs.late_composites_stream(spark, scratch).count() > 0


def test_shared_folder_without_a_setting(spark):
    root = session.shared_root(spark)
    assert root and spark.sparkContext.getCheckpointDir()
