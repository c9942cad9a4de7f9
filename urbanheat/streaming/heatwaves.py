"""Heat waves at weather stations, from daily readings that arrive as a stream.

The stream only keeps the hot days: Spark's file sink writes every batch exactly
once, also when a stopped query is started again. Heat waves are runs of the stored
days, so a late reading still lengthens a run or joins two, in whatever order and
batches the readings come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urbanheat.functions.classify import HOT_THRESHOLD_C
from urbanheat.operators.stations import ERROR_CODE
from urbanheat.session import ensure_checkpoint_dir
from urbanheat.sources.tables import STATIONS_SCHEMA
from urbanheat.streaming.deliveries import FILES_PER_BATCH

HOT_DAYS = "station_id string, aid string, day date, air_max double"


def keep_hot_days(spark: SparkSession, path: str, root: str, threshold: float = HOT_THRESHOLD_C, max_files: int = FILES_PER_BATCH) -> DataFrame:
    """Store the hot days of all readings at ``path`` that ``root`` has not seen yet and
    return all stored ones. Failed and non-finite readings are never hot."""
    ensure_checkpoint_dir(spark)
    readings = spark.readStream.schema(STATIONS_SCHEMA).option("maxFilesPerTrigger", max_files).parquet(path)
    air = F.col("air_max")
    hot = readings.where((air >= threshold) & (air < float("inf")) & (air != ERROR_CODE)).select("station_id", "aid", "day", "air_max")
    sink = hot.writeStream.format("parquet").option("path", f"{root}/hot_days").option("checkpointLocation", f"{root}/_stream_checkpoint")
    sink.trigger(availableNow=True).start().awaitTermination()
    return spark.read.schema(HOT_DAYS).parquet(f"{root}/hot_days")


def heat_waves(hot_days: DataFrame, least: int = 3) -> DataFrame:
    """Runs of at least ``least`` successive hot days of a station, which no hot day adjoins.

    A reading delivered twice counts once. A station's days are few, so each is sorted
    in one task."""
    once = hot_days.groupBy("station_id", "day").agg(F.max("air_max").alias("air_max"), F.min("aid").alias("aid"))
    place = F.row_number().over(Window.partitionBy("station_id").orderBy("day"))
    runs = once.withColumn("run", F.date_sub("day", place)).groupBy("station_id", "run")
    found = runs.agg(
        F.min("day").alias("first_day"),
        F.min_by("aid", "day").alias("aid"),
        F.max("day").alias("last_day"),
        F.count("*").alias("days"),
        F.max("air_max").alias("peak_C"),
        F.avg("air_max").alias("mean_C"),
    )
    return found.where(F.col("days") >= least).drop("run")
