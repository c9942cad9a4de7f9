"""Structured Streaming over statistics deliveries.

The statistics tables are read as file streams (each new Parquet file is a
new set of deliveries). Every micro-batch goes through ``foreachBatch`` into an
idempotent maintainer, so the stream's checkpoint (offsets and commits, kept
in the shared folder) is enough for a stopped query to restart where it left
off: a batch replayed after a failure merges to the same state, and no
delivery is counted twice.

Results do not depend on arrival order or batch sizes: each batch only moves
the per-composite state forward (latest delivery wins, ties drop the
composite), and derived rows are recomputed from that state for the
months the batch touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from urbanheat.functions.dates import utc_month_end
from urbanheat.functions.numeric import mean_of_decimals
from urbanheat.operators import ingest
from urbanheat.operators.composites import CompositeStore
from urbanheat.plans.incremental import MonthlyMaintainer, month_of
from urbanheat.session import ensure_checkpoint_dir
from urbanheat.sources.months import read_months, replace_months
from urbanheat.sources.tables import STATS_COLUMNS, STATS_SCHEMA

#: Delivery files that one micro-batch takes, so that a long history arrives in steps.
FILES_PER_BATCH = 1000


def read_deliveries(spark: SparkSession, path: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Statistics delivery files at ``path`` as a stream; each new file adds
    deliveries. ``path`` is a folder or a glob pattern (see ``table_files``)."""
    return spark.readStream.schema(STATS_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(path)


def table_files(data_dir: str, name: str) -> str:
    """A pattern for the files of a Parquet table, be it one file or a folder of
    parts; a stream does not accept the plain path of a single file."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool = True):
    """Run a foreachBatch query; with ``available_now`` process what exists, then stop."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def maintain_monthly(
    spark: SparkSession,
    lst_path: str,
    ndvi_path: str,
    root: str,
    coverage: DataFrame | None = None,
    hotspots: bool = False,
    max_files_per_trigger: int = FILES_PER_BATCH,
    available_now: bool = True,
) -> MonthlyMaintainer:
    """Keep the monthly table (and optionally the hotspot table) under ``root``
    current from both statistics streams (see ``read_deliveries`` for the paths)."""
    ensure_checkpoint_dir(spark)
    keeper = MonthlyMaintainer(spark, root, coverage=coverage, hotspots=hotspots)
    lst = read_deliveries(spark, lst_path, max_files_per_trigger).withColumn("_source", F.lit("lst"))
    ndvi = read_deliveries(spark, ndvi_path, max_files_per_trigger).withColumn("_source", F.lit("ndvi"))
    both = lst.unionByName(ndvi)

    def handle(batch: DataFrame, batch_id: int) -> None:
        keeper.apply(
            batch.where(F.col("_source") == "lst").select(*STATS_COLUMNS),
            batch.where(F.col("_source") == "ndvi").select(*STATS_COLUMNS),
            batch_id,
        )

    _run(both, handle, f"{root.rstrip('/')}/_stream_checkpoint", available_now)
    return keeper


# ---------------------------------------------------------------------------
# Late composites

LATE_COLUMNS = ("aid", "year", "month", "avg_lst_day_on_time", "late_records")


def day_records_with_lateness(current: DataFrame, lateness_days: int) -> DataFrame:
    """Valid current day records with an ``on_time`` flag: delivered before the
    end of the composite's month (UTC) plus the allowed lateness."""
    valid = ingest.with_reason(current, ingest.LST_MEASURES).where(
        F.col("reason").isNull() & (F.col("dataset") == ingest.DAY_BAND)
    )
    rec = valid.select(
        "aid",
        "file_name",
        "date",
        "received_at",
        ingest.kelvin_to_celsius(F.col("mean")).alias("lst_celsius"),
    )
    d = F.to_date("date", "yyyy-MM-dd")
    rec = rec.withColumn("year", F.year(d)).withColumn("month", F.month(d))
    deadline = utc_month_end(F.col("year"), F.col("month"), lateness_days)
    return rec.withColumn("on_time", F.col("received_at") < deadline)


def closed_month_means(records: DataFrame) -> DataFrame:
    """Per (aid, year, month) with an on-time record: mean of on-time values and
    the number of late records."""
    out = records.groupBy("aid", "year", "month").agg(
        mean_of_decimals(F.when(F.col("on_time"), F.col("lst_celsius")), 2).alias("avg_lst_day_on_time"),
        F.count(F.when(~F.col("on_time"), F.lit(1))).alias("late_records"),
        F.count(F.when(F.col("on_time"), F.lit(1))).alias("_on_time"),
    )
    return out.where(F.col("_on_time") > 0).select(*LATE_COLUMNS)


_MONTH = T.StructType().add("year", T.IntegerType()).add("month", T.IntegerType())
CLOSED_MEANS = T.StructType([T.StructField("aid", T.StringType()), *_MONTH]).add("avg_lst_day_on_time", "double").add("late_records", "long")
LATE_RECORDS = T.StructType(
    [
        *(T.StructField(name, T.StringType()) for name in ("aid", "file_name", "date")),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("lst_celsius", T.DoubleType()),
        *_MONTH,
    ]
)


class LateCompositeKeeper:
    """Closed monthly day means, recomputed for the months a batch touches, with
    late records diverted to a side table."""

    def __init__(self, spark: SparkSession, root: str, lateness_days: int = 45):
        self.spark = spark
        self.root = root.rstrip("/")
        self.lateness_days = lateness_days
        self.store = CompositeStore(spark, f"{self.root}/lst_current")

    def apply(self, batch: DataFrame) -> None:
        months = sorted({*self.store.merge(batch)} - {"none"})
        if not months:
            return
        records = day_records_with_lateness(self.store.current(months), self.lateness_days).checkpoint()
        late = records.where(~F.col("on_time")).drop("on_time")
        replace_months(closed_month_means(records).withColumn("part", month_of()), f"{self.root}/closed_means", months)
        replace_months(late.withColumn("part", month_of()), f"{self.root}/late_records", months)

    def closed_means(self) -> DataFrame:
        return read_months(self.spark, f"{self.root}/closed_means", CLOSED_MEANS)

    def late_records(self) -> DataFrame:
        return read_months(self.spark, f"{self.root}/late_records", LATE_RECORDS)


def late_composites(
    spark: SparkSession,
    lst_path: str,
    root: str,
    lateness_days: int = 45,
    max_files_per_trigger: int = FILES_PER_BATCH,
    available_now: bool = True,
) -> LateCompositeKeeper:
    ensure_checkpoint_dir(spark)
    keeper = LateCompositeKeeper(spark, root, lateness_days)

    def handle(batch: DataFrame, _batch_id: int) -> None:
        keeper.apply(batch)

    _run(read_deliveries(spark, lst_path, max_files_per_trigger), handle, f"{keeper.root}/_stream_checkpoint", available_now)
    return keeper
