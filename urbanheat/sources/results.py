"""Sinks for result tables and the reader that loads them back.

Summaries are small and are written as one named, headered CSV file each (a
single part file moved into place); large tables such as pixels are written in
parallel as Parquet.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from urbanheat.session import ensure_checkpoint_dir, list_names, move_file, path_exists, remove_own_dir
from urbanheat.sources.tables import STATS_CSV_HEADERS, STATS_TEXT_COLUMNS


def write_parquet(df: DataFrame, path: str, partition_by: tuple[str, ...] = (), mode: str = "errorifexists") -> None:
    """Write a table in parallel; by default fail if the path already exists."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_pixels(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Persist a pixel table in parallel, as Parquet (default) or headered CSV.

    Rows are sorted by area within each file, so the Parquet statistics let a
    later run that filters on a few areas skip most row groups (a folder per
    area would mean millions of folders for many areas)."""
    w = df.sortWithinPartitions("aid").write.mode("errorifexists")
    if fmt == "csv":
        w.option("header", True).csv(path)
    else:
        w.parquet(path)


def write_stats_csv(stats: DataFrame, path: str) -> None:
    """Area statistics (see ``heat_cells.raster_statistics``) as headered CSV files with the
    columns of a statistics download, which ``read_stats_csv`` and the report run read."""
    derived = {
        "file_name": F.concat_ws("_", "dataset", F.date_format("date", "yyyyDDD"), "aid"),
        "range": F.format_string("(%s,%s)", F.col("minimum").cast("string"), F.col("maximum").cast("string")),
    }
    columns = [derived.get(c, F.col(c)).alias(heading) for c, heading in zip(STATS_TEXT_COLUMNS, STATS_CSV_HEADERS)]
    stats.select(*columns).write.mode("errorifexists").option("header", True).option("escape", '"').csv(path)


def _single_part(df: DataFrame, order) -> DataFrame:
    """All rows in one partition, for a single writer. They are computed and sorted in
    parallel and kept in the checkpoint folder; the writer only copies one sorted
    part after the other."""
    ensure_checkpoint_dir(df.sparkSession)
    return (df.orderBy(*order) if order else df).checkpoint().coalesce(1)


def write_csv_dir(df: DataFrame, path: str, order=()) -> None:
    """One headered CSV part file in folder ``path``, overwritten on rerun."""
    _single_part(df, order).write.mode("overwrite").option("header", True).csv(path)


def write_csv_file(df: DataFrame, path: str, order=()) -> None:
    """One named, headered CSV file, rows sorted by ``order`` (else as they come).

    The single part file is written to a staging folder next to the target,
    then moved into place; the staging folder is this run's own and is
    removed afterwards. An older file of the same name is replaced.
    """
    parent = path.rsplit("/", 1)[0]
    staging = f"{parent}/_staging-{uuid.uuid4().hex[:12]}"
    _single_part(df, order).write.mode("errorifexists").option("header", True).csv(staging)
    parts = [n for n in list_names(df.sparkSession, staging) if n.startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {staging}, found {parts}")
    move_file(df.sparkSession, f"{staging}/{parts[0]}", path, replace=True)
    remove_own_dir(df.sparkSession, staging)


# Typed schemas of the report files, for reading them back.
RESULT_SCHEMAS = {
    "monthly": T.StructType(
        [
            T.StructField("aid", T.StringType()),
            T.StructField("year", T.IntegerType()),
            T.StructField("month", T.IntegerType()),
            T.StructField("avg_lst_day", T.DoubleType()),
            T.StructField("avg_lst_day_min", T.DoubleType()),
            T.StructField("avg_lst_day_max", T.DoubleType()),
            T.StructField("avg_lst_night", T.DoubleType()),
            T.StructField("avg_ndvi", T.DoubleType()),
            T.StructField("avg_ndvi_min", T.DoubleType()),
            T.StructField("avg_ndvi_max", T.DoubleType()),
            T.StructField("zone", T.StringType()),
            T.StructField("ghsl_urban_pct", T.DoubleType()),
        ]
    ),
    "seasonal": T.StructType(
        [
            T.StructField("aid", T.StringType()),
            T.StructField("season", T.StringType()),
            T.StructField("avg_day_temp_C", T.DoubleType()),
            T.StructField("avg_night_temp_C", T.DoubleType()),
            T.StructField("avg_ndvi", T.DoubleType()),
        ]
    ),
    "yearly": T.StructType(
        [
            T.StructField("aid", T.StringType()),
            T.StructField("year", T.IntegerType()),
            T.StructField("avg_day_temp_C", T.DoubleType()),
            T.StructField("avg_night_temp_C", T.DoubleType()),
            T.StructField("avg_ndvi", T.DoubleType()),
        ]
    ),
    "zone": T.StructType(
        [
            T.StructField("aid", T.StringType()),
            T.StructField("zone", T.StringType()),
            T.StructField("avg_day_temp_C", T.DoubleType()),
            T.StructField("avg_night_temp_C", T.DoubleType()),
            T.StructField("avg_ndvi", T.DoubleType()),
        ]
    ),
    "hotspots": T.StructType(
        [
            T.StructField("aid", T.StringType()),
            T.StructField("rank", T.IntegerType()),
            T.StructField("year", T.IntegerType()),
            T.StructField("month", T.IntegerType()),
            T.StructField("avg_lst_day", T.DoubleType()),
            T.StructField("avg_ndvi", T.DoubleType()),
            T.StructField("zone", T.StringType()),
        ]
    ),
    "structure": T.StructType(
        [
            T.StructField("aid", T.StringType()),
            T.StructField("urban_class", T.StringType()),
            T.StructField("pixel_count", T.LongType()),
            T.StructField("avg_built_up_m2", T.DoubleType()),
        ]
    ),
}


def read_result(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A written report file (or folder of part files) as a typed table.

    Columns bind by header name; a monthly file written without pixels has no
    ``ghsl_urban_pct`` and is read without it.
    """
    raw = spark.read.option("header", True).option("enforceSchema", False).csv(path)
    schema = RESULT_SCHEMAS[table]
    present = set(raw.columns)
    cols = [raw[f.name].try_cast(f.dataType).alias(f.name) for f in schema.fields if f.name in present]
    return raw.select(*cols)


def reload_results(spark: SparkSession, out_dir: str, files: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """Every report table found in ``out_dir``, typed.

    ``files`` maps a table to its file stem (default: the table name); a table
    is found as ``<stem>.csv`` or as a folder ``<stem>/`` of part files.
    """
    files = files or {t: t for t in RESULT_SCHEMAS}
    found = {}
    names = set(list_names(spark, out_dir))
    for table, stem in files.items():
        for candidate in (f"{stem}.csv", stem):
            if candidate in names and path_exists(spark, f"{out_dir}/{candidate}"):
                found[table] = read_result(spark, f"{out_dir}/{candidate}", table)
                break
    return found
