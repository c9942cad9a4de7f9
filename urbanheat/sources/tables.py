"""Readers for the input tables, each with a declared schema.

Statistics deliveries are kept as text in their landing form; typing happens in
the ingest operators, so a malformed field becomes a quarantined record rather
than a failed read. Columns bind by name, never by position.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from urbanheat.session import ensure_checkpoint_dir, path_exists

# Text fields of a statistics export, in export order, as snake-case names.
STATS_TEXT_COLUMNS = (
    "file_name",
    "dataset",
    "aid",
    "date",
    "count",
    "minimum",
    "maximum",
    "range",
    "mean",
    "standard_deviation",
    "variance",
    "upper_quartile",
    "upper_1_5_iqr",
    "median",
    "lower_1_5_iqr",
    "lower_quartile",
)
STATS_COLUMNS = STATS_TEXT_COLUMNS + ("received_at",)

# Header names of the statistics CSV export, in the same order as above.
STATS_CSV_HEADERS = (
    "File Name",
    "Dataset",
    "aid",
    "Date",
    "Count",
    "Minimum",
    "Maximum",
    "Range",
    "Mean",
    "Standard Deviation",
    "Variance",
    "Upper Quartile",
    "Upper 1.5 IQR",
    "Median",
    "Lower 1.5 IQR",
    "Lower Quartile",
)

STATS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in STATS_TEXT_COLUMNS]
    + [T.StructField("received_at", T.TimestampType())]
)

AREAS_SCHEMA = T.StructType(
    [
        T.StructField("aid", T.StringType()),
        T.StructField("area_name", T.StringType()),
        T.StructField("lon_min", T.DoubleType()),
        T.StructField("lon_max", T.DoubleType()),
        T.StructField("lat_min", T.DoubleType()),
        T.StructField("lat_max", T.DoubleType()),
        T.StructField("registered_at", T.TimestampType()),
    ]
)

GRIDS_SCHEMA = T.StructType(
    [
        T.StructField("raster_id", T.StringType()),
        T.StructField("crs", T.StringType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("x0", T.DoubleType()),
        T.StructField("y0", T.DoubleType()),
        T.StructField("dx", T.DoubleType()),
        T.StructField("dy", T.DoubleType()),
        T.StructField("nodata", T.DoubleType()),
    ]
)

CELLS_SCHEMA = T.StructType(
    [
        T.StructField("raster_id", T.StringType()),
        T.StructField("row", T.IntegerType()),
        T.StructField("col", T.IntegerType()),
        T.StructField("value", T.FloatType()),
    ]
)

PIXELS_SCHEMA = T.StructType(
    [
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("built_up", T.DoubleType()),
        T.StructField("urban_class", T.StringType()),
        T.StructField("is_urban", T.IntegerType()),
    ]
)

HEAT_CELLS_SCHEMA = T.StructType(
    [
        T.StructField("granule", T.StringType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("row", T.IntegerType()),
        T.StructField("col", T.IntegerType()),
        T.StructField("kelvin", T.FloatType()),
    ]
)

STATIONS_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("aid", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("air_max", T.DoubleType()),
        T.StructField("air_min", T.DoubleType()),
    ]
)

SCHEMAS = {
    "lst_stats": STATS_SCHEMA,
    "ndvi_stats": STATS_SCHEMA,
    "areas": AREAS_SCHEMA,
    "raster_grids": GRIDS_SCHEMA,
    "raster_cells": CELLS_SCHEMA,
    "later_raster_cells": CELLS_SCHEMA,
    "heat_cells": HEAT_CELLS_SCHEMA,
    "stations": STATIONS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the input tables stored as Parquet under ``data_dir``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_optional_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    """The table, or None when its files do not exist."""
    try:
        df = read_table(spark, data_dir, name)
        df.schema  # resolves the path
        return df
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


#: Fields first read of a CSV line; files with more headings are read again.
CSV_FIELDS = 64


def _csv_fields(spark: SparkSession, path: str, width: int) -> DataFrame:
    """Lines of the CSV files at ``path`` with their first ``width`` fields as text."""
    schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(width)])
    raw = spark.read.schema(schema).csv(
        path,
        multiLine=True,
        escape='"',
        nullValue="\0",  # differs from the empty text, which would else be read as null even in quotes
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return raw.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_modification_time").alias("landed"),
        F.array(*schema.names).alias("fields"),
    )


def _read_csv(spark: SparkSession, path: str, names: Collection[str], columns: dict[str, tuple[str, ...]]) -> DataFrame:
    """Headered CSV files at ``path``: ``columns`` as text, each found below the first of
    its headings that the file has (else null), and the file's time ``landed``.

    The headings are those of each row's own file, so the columns of the files may
    differ and stand in any order. A file's heading line is its first line with two of
    ``names`` at least; only lines equal to it are left out, so fields may hold any
    text. A file without one is an error. Quoted fields may hold commas, doubled quotes
    and line breaks; spaces stay, and a quoted empty text is not null.

    Headings are looked up once for each file, and rows are then read only as wide as these."""
    ensure_checkpoint_dir(spark)
    width = CSV_FIELDS
    while True:
        # One task reads a file from top to bottom.
        lines = _csv_fields(spark, path, width).withColumn("place", F.monotonically_increasing_id())
        known = F.size(F.array_intersect("fields", F.array(*map(F.lit, names))))
        able = lines.where((known >= 2) | F.col("fields")[width - 1].isNotNull())
        headings = able.groupBy("file").agg(F.min_by("fields", "place").alias("headings")).checkpoint()
        if headings.where(F.col("headings")[width - 1].isNotNull()).isEmpty():
            break
        width *= 4
    last = F.array_max(F.transform("headings", lambda text, i: F.when(text.isNotNull(), i)))
    used = headings.agg(F.max(last)).first()[0] or 0
    used = min(width, used + 2)  # one more, to tell longer lines from headings

    def place(found: tuple[str, ...]) -> F.Column:
        places = [F.array_position("headings", heading) for heading in found]
        return F.coalesce(*(F.when(p > 0, p) for p in places)).cast("int") - 1

    places = F.struct(*(place(found).alias(name) for name, found in columns.items())).alias("places")
    headings = headings.select("file", F.slice("headings", 1, used).alias("headings"), places)
    missing = F.raise_error(F.concat(F.lit("no heading line in "), "file")).cast("array<string>")
    rows = _csv_fields(spark, path, used).join(F.broadcast(headings), "file", "left")
    rows = rows.where(~F.col("fields").eqNullSafe(F.coalesce("headings", missing)))
    return rows.select("landed", *(F.get("fields", F.col(f"places.{name}")).alias(name) for name in columns))


def read_stats_csv(spark: SparkSession, path: str) -> DataFrame:
    """Statistics CSV exports: one file or a folder of files, each with a header line.

    All fields are read as text and bound by the header of their own file. The
    delivery time is the column ``received_at`` where a file has one, else the
    file's modification time."""
    columns = {name: (header, name) for header, name in zip(STATS_CSV_HEADERS, STATS_TEXT_COLUMNS)}
    rows = _read_csv(spark, path, STATS_CSV_HEADERS, columns | {"received_at": ("received_at",)})
    received = F.coalesce(F.col("received_at").try_cast("timestamp"), F.col("landed"))
    return rows.select(*STATS_TEXT_COLUMNS, received.alias("received_at"))


def read_optional_pixels_csv(spark: SparkSession, path: str) -> DataFrame | None:
    """A pixel table written as headered CSV, or None when it does not exist."""
    if not path_exists(spark, path):
        return None
    types = {"aid": "string"} | {field.name: field.dataType for field in PIXELS_SCHEMA}
    rows = _read_csv(spark, path, types, {name: (name,) for name in types})
    return rows.select(*(F.col(name).try_cast(kind).alias(name) for name, kind in types.items()))
