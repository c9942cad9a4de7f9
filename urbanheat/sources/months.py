"""Tables stored as Parquet by calendar month, for runs that renew some months.

The text column ``part`` (``yyyy-MM``) names the month. Spark cuts large months into
several files and tasks, and joins small ones, as it writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from urbanheat.session import path_exists


def append_rows(rows: DataFrame, path: str) -> None:
    """Add ``rows`` to the months in their ``part``."""
    rows.hint("rebalance", "part").write.mode("append").partitionBy("part").parquet(path)


def replace_months(rows: DataFrame, path: str, months: list[str]) -> None:
    """Write ``rows`` as the whole content of ``months``; a month without rows becomes
    empty. A stop halfway is mended by the same call."""
    fillers = rows.sparkSession.createDataFrame([(month, True) for month in months], "part string, filler boolean")
    filled = rows.withColumn("filler", F.lit(False)).unionByName(fillers, allowMissingColumns=True)
    writer = filled.hint("rebalance", "part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("part").parquet(path)


def read_months(spark: SparkSession, path: str, schema: T.StructType, months: list[str] | None = None) -> DataFrame:
    """The table's rows, optionally only those of ``months``; none if there is no table yet."""
    stored = T.StructType([*schema.fields, T.StructField("filler", T.BooleanType()), T.StructField("part", T.StringType())])
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    found = spark.read.schema(stored).parquet(path).where(~F.coalesce("filler", F.lit(False)))
    return (found if months is None else found.where(F.col("part").isin(months))).select(*schema.names)
