"""Current composites: one record per (area, band, composite date).

Statistics are delivered repeatedly: exact copies, late deliveries and later
revisions. The current record of a composite is its latest delivery. When two
*different* records share the latest delivery time the composite is ambiguous
and has no current record.

The choice is one algebraic aggregate per composite key: the greatest and the
smallest whole record among the latest deliveries (``max`` of
``(received_at, record)`` and ``min`` of ``(-received_at, record)``). If they
are equal the latest delivery is unambiguous. Both aggregates combine partially
on the map side, so a composite delivered millions of times costs one row per
task before the shuffle, and the same state merges incrementally: merging a
batch twice, or merging older deliveries, never changes the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from urbanheat.sources.months import append_rows, read_months
from urbanheat.sources.tables import STATS_COLUMNS, STATS_SCHEMA

COMPOSITE_KEY = ("aid", "dataset", "date")


def _record() -> F.Column:
    return F.struct(*[F.col(c) for c in STATS_COLUMNS])


def composite_state(landing: DataFrame, *counts: F.Column) -> DataFrame:
    """Mergeable per-composite state: key, ``top`` and ``bottom`` records, and any
    further aggregates in ``counts``."""
    return landing.groupBy(*COMPOSITE_KEY).agg(
        F.max(F.struct(F.col("received_at").alias("k"), _record().alias("r"))).alias("top"),
        F.min(F.struct((-F.unix_micros("received_at")).alias("k"), _record().alias("r"))).alias("bottom"),
        *counts,
    )


def merge_states(states: DataFrame) -> DataFrame:
    """Combine partial states of the same composites (associative, idempotent)."""
    return states.groupBy(*COMPOSITE_KEY).agg(F.max("top").alias("top"), F.min("bottom").alias("bottom"))


def current_from_state(state: DataFrame) -> DataFrame:
    """The unambiguous latest record of every composite, all 17 columns as delivered.

    Key columns come from the grouping key (equal to the record's own), so a
    later filter on them, such as a band, is pushed below the aggregate to
    the scan."""
    return state.where(F.col("top.r") == F.col("bottom.r")).select(
        *[F.col(c) if c in COMPOSITE_KEY else F.col(f"top.r.{c}").alias(c) for c in STATS_COLUMNS]
    )


def current_composites(landing: DataFrame) -> DataFrame:
    """Latest delivery per (aid, dataset, date); ambiguous composites dropped."""
    return current_from_state(composite_state(landing))


def month_part(date: F.Column) -> F.Column:
    """Partition value of a composite date text: its ``yyyy-MM``, or ``none``."""
    return F.when(date.rlike(r"^[0-9]{4}-[0-9]{2}"), F.substring(date, 1, 7)).otherwise(F.lit("none"))


_RECORD = T.StructType([STATS_SCHEMA[c] for c in STATS_COLUMNS])
STATE_SCHEMA = T.StructType(
    [STATS_SCHEMA[c] for c in COMPOSITE_KEY]
    + [
        T.StructField("top", T.StructType([T.StructField("k", T.TimestampType()), T.StructField("r", _RECORD)])),
        T.StructField("bottom", T.StructType([T.StructField("k", T.LongType()), T.StructField("r", _RECORD)])),
    ]
)


class CompositeStore:
    """A persisted current-composite table, kept as mergeable state by month.

    Every batch appends its state, and states merge when they are read. As merging
    takes the greatest and smallest records, a batch applied again, wholly or in
    part, changes nothing: a run that was stopped is simply repeated.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def current(self, months: list[str] | None = None) -> DataFrame:
        """Current records, optionally only those of the given months (``month_part``)."""
        return current_from_state(merge_states(read_months(self.spark, self.path, STATE_SCHEMA, months)))

    def merge(self, batch: DataFrame) -> list[str]:
        """Merge landing rows into the store; returns the months they touch."""
        part = month_part(F.col("date")).alias("part")
        append_rows(composite_state(batch).select("*", part), self.path)
        return [row["part"] for row in batch.select(part).distinct().collect()]
