"""Sources mixed to target weights by repeating or thinning their documents.

Each document has a fixed pseudo-random position given by a hash. A source takes
all its documents a whole number of times, and once more those whose position
lies below a threshold, set so that the words taken meet the source's target.
The threshold comes from histograms: words are summed by source and leading
hash bits, the bucket in which the budget runs out is found, and only that bucket
is divided further. No source is ever sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urbanheat.llm.common import broadcast_if_small, settled, without
from urbanheat.operators.heat_index import global_rank

#: A position has LEVELS groups of LEVEL_BITS bits; each level of histograms resolves one group.
LEVEL_BITS, LEVELS = 12, 5
MOST_REPEATS = 3


def position(*key: str) -> Column:
    """The place of a row in its source's draw: a hash of ``key`` from 0 to 2**60 - 1."""
    return F.shiftrightunsigned(F.xxhash64(*key), 64 - LEVEL_BITS * LEVELS)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = MOST_REPEATS) -> DataFrame:
    """(``source``, ``source_size``, ``target``) from ``sizes`` (``source``, ``size``).

    Sources sorted by code point, null last, take the ``weights`` in turn and share
    the total size by them. No target exceeds ``most`` times its source's size; what
    that leaves over is shared out again by weight, in rounds, until none does.
    """
    totals = settled(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    turn = F.pmod(F.col("rank") - 1, F.lit(len(weights)))
    ranked = global_rank(totals, [F.col("source").asc_nulls_last()])
    sources = settled(ranked.withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))), turn)))
    most_words = F.lit(float(most)) * F.col("source_size")
    share, stopped = 0.0, None
    while True:
        full = F.col("weight") * F.lit(share) > most_words
        row = sources.agg(
            F.count_if(full).alias("stopped"),
            F.sum("source_size").alias("total"),
            F.sum(F.when(full, most_words)).alias("given"),
            F.sum(F.when(~full, F.col("weight"))).alias("weight"),
        ).first()
        if row["stopped"] == stopped or not row["total"] or not row["weight"]:
            break
        stopped, share = row["stopped"], (row["total"] - (row["given"] or 0.0)) / row["weight"]
    return sources.select("source", "source_size", F.least(F.col("weight") * F.lit(share), most_words).alias("target"))


def draw_thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with ``repeats``, how often every document of the source is taken,
    and ``threshold``, the position below which documents are taken once more.

    ``sized`` has ``source``, ``size`` and ``position``; it is read once for each
    level until no bucket in which a budget runs out holds more than one document.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = targets.withColumn("repeats", whole.cast("int")).select(
        "*",
        (F.col("target") - F.col("repeats") * F.col("source_size")).alias("budget"),
        F.lit(0).cast("long").alias("prefix"),
        F.lit(0).cast("long").alias("found"),
        F.lit(0).cast("long").alias("documents"),
    )
    state = settled(state)
    for level in range(LEVELS):
        below = LEVEL_BITS * (LEVELS - level)
        same_source = F.col("own").eqNullSafe(F.col("source"))
        in_bucket = F.shiftrightunsigned("position", below) == F.col("prefix")
        open_sources = state.where("budget > 0").select(F.col("source").alias("own"), "prefix", "budget")
        counts = (
            sized.join(broadcast_if_small(open_sources), same_source & in_bucket)
            .groupBy("own", F.shiftrightunsigned("position", below - LEVEL_BITS).alias("bucket"))
            .agg(F.sum("size").alias("words"), F.count("*").alias("documents"), F.first("budget").alias("budget"))
        )
        upto = F.sum("words").over(Window.partitionBy("own").orderBy("bucket"))
        ends = (
            counts.withColumn("upto", upto)
            .where("upto >= budget")
            .groupBy("own")
            .agg(F.min(F.struct("bucket", "upto", "words", "documents")).alias("end"))
        )
        before = F.col("end.upto") - F.col("end.words")
        state = settled(
            state.join(ends, same_source, "left").select(
                "source", "source_size", "target", "repeats",
                (F.col("budget") - F.coalesce(before, F.lit(0))).alias("budget"),
                F.coalesce("end.bucket", F.shiftleft("prefix", LEVEL_BITS)).alias("prefix"),
                F.coalesce("end.words", F.lit(0)).alias("found"),
                F.coalesce("end.documents", F.lit(0)).alias("documents"),
            )
        )
        if not state.where("documents > 1").limit(1).count():
            break
    nearer = (F.col("budget") * 2 > F.col("found")).cast("long")  # the last bucket counts if that comes nearer to the target
    threshold = F.shiftleft(F.col("prefix") + nearer, LEVEL_BITS * (LEVELS - level - 1))
    return state.select("source", "source_size", "target", "repeats", threshold.alias("threshold"))


def with_repeats(rows: DataFrame, thresholds: DataFrame) -> DataFrame:
    """``rows`` (``source``, ``position``, others) with the columns of ``thresholds``
    and ``taken_times``, how often the mix takes each row. Columns of ``rows`` named
    like an added one give way to it."""
    drawn = settled(thresholds.withColumnRenamed("source", "own"))
    added = [name for name in thresholds.columns if name != "source"]
    joined = rows.select(*without(rows, "own", "taken_times", *added)).join(broadcast_if_small(drawn), F.col("source").eqNullSafe(F.col("own")), "left").drop("own")
    extra = (F.col("position") < F.col("threshold")).cast("int")
    return joined.withColumn("taken_times", F.col("repeats") + extra)


def mixture(rows: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = MOST_REPEATS) -> DataFrame:
    """Thresholds for ``rows`` (``source``, ``size``, ``position``), see above.

    Sizes are never null. A source without words has target 0. Rows that share a
    position (repeated rows) are taken or left together. Reruns on the same rows
    draw the same documents, whatever their order or partitions.
    """
    return draw_thresholds(rows, source_targets(rows, weights, most))
