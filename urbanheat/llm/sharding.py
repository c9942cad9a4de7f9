"""Documents dealt to shards of nearly equal size by consistent hashing.

Each shard owns many points (virtual nodes) on a ring of hashes, and a document
belongs to the next point clockwise of its own hash. Shards have a bounded load:
what would overfill one continues clockwise to the next shard with room. So
sizes stay within a set margin, and when shards or documents are added, only what
overflows or falls to new points moves.

The ring is cut into cells of equal width. Spark sums the sizes by cell; placing
the cells, whose number is fixed whatever the data, is a small step on the driver.
"""

from __future__ import annotations

from bisect import bisect_left

import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urbanheat.llm.common import settled, without

CELL_BITS = 15
POINTS = 64
#: How far a shard's load may exceed the mean.
MARGIN = 0.002
#: A cell too large for one shard is numbered in lanes of about this many rows, in so many lanes at most.
LANE_ROWS, LANES = 100, 512


def ring(shards: int, points: int = POINTS) -> list[tuple[int, int]]:
    """(hash, shard) of all virtual nodes in clockwise order."""
    return sorted((xxhash.xxh64_intdigest(f"{shard}/{point}"), shard) for shard in range(shards) for point in range(points))


def place(sizes: dict[int, int], shards: int, points: int = POINTS, margin: float = MARGIN, rows: dict[int, int] | None = None) -> dict[int, list[int]]:
    """The shards that take each cell of ``sizes``, largest cells first: the shard of
    the next point if it has room, else the next one clockwise that has. A cell that
    no shard can hold goes to the emptiest ones, in the fewest equal shares that fit,
    but not more than it has ``rows``."""
    nodes = ring(shards, points)
    limit = (1 + margin) * sum(sizes.values()) / shards
    load = [0.0] * shards
    placed = {}
    for cell, size in sorted(sizes.items(), key=lambda item: (-item[1], item[0])):
        start = bisect_left(nodes, (cell << (64 - CELL_BITS), 0))
        clockwise = (nodes[(start + step) % len(nodes)][1] for step in range(len(nodes)))
        takers = [next((shard for shard in clockwise if load[shard] + size <= limit), None)]
        if takers == [None]:
            emptiest = sorted(range(shards), key=lambda shard: (load[shard], shard))
            most = min(shards, rows[cell]) if rows else shards
            takers = emptiest[: min(range(1, most + 1), key=lambda cuts: (max(limit, load[emptiest[cuts - 1]] + size / cuts), cuts))]
        for shard in takers:
            load[shard] += size / len(takers)
        placed[cell] = takers
    return placed


def assign_shards(rows: DataFrame, size: Column, key: list[str], shards: int = 24, points: int = POINTS, margin: float = MARGIN) -> DataFrame:
    """``rows`` with their ``size``, a ``shard`` from 0, and a ``slot`` that numbers
    the rows of each shard from 0 without gaps.

    ``key`` names the columns whose hash places a row on the ring. The shards'
    summed sizes exceed their mean by ``margin`` at most, but for single rows
    larger than the room left. A key that holds a large part of the table is
    divided among shards, its rows dealt in turn. Nulls hash like any value, repeated rows are placed one
    by one, an empty table stays empty. Columns of ``rows`` named like an added one
    give way to it. The table is stored once, so pass only the columns needed.
    """
    kept = without(rows, "size", "shard", "slot")
    held = settled(
        rows.select(
            F.struct(*kept, size.cast("long").alias("size")).alias("row"),
            F.monotonically_increasing_id().alias("number"),
            F.shiftrightunsigned(F.xxhash64(*key), 64 - CELL_BITS).cast("int").alias("cell"),
        )
    )
    cells = held.groupBy("cell").agg(F.sum("row.size").alias("size"), F.count("*").alias("rows")).collect()
    counts = {r["cell"]: r["rows"] for r in cells}
    placed = place({r["cell"]: r["size"] for r in cells}, shards, points, margin, counts)
    lanes = {cell: min(LANES, 1 + counts[cell] // LANE_ROWS) if len(takers) > 1 else 1 for cell, takers in placed.items()}
    plan = rows.sparkSession.createDataFrame([(cell, takers, lanes[cell]) for cell, takers in placed.items()], "cell int, takers array<int>, lanes int")

    # The rows of a lane go to the takers in turn, and each lane begins with another taker.
    cuts = F.size("takers")
    laned = held.join(F.broadcast(plan), "cell").withColumn("lane", F.pmod(F.xxhash64("number"), "lanes"))
    place_in_lane = F.row_number().over(Window.partitionBy("cell", "lane").orderBy("number")) - 1
    dealt = laned.withColumn("place", place_in_lane).withColumn("shard", F.get("takers", F.pmod(F.col("place") + F.col("lane"), cuts).cast("int")))

    group = ["shard", "cell", "lane"]
    shares = laned.groupBy("cell", "lane", "takers").count().withColumn("turn", F.explode(F.sequence(F.lit(0), cuts - 1)))
    shares = shares.where("turn < count").select(
        F.get("takers", F.pmod(F.col("turn") + F.col("lane"), cuts).cast("int")).alias("shard"),
        "cell",
        "lane",
        F.ceil((F.col("count") - F.col("turn")) / cuts).alias("count"),
    )
    before = Window.partitionBy("shard").orderBy("cell", "lane").rowsBetween(Window.unboundedPreceding, -1)
    starts = shares.select(*group, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    numbered = dealt.join(F.broadcast(starts), group)
    return numbered.select("row.*", "shard", (F.col("start") + F.floor(F.col("place") / cuts)).alias("slot"))
