"""Connected components of graphs given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanheat.session import ensure_checkpoint_dir


def connected_components(links: DataFrame, within: tuple = ()) -> DataFrame:
    """(``node``, ``root``) for every node of ``links`` (``a``, ``b``: long) that
    is not itself the smallest node of its component.

    With ``within`` each value of those columns holds a graph of its own, and
    the result carries them too. Stars are contracted in rounds: each node's
    larger neighbours are linked to its smallest neighbour, then likewise its
    smaller ones, until each component is one star around its smallest node.
    Minima combine before the shuffle and joins may split, so a node with very
    many links is no bottleneck. Links to itself, repeated links and an empty
    table are fine; links with nulls are ignored.
    """
    ensure_checkpoint_dir(links.sparkSession)
    real = links.where("a != b").dropna(subset=list(within) or None)
    stars = real.select(*within, F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        seen = stars.agg(F.count("*"), F.bit_xor(F.xxhash64(*within, "a", "b"))).first()
        if seen == state:
            return stars.select(*within, F.col("a").alias("node"), F.col("b").alias("root"))
        state = seen
        stars = _small_star(_large_star(stars, within), within).checkpoint()


def _large_star(links: DataFrame, within: tuple) -> DataFrame:
    both = links.unionByName(links.select(*within, F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy(*within, "a").agg(F.least("a", F.min("b")).alias("low"))
    moved = both.where("b > a").join(least, [*within, "a"])
    return moved.select(*within, F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(links: DataFrame, within: tuple) -> DataFrame:
    least = links.groupBy(*within, "a").agg(F.min("b").alias("low"))
    moved = F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b"))
    return links.join(least, [*within, "a"]).select(*within, moved.alias("a"), F.col("low").alias("b")).distinct()
