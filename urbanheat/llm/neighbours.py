"""Approximate nearest neighbours by counting hash collisions.

Each vector is projected on random lines. For a query, a window around its own
projection opens on every line and widens in steps (virtual rehashing: the hash
buckets are centred on the query, and wider buckets need no new index). A vector
collides once for every window that holds it; near vectors collide more often.
Vectors with enough collisions are verified: their exact distance is taken. The
search ends when a vector nearer than the ``k``-th found so far would almost
surely have reached that number of collisions.

All vectors are indexed, in blocks that each fit one task; every block of
queries meets every block of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urbanheat.llm.common import settled

LINES = 64
#: Share of the lines on which a vector must collide to be verified.
COLLISION_SHARE = 0.5
#: Standard deviations by which a vector at the k-th distance is expected to exceed the threshold.
MARGIN = 2.5
FIRST_WINDOW = 0.05
BLOCK_VECTORS = 12_000
BLOCK_QUERIES = 2_000


def window_per_distance(lines: int, threshold: int, margin: float = MARGIN) -> float:
    """Half-width of the windows, as a multiple of a distance, at which vectors that
    far away collide on ``margin`` standard deviations more than ``threshold`` lines."""
    low, high = 0.0, 1.0
    for _ in range(50):
        p = (low + high) / 2
        enough = lines * p - margin * (lines * p * (1 - p)) ** 0.5 >= threshold
        low, high = (low, p) if enough else (p, high)
    return NormalDist().inv_cdf((1 + min(high, 1 - 1e-9)) / 2)


class CollisionIndex:
    """Sorted projections of one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, lines: np.ndarray, share: float = COLLISION_SHARE):
        self.ids, self.vectors, self.lines = ids, vectors, lines
        shadows = (vectors @ lines).T
        self.order = np.argsort(shadows, axis=1, kind="stable").astype(np.int32)
        self.shadows = np.take_along_axis(shadows, self.order, axis=1)
        self.threshold = max(1, int(share * lines.shape[1]))
        self.reach = window_per_distance(lines.shape[1], self.threshold)
        self.scale = float(np.sqrt((vectors**2).sum(axis=1).mean())) if len(vectors) else 1.0

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``k`` nearest vectors found, nearest first, ties to the smaller id."""
        centre = query @ self.lines
        middle = [int(np.searchsorted(row, c)) for row, c in zip(self.shadows, centre)]
        left, right = list(middle), list(middle)
        collisions = np.zeros(len(self.ids), np.int64)
        distance = np.full(len(self.ids), np.inf)
        verified = self.ids == query_id  # the query itself is no candidate
        others = int((~verified).sum())
        half, last = FIRST_WINDOW * self.scale, False
        while True:
            fresh = []
            for i, (row, c) in enumerate(zip(self.shadows, centre)):
                a, b = np.searchsorted(row, (c - half, c + half))
                fresh += [self.order[i, a : left[i]], self.order[i, right[i] : b]]
                left[i], right[i] = min(a, left[i]), max(b, right[i])
            collisions += np.bincount(np.concatenate(fresh), minlength=len(collisions))
            new = np.flatnonzero((collisions >= self.threshold) & ~verified)
            verified[new] = True
            distance[new] = np.sqrt(((self.vectors[new] - query) ** 2).sum(axis=1))
            found = int(np.isfinite(distance).sum())
            if last or found == others:
                break
            half *= 2
            if found >= k:
                needed = self.reach * float(np.partition(distance, k - 1)[k - 1])
                if needed <= half:
                    half, last = max(needed, half / 2), True
        near = np.flatnonzero(np.isfinite(distance))
        near = near[np.lexsort((self.ids[near], distance[near]))][:k]
        return self.ids[near], distance[near]


def _blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """(``ids``, ``vectors``) with the rows of one task in each row, about ``rows`` of them."""
    tasks = max(1, -(-vectors.count() // rows))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if batches:
            table = pa.Table.from_batches(batches)
            flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
            ids = table["vec_id"].to_numpy()
            yield pa.record_batch([pa.array([ids.tobytes()], pa.binary()), pa.array([flat.tobytes()], pa.binary())], ["ids", "vectors"])

    return settled(vectors.repartition(tasks).mapInArrow(packed, "ids binary, vectors binary"))


def nearest(embeddings: DataFrame, queries: DataFrame, k: int = 10, lines: int = LINES, seed: int = 7) -> DataFrame:
    """(``query_id``, ``rank``, ``vec_id``, ``score``): for each row of ``queries``
    the ``k`` nearest rows of ``embeddings`` found by Euclidean distance.

    Both tables have ``vec_id`` and ``embedding``. A query's own id is no
    candidate; ties go to the smaller id. Rows without an id, null and zero
    vectors, and vectors with null or non-finite components take no part, nor do
    those whose length differs from the most common one. Queries that repeat an
    id count once (the vector that sorts first); repeated candidates may each be
    found. With fewer than ``k`` candidates all of them are returned. Other
    columns are not read.
    """
    sound = F.col("vec_id").isNotNull() & F.expr(
        "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity')) AND exists(embedding, x -> x != 0)"
    )
    usual = embeddings.where(sound).agg(F.mode(F.size("embedding"))).first()[0] or 0
    usable = sound & (F.size("embedding") == usual)

    def prepared(table: DataFrame) -> DataFrame:
        return table.where(usable).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))

    asked = prepared(queries).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    wanted = _blocks(asked, BLOCK_QUERIES).toDF("query_ids", "queries")

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directions = np.random.default_rng(seed).standard_normal((usual, lines))
        for batch in batches:
            for row in range(batch.num_rows):
                ids, vectors, query_ids, points = (np.frombuffer(column[row].as_py(), kind) for column, kind in zip(batch.columns, (np.int64, np.float64) * 2))
                index = CollisionIndex(ids, vectors.reshape(-1, usual), directions)
                found = [index.search(q, point, k) for q, point in zip(query_ids, points.reshape(-1, usual))]
                yield pa.record_batch(
                    [
                        pa.array(np.repeat(query_ids, [len(near) for near, _ in found])),
                        pa.array(np.concatenate([near for near, _ in found])),
                        pa.array(np.concatenate([score for _, score in found])),
                    ],
                    ["query_id", "vec_id", "score"],
                )

    met = _blocks(prepared(embeddings), BLOCK_VECTORS).crossJoin(wanted)
    found = met.mapInArrow(searched, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
