"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint is the bitwise majority of the hashes of a text's word shingles.
Fingerprints are compared exactly, in tiles: numpy takes the exclusive or of
two blocks of fingerprints and counts its bits. Only blocks that can hold links
meet. Cut into ``distance + 2`` parts, two fingerprints that differ in at most
``distance`` bits agree on two parts at least, so fingerprints are dealt out by
each pair of parts; and within those sorted by their number of set bits, tiles
whose counts lie further apart than ``distance`` are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanheat.llm.common import broadcast_if_small, settled
from urbanheat.llm.pieces import word_lists
from urbanheat.operators.components import connected_components

HASH_SEED = 42
TILE = 512
#: Fingerprints that agree on the same two parts are spread over several tasks beyond this number.
GROUP_ROWS = 50_000


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """SimHash of ``text`` (UTF-8): A to Z lower-cased, words between ASCII white
    space, XXH64 of each run of ``shingle`` words, repeats included; a bit is set
    if more than half the hashes have it. A shorter text is one shingle; a text
    without words, or null, gives 0."""
    ones, total, rest = np.zeros(64, np.int64), 0, []
    for words in word_lists((text or b"").lower()):
        words = rest + words
        runs = [b" ".join(run) for run in zip(*(words[i:] for i in range(shingle)))]
        ones += _ones(runs)
        total += len(runs)
        rest = words[len(runs) :]
    if not total and rest:
        ones, total = _ones([b" ".join(rest)]), 1
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def _ones(runs: list[bytes]) -> np.ndarray:
    """How many of the hashes of ``runs`` have each of the 64 bits set."""
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(HASH_SEED)), np.uint64, len(runs))
    return np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)


def with_fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """(``doc_id``, ``text_key``, ``fingerprint``) of every row; ``text_key`` is a
    64-bit hash that tells apart rows that share a ``doc_id``."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text.as_py(), shingle) for text in batch["text"]], np.uint64)
            yield pa.record_batch([batch["doc_id"], batch["text_key"], pa.array(found.view(np.int64))], ["doc_id", "text_key", "fingerprint"])

    rows = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), F.col("text").cast("binary"))
    return rows.mapInArrow(hashed, "doc_id long, text_key long, fingerprint long")


def forest(a: np.ndarray, b: np.ndarray, nodes: int) -> np.ndarray:
    """For each of ``nodes`` nodes the smallest one that the links ``a``-``b`` connect it to."""
    root = np.arange(nodes)
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        if (low == high).all():
            return root
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]


def tile_links(sorted_prints: np.ndarray, group: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links among fingerprints sorted by ``group`` and then by set bits, as few
    pairs as keep linked fingerprints connected."""
    bits = np.bitwise_count(sorted_prints).astype(np.int64)
    starts = range(0, len(sorted_prints), TILE)
    for i in starts:
        left = sorted_prints[i : i + TILE]
        last = i + len(left) - 1
        for j in range(i, len(sorted_prints), TILE):
            if j > i and (group[j] != group[last] or bits[j] - bits[last] > distance):
                break
            right = sorted_prints[j : j + TILE]
            x, y = np.nonzero(np.bitwise_count(left[:, None] ^ right[None, :]) <= distance)
            both = np.concatenate([left, right])
            root = forest(x, y + len(left), len(both))
            linked = both != both[root]
            yield both[linked], both[root][linked]


def near_links(prints: DataFrame, distance: int = 2) -> DataFrame:
    """(``a``, ``b``) links that connect all distinct ``fingerprint`` values at most
    ``distance`` bits apart, directly or through other links."""
    parts = distance + 2
    edges = [64 * i // parts for i in range(parts + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    pairs = [a | b for a, b in combinations(masks, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in pairs]
    keys = F.array(*(F.struct(F.lit(i).alias("pair"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("shared")) for i, m in enumerate(signed)))
    dealt = prints.select("fingerprint", F.explode(keys).alias("key")).select("fingerprint", "key.*")

    crowded = dealt.groupBy("pair", "shared").count().where(F.col("count") > GROUP_ROWS)
    crowded = settled(crowded.select("pair", "shared", F.ceil(F.col("count") / GROUP_ROWS).cast("long").alias("blocks")))
    blocks = F.coalesce("blocks", F.lit(1).cast("long"))
    own = F.pmod(F.xxhash64("fingerprint"), blocks)
    other = F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))
    met = (
        dealt.join(broadcast_if_small(crowded), ["pair", "shared"], "left")
        .select("fingerprint", "pair", "shared", own.alias("own"), other.alias("other"))
        .select("fingerprint", "pair", "shared", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"))
    )
    group = ["pair", "shared", "first", "second"]

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        found = table["fingerprint"].to_numpy().view(np.uint64)
        for a, b in tile_links(found, table["group"].to_numpy(), distance):
            if len(a):
                yield pa.record_batch([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    arranged = met.repartition(*group).sortWithinPartitions(*group, F.bit_count("fingerprint"))
    return arranged.select("fingerprint", F.xxhash64(*group).alias("group")).mapInArrow(compared, "a long, b long")


def near_duplicates(documents: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """Every row of ``documents`` as (``doc_id``, ``text_key``, ``fingerprint``,
    ``group``, ``component_id``): fingerprints at most ``distance`` bits apart link
    their documents into a ``group``, named by one of its fingerprints, and
    ``component_id`` is the smallest ``doc_id`` in it.

    Texts without words and null texts share the fingerprint 0. Repeated rows
    are returned as often as they occur; a null ``doc_id`` takes part, and a
    component of nulls alone has a null id. Other columns are not read.
    """
    rows = settled(with_fingerprints(documents, shingle))
    prints = settled(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least")))
    roots = connected_components(near_links(prints, distance))
    members = settled(
        prints.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
            "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")
        )
    )
    components = members.groupBy("root").agg(F.min("least").alias("component_id"))
    by_print = members.join(components, "root").select("fingerprint", F.col("root").alias("group"), "component_id")
    return rows.join(by_print, "fingerprint").select("doc_id", "text_key", "fingerprint", "group", "component_id")


def keep_one_of_each(documents: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """``documents`` with one row of each near-duplicate group: the one with the
    smallest ``doc_id``. Rows without a ``doc_id`` stay only when their group has
    no other; all columns are kept."""
    groups = near_duplicates(documents, shingle, distance)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("first")
    kept = groups.groupBy("group").agg(first).select(F.col("first.doc_id").alias("kept_id"), F.col("first.text_key").alias("kept_key"))
    keyed = documents.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_key"), F.col("doc_id").cast("long").alias("id"))
    same = F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("text_key") == F.col("kept_key"))
    return keyed.join(kept, same, "left_semi").dropDuplicates(["id", "text_key"]).select("row.*")
