"""Near-duplicate documents by SuperMinHash signatures, confirmed on full shingle sets.

A text's set holds the 64-bit hashes of its distinct word shingles. Each hash
draws its own random order of the signature's slots and offers every slot its
rank there plus a fraction; a slot keeps the least offer. As ranks differ within
an order, slots depend on each other and the estimate varies less than with
independent minima, and once every slot holds a rank below the present one no
later offer can win, so long texts need few ranks.

Signatures are cut into bands, and texts that share a band meet in its bucket.
Equal sets count as one node. In each bucket the nodes are first compared with
one pivot, which joins groups of copies of any size in linear work. What that leaves
apart is compared pair by pair within its bucket, first by signature.
Every link is confirmed by intersecting the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanheat.llm.common import broadcast_if_small, settled
from urbanheat.llm.pieces import filled, word_lists
from urbanheat.operators.components import connected_components

#: 32 bands of 5 slots miss a pair of similarity 0.8 in 3 of a million cases.
BANDS, BAND_SLOTS = 32, 5
SLOTS = BANDS * BAND_SLOTS
#: Signatures of linked sets agree in their similarity less six standard deviations at least.
DEVIATIONS = 6
#: Hashes that draw their orders at the same time.
DRAWN = 1 << 17
#: A bucket whose sets hold more hashes than this is compared in blocks, by several tasks.
BLOCK_HASHES = 4_000_000

_STEP = np.uint64(0x9E3779B97F4A7C15)
#: What each rank adds to a hash before the draw.
_RANKS = np.arange(1, SLOTS + 1, dtype=np.uint64) * _STEP


def _mixed(x: np.ndarray) -> np.ndarray:
    """Each 64-bit number of ``x`` turned into another that looks random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _joined(columns: list[np.ndarray]) -> np.ndarray:
    """One hash for each row of ``columns``; order matters."""
    return reduce(lambda so_far, column: _mixed((so_far + _STEP) ^ column), columns, np.zeros_like(columns[0]))


def shingle_set(text: bytes | None, shingle: int = 4) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``shingle`` words of ``text`` (UTF-8):
    A to Z lower-cased, words between ASCII white space. A shorter text is one
    shingle; a text without words, or null, has none."""
    found, rest = [], np.zeros(0, np.uint64)
    for words in word_lists((text or b"").lower()):
        hashes = np.concatenate([rest, np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))])
        runs = len(hashes) - shingle + 1
        if runs > 0:
            found.append(np.unique(_joined([hashes[i : i + runs] for i in range(shingle)])))
            hashes = hashes[runs:]
        rest = hashes
    if not found and len(rest):
        found = [_joined([rest[i : i + 1] for i in range(len(rest))])]
    return np.unique(np.concatenate(found)) if found else rest


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """SuperMinHash signatures of ``sets``: a row of ``SLOTS`` 16-bit numbers each."""
    best = np.full((len(sets), SLOTS), np.iinfo(np.uint64).max)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    hashes = np.concatenate([*sets, np.zeros(0, np.uint64)])
    for start in range(0, len(hashes), DRAWN):
        _offer(best, owner[start : start + DRAWN], hashes[start : start + DRAWN])
    return _mixed(best).astype(np.uint16)


def _offer(best: np.ndarray, owner: np.ndarray, hashes: np.ndarray) -> None:
    """Lowers the slots of ``best`` to the least offers of ``hashes``."""
    order = np.tile(np.arange(SLOTS, dtype=np.uint8), (len(hashes), 1))
    still = np.arange(len(hashes))
    for rank in range(SLOTS):
        draw = _mixed(hashes[still] + _RANKS[rank])
        pick = rank + ((draw & np.uint64(0xFFFFFFFF)) % np.uint64(SLOTS - rank)).astype(np.int64)
        slot = order[still, pick]
        order[still, pick] = order[still, rank]
        offers = np.uint64(rank << 32) | (draw >> np.uint64(32))
        np.minimum.at(best.reshape(-1), owner[still] * SLOTS + slot, offers)
        improvable = best.max(axis=1) >= np.uint64((rank + 1) << 32)
        still = still[improvable[owner[still]]]
        if not len(still):
            return


def _bands(found: np.ndarray) -> np.ndarray:
    """The bucket of each band of the signatures ``found``."""
    slots = found.reshape(-1, BANDS, BAND_SLOTS).astype(np.uint64)
    number = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), slots.shape[:2])
    return _joined([number, *np.moveaxis(slots, 2, 0)])


def _lists(rows: np.ndarray) -> pa.Array:
    """``rows`` of 64-bit numbers as an Arrow list column."""
    return pa.array(list(rows.view(np.int64)), pa.list_(pa.int64()))


def _with_buckets(documents: DataFrame, shingle: int) -> DataFrame:
    """(``doc_id``, ``text_key``, ``node``, ``n_shingles``, ``buckets``) of every row;
    ``node`` is a hash of the whole set, null for an empty one."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((doc.as_py(), key.as_py(), text.as_py() or b"") for batch in batches for doc, key, text in zip(*batch.columns))
        for group in filled(rows):
            sets = [shingle_set(text, shingle) for *_, text in group]
            size = np.array([len(s) for s in sets])
            node = np.array([_mixed(s ^ _STEP).sum(dtype=np.uint64) for s in sets], np.uint64)
            columns = [
                pa.array([doc for doc, *_ in group], pa.int64()),
                pa.array([key for _, key, _ in group], pa.int64()),
                pa.array(node.view(np.int64), mask=size == 0),
                pa.array(size, pa.int64()),
                _lists(_bands(signatures(sets))),
            ]
            yield pa.record_batch(columns, ["doc_id", "text_key", "node", "n_shingles", "buckets"])

    rows = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), F.col("text").cast("binary"))
    return rows.mapInArrow(hashed, "doc_id long, text_key long, node long, n_shingles long, buckets array<long>")


def _sets_of(documents: DataFrame, rows: DataFrame, nodes: DataFrame, shingle: int) -> DataFrame:
    """(``node``, ``shingles``, ``signature``): the full set of each of ``nodes``, from one of its texts."""
    one = F.min(F.struct("doc_id", "text_key")).alias("one")
    chosen = settled(rows.join(nodes, "node").groupBy("node").agg(one).select("node", F.col("one.doc_id").alias("id"), F.col("one.text_key").alias("key")))
    same = F.col("doc_id").cast("long").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("key"))
    texts = documents.select("doc_id", "text").join(broadcast_if_small(chosen), same).select("node", F.col("text").cast("binary"))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in filled((node.as_py(), text.as_py()) for batch in batches for node, text in zip(*batch.columns)):
            sets = [shingle_set(text, shingle) for _, text in group]
            slots = [row.tobytes() for row in signatures(sets)]
            ordered = pa.array([np.sort(s.view(np.int64)) for s in sets], pa.list_(pa.int64()))
            yield pa.record_batch([pa.array([node for node, _ in group]), ordered, pa.array(slots, pa.binary())], ["node", "shingles", "signature"])

    return texts.mapInArrow(listed, "node long, shingles array<long>, signature binary")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The links (``a``, ``b``) among ``pairs`` whose full sets are similar enough."""
    left, right = (sets.select(F.col("node").alias(side), F.col("shingles").alias(f"set_{side}")) for side in "ab")
    shared, both = F.size(F.array_intersect("set_a", "set_b")), F.size("set_a") + F.size("set_b")
    return pairs.join(left, "a").join(right, "b").where(100 * shared >= percent * (both - shared)).select("a", "b")


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """``batches``, sorted by ``group``, as tables that cut no group."""
    held = []
    for batch in batches:
        if not batch.num_rows:
            continue
        group = batch["group"].to_numpy()
        last = int(np.searchsorted(group == group[-1], True))
        if last or (held and held[-1]["group"][-1] != batch["group"][0]):
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def _links_within(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all nodes of ``members`` with a common bucket
    and similar full sets, as few as do so beside those that gave each its ``root``."""
    least = percent / 100 - DEVIATIONS * (percent / 100 * (1 - percent / 100) / SLOTS) ** 0.5

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches):
            group, node, root, size, band = (table[name].to_numpy() for name in ("group", "node", "root", "n_shingles", "band"))
            slots = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint16).reshape(-1, SLOTS)
            sets, root, links = [s.values.to_numpy() for s in table["shingles"]], root.copy(), []
            ends = np.searchsorted(group, group, "right")
            for i, end in enumerate(ends):
                other = np.arange(i + 1, end)
                low, high = np.minimum(size[i], size[other]), np.maximum(size[i], size[other])
                other = other[(root[other] != root[i]) & (100 * low >= percent * high)]
                agree = slots[other] == slots[i]
                first_band = agree.reshape(-1, BANDS, BAND_SLOTS).all(axis=2).argmax(axis=1)
                other = other[(agree.mean(axis=1) >= least) & (first_band == band[i])]
                if not len(other):
                    continue
                place = np.searchsorted(sets[i], values := np.concatenate([sets[j] for j in other]))
                hits = sets[i][np.minimum(place, size[i] - 1)] == values
                shared = np.add.reduceat(hits, np.cumsum(size[other]) - size[other], dtype=np.int64)
                linked = other[100 * shared >= percent * (size[i] + size[other] - shared)]
                roots, one = np.unique(root[linked], return_index=True)
                links += [(node[i], node[j]) for j in linked[one]]
                root[i:end][np.isin(root[i:end], roots)] = root[i]
            if links:
                yield pa.record_batch([pa.array(side, pa.int64()) for side in zip(*links)], ["a", "b"])

    crowds = members.groupBy("bucket").agg(F.ceil(F.sum("n_shingles") / BLOCK_HASHES).alias("blocks"))
    own, other = F.pmod(F.xxhash64("node"), F.col("blocks")), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    met = members.join(crowds, "bucket").select("*", own.alias("own"), other.alias("other"))
    group = F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("group")
    arranged = met.select("node", "root", "n_shingles", "band", group).join(sets, "node").repartition("group").sortWithinPartitions("group")
    return arranged.mapInArrow(compared, "a long, b long")


def _roots(documents: DataFrame, rows: DataFrame, shingle: int, percent: int) -> DataFrame:
    """(``node``, ``root``) of every node that links to a smaller one, directly or through others."""
    nodes = rows.where("node IS NOT NULL").groupBy("node").agg(F.first("n_shingles").alias("n_shingles"), F.first("buckets").alias("buckets"))
    dealt = nodes.select("node", "n_shingles", F.posexplode("buckets").alias("band", "bucket"))
    pivots = dealt.groupBy("bucket").agg(F.min("node").alias("pivot"), F.min_by("n_shingles", "node").alias("pivot_size"), F.max("node").alias("last"))
    members = settled(dealt.join(pivots.where("pivot < last").drop("last"), "bucket"))
    sets = settled(_sets_of(documents, rows, members.select("node").distinct(), shingle))

    sizes = F.col("n_shingles"), F.col("pivot_size")
    able = members.where((F.col("node") != F.col("pivot")) & (100 * F.least(*sizes) >= percent * F.greatest(*sizes)))
    links = settled(_confirmed(able.select(F.col("node").alias("a"), F.col("pivot").alias("b")).distinct(), sets, percent))
    rooted = members.drop("pivot", "pivot_size").join(connected_components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    split = rooted.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    rest = settled(rooted.join(split.select("bucket"), "bucket"))
    return connected_components(links.unionByName(_links_within(rest, sets, percent)))


def near_duplicates(documents: DataFrame, shingle: int = 4, percent: int = 80) -> DataFrame:
    """Every row of ``documents`` as (``doc_id``, ``text_key``, ``n_shingles``,
    ``component_id``): texts link when their shingle sets share at least ``percent``
    of their union, and ``component_id`` is the smallest ``doc_id`` a document
    reaches through links, itself included.

    Texts without words and null texts have an empty set and link with nothing.
    Repeated rows are returned as often as they occur; a null ``doc_id`` takes
    part, and a component of nulls alone has a null id. Other columns are not read.
    """
    rows = settled(_with_buckets(documents, shingle))
    roots = _roots(documents, rows, shingle, percent)
    nodes = rows.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("least"))
    rooted = settled(nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    components = rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("node", "component_id")
    columns = "doc_id", "text_key", "n_shingles", "component_id"
    alone = rows.where("node IS NULL").withColumn("component_id", F.col("doc_id"))
    return rows.join(components, "node").select(*columns).unionByName(alone.select(*columns))
