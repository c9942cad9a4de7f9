from collections import Counter, defaultdict

from pyspark.sql import functions as F

from urbanheat.llm.sharding import assign_shards, place


def loads(rows):
    sizes, slots = Counter(), defaultdict(list)
    for r in rows:
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return sizes


def test_even_sizes_and_gapless_slots(spark):
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"), (1 + F.pmod(F.xxhash64("id"), F.lit(900))).alias("length"), F.lit("x").alias("shard"))
    got = assign_shards(rows, F.col("length"), ["doc_id"]).collect()
    sizes = loads(got)
    assert len(got) == 20_000 and set(sizes) == set(range(24))
    assert max(sizes.values()) <= 1.01 * sum(sizes.values()) / 24 and min(sizes.values()) >= 0.95 * sum(sizes.values()) / 24


def test_busy_key_null_and_repeated_rows(spark):
    rows = spark.range(9000).select(F.when(F.col("id") >= 3000, F.col("id")).alias("doc_id"))
    sizes = loads(assign_shards(rows, F.lit(10), ["doc_id"]).collect())
    assert len(sizes) == 24 and max(sizes.values()) < 1.2 * min(sizes.values())
    assert assign_shards(rows.limit(0), F.lit(10), ["doc_id"]).count() == 0


def test_a_new_shard_moves_little():
    cells = {cell: 100 for cell in range(0, 1 << 15, 8)}
    before, after = place(cells, 24, margin=0.1), place(cells, 25, margin=0.1)
    moved = sum(before[c] != after[c] for c in cells) / len(cells)
    assert moved < 0.25


def test_key_slightly_larger_than_a_shard_is_divided(spark):
    busy = (F.col("id") < 2600) & (F.col("id") % 2 == 0)
    rows = spark.range(24_000).select(F.when(~busy, F.col("id")).alias("doc_id"))
    sizes = loads(assign_shards(rows, F.lit(10), ["doc_id"]).collect())
    assert sum(sizes.values()) == 240_000 and max(sizes.values()) <= 1.01 * 10_000


def test_single_large_row_stays_whole():
    assert len(place({1: 500, 2: 10, 3: 10}, 4, rows={1: 1, 2: 1, 3: 1})[1]) == 1
