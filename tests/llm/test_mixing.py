import random

import pytest
from pyspark.sql import functions as F

from urbanheat.llm.common import word_count
from urbanheat.llm.mixing import mixture, position, with_repeats


def plain_targets(sizes, weights=(5, 2, 1), most=3):
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, total = set(), sum(sizes.values())
    while True:
        rest = total - sum(most * sizes[s] for s in full)
        share = rest / (sum(weight[s] for s in sizes if s not in full) or 1)
        over = {s for s in sizes if s not in full and weight[s] * share > most * sizes[s]}
        if not over:
            return {s: most * sizes[s] if s in full else weight[s] * share for s in sizes}
        full |= over


def mixed(rows):
    sized = rows.withColumn("position", position("doc_id"))
    return with_repeats(sized, mixture(sized))


def test_targets_and_words_taken(spark):
    rng = random.Random(6)
    rows = [(i, rng.choice(["a", "a", "a", "Z", "é", "tiny", None]), rng.randint(0, 90)) for i in range(6000)]
    rows = [(i, s, n if s != "tiny" else n % 3) for i, s, n in rows] + [(9000, "empty", 0)]
    got = mixed(spark.createDataFrame(rows, "doc_id long, source string, size long").repartition(7)).collect()
    sizes, taken, targets = {}, {}, {}
    for r in got:
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["size"] * r["taken_times"]
        targets[r["source"]] = r["target"]
        assert 0 <= r["taken_times"] <= 3
    expected = plain_targets(sizes)
    for source in sizes:
        assert targets[source] == pytest.approx(expected[source])
        assert abs(taken[source] - expected[source]) <= 60
    again = mixed(spark.createDataFrame(rows[::-1], "doc_id long, source string, size long")).collect()
    assert {(r["doc_id"], r["taken_times"]) for r in got} == {(r["doc_id"], r["taken_times"]) for r in again}


def test_empty_and_repeated_rows(spark):
    rows = spark.createDataFrame([(1, "a", 10)] * 5, "doc_id long, source string, size long")
    assert {r["taken_times"] for r in mixed(rows).collect()} == {1}
    assert mixed(rows.limit(0)).count() == 0


def test_word_count(spark):
    values = [None, "", " \n", "a", " a\tb\x0bc\r\n", "é x\x1cy z "]
    rows = spark.createDataFrame([(v,) for v in values], "text string").select(word_count(F.col("text")))
    assert [r[0] for r in rows.collect()] == [0, 0, 0, 1, 3, 2]
