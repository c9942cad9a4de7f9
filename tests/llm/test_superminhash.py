"""Near-duplicates by word shingles against a comparison of all pairs of sets."""

import numpy as np

from tests.llm.helpers import text, words
from urbanheat.llm import superminhash
from urbanheat.llm.superminhash import near_duplicates, shingle_set, signatures


def plain_set(content, shingle=4):
    found = (content or "").lower().split()
    return {tuple(found[i : i + shingle]) for i in range(max(1, len(found) - shingle + 1))} if found else set()


def plain_components(rows, percent=80):
    """Smallest id each row reaches, by comparing all pairs."""
    sets, root = [plain_set(content) for _, content in rows], list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and root[i] != root[j]:
                root = [root[j] if r == root[i] else r for r in root]
    least = {r: min(rows[i][0] for i in range(len(rows)) if root[i] == r) for r in set(root)}
    return [(doc, len(s), least[r]) for (doc, _), s, r in zip(rows, sets, root)]


def edited(count, seed, changes):
    """A text of ``count`` words with some words replaced, always the same text for the same arguments."""
    found, rng = words(count, 1000), np.random.default_rng(seed)
    for place in rng.choice(count, changes, replace=False):
        found[place] = f"new{seed}x{place}"
    return " ".join(found)


def odd_rows():
    same = text(40, 3)
    chain = [" ".join(words(60, 5)[i : i + 52]) for i in range(0, 9, 2)]
    near = [edited(120, seed, seed % 7) for seed in range(60)]
    short = ["", "  \t", None, "one", "ONE", "one two", "two one", "one two three four five six seven eight", "one two three four five six seven eight nine"]
    return list(enumerate([same, same, same.upper(), text(40, 4), *chain, *near, *short]))


def result(spark, rows, **options):
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), **options).collect()
    return sorted((r["doc_id"], r["n_shingles"], r["component_id"]) for r in found)


def test_components_equal_those_of_all_pairs(spark):
    assert result(spark, odd_rows()) == sorted(plain_components(odd_rows()))


def test_crowded_buckets_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(superminhash, "BLOCK_HASHES", 1000)
    assert result(spark, odd_rows()) == sorted(plain_components(odd_rows()))


def test_long_texts_are_read_whole(spark):
    long = text(300_000, 9)
    rows = [(1, long), (2, long + " end"), (3, " ".join(long.split()[:150_000]))]
    (_, a, first), (_, b, second), (_, _, third) = result(spark, rows)
    assert (a, first, second, third) == (len(plain_set(long)), 1, 1, 3) and b == a + 1


def test_empty_table_null_ids_repeated_rows_and_other_columns(spark):
    assert result(spark, []) == []
    rows = [(None, "a b c d e", "x", 1), (4, "a b c d e", "y", 2), (4, "a b c d e", "y", 2), (None, "alone", "z", 3)]
    table = spark.createDataFrame(rows, "doc_id long, text string, node string, component_id int")
    found = [(r["doc_id"], r["component_id"]) for r in near_duplicates(table).collect()]
    assert sorted(found, key=str) == [(4, 4), (4, 4), (None, 4), (None, None)]


def test_signatures_estimate_similarity_and_ignore_order():
    whole = shingle_set(text(2000, 1).encode())
    part = whole[: int(len(whole) * 0.8)]
    a, b, c = signatures([whole, part, whole[::-1]])
    assert abs((a == b).mean() - 0.8) < 0.15 and (a == c).all()
