import random
from collections import Counter

import numpy as np
import xxhash

from tests.llm.helpers import text, words
from urbanheat.operators.components import connected_components
from urbanheat.llm.simhash import fingerprint, keep_one_of_each, near_duplicates, tile_links


def plain_fingerprint(value):
    tokens = (value or "").encode().lower().split()
    shingles = [b" ".join(tokens[i : i + 3]) for i in range(len(tokens) - 2)] or ([b" ".join(tokens)] if tokens else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(prints):
    """Component ids by comparing all pairs; ``prints`` is a list of (doc_id, fingerprint)."""
    group = list(range(len(prints)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, (_, a) in enumerate(prints):
        for j, (_, b) in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 2:
                group[top(i)] = top(j)
    least = {}
    for i, (doc, _) in enumerate(prints):
        if doc is not None:
            least[top(i)] = min(least.get(top(i), doc), doc)
    return [least.get(top(i)) for i in range(len(prints))]


def test_fingerprint_of_whole_text():
    for value in (None, "", " \n", "One", "one\ttwo", "É a\x0bb\x1cc A", text(40), text(300_000, 3)):
        assert fingerprint(value and value.encode()) == plain_fingerprint(value)


def test_groups_equal_brute_force(spark):
    rng = random.Random(1)
    rows = [(7, None), (8, ""), (None, text(30, 1)), (5, text(30, 1)), (5, text(30, 2)), (9, "one two")]
    for i in range(60):
        original = words(rng.choice([60, 400]), 100 + i)
        for copy in range(rng.choice([1, 1, 3, 6])):
            edited = list(original)
            for _ in range(copy):
                edited[rng.randrange(len(edited))] = "edited"
            rows.append((len(rows) + 10, " ".join(edited)))
    rows += rows[:8]
    documents = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, component_id string")
    prints = [(doc, plain_fingerprint(value)) for doc, value in rows]
    got = Counter((r["doc_id"], r["fingerprint"] % (1 << 64), r["component_id"]) for r in near_duplicates(documents).collect())
    expected = smallest_reachable(prints)
    assert got == Counter((*p, c) for p, c in zip(prints, expected))
    assert len(set(expected)) < len(rows) - 20

    kept = keep_one_of_each(documents)
    assert kept.columns == documents.columns
    groups = {r["group"] for r in near_duplicates(documents).collect()}
    assert kept.count() == len(groups)
    assert near_duplicates(documents.limit(0)).count() == 0


def test_tiles_keep_distant_bit_counts_connected():
    rng = np.random.default_rng(2)
    start = rng.integers(0, 1 << 62, 1, dtype=np.uint64)[0]
    chain = [start]
    for bit in range(0, 60, 2):
        chain += [chain[-1] ^ np.uint64(1 << bit) for _ in range(1)]
    prints = np.unique(np.concatenate([chain, rng.integers(0, 1 << 63, 3000, dtype=np.uint64)]))
    prints = prints[np.argsort(np.bitwise_count(prints), kind="stable")]
    links = [(int(a), int(b)) for x, y in tile_links(prints, np.zeros(len(prints), int), 2) for a, b in zip(x, y)]
    reached, size = {int(start)}, 0
    while len(reached) > size:
        size = len(reached)
        reached |= {b for a, b in links if a in reached} | {a for a, b in links if b in reached}
    assert reached == set(map(int, chain))


def test_components_of_long_chain_and_hub(spark):
    chain = [(i, i + 1) for i in range(40)]
    hub = [(1000, i) for i in range(1001, 1400)]
    links = spark.createDataFrame(chain + hub + [(3, 3), (1, 0), (None, 4)], "a long, b long")
    roots = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert roots == {i: 0 for i in range(1, 41)} | {i: 1000 for i in range(1001, 1400)}
