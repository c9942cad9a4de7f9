"""Results of the corpus jobs against plain versions on small invented tables."""

import hashlib
import itertools
import re
import zlib

import numpy as np
import pytest

from tests.llm.helpers import text, words
from urbanheat.llm import jobs, sharding, toxicity

# Invented insults; they mean nothing.
INSULTS = ["grobnik", "splurgh", "waxfink"]


def judged(url):
    """Host, path and the longest fitting rule, tried one by one."""
    host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups() if url and "://" in url else ("", "")
    host = host.lower()
    fitting = [r for r in jobs.URL_RULES if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fitting, key=lambda r: (len(r[0]), len(r[1])), default=None)
    return host, path, best and best[0] + best[1], best and best[2]


def test_kernel_sums_match_listed_subsequences():
    weights = np.random.default_rng(1).normal(size=1 << 15).astype(np.float32)
    for value in ("a", "to", "grobnik", "w-o-r-d", "d r o t z", text(1, 5)):
        codes, word, _ = toxicity.word_codes([value.encode()])
        got = toxicity.subsequence_sums(codes, word, weights)
        for number in set(word):
            letters = [int(c) for c, w in zip(codes, word) if w == number]
            total = norm = 0.0
            for i, j, k in itertools.combinations(range(len(letters)), 3):
                if k - i <= 4:
                    decay = toxicity.DECAY ** (k - i)
                    total += decay * weights[letters[i] << 10 | letters[j] << 5 | letters[k]]
                    norm += decay**2
            assert got[number] == pytest.approx(total / max(norm, toxicity.DECAY**4) ** 0.5, abs=1e-4)


def test_cells_go_to_the_next_shard_clockwise_with_room():
    rng = np.random.default_rng(2)
    sizes = {int(cell): int(size) for cell, size in zip(rng.choice(1 << sharding.CELL_BITS, 400, replace=False), rng.integers(1, 50, 400))}
    load, nodes = [0] * 5, sharding.ring(5)
    room = 1.1 * sum(sizes.values()) / 5
    placed = sharding.place(sizes, 5, margin=0.1)
    for cell in sorted(sizes, key=lambda c: (-sizes[c], c)):
        spot = cell << 64 - sharding.CELL_BITS
        clockwise = sorted(nodes, key=lambda node: (node[0] - spot) % 2**64)
        shard = next(s for _, s in clockwise if load[s] + sizes[cell] <= room)
        load[shard] += sizes[cell]
        assert placed[cell] == [shard]
