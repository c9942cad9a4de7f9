"""Made-up texts for the corpus tests."""

import random

SYLLABLES = "ba do ki lu me na po ri su te va zo fa gi he ju".split()


def words(count, seed=0):
    """``count`` invented words of two to four syllables."""
    rng = random.Random(seed)
    return ["".join(rng.choice(SYLLABLES) for _ in range(rng.randint(2, 4))) for _ in range(count)]


def text(count, seed=0):
    return " ".join(words(count, seed))
