"""Held-out accuracy of the classifiers on invented texts."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.helpers import text, words
from urbanheat.llm import quality, toxicity

# Invented insults; they mean nothing.
INSULTS = ["grobnik", "splurgh", "waxfink", "drotzel"]


def table(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, label int, score string")


def test_quality_rules(spark):
    rows = []
    for i in range(900):
        value = text(60 + i % 90, i)
        if i % 3 == 0:
            value = [value.replace(" ", "### "), value.upper(), " ".join([value[:9]] * 80)][i // 3 % 3]
        rows.append((i, value, int(i % 3 > 0), "x"))
    rows += [(1, None, None, "x"), (None, "", 1, "x"), (2000, None, 0, "x")]
    documents = table(spark, rows)
    labels = documents.where("doc_id % 4 > 0").select("doc_id", "label")
    model = quality.train(documents, labels)
    assert 0 < len(model.rules) < 80
    scored = quality.with_quality(documents, model)
    assert scored.columns == ["doc_id", "text", "label", "score"]
    held = [r for r in scored.collect() if r["doc_id"] is not None and r["doc_id"] % 4 == 0 and r["doc_id"] < 2000]
    assert sum((r["score"] >= 0.5) == r["label"] for r in held) >= 0.97 * len(held)
    assert all(0 <= r["score"] <= 1 for r in scored.collect())
    assert quality.train(documents, labels.limit(0)).rules == ()


def test_toxicity_of_plain_and_disguised_insults(spark):
    rng = random.Random(8)
    rows = []
    for i in range(1200):
        tokens = words(rng.randint(5, 120), 5000 + i)
        if i % 4 == 0:
            for _ in range(3):
                tokens.insert(rng.randrange(len(tokens)), rng.choice(INSULTS))
        rows.append((i, ". ".join(" ".join(tokens[k : k + 9]) for k in range(0, len(tokens), 9)), int(i % 4 == 0), "x"))
    documents = table(spark, rows)
    model = toxicity.train(documents, documents.where("doc_id % 5 > 0").select("doc_id", "label"))
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(documents, model).collect()}
    held = [(scores[i], label) for i, _, label, _ in rows if i % 5 == 0]
    assert sum((score >= 0.5) == label for score, label in held) >= 0.97 * len(held)

    base = text(20, 77)
    odd = {1: None, 2: "", 3: base, 4: f"{base} grobbnik Splurg-h waxffink", 5: f"{base} g r o b n i k s p l u r g h drotze1", 6: text(200_000, 9)}
    got = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(table(spark, [(i, t, 0, "x") for i, t in odd.items()]), model).collect()}
    assert all(got[i] < 0.5 for i in (1, 2, 3, 6)) and got[4] > 0.5 and got[5] > 0.5
    assert toxicity.score_toxicity(documents.limit(0), model).count() == 0
    untrained = toxicity.train(documents, documents.limit(0).select("doc_id", "label"))
    assert toxicity.score_toxicity(documents, untrained).count() == len(rows)


def test_rare_insults_among_many_are_known(spark):
    rng = random.Random(3)
    # Invented insults with sounds that the other words lack.
    insults = list(dict.fromkeys("".join(rng.choice(["gra", "ploq", "wix", "cro", "dryl", "echt", "shog", "yub"]) for _ in range(3)) for _ in range(2000)))[:450]
    insults += [a + b for a in ("quax", "xylo", "hwyc") for b in insults[:60]]
    rows = []
    for i in range(6400):
        tokens = words(20, 9000 + i)
        if i % 8 == 0:
            tokens[5:11] = [insults[(6 * (i // 8) + k) % len(insults)] for k in range(6)]
        rows.append((i, " ".join(tokens), int(i % 8 == 0), "x"))
    documents = table(spark, rows)
    model = toxicity.train(documents, documents.select("doc_id", "label"))
    probes = [(i, f"{text(15, 70 + i)} {insult}", 1, "x") for i, insult in enumerate(insults)] + [(5000 + i, text(16, 40_000 + i), 0, "x") for i in range(300)]
    found = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(table(spark, probes), model).collect()}
    margins = model.word_evidence([insult.encode() for insult in insults])[:, 0]
    assert len(insults) > 500 and (margins > 0).mean() > 0.95
    assert sum(found[i] < 0.5 for i in range(5000, 5300)) > 290


@pytest.mark.parametrize("a, b", [("grobnik", "grobbnik"), ("ab", "abc"), ("a", "a"), ("splurgh", "waxfink"), ("xaxaxa", "axaxax")])
def test_kernel_equals_listed_subsequences(a, b):
    def listed(word):
        letters, found = " " + word, Counter()
        for i in range(len(letters)):
            for k in range(i + 2, min(i + 5, len(letters))):
                for j in range(i + 1, k):
                    found[letters[i] + letters[j] + letters[k]] += toxicity.DECAY ** (k - i)
        squares = sum(toxicity.DECAY ** (2 * (k - i)) for i in range(len(letters)) for k in range(i + 2, min(i + 5, len(letters))) for _ in range(i + 1, k))
        return found, squares

    (left, size_a), (right, size_b) = listed(a), listed(b)
    want = sum(left[key] * right[key] for key in left) / max(size_a * size_b, toxicity.DECAY**8) ** 0.5
    codes, word, _ = toxicity.word_codes([b.encode()])
    got = toxicity.subsequence_sums(codes, word, toxicity.subsequence_weights([a.encode()], np.ones(1)))
    assert np.allclose(got, want, rtol=1e-4)


def test_quality_keeps_other_columns_whatever_their_names(spark):
    documents = spark.createDataFrame([(1, "a b", 3, 4), (1, "a b", 3, 4), (2, text(300_000, 1), 5, 6)], "doc_id long, text string, `a.b` int, log_words int")
    scored = quality.with_quality(documents, quality.RuleEnsemble(0.0, (quality.Rule((("log_words", 5.0, 99.0),), 1.0),)), "grade")
    assert scored.columns == [*documents.columns, "grade"]
    rows = sorted(tuple(r)[0:1] + tuple(r)[2:] for r in scored.collect())
    assert [r[:3] for r in rows] == [(1, 3, 4), (1, 3, 4), (2, 5, 6)] and rows[0][3] == 0.5 and rows[2][3] > 0.7
    assert quality.with_quality(documents.limit(0), quality.RuleEnsemble(0.0, ())).count() == 0
