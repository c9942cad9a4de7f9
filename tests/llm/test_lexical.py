"""Ranked search against scoring every document for every item."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.helpers import text
from urbanheat.llm import lexical
from urbanheat.llm.lexical import best_documents, search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def plain_search(documents, items, wanted=20):
    def terms(content):
        return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), content or ""))

    counts = [(doc, Counter(terms(content))) for doc, content in documents]
    number, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    rows = []
    for item, content in items:
        scores = Counter()
        for term in terms(content):
            weight = math.floor(1000 * math.log((2 * number + 2) / (2 * sum(term in c for _, c in counts) + 1)))
            for place, (_, c) in enumerate(counts):
                if term in c:
                    norm = 75 + 25 * sum(c.values()) * number // total
                    scores[place] += weight * (10**9 * c[term] // (1000 * c[term] + 12 * norm))
        best = sorted((-score, documents[place][0]) for place, score in scores.items() if score > 0)
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(best[:wanted], 1)]
    return sorted(rows)


def result(spark, documents, items, **options):
    tables = spark.createDataFrame(documents, "doc_id long, text string, score int"), spark.createDataFrame(items, "item_id long, text string, rank int")
    return sorted(map(tuple, search(*tables, **options).collect()))


DOCUMENTS = (
    [(i, text(5 + 7 * i % 90, i)) for i in range(150)]
    + [(200 + i, "Équipe-42 zurück, NAÏVE!") for i in range(30)]
    + [(300, None), (301, ""), (302, "... --"), (303, "Équipe " * 300), (304, text(200_000, 7))]
)
ITEMS = [(1, text(30, 3)), (2, "équipe 42"), (3, "Équipe Équipe zurück"), (4, "absent"), (5, None), (6, "?!"), (7, text(1, 5) * 1)]


@pytest.mark.parametrize("first_read, slice_bytes", [(64, 1 << 25), (1, 1 << 25), (2, 60)])
def test_results_equal_a_full_scoring(spark, monkeypatch, first_read, slice_bytes):
    monkeypatch.setattr(lexical, "FIRST_READ", first_read)
    monkeypatch.setattr(lexical, "SLICE_BYTES", slice_bytes)
    got = result(spark, [(*row, 0) for row in DOCUMENTS], [(*row, 0) for row in ITEMS])
    assert got == plain_search(DOCUMENTS, ITEMS)


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    documents = [(5, "a b", 0), (5, "a b", 0), (None, "a b", 0), (9, "c", 0), (10, "d", 0), (11, "e", 0), (12, "f", 0), (13, "g", 0)]
    got = search(
        spark.createDataFrame(documents, "doc_id long, text string, score int"),
        spark.createDataFrame([(1, "a"), (1, "a"), (None, "c")], "item_id long, text string"),
    ).collect()
    assert [(r["rank"], r["doc_id"]) for r in got if r["item_id"] == 1] == [(1, 5), (2, 5), (3, None)]
    assert [r["doc_id"] for r in got if r["item_id"] is None] == [9]
    assert result(spark, [], [(1, "a", 0)]) == [] and result(spark, documents, []) == []


def test_reading_stops_once_the_best_are_settled():
    """Of a long list only the first portion is read when nothing below can matter."""

    class Counted(np.ndarray):
        read = 0

        def __getitem__(self, part):
            if isinstance(part, slice):
                Counted.read += len(range(*part.indices(len(self))))
            return super().__getitem__(part)

    gains = np.concatenate([np.full(5, 1000), np.ones(9995)]).astype(np.int64).view(Counted)
    found, scores = best_documents([(np.arange(10_000), gains)], 10_000, 5)
    assert found.tolist() == [0, 1, 2, 3, 4] and (scores == 1000).all() and Counted.read == lexical.FIRST_READ
