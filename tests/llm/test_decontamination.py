import itertools
import random

from tests.llm.helpers import text, words
from urbanheat.llm import decontamination
from urbanheat.llm.decontamination import contaminated, drop_contaminated


def test_copies_and_edits_are_found_clean_texts_are_not(spark):
    items = {1: words(40, 1), 2: words(20, 2), 3: words(200, 3), 4: ["short", "item"], 5: []}
    edited = ["other" if i % 7 == 3 else w for i, w in enumerate(items[1]) if i % 11]
    documents = {
        10: text(50, 10) + " " + " ".join(items[1]) + " " + text(900, 11),
        11: " ".join(edited) + " " + text(30, 12),
        12: text(150_000, 13) + " " + " ".join(items[2]).upper() + "! " + text(10, 14),
        13: text(30, 15) + " " + ", ".join(items[3][50:130]),
        20: text(400, 16),
        21: text(100, 17) + " " + " ".join(items[2][5:13]) + " " + text(100, 18),
        22: None,
        23: "",
    }
    rows = [(i, t, 1) for i, t in documents.items()] + [(10, documents[10], 1), (None, documents[11], 1), (11, text(20, 19), 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id int")
    tests = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()] + [(6, None), (None, text(30, 12)), (1, " ".join(items[1]))], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["similarity"] for r in contaminated(docs, tests).collect()}
    assert set(found) == {(10, 1), (11, 1), (None, 1), (12, 2), (13, 3)}
    assert found[10, 1] == found[12, 2] == found[13, 3] == 1.0 and 0.6 <= found[11, 1] < 1

    kept = drop_contaminated(docs, tests)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [11, 20, 21, 22, 23]
    assert drop_contaminated(docs, tests.limit(0)).count() == len(rows)
    assert contaminated(docs.limit(0), tests).count() == 0


def test_widely_copied_item_is_still_found(spark):
    item = text(30, 21)
    docs = spark.createDataFrame([(i, text(60, 100 + i) + (" " + item if i % 3 == 0 else "")) for i in range(300)], "doc_id long, text string")
    found = contaminated(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert sorted(r["doc_id"] for r in found.collect()) == list(range(0, 300, 3))


def test_edited_copies_are_found_beside_a_verbatim_one(spark):
    item = words(40, 22)
    edited = " ".join("other" if i % 6 == 5 else w for i, w in enumerate(item))
    copies = [" ".join(item), edited, edited, edited, edited]
    docs = spark.createDataFrame([(i, f"{text(50, 400 + i)} {copy} {text(50, 500 + i)}") for i, copy in enumerate(copies)], "doc_id long, text string")
    found = contaminated(docs, spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    assert sorted(r["doc_id"] for r in found.collect()) == [0, 1, 2, 3, 4]


def test_evenly_edited_copies_are_found(spark):
    item = words(40, 23)
    copies = {
        1: ["other" if i % 5 == 4 else w for i, w in enumerate(item)],
        2: ["other" if i % 4 == 3 else w for i, w in enumerate(item)],
        3: [w for i, word in enumerate(item) for w in ([word, "more"] if i % 2 else [word])],
        4: ["other" if i % 3 == 2 else w for i, w in enumerate(item)],
    }
    docs = spark.createDataFrame([(i, f"{text(50, 600 + i)} {' '.join(copy)} {text(50, 700 + i)}") for i, copy in copies.items()], "doc_id long, text string")
    found = contaminated(docs, spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    assert {r["doc_id"]: r["similarity"] for r in found.collect()} == {1: 0.7125, 2: 0.6375, 3: 0.7625}


def test_every_copy_that_a_full_alignment_finds_is_found(monkeypatch):
    monkeypatch.setattr(decontamination, "LOOKED_UP", 50)
    rng, known = random.Random(24), words(60, 25)
    for size, similarity in itertools.product([1, 3, 5, 6, 9, 20, 64, 100], [0.4, 0.6, 0.8]):
        item, docs = rng.choices(known, k=size), []
        for rate in (0.0, 0.1, 0.2, 0.3, 0.4, 0.5):
            edits = [rng.choice([[], [w, rng.choice(known)], [rng.choice(known)]]) if rng.random() < rate else [w] for w in item]
            docs.append(" ".join(rng.choices(known, k=300) + sum(edits, []) + rng.choices(known, k=40)).encode())
        index = decontamination.ItemIndex([(7, " ".join(item).encode())], similarity)
        hashes, number = decontamination.word_hashes(docs)
        expected = {}
        for doc, (part, least) in itertools.product(range(len(docs)), zip(index.words, index.least)):
            score = decontamination.alignments(part[None], hashes[number == doc][None])[0] / len(part)
            if score >= least:
                expected[doc, 7] = max(score, expected.get((doc, 7), 0.0))
        assert index.matches(hashes, number) == expected
