import numpy as np

from urbanheat.llm.neighbours import nearest


def exact(ids, vectors, query, k):
    distance = np.sqrt(((vectors - vectors[ids.index(query)]) ** 2).sum(axis=1))
    order = sorted((d, i) for d, i in zip(distance, ids) if i != query)
    return [i for _, i in order[:k]], [d for d, _ in order[:k]]


def test_recall_and_distances(spark):
    rng = np.random.default_rng(3)
    spread = rng.standard_normal((3000, 32))
    close = spread[0] + 0.05 * rng.standard_normal((1000, 32))
    vectors = np.concatenate([spread, close, close[:20]])
    ids = list(range(len(vectors)))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in zip(ids, vectors)], "vec_id long, embedding array<double>")
    rows = nearest(table, table.where("vec_id % 100 = 0")).collect()
    found = {}
    for r in sorted(rows, key=lambda r: (r["query_id"], r["rank"])):
        found.setdefault(r["query_id"], []).append(r)
    assert len(found) == 41 and all([r["rank"] for r in own] == list(range(1, 11)) for own in found.values())
    hits = 0
    for query, own in found.items():
        best, _ = exact(ids, vectors, query, 10)
        hits += len({r["vec_id"] for r in own} & set(best))
        for r in own:
            assert abs(r["score"] - np.sqrt(((vectors[query] - vectors[r["vec_id"]]) ** 2).sum())) < 1e-12
        assert [(r["score"], r["vec_id"]) for r in own] == sorted((r["score"], r["vec_id"]) for r in own)
    assert hits / (10 * len(found)) >= 0.9


def test_odd_vectors_and_few_candidates(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [1.0, -1.0]), (3, None), (4, [0.0, 0.0]), (5, [float("nan"), 1.0]), (6, [None, 1.0]), (7, [1.0]), (8, [float("inf"), 0.0]), (None, [1.0, 0.5]), (0, [1.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = [tuple(r) for r in nearest(table, table.where("vec_id % 100 = 0")).orderBy("rank").collect()]
    assert got == [(0, 1, 1, 1.0), (0, 2, 2, 1.0)]
    assert nearest(table.limit(0), table).count() == 0
