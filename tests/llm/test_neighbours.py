import numpy as np

from starmart.llm import neighbours as nb

ROWS = "vec_id long, embedding array<float>, query string"


def test_recall_order_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(nb, "SHARD_ROWS", 700)
    data = np.random.default_rng(3).normal(size=(2000, 24)).astype(np.float32)
    data[500:520] = data[7]  # ties
    odd = [(5000, None, ""), (5100, [0.0] * 24, ""), (5200, [float("nan")] * 24, ""), (5300, [None] + [1.0] * 23, ""), (5400, [1.0], ""),
           (None, [1.0] * 24, "")]
    rows = spark.createDataFrame([(i, v.tolist(), None) for i, v in enumerate(data)] + odd, ROWS)
    vectors = nb.usable_vectors(rows, nb.usual_dimension(rows))
    asked = vectors.where("vec_id % 100 = 0").selectExpr("vec_id as query_id", "embedding as query")
    got = nb.search(nb.build_index(vectors), asked, 10).collect()
    exact = data.astype(np.float64)
    hits = 0
    for q in range(0, 2000, 100):
        own = sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)
        away = np.sqrt(((exact - exact[q]) ** 2).sum(axis=1))
        away[q] = np.inf
        best = np.lexsort((np.arange(2000), away))[:10]
        assert [r.rank for r in own] == list(range(1, 11)) and q not in [r.vec_id for r in own]
        assert [(r.score, r.vec_id) for r in own] == sorted((r.score, r.vec_id) for r in own)
        assert all(abs(r.score - away[r.vec_id]) < 1e-12 for r in own)
        hits += len(set(best) & {r.vec_id for r in own})
    assert len(got) == 200 and hits >= 190


def test_all_copies_of_a_vector_are_found(spark):
    data = np.random.default_rng(5).normal(size=(600, 24)).astype(np.float32)
    groups = [range(0, 8), range(100, 121), range(200, 400)]
    for group in groups:
        data[list(group)] = data[group[0]]
    vectors = nb.usable_vectors(spark.createDataFrame([(i, v.tolist(), None) for i, v in enumerate(data)], ROWS), 24)
    asked = vectors.where("vec_id in (3, 100, 399)").selectExpr("vec_id as query_id", "embedding as query")
    got = nb.search(nb.build_index(vectors), asked, 10).orderBy("query_id", "rank").collect()
    for q, group in zip((3, 100, 399), groups):
        equal = [i for i in group if i != q][:10]
        own = [r for r in got if r.query_id == q]
        assert len(own) == 10 and [r.vec_id for r in own][:len(equal)] == equal
        assert [r.score == 0 for r in own] == [i < len(equal) for i in range(10)]


def test_few_and_no_rows(spark):
    for n in (0, 1, 4):
        vectors = nb.usable_vectors(spark.createDataFrame([(i, [1.0, float(i)], "") for i in range(n)], ROWS), 2)
        asked = vectors.selectExpr("vec_id as query_id", "embedding as query")
        assert nb.search(nb.build_index(vectors), asked, 10).count() == n * max(0, n - 1)
