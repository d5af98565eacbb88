import numpy as np
from pyspark.sql import functions as F

from migralake.llm.neighbours import Coder, MultiIndex, ONES, nearest_neighbours, usable_vectors


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("score", F.lit("x"))


def test_recall_and_scores(spark):
    rng = np.random.default_rng(2)
    data = rng.standard_normal((3000, 32)).astype(np.float32)
    data[500:900] = data[500]
    odd = [(9001, None), (9002, [0.0] * 32), (9003, [float("nan")] * 32), (9004, [None] + [1.0] * 31), (9005, [1.0]), (9006, [])]
    vectors = usable_vectors(table(spark, [(i, x.tolist()) for i, x in enumerate(data)] + odd))
    got = nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0")).collect()
    exact, hits = data.astype(float), 0
    for q in range(0, 3000, 100):
        rows = sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)
        distance = np.sqrt(((exact - exact[q]) ** 2).sum(1))
        assert [r["rank"] for r in rows] == list(range(1, 11))
        assert all(abs(r.score - distance[r.vec_id]) < 1e-12 and r.vec_id != q for r in rows)
        assert [(r.score, r.vec_id) for r in rows] == sorted((r.score, r.vec_id) for r in rows)
        order = [i for i in np.lexsort((np.arange(3000), distance)) if i != q][:10]
        hits += len({r.vec_id for r in rows} & set(order))
    assert hits >= 0.95 * 300


def test_probing_retrieves_every_code_within_the_radius():
    data = np.random.default_rng(3).standard_normal((800, 64))
    index = MultiIndex(np.arange(800), data, Coder.fit(data))
    for radius in (5, 20, 29):
        for i in range(10):
            expected = np.flatnonzero(ONES[index.codes ^ index.codes[i]].sum(1) <= radius)
            assert index.within(index.codes[i], radius).tolist() == expected.tolist()


def test_small_tables(spark):
    none = usable_vectors(table(spark, []))
    assert nearest_neighbours(none, none).collect() == []
    few = usable_vectors(table(spark, [(i, [1.0, float(i)]) for i in range(4)]))
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in nearest_neighbours(few, few.where("vec_id = 0")).collect()) == [(0, 1, 1), (0, 2, 2), (0, 3, 3)]
    one = usable_vectors(table(spark, [(0, [1.0, 2.0])]))
    assert nearest_neighbours(one, one).collect() == []
