import numpy as np

from rankprep.llm.vector_search import nearest_neighbours


def test_recall_where_ids_follow_the_clusters(spark):
    random = np.random.default_rng(8)
    tight = np.repeat(random.standard_normal((40, 24)), 30, axis=0) + 0.02 * random.standard_normal((1200, 24))
    vectors = np.concatenate([tight, random.standard_normal((2400, 24))])
    frame = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    products = vectors @ vectors.T
    np.fill_diagonal(products, -np.inf)
    asked = range(0, len(vectors), 9)
    best = {i: set(np.argsort(-products[i])[:10].tolist()) for i in asked}
    found = nearest_neighbours(frame, frame.filter("vec_id % 9 = 0"), k=10).collect()
    assert sum(row.vec_id in best[row.query_id] for row in found) >= 0.9 * 10 * len(best)


def test_every_query_has_all_its_rows_where_lists_are_short(spark):
    random = np.random.default_rng(4)
    tight = np.repeat(random.standard_normal((60, 16)), 50, axis=0) + 0.01 * random.standard_normal((3000, 16))
    vectors = np.concatenate([tight, 3 * random.standard_normal((40, 16))])  # single outliers have short lists
    frame = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    found = nearest_neighbours(frame, frame.filter("vec_id >= 2900"), k=60).groupBy("query_id").count().collect()
    assert len(found) == 140 and {row["count"] for row in found} == {60}
