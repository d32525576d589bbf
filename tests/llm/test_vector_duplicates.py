import numpy as np

from rankprep.llm.vector_duplicates import vector_duplicates


def test_links_among_vectors_that_point_roughly_the_same_way(spark):
    random = np.random.default_rng(9)
    unit = lambda rows: rows / np.linalg.norm(rows, axis=1, keepdims=True)
    common = unit(random.standard_normal((1, 64)))
    crowd = unit(np.sqrt(0.75) * common + 0.5 * unit(random.standard_normal((6000, 64))))
    aside = random.standard_normal((1000, 64))
    aside = unit(aside - (aside * crowd[:1000]).sum(axis=1, keepdims=True) * crowd[:1000])
    vectors = np.concatenate([crowd, 0.902 * crowd[:1000] + np.sqrt(1 - 0.902 ** 2) * aside])
    near = vectors @ vectors.T >= 0.9
    frame = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    found = {row.vec_id: row.n_links for row in vector_duplicates(frame).collect()}
    assert len(found) == len(vectors) and all(found[i] <= n for i, n in enumerate(near.sum(axis=1) - 1))
    assert sum(found.values()) >= 0.995 * (near.sum() - len(vectors))
