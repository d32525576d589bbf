import numpy as np
from pyspark.sql import functions as F

from rankprep.llm import hard_negatives as mining


def plain(rows, every):
    """All hard negatives, by scoring every pair."""
    usable = {i: (label, np.floor(256 * np.array(v, float))) for i, v, label in rows
              if label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)}
    width = max(len(v) for _, v in usable.values())
    usable = {i: (label, np.pad(v, (0, width - len(v)))) for i, (label, v) in usable.items()}
    found = []
    for anchor, (label, vector) in usable.items():
        if anchor % every:
            continue
        scored = sorted((-int(vector @ other), i, own) for i, (own, other) in usable.items() if i != anchor)
        for positive, i, _ in [s for s in scored if s[2] == label][:5]:
            below = [(-s, j) for s, j, own in scored if own != label and 80 * -positive <= 100 * -s <= 100 * -positive][:5]
            found += [(anchor, i, rank, j, -positive, score) for rank, (score, j) in enumerate(below, 1)]
    return sorted(found)


def mined(spark, rows, every):
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumns({"score": F.lit("x"), "tile": F.lit(0)})
    return sorted(tuple(row) for row in mining.hard_negatives(frame, F.col("vec_id") % every == 0).collect())


def test_equals_scoring_every_pair(spark, monkeypatch):
    monkeypatch.setattr(mining, "TILE", 64)
    monkeypatch.setattr(mining, "ASKED_TOGETHER", 10)
    rng = np.random.default_rng(2)
    centers = rng.standard_normal((12, 8)) * rng.uniform(0.2, 3, (12, 1))
    vectors = [(centers[i % 12] + 0.15 * rng.standard_normal(8)).astype(np.float32).tolist() for i in range(900)] + rng.standard_normal((300, 8)).astype(np.float32).tolist()
    rows = [(i, vector, int(rng.integers(4))) for i, vector in enumerate(vectors)]
    rows += [(1200 + i, rows[i % 3][1], i % 2) for i in range(200)]  # ties
    odd = [None, [0.0] * 8, [], [1.0, None] * 4, [float("nan")] * 8, [float("inf")] + [0.0] * 7, [1.0, 2.0], [-0.001] * 8]
    rows += [(1400 + i, vector, 1) for i, vector in enumerate(odd)] + [(1500, vectors[0], None), (1600, vectors[1], 77)]
    assert mined(spark, rows + rows[:50], 20) == plain(rows, 20)
    visited = mining._Tiles(mining._prepared(spark.createDataFrame(rows[:900], "vec_id long, embedding array<float>, label int"), 256)[0])
    assert visited.rows.groupBy("cell", "tile").count().agg(F.max("count")).first()[0] <= 64


def test_few_or_no_rows(spark):
    assert mined(spark, [(0, [1.0, 0.0], 1), (1, [1.0, 0.1], 1), (2, [0.9, 0.0], 2)], 100) == [(0, 1, 1, 2, 65536, 58880)]
    assert mined(spark, [(0, [1.0], 1)], 100) == [] and mined(spark, [(0, None, None)], 100) == []
