from collections import defaultdict

import numpy as np
import pytest

from rankprep.llm.fingerprints import simhash
from rankprep.llm.near_duplicates import near_duplicate_groups, segment_keys, without_near_duplicates
from rankprep.llm.vector_duplicates import vector_duplicates
from rankprep.llm.vector_search import nearest_neighbours
from rankprep.operators.components import connected_components
from tests.llm.rows import documents


def components(nodes, linked):
    """Smallest node that links lead to, by repeated relabelling."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            least = min(label[a], label[b])
            changed |= label[a] != least or label[b] != least
            label[a] = label[b] = least
    return label


def test_fingerprints_up_to_four_bits_apart_share_a_key():
    random = np.random.default_rng(3)
    left = random.integers(0, 2 ** 64, 2000, dtype="u8")
    right = left.copy()
    for i in range(len(right)):
        for bit in random.choice(64, random.integers(0, 5), replace=False):
            right[i] ^= np.uint64(1 << int(bit))
    keys = []
    for values, side in ((left, True), (right, False)):
        found = defaultdict(set)
        for rows, codes in segment_keys(values, side):
            for row, code in zip(rows.tolist(), codes.tolist()):
                found[row].add(code)
        keys.append(found)
    assert all(keys[0][i] & keys[1][i] for i in range(len(left)))


def test_components_of_paths_rings_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(9, 7), (7, 8), (8, 9), (9, 9), (None, 7)] + [(50, 50 + i) for i in range(1, 30)] + [(7, 9)]
    known = [(a, b) for a, b in links if a is not None and a != b]
    want = components({n for link in known for n in link}, known)
    assert dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect())) == want
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.fixture
def no_broadcast_tables(spark):
    """Joins fail that would send a table through the driver."""
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1")
    yield
    spark.conf.unset("spark.sql.maxBroadcastTableSize")


def test_nothing_that_grows_with_the_links_is_broadcast(spark, no_broadcast_tables):
    links = spark.createDataFrame([(i, i + 1) for i in range(9)], "a long, b long")
    assert {r.component for r in connected_components(links).collect()} == {0}


def test_nothing_that_grows_with_the_documents_is_broadcast(spark, no_broadcast_tables):
    docs = documents(spark)
    groups = {r.component_id for r in near_duplicate_groups(docs).collect()}
    assert {r.doc_id for r in without_near_duplicates(docs).collect()} == groups


def test_near_duplicate_groups_equal_all_pairs(spark):
    docs = documents(spark)
    prints = {r.doc_id: simhash(r.text, 4) for r in docs.collect()}
    want = components(prints, [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4])
    found = near_duplicate_groups(docs).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {i: (f"{p:016x}", want[i]) for i, p in prints.items()}
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(want.values())
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def vectors(spark):
    random = np.random.default_rng(4)
    centres = random.standard_normal((30, 16))
    rows = [(centres[i % 30] + 0.1 * random.standard_normal(16)).astype("f4").tolist() for i in range(90)]
    rows += [random.standard_normal(16).tolist() for _ in range(200)] + [rows[0]] * 40 + [None, [0.0] * 16, [float("nan")] * 16, [None] * 16]
    return spark.createDataFrame([(i, row, 1) for i, row in enumerate(rows)], "vec_id long, embedding array<float>, copies int")


def usable(frame):
    return {r.vec_id: np.array(r.embedding, "f8") for r in frame.collect()
            if r.embedding and None not in r.embedding and np.isfinite(r.embedding).all() and any(r.embedding)}


def test_vector_links_equal_all_pairs(spark):
    frame = vectors(spark)
    known = usable(frame)
    unit = {i: v / np.linalg.norm(v) for i, v in known.items()}
    linked = [(a, b) for a in unit for b in unit if a != b and unit[a] @ unit[b] >= 0.9]
    want = components(range(frame.count()), linked)
    for row in vector_duplicates(frame).collect():
        assert row.n_links == sum(a == row.vec_id for a, _ in linked)
        assert row.component_id == want[row.vec_id] and row.kept == (row.vec_id == row.component_id)
    assert vector_duplicates(frame.limit(0)).count() == 0


def test_search_recall_order_and_ties(spark):
    frame = vectors(spark)
    known, found, hits = usable(frame), defaultdict(list), 0
    for row in nearest_neighbours(frame, frame, k=10).collect():
        found[row.query_id].append((row.rank, row.vec_id, row.score))
    for query, vector in known.items():
        best = sorted((-(known[i] * vector).sum(), i) for i in known if i != query)[:10]
        got = sorted(found[query])
        assert [rank for rank, _, _ in got] == list(range(1, 11)) and got == sorted(got, key=lambda g: (-g[2], g[1]))
        hits += len({i for _, i in best} & {i for _, i, _ in got})
    assert set(found) == set(known) and hits >= 0.9 * 10 * len(known)
    assert nearest_neighbours(frame.limit(0), frame).count() == 0
