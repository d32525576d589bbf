import hashlib

from pyspark.sql import functions as F

from rankprep.llm.manifest import FIELDS, checked_against_manifest, leaf_digest
from tests.llm.rows import documents


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def climb(nodes):
    """Plain tree over hex digests: its root, and the siblings of each leaf on the way up."""
    siblings, own = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, at in enumerate(own):
            run = nodes[at - at % 8:at - at % 8 + 8]
            siblings[leaf] += run[:at % 8] + run[at % 8 + 1:]
        nodes, own = [sha("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)], [at // 8 for at in own]
    return nodes[0], siblings


def expected(rows):
    """(doc_id, leaf, subroot, root, proof) of rows (lang, doc_id, leaf), by hashing whole inputs."""
    langs = sorted({lang for lang, _, _ in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {}
    for lang in langs:
        own = sorted(((doc_id is not None, doc_id or 0, leaf) for x, doc_id, leaf in rows if x == lang))
        trees[lang] = own, *climb([leaf for _, _, leaf in own])
    root, above = climb([trees[lang][1] for lang in langs])
    return sorted(str((doc_id if known else None, leaf, subroot, root, sha("".join(below + above[n]))))
                  for n, (own, subroot, siblings) in enumerate(trees.values()) for (known, doc_id, leaf), below in zip(own, siblings))


def test_trees_and_proofs_equal_plain_hashing(spark):
    small = documents(spark).select(*FIELDS[:3], F.length("text").alias("n_chars"), "text", F.lit("x").alias("digest"), F.lit(1).alias("place"))
    docs = small.unionByName(small.filter("doc_id > 55")).unionByName(small.filter("doc_id < 3").withColumn("doc_id", F.lit(None).cast("long")))
    docs = docs.unionByName(small.filter("doc_id = 4").withColumn("lang", F.lit("")))
    leaf = leaf_digest(*map(F.col, FIELDS))
    changed = F.when(F.col("doc_id") % 7 == 0, leaf_digest(F.lit("other"))).otherwise(leaf)
    got = checked_against_manifest(docs.select("*", leaf.alias("leaf"), changed.alias("offered"))).collect()
    described = lambda values: "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    plain = [(row.lang, row.doc_id, sha(described([row[name] for name in FIELDS]))) for row in docs.collect()]
    assert sorted(str((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256)) for r in got) == expected(plain)
    assert all(r.verified == (r.folded_root == r.root) == (r.doc_id is None or r.doc_id % 7 != 0) for r in got)


def test_languages_of_several_chunks_and_of_one_row(spark):
    rows = spark.range(9001).select(F.col("id").alias("doc_id"), F.when(F.col("id") == 9000, "b").otherwise("a").alias("lang"))
    leaves = rows.withColumn("leaf", leaf_digest(F.col("doc_id"))).withColumn(
        "offered", F.when(F.col("doc_id") == 4100, leaf_digest(F.lit(0))).otherwise(F.col("leaf")))
    got = checked_against_manifest(leaves).collect()
    assert sorted(str((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256)) for r in got) == expected(
        [("b" if i == 9000 else "a", i, sha(f"{len(str(i))}:{i}")) for i in range(9001)])
    assert [r.doc_id for r in got if not r.verified] == [4100]


def test_empty_table(spark):
    rows = documents(spark).limit(0).select("doc_id", "lang", leaf_digest(F.col("text")).alias("leaf"))
    assert checked_against_manifest(rows.withColumn("offered", F.col("leaf"))).count() == 0
