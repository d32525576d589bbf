import re
from collections import Counter

from rankprep.llm.mixing import mix_sources, mixed_documents
from tests.llm.rows import documents


def targets(sizes, weights, share, most):
    """Share by weight, then hand what is above the limit to the others until nothing is."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weigh = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    full = set()
    while True:
        rest = [n for n in names if n not in full]
        level = (share * sum(sizes.values()) - most * sum(sizes[n] for n in full)) / max(1e-9, sum(weigh[n] for n in rest))
        above = {n for n in rest if level * weigh[n] > most * sizes[n] + 1e-9}
        if not above:
            return {n: most * sizes[n] if n in full else level * weigh[n] for n in names}
        full |= above


def test_mix_meets_targets_and_repeats(spark):
    docs = documents(spark)
    rows = docs.collect()
    words = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    sizes = Counter()
    for row in rows:
        sizes[row.source] += words(row.text)
    want, mixed = targets(sizes, (3, 1, 2), 1.5, 2.0), mix_sources(docs, block_words=100).collect()
    assert sorted((r.doc_id, r["size"]) for r in mixed) == sorted((r.doc_id, words(r.text)) for r in rows)
    taken = Counter()
    for row in mixed:
        assert 0 <= row.taken <= 2 * row["size"] and row.source_size == sizes[row.source]
        assert abs(row.target - want[row.source]) < 1e-6 * max(1, row.target)
        taken[row.source] += row.taken
    assert all(abs(taken[name] - want[name]) <= 1 for name in want)
    assert sorted(mixed) == sorted(mix_sources(docs.repartition(5), block_words=100).collect())


def test_mixed_documents_keep_columns_and_empty_tables(spark):
    docs = documents(spark)
    mixed = mixed_documents(docs, block_words=100)
    assert mixed.columns == docs.columns
    assert set(mixed.distinct().collect()) <= set(docs.collect()) and max(Counter(mixed.collect()).values()) <= 2
    assert mix_sources(docs.limit(0)).count() == 0
