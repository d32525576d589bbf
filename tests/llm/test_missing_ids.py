from collections import Counter

from rankprep.llm.mixing import mixed_documents
from rankprep.llm.near_duplicates import without_near_duplicates


def test_documents_with_missing_or_repeated_ids_stay(spark):
    text = lambda n: " ".join(f"word{n * 1000 + i}" for i in range(50))
    rows = [(None, text(1), "a"), (None, text(2), "a"), (7, text(3), "a"), (7, text(4), "b"), (7, text(3), "b"),
            (None, text(5), "b"), (3, text(5), "b"), (9, text(5), "a"), (None, text(1), "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    found = kept.collect()
    assert Counter(row.text for row in found) == Counter(text(n) for n in range(1, 6))
    assert {row.text: row.doc_id for row in found} == {text(1): None, text(2): None, text(3): 7, text(4): 7, text(5): 3}


def test_mix_keeps_documents_without_ids(spark):
    rows = [(None if i % 2 else i, f"text number {i}", "a") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixed_documents(docs, share=1.0, block_words=10)
    assert sorted(row.text for row in mixed.collect()) == sorted(row[1] for row in rows)


def test_rows_of_files_are_told_apart_without_a_copy(spark, tmp_path):
    rows = [(1, f"{'same words over and over ' * 9}", "a", i) for i in range(40)] + [(2, " ".join(f"w{i}" for i in range(60)), "a", 7)]
    path = str(tmp_path / "docs")
    spark.createDataFrame(rows, "doc_id long, text string, source string, _row int").repartition(3).write.parquet(path)
    kept = without_near_duplicates(spark.read.parquet(path))
    assert kept.columns == ["doc_id", "text", "source", "_row"]
    assert sorted(row.doc_id for row in kept.collect()) == [1, 2]
