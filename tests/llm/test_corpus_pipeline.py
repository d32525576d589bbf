import random
from array import array
from collections import Counter, defaultdict

import corpus_pipeline
from rankprep.llm.tokens import TextEncoder, tokenizer_file
from tests.llm.rows import documents


def test_last_stage_returns_the_ids_of_every_copy(spark):
    docs = documents(spark)
    docs = docs.unionByName(docs.filter("doc_id > 50"))
    found = defaultdict(list)
    for row in corpus_pipeline.STAGES[-1][1](spark, docs, "").collect():
        for piece in row.pieces:
            ids = row.ids[4 * piece.offset:4 * (piece.offset + piece.length)]
            found[piece.doc_id, piece.document].append((piece.start, ids))
    texts, end = TextEncoder(tokenizer_file()), array("I", [2]).tobytes()
    assert Counter((doc_id, b"".join(ids for _, ids in sorted(pieces))) for (doc_id, _), pieces in found.items()) == Counter(
        (row.doc_id, texts.encode(row.text) + end) for row in docs.collect())


def test_all_stages_take_effect_and_keep_every_token(spark, tmp_path, monkeypatch):
    rng = random.Random(7)
    calm, harsh = [f"word{i}" for i in range(400)], ["nastyword", "vileword"]  # made up for the test
    texts = [" ".join(rng.choices(calm, k=80) + [rng.choice(harsh)] * 2 * (i % 5 == 0)) for i in range(500)]
    texts += [texts[1]] * 30 + ["x@y.example.com " + texts[2].replace("word1 ", "")]
    rows = [(i, text, f"s{i % 2}", "x") for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, source string, _toxicity string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(500)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    stages, write = {}, corpus_pipeline.written
    monkeypatch.setattr(corpus_pipeline, "written", lambda df, name: stages.setdefault(name, write(df, name)))
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()

    assert all(stages[name].columns == ["doc_id", "text", "source", "_toxicity"] for name in list(stages)[:-1])
    left = {name: {row.doc_id: row.text for row in frame.collect()} for name, frame in list(stages.items())[:-1]}
    assert not any(word in text for text in left["toxicity"].values() for word in harsh) and len(left["toxicity"]) >= 425
    assert sum(text == texts[1] for text in left["near-duplicates"].values()) == 1 and len(left["near-duplicates"]) >= 395
    assert not any("@" in text for text in left["personal-data"].values())
    encode, end = TextEncoder(tokenizer_file()).encode, array("I", [2]).tobytes()
    found = defaultdict(list)
    for row in result:
        for piece in row.pieces:
            found[piece.document].append((piece.start, row.ids[4 * piece.offset:4 * (piece.offset + piece.length)]))
    assert Counter(b"".join(ids for _, ids in sorted(pieces)) for pieces in found.values()) == Counter(
        encode(row.text) + end for row in stages["source-mix"].collect())
