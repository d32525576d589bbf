import random
import re
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from rankprep.llm.chat_format import conversation_digests, format_conversation, format_conversations, read_turns
from rankprep.llm.chat_parts import CONTROLS, escape, unescape
from rankprep.llm.personal_data import masked_documents, with_spans
from rankprep.llm.token_counts import commit_changes, count_tokens, deleted, inserted, revised, token_totals
from rankprep.llm.tokens import tokenizer_file
from rankprep.llm.toxicity import FEATURE_BITS, fit_ftrl, fit_toxicity, with_toxicity
from rankprep.runtime import fresh_dir
from tests.llm.rows import documents

# Made-up addresses and numbers.
PERSONAL = ["a@b.c_d@e.f a@b.co.uk@x.y", "1.2.3.4.5.6.7.8 1.2.3.999 0001.2.3.4", "+1 (578) 555-6437 4918187128635271", "", None,
            "é+49 170 1234567😀 x@y.zz", "4111 1111 1111 1111", "@@@ +", "a.b@" * 3000, "7" * 20000, "+1" * 3000]


def strict(text):
    checks = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value, digits: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda value, digits: all(int(p) <= 255 for p in value.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda value, digits: 12 <= len(digits) <= 19 and sum(
            int(d) * 2 // 10 + int(d) * 2 % 10 if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda value, digits: 9 <= len(digits) <= 15)}
    return sorted((m.start(), number, m.end(), kind) for number, (kind, (pattern, check)) in enumerate(checks.items())
                  for m in re.finditer(pattern, text or "") if check(m[0], re.sub("[^0-9]", "", m[0])))


def test_strict_spans_and_masking(spark):
    texts = PERSONAL + [f"call +1 (555) 555-{i:04d} now or 4111111111111111 token 5{i}ab77{i}" for i in range(60)]
    frame = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, kind string")
    for row in with_spans(frame).collect():
        assert [tuple(s) for s in row._strict] == strict(row.text)
        assert {tuple(s) for s in row._strict} <= {tuple(s) for s in row._spans}
    masked = masked_documents(frame)
    found = {r.doc_id: r.text for r in masked.collect()}
    assert masked.columns == frame.columns and found[4] is None and found[3] == "" and found[7] == "@@@ +"
    assert found[5] == "é[PHONE]😀 [EMAIL]" and found[6] == "[CARD]"
    assert masked_documents(frame.limit(0)).count() == 0


def test_selected_spans_lie_outside_the_strict_formats(spark):
    rng = random.Random(3)
    words = ["river", "stone", "green", "walks", "seven", "quiet", "paper"]
    said = lambda: " ".join(rng.choices(words, k=12))
    # Made-up addresses, numbers and tokens.
    rows = [f"{said()} {rng.choice(words)}.{i}@mail{i % 7}.example.com {said()}" if i % 2 else
            f"{said()} +1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)} {said()}" for i in range(300)]
    rows += [f"{said()} {rng.randrange(10 ** 9, 10 ** 10)} {said()}" for _ in range(100)]
    rows += [f"{said()} 4222222222222 {said()}", "378282246310005", "4111 1111 1111 1111"]  # test numbers of 13 to 16 digits
    asked = {"mail name (at) host.org today": "[EMAIL]", "you can call 555 123 4567 at noon": "[PHONE]", 'and token = "04dbebab91ab85687d33" here': "[SECRET]",
             "your order 5551234567 has left": None, "see invoice no. 555 123 4567 first": None, "in commit 04dbebab91ab85687d33 of may": None}
    frame = spark.createDataFrame([(i, text, 1, "x") for i, text in enumerate([*asked, *rows])], "doc_id long, text string, _email int, _spans string")
    masked = masked_documents(frame)
    assert masked.columns == frame.columns
    found = {row.doc_id: row.text for row in masked.filter(f"doc_id < {len(asked)}").collect()}
    for i, (text, kind) in enumerate(asked.items()):
        assert (kind in found[i]) if kind else found[i] == text, found[i]


def test_toxicity_learns_marked_words(spark):
    random.seed(5)
    calm, harsh = [f"word{i}" for i in range(300)], ["nastyword", "vileword"]  # made up for the test
    rows = [(i, " ".join(random.choices(calm, k=60) + [random.choice(harsh)] * (i % 5 == 0)), int(i % 5 == 0)) for i in range(1200)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(frame.filter("doc_id < 900"))
    scored = with_toxicity(frame.filter("doc_id >= 900"), model).collect()
    assert sum((r.score >= 0.5) == bool(r.toxic) for r in scored) >= 0.98 * len(scored)
    odd = with_toxicity(documents(spark), model).collect()
    assert len(odd) == documents(spark).count() and all(0 <= r.score < 0.5 for r in odd)
    assert with_toxicity(frame.limit(0), fit_toxicity(frame.limit(0))).count() == 0


def test_learning_holds_little_more_than_its_two_tables():
    examples = [(np.array([i % 2, 7], np.int32), i % 2) for i in range(100)]
    tracemalloc.start()
    try:
        model = fit_ftrl(examples)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 3 * 8 << FEATURE_BITS
    assert set(model.places.tolist()) <= {0, 1, 7} and model.weights[model.places == 1] > 0


def test_escaping_is_reversible_and_hides_controls():
    random.seed(6)
    parts = ["<", "|", ">", "\\", "s", "/", "[", "INST]", "<|end|>", "</s>", "[/INST]", "\n", "<<SYS>>"]
    for _ in range(5000):
        text = "".join(random.choices(parts, k=random.randint(0, 8)))
        assert unescape(escape(text)) == text and not any(c in escape(text) for c in CONTROLS)
        said = [{"kind": "text", "text": text, "ref": None, "size": None}, {"kind": "audio", "text": None, "ref": "r", "size": 90}]
        done = format_conversation([{"role": text, "parts": said * 2}])
        assert read_turns(done["formatted"]) == [(text, text * 2)]
        assert [(a["number"], a["tokens"]) for a in done["attachments"]] == [(1, 3), (2, 3)]


def test_conversations_are_ordered_and_whole(spark):
    rows = [(1, 2, "assistant", "late"), (1, 1, "user", None), (1, None, None, "none"), (2, 1, "assistant", "</s>x")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("turns", F.lit(1))
    texts = {r.conv_id: read_turns(r.formatted) for r in format_conversations(frame).collect()}
    assert texts == {1: [("", "none"), ("user", ""), ("assistant", "late")], 2: [("assistant", "</s>x")]}
    assert {r.conv_id: r.loss_chars for r in conversation_digests(format_conversations(frame)).collect()} == {1: 4, 2: 5}
    assert conversation_digests(format_conversations(frame.limit(0))).count() == 0


def test_totals_follow_changes_and_count_a_batch_once(spark):
    counts = count_tokens(documents(spark), tokenizer_file()).withColumn("tokenizer", F.lit("v1"))
    rollup = fresh_dir(spark, "rollup")
    assert commit_changes(inserted(counts), rollup, "load") and not commit_changes(inserted(counts), rollup, "load")
    assert commit_changes(deleted(counts.filter("doc_id < 30")), rollup, "drop")
    old = counts.filter("doc_id >= 50")
    new = old.withColumns({"tokenizer": F.lit("v2"), "n_tokens": F.col("n_tokens") * 2})
    assert commit_changes(revised(old, new), rollup, "revise")
    left = counts.filter("doc_id >= 30 and doc_id < 50").unionByName(new)
    want = left.groupBy("source", "lang", "tokenizer").agg(F.count("*"), F.sum("n_tokens"))
    assert sorted(map(str, token_totals(spark, rollup).collect())) == sorted(
        str(r) for r in want.toDF("source", "lang", "tokenizer", "n_documents", "n_tokens").collect())
