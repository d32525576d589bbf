import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from rankprep.llm.quality_rules import judged_documents, repeated_words, text_counts
from rankprep.llm.robust_outliers import quantile, robust_estimates, squared_distance, truncation
from tests.llm.rows import documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    text = text or ""
    words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    marked = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(marked))


def test_counts_equal_plain_ones():
    random.seed(3)
    texts = [None, "", " \n\n ", "é b c\x1cd e", "a\n a\na\r\na\n\na", "x " * 30, "Ab#*$%&|<>"]
    texts += ["".join(random.choices(["a", "b", " ", "\n", "ü", "|", "\t"], k=random.randint(0, 300))) for _ in range(300)]
    for text in texts:
        assert text_counts(text)[:5] == plain_counts(text)
    assert repeated_words([b"w%d" % (i % 5000) for i in range(10_000)]) == 10_000


def test_half_of_a_group_sets_its_estimate(spark):
    rng = np.random.default_rng(4)
    mix = np.array([[1.0, 0.0], [0.8, 0.6]])
    usual, junk = rng.standard_normal((3000, 2)) @ mix.T + [5, -2], rng.standard_normal((1400, 2)) * 0.2 + [12, 9]
    rows = [("a", v.tolist()) for v in np.concatenate([usual, junk])] + [("b", [1.0, 2.0])] * 50
    frame = spark.createDataFrame(rows, "`group` string, vector array<double>")
    estimates = robust_estimates(frame, (0.01, 0.01))
    found = {row.group: row for row in estimates.collect()}
    assert np.allclose(found["a"].center, [5, -2], atol=0.1) and np.allclose(found["b"].center, [1, 2])
    whitening = np.linalg.inv(np.array(found["a"].whitening).reshape(2, 2))
    assert np.allclose(whitening @ whitening.T, mix @ mix.T, atol=0.15)
    far = frame.join(estimates, "group").filter(squared_distance("vector", 2) > quantile(0.9999, 2))
    assert abs(far.count() - 1400) <= 3
    assert abs(quantile(0.95, 2) - 5.991) < 0.01 and truncation(0.999, 3) < 1.03


def test_junk_goes_and_odd_rows_are_defined(spark):
    rng = random.Random(9)
    words = [a + b + c for a in ("ba", "mi", "tor", "len") for b in ("", "na", "ri") for c in ("", "s", "do")]
    plain = [" ".join(rng.choices(words, k=rng.randint(30, 200))).capitalize() for _ in range(1000)]
    noisy = [" | ".join(rng.choices(words, k=60)) for _ in range(60)] + [text.upper() for text in plain[:60]]
    rows = [(i, text, ["en", None][i % 2], f"s{i % 3}" if i < 600 else f"rare{i}", 1) for i, text in enumerate(plain + noisy)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, distance int")
    got = {row.doc_id: row for row in judged_documents(frame).collect()}
    assert sum(not got[i].kept for i in range(1000)) <= 2
    assert not any(got[i].kept for i in range(1000, 1120))
    odd = {row.doc_id: row for row in judged_documents(documents(spark)).collect()}
    texts = {row.doc_id: row.text for row in documents(spark).collect()}
    for doc_id, row in odd.items():
        n, chars, symbols, lines, repeated = plain_counts(texts[doc_id])
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (n, chars, symbols, lines, repeated)
        assert row.base_failed == (n < 20 or 100 * repeated > 30 * n) and row.kept == (not row.base_failed)  # too few texts to judge further
    assert len(odd) == len(texts) and judged_documents(frame.limit(0)).count() == 0
