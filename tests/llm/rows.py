"""Small made-up rows for the tests, with nulls, ties, repeats, long texts and clashing column names."""

DOCUMENTS = "doc_id long, text string, lang string, source string, part int, size string, key long"


def documents(spark):
    """Invented texts; the last columns bear names that the jobs use for columns of their own."""
    words = ["river", "stone", "Lamp", "green", "walks", "seven", "über", "日本", "quiet", "paper"]
    text = lambda n, step: " ".join(words[(i * step + i // 7) % 10] + str(i * step % 13) for i in range(n))
    texts = [text(40 + 31 * (i % 9), 1 + i) for i in range(60)]
    texts += [texts[3], texts[3], texts[5] + " end", "", None, "  \n\t ", "one", text(6000, 7), "a  b\n\n c <|endoftext|> "]
    return spark.createDataFrame([(i, t, ["en", "fr", None][i % 3], None if i % 11 == 0 else "hot" if i % 2 else f"s{i % 5}", 7, "x", 1)
                                  for i, t in enumerate(texts)], DOCUMENTS)
