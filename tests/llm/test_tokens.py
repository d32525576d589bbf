import random
import zlib
from array import array
from collections import defaultdict

import numpy as np
import pytest

from rankprep.llm.packing import packed_sequences, pack_documents, place_pieces, plan_best_fit, token_pieces
from rankprep.llm.token_files import TokenShard, read_token_files, write_token_files
from rankprep.llm.tokens import TextEncoder, tokenizer_file
from rankprep.runtime import fresh_dir
from tests.llm.rows import documents


def plain_ids(texts, text):
    return texts._tokenizer.encode(text or "", add_special_tokens=False).ids


def test_word_by_word_ids_equal_whole_text_ids():
    random.seed(1)
    texts = TextEncoder(tokenizer_file(), kept_words=50)
    parts = [" ", "  ", "\n", "\t", " ", "a", "B9", "é", "'s", "!", "<|endoftext|>", "\x1c", "日本", "12", ". ", "word,", "Ends.\nNext"]
    for _ in range(5000):
        text = "".join(random.choices(parts, k=random.randint(0, 12)))
        assert texts.encode(text) == array("I", plain_ids(texts, text)).tobytes(), repr(text)


def test_long_stretches_of_lines_without_spaces():
    texts = TextEncoder(tokenizer_file())
    words = [f"{'word' if i % 3 else '日本語。'}{i if i % 2 else ''}" for i in range(5000)]
    for text in ("\n".join(words), "start " + "\n".join(words) + "\n\nend\nof list", "\n".join(["plain"] * 5000)):
        assert texts.encode(text) == array("I", plain_ids(texts, text)).tobytes()


def test_token_files_hold_every_document_in_order(spark):
    docs, folder, texts = documents(spark), fresh_dir(spark, "files"), TextEncoder(tokenizer_file())
    shards = write_token_files(docs, folder, tokenizer_file(), sequence_length=16)
    want, at = [], 0
    for row in sorted(docs.collect(), key=lambda r: r.doc_id):
        ids = np.array([*plain_ids(texts, row.text), 0], "<u4")
        want.append((row.doc_id, at, len(ids), zlib.crc32(ids.tobytes())))
        at += len(ids)
    assert sorted(map(tuple, read_token_files(shards, folder).collect())) == want
    first = min(row.shard for row in shards.collect())
    ids, mask = TokenShard(folder, first).sequence(2)
    assert len(ids) == len(mask) == 16 and not ids.flags.owndata and mask.true_count == 16


def test_token_files_of_an_empty_table(spark):
    folder = fresh_dir(spark, "files")
    assert read_token_files(write_token_files(documents(spark).limit(0), folder, tokenizer_file()), folder).count() == 0


@pytest.mark.parametrize("seed", range(20))
def test_plan_places_each_piece_once_as_best_fit_does(seed):
    rng = random.Random(seed)
    lengths = [min(50, int(rng.expovariate(0.06)) + 1) for _ in range(400)]
    counts = {n: lengths.count(n) for n in set(lengths)}
    sequences, taken = defaultdict(list), defaultdict(list)
    for length, first, count, sequence, offset in plan_best_fit(counts, 50):
        taken[length] += range(first, first + count)
        for i in range(count):
            sequences[sequence + i].append((offset, length))
    assert {n: sorted(ranks) for n, ranks in taken.items()} == {n: list(range(c)) for n, c in counts.items()}
    for placed in sequences.values():
        assert [offset for offset, _ in sorted(placed)] == [sum(n for _, n in sorted(placed)[:i]) for i in range(len(placed))]
    rooms = []
    for length in sorted(lengths, reverse=True):
        fit = min((r for r in rooms if r >= length), default=None)
        if fit is not None:
            rooms.remove(fit)
        rooms.append((50 if fit is None else fit) - length)
    assert len(sequences) == len(rooms)


def test_packed_ids_are_those_of_the_documents(spark):
    docs, texts = documents(spark), TextEncoder(tokenizer_file())
    pieces = token_pieces(docs, tokenizer_file(), 64)
    placed = place_pieces(pieces, 64)
    found, lines = defaultdict(bytes), {r.sequence_id: r.ids for r in packed_sequences(placed).collect()}
    for row in sorted(placed.collect(), key=lambda r: (r.doc_id, r.piece)):
        assert row.start * 4 == len(found[row.doc_id]) and (row.piece == 0 or row.length == 64)
        found[row.doc_id] += lines[row.sequence_id][4 * row.offset:4 * (row.offset + row.length)]
    assert found == {r.doc_id: array("I", [*plain_ids(texts, r.text), 2]).tobytes() for r in docs.collect()}
    assert all(len(line) <= 256 for line in lines.values())
    assert pack_documents(docs.limit(0)).count() == 0
