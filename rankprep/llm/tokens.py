"""Whole texts to token ids with a public byte-level BPE vocabulary, fast enough for a whole corpus."""

from __future__ import annotations

import os
import re
from array import array

_ODD_SPACE = re.compile(r" (?:\s|$)")
_CUT = re.compile(r" (?=\S)")
_LONGEST_KEPT = 64  # characters; longer words are rare and would fill the word memory


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[int, str]:
    """The character by which a byte-level vocabulary writes each byte: printable Latin-1 characters
    stand for themselves, the other bytes are numbered from U+0100 on."""
    hidden = [b for b in range(256) if b <= 0x20 or 0x7F <= b <= 0xA0 or b == 0xAD]
    return {byte: chr(0x100 + number) for number, byte in enumerate(hidden)}


class _Words(dict):
    """Packed ids by the word that follows a space; a new word is encoded when first looked up."""

    def __init__(self, encoder: TextEncoder):
        super().__init__()
        self._encoder = encoder

    def __missing__(self, word: str) -> bytes:
        ids = self._encoder._word(word)
        if len(word) <= _LONGEST_KEPT:
            self[word] = ids
        return ids


class TextEncoder:
    """Encodes texts to ids packed as little-endian unsigned 32-bit integers.

    A byte-level BPE vocabulary never merges across a space that a visible character follows, so a
    text is encoded word by word and words met before are looked up. ``kept_words`` bounds that
    memory; it is emptied when full, which changes the speed and not the ids. Strings of special
    tokens inside a text are encoded as ordinary text.
    """

    def __init__(self, vocabulary: str, kept_words: int = 1_200_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(vocabulary)
        self._tokenizer.encode_special_tokens = True
        self._merge = self._tokenizer.model.tokenize
        self._letters = _byte_letters()
        self._kept_words = kept_words
        self._packed = _Words(self)
        self._marks: dict[str, bytes] = {}

    def vocabulary_size(self) -> int:
        return self._tokenizer.get_vocab_size()

    def _whole(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _word(self, word: str, lead: str = " ") -> bytes:
        """Ids of a word after ``lead``: a space, or nothing at the start of a text. A word can hold any number
        of line ends; it is cut at those between visible characters, up to the first other one."""
        if "\n" not in word:
            return self._line(word, lead)
        lines, ids = word.split("\n"), []
        for number, (line, after) in enumerate(zip(lines, lines[1:])):
            if not line or not after or line[-1].isspace() or after[0].isspace():
                return b"".join([*ids, self._line("\n".join(lines[number:]), lead)])
            ids += self._line(line, lead), self._mark("\n")
            lead = ""
        return b"".join([*ids, self._line(lines[-1], lead)])

    def _line(self, word: str, lead: str) -> bytes:
        """Ids of a word that is not cut further. Plain letters, with or without closing stops, need no
        splitting into parts and go straight to the merges."""
        letters = word.rstrip(".,")
        if not letters.isalpha() or max(letters) > "ɏ":
            return self._whole(lead + word)
        key = letters if lead else f"\n{letters}"  # no word after a space starts with a line end
        ids = self._packed.get(key)
        if ids is None:
            written = (lead + letters).encode().decode("latin-1").translate(self._letters)
            ids = array("I", [token.id for token in self._merge(written)]).tobytes()
            if len(letters) <= _LONGEST_KEPT:
                self._packed[key] = ids
        return ids + self._mark(word[len(letters):]) if len(letters) < len(word) else ids

    def _mark(self, mark: str) -> bytes:
        """Ids of a line end or of closing stops."""
        if len(mark) > 3:
            return self._whole(mark)
        if mark not in self._marks:
            self._marks[mark] = self._whole(mark)
        return self._marks[mark]

    def encode(self, text: str | None) -> bytes:
        """Packed ids of a whole text; a null text has the ids of the empty text: none."""
        if not text:
            return b""
        words = _CUT.split(text) if _ODD_SPACE.search(text) else text.split(" ")
        if len(self._packed) > self._kept_words:
            self._packed.clear()
        head = self._word(words[0], "") if words[0] else b""
        return head + b"".join(map(self._packed.__getitem__, words[1:]))


_encoders: dict[str, TextEncoder] = {}


def encoder(vocabulary: str) -> TextEncoder:
    """This process's encoder for a vocabulary file, so that tasks of one worker share its words."""
    if vocabulary not in _encoders:
        _encoders[vocabulary] = TextEncoder(vocabulary)
    return _encoders[vocabulary]
