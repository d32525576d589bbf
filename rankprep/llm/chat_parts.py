"""Typed content parts of a chat message, flattened to one text with placeholders by a visitor."""

from __future__ import annotations

import re
from dataclasses import dataclass, field

# Control strings of this template and of common chat formats; none may come from a text.
CONTROLS = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_HEADS = "|".join(re.escape(c[0]) + r"\\*" + re.escape(c[1:]) for c in CONTROLS)
_ESCAPE = re.compile(f"(?={_HEADS})(.)", re.DOTALL)
_UNESCAPE = re.compile(f"(?={_HEADS})(.)\\\\", re.DOTALL)


def escape(text: str) -> str:
    """Put a backslash after the first character of control strings, also of those that have some already."""
    return _ESCAPE.sub(r"\1\\", text)


def unescape(text: str) -> str:
    """The text before ``escape``."""
    return _UNESCAPE.sub(r"\1", text)


@dataclass(frozen=True)
class TokenRates:
    """How much of an attachment becomes one token."""

    image_pixels: int = 784
    audio_milliseconds: int = 40
    document_characters: int = 4


@dataclass
class PartVisitor:
    """Flattens parts in order; ``size`` is pixels, milliseconds or characters.

    Text is escaped, every attachment leaves a numbered placeholder, and ``attachments`` records its
    number, kind, reference and the tokens that the placeholder expands to. Neighbouring text parts
    are joined before they are escaped, so no control string can arise between them. Parts of an
    unknown kind are an error; a part without a kind is text.
    """

    rates: TokenRates = field(default_factory=TokenRates)
    attachments: list[dict] = field(default_factory=list)

    def flatten(self, parts: list[dict] | None) -> str:
        out, text = [], ""
        for part in parts or []:
            placeholder = getattr(self, f"visit_{part['kind'] or 'text'}")(part)
            if placeholder is None:
                text += part["text"] or ""
            else:
                out += [escape(text), placeholder]
                text = ""
        return "".join([*out, escape(text)])

    def visit_text(self, part: dict) -> None:
        return None

    def visit_image(self, part: dict) -> str:
        return self._attach(part, self.rates.image_pixels)

    def visit_audio(self, part: dict) -> str:
        return self._attach(part, self.rates.audio_milliseconds)

    def visit_document(self, part: dict) -> str:
        return self._attach(part, self.rates.document_characters)

    def _attach(self, part: dict, rate: int) -> str:
        number = len(self.attachments) + 1
        self.attachments.append({"number": number, "kind": part["kind"], "ref": part["ref"],
                                 "tokens": -(-(part["size"] or 0) // rate)})
        return f"<|{part['kind']} {number}|>"
