"""Conversations as single training texts with a loss mask, and back.

A conversation becomes ``<|turn|>role<|says|>text<|end|>`` for every turn. Control strings inside roles
and texts are escaped, attachments are placeholders, and the loss covers the assistant's texts alone.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankprep.llm.chat_parts import PartVisitor, escape, unescape

_TURN = re.compile(r"<\|turn\|>(.*?)<\|says\|>(.*?)<\|end\|>", re.DOTALL)
_PLACEHOLDER = re.compile(r"<\|(?:image|audio|document) \d+\|>")
PARTS = "array<struct<kind:string,text:string,ref:string,size:bigint>>"
FORMATTED = ("conv_id long, formatted string, loss array<struct<start:long,end:long>>, "
             "attachments array<struct<number:long,kind:string,ref:string,tokens:long>>")

_LONG = pa.int64()
_FORMATTED = pa.schema([
    ("conv_id", _LONG), ("formatted", pa.string()), ("loss", pa.list_(pa.struct([("start", _LONG), ("end", _LONG)]))),
    ("attachments", pa.list_(pa.struct([("number", _LONG), ("kind", pa.string()), ("ref", pa.string()), ("tokens", _LONG)])))])


def format_conversation(turns: list[dict]) -> dict:
    """The text, the loss spans in it (code points, end exclusive) and the attachments of ordered turns."""
    visitor, text, loss, size = PartVisitor(), [], [], 0
    for turn in turns:
        head = f"<|turn|>{escape(turn['role'] or '')}<|says|>"
        said = visitor.flatten(turn["parts"])
        if turn["role"] == "assistant" and said:
            loss.append({"start": size + len(head), "end": size + len(head) + len(said)})
        text += [head, said, "<|end|>"]
        size += len(head) + len(said) + len("<|end|>")
    return {"formatted": "".join(text), "loss": loss, "attachments": visitor.attachments}


def format_conversations(messages: DataFrame) -> DataFrame:
    """One row per ``conv_id``: ``formatted``, ``loss`` and ``attachments``.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and either ``parts`` (typed content parts) or ``text``.
    Turns come in ascending order, a missing number first; rows that share a number are ordered by role
    and content, and repeated rows are repeated. A null role is an empty one, a null text is empty, and an
    empty table gives no conversations. Other columns are not read.
    """
    text = lambda: F.array(F.struct(F.lit("text").alias("kind"), F.col("text").cast("string").alias("text"),
                                    F.lit(None).cast("string").alias("ref"), F.lit(None).cast("long").alias("size")))
    parts = (F.col("parts") if "parts" in messages.columns else text()).cast(PARTS)
    turn = F.struct(F.col("turn").cast("long").alias("turn"), F.col("role").cast("string").alias("role"), parts.alias("parts"))
    gathered = messages.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [{"conv_id": row["conv_id"], **format_conversation(row["turns"])} for row in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(rows, schema=_FORMATTED)

    return gathered.mapInArrow(write, FORMATTED)


def plain_text(said: str) -> str:
    """The text that a formatted one stands for, without its placeholders."""
    return "".join(map(unescape, _PLACEHOLDER.split(said)))


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn, unescaped and without placeholders."""
    return [(unescape(role), plain_text(said)) for role, said in _TURN.findall(formatted)]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Check sums of what a reader of the formatted conversations gets back, one row per conversation.

    ``turns_sha256`` covers role, line end, text and line end of every turn; ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text under the loss mask.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                turns = read_turns(row["formatted"])
                loss = "".join(plain_text(row["formatted"][s["start"]:s["end"]]) for s in row["loss"])
                said = "".join(f"{role}\n{text}\n" for role, text in turns)
                rows.append((row["conv_id"], len(turns), hashlib.sha256(said.encode()).hexdigest(), len(loss),
                             hashlib.sha256(loss.encode()).hexdigest(), len(row["formatted"])))
            if rows:
                yield pa.record_batch([pa.array(x) for x in zip(*rows)], names=names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    return formatted.select("conv_id", "formatted", "loss").mapInArrow(
        digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
