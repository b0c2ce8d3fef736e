"""Conversations as training text: turns between control strings, with a loss mask.

Texts may themselves contain control strings. Escaping puts one more backslash
between each ``<`` and ``|`` that only backslashes part, so no control string survives in a
text and every text can be had back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from devpulse.llm.templates import compile_template

CHAT_TEMPLATE = (
    "{% for turn in turns %}<|im_start|>{{ turn.role | escape_line }}\n"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
    "{% else %}{{ turn.text | escape }}{% endif %}<|im_end|>\n{% endfor %}"
)
TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)
FORMATTED = "conv_id long, text string, loss_spans array<struct<start: long, end: long>>"
DIGESTS = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
)


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def escape_line(text: str) -> str:
    """``escape`` for text that has to stay on one line."""
    return escape(text.replace("%", "%25").replace("\n", "%0A"))


def unescape_line(text: str) -> str:
    return unescape(text).replace("%0A", "\n").replace("%25", "%")


FILTERS = {"escape": escape, "escape_line": escape_line}


def format_conversations(turns: DataFrame, template: str = CHAT_TEMPLATE) -> DataFrame:
    """One row of ``FORMATTED`` for each ``conv_id`` of ``turns`` (conv_id, turn, role, text).

    Turns stand in the order of ``turn``, those with equal numbers in that of role and text.
    Null roles and texts count as empty. ``loss_spans`` are the places, in characters, of
    what the template marks for generation.
    """

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template, FILTERS)
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for conv_id, group in groupby(rows, key=lambda row: row[0]):
            text, spans = render({"turns": [{"role": role or "", "text": text or ""} for _, role, text in group]})
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv_id, "text": text, "loss_spans": [{"start": a, "end": b} for a, b in spans]}],
                pa.schema(
                    {
                        "conv_id": pa.int64(),
                        "text": pa.string(),
                        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
                    }
                ),
            )

    return (
        turns.select(turns.conv_id.cast("long"), "turn", "role", "text")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .select("conv_id", "role", "text")
        .mapInArrow(formatted, FORMATTED)
    )


def read_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted conversation."""
    return [(unescape_line(role), unescape(body)) for role, body in TURN.findall(text)]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: their turns, and the text under the loss mask."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                turns = "".join(f"{role}\n{text}\n" for role, text in read_turns(row["text"]))
                loss = "".join(unescape(row["text"][s["start"] : s["end"]]) for s in row["loss_spans"])
                rows.append(
                    {
                        "conv_id": row["conv_id"],
                        "n_turns": len(TURN.findall(row["text"])),
                        "turns_sha256": hashlib.sha256(turns.encode()).hexdigest(),
                        "loss_chars": len(loss),
                        "loss_sha256": hashlib.sha256(loss.encode()).hexdigest(),
                        "formatted_chars": len(row["text"]),
                    }
                )
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    return formatted.mapInArrow(digests, DIGESTS)
