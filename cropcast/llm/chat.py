"""Formatting conversations for training, with marks on what a model is to learn.

Texts may hold the very strings that mark turns. They are escaped, so that a
text can't pose as a turn, and reading the formatted text gives back each turn
as it was.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropcast.llm.encoding import in_batches, rows
from cropcast.llm.templates import compile_template

#: Strings with a meaning in this or other common chat formats. None holds a backslash.
CONTROL = ("<s>", "</s>", "<|", "|>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
TO_ESCAPE = re.compile(r"\\|(?:" + "|".join(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in CONTROL) + ")")
TEMPLATE = r"""{% for turn in turns %}<|{{ turn.role | escape }}|>
{% if turn.role == "assistant" %}{% generation %}{{ turn.text | escape }}{% endgeneration %}{% else %}{{ turn.text | escape }}{% endif %}</s>
{% endfor %}"""
TURN = re.compile(r"<\|(.*?)\|>\n(.*?)</s>\n", re.S)
PIECE_CHARS = 1_000_000
FORMATTED = pa.schema([("conv_id", pa.int64()), ("piece", pa.int64()), ("text", pa.string()),
                       ("learned", pa.list_(pa.list_(pa.int64())))])
DIGESTS = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                     ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def escape(text: str) -> str:
    """Break up control strings by a backslash after their first character, and double backslashes."""
    return TO_ESCAPE.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


def pieces_of(written: Iterator[tuple[str, bool]], most: int = PIECE_CHARS) -> Iterator[tuple[str, list[list[int]]]]:
    """Join what a template writes to texts of about ``most`` characters with the spans to be learned."""
    texts, spans, length = [], [], 0
    for text, learned in written:
        if learned and text:
            spans.append([length, length + len(text)])
        texts.append(text)
        length += len(text)
        if length >= most:
            yield "".join(texts), spans
            texts, spans, length = [], [], 0
    if length:
        yield "".join(texts), spans


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """Format ``turns`` (conv_id, turn, role, text) by conversation.

    Returns conv_id, piece, text and learned, the spans of the text that a
    model is to learn. A conversation has one piece, or more when it is very
    long; they come in order, in one partition, and a turn's text is never
    split. Turns are ordered by turn, then role and text, nulls first; null
    roles and texts are empty, repeated rows are turns of their own, and rows
    without a conv_id make one conversation. Other columns are ignored.
    """
    def formatted(batches):
        write = compile_template(template, {"escape": escape})

        def records():
            for conv_id, own in groupby(rows(batches, "conv_id", "role", "text"), key=lambda r: r[0]):
                said = ({"role": role, "text": text} for _, role, text in own)
                for piece, (text, spans) in enumerate(pieces_of(write(turns=said))):
                    yield conv_id, piece, text, spans

        return in_batches(records(), FORMATTED, weight=2)

    empty = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    ordered = turns.select(F.col("conv_id").cast("long"), "turn", empty("role"), empty("text")).repartition(
        "conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(formatted, "conv_id long, piece long, text string, learned array<array<long>>")


def read_back(pieces: Iterator[tuple[str, list[list[int]]]]) -> tuple[int, str, int, str, int]:
    """Number and digest of the turns in formatted text, length and digest of what is to be learned, and total length."""
    n, turns, learned_chars, learned, total, rest = 0, sha256(), 0, sha256(), 0, ""
    for text, spans in pieces:
        total += len(text)
        for start, end in spans:
            plain = unescape(text[start:end])
            learned_chars += len(plain)
            learned.update(plain.encode())
        rest, at = rest + text, 0
        while found := TURN.match(rest, at):
            turns.update(f"{unescape(found[1])}\n{unescape(found[2])}\n".encode())
            n, at = n + 1, found.end()
        rest = rest[at:]
    if rest:
        raise ValueError(f"not a turn: {rest[:80]!r}")
    return n, turns.hexdigest(), learned_chars, learned.hexdigest(), total


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Check sums of the turns read back from the output of :func:`format_conversations`.

    Returns conv_id, n_turns, turns_sha256 (of role, line feed, text, line feed
    of each turn), loss_chars and loss_sha256 (of all text to be learned,
    unescaped, without anything between) and formatted_chars.
    """
    def digested(batches):
        found = groupby(rows(batches, "conv_id", "text", "learned"), key=lambda r: r[0])
        return in_batches(((conv_id, *read_back(r[1:] for r in own)) for conv_id, own in found), DIGESTS)

    return formatted.mapInArrow(digested, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                          "loss_sha256 string, formatted_chars long")
