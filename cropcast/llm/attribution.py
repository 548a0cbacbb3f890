"""Counting a document's tokens by section.

A section encoded alone can give other tokens than it has inside its document,
so each document is encoded once, whole, and its tokens' character spans are
joined with the sections' spans.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropcast.llm.encoding import encoder, in_batches, rows

COUNTS = pa.schema([("doc_id", pa.int64()), ("section", pa.int64()), ("start_char", pa.int64()),
                    ("end_char", pa.int64()), ("n_tokens", pa.int64())])


def section_ends(text: str, separator: str) -> np.ndarray:
    """End of each section; a separator belongs to the section that it ends."""
    ends, at = [], text.find(separator)
    while at >= 0:
        ends.append(at + len(separator))
        at = text.find(separator, ends[-1])
    if text and (not ends or ends[-1] < len(text)):
        ends.append(len(text))
    return np.array(ends, np.int64)


def count_by_section(docs: DataFrame, vocabulary: str, separator: str = "\n", crossing: str = "first") -> DataFrame:
    """Tokens of each section of ``docs`` (doc_id, text).

    Returns doc_id, section (from 0), start_char, end_char and n_tokens. A
    token that lies across a boundary counts for the section of its ``first``
    or ``last`` character, so that a document's counts add up to its tokens.
    Null and empty texts have no sections; repeated rows count as often as
    they occur. Other columns are ignored.
    """
    if crossing not in ("first", "last") or not separator:
        raise ValueError("crossing must be 'first' or 'last', and the separator not empty")
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def counted(batches):
        encode = encoder(shared.value, spans=True).encode

        def records():
            for doc_id, text in rows(batches, "doc_id", "text"):
                if not text:
                    continue
                ends, spans = section_ends(text, separator), encode(text)
                held_at = spans[:, 0] if crossing == "first" else np.maximum(spans[:, 1] - 1, spans[:, 0])
                counts = np.bincount(np.searchsorted(ends, held_at, side="right"), minlength=len(ends))
                start = 0
                for section, (end, n) in enumerate(zip(ends.tolist(), counts.tolist())):
                    yield doc_id, section, start, end, n
                    start = end

        return in_batches(records(), COUNTS)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        counted, "doc_id long, section long, start_char long, end_char long, n_tokens long")
