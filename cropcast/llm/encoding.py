"""Encoding whole texts with a ``tokenizers`` vocabulary inside Spark tasks.

Most words of a corpus are repeats, so each worker encodes a word once and
joins the stored ids. That is exact for vocabularies that split text before
merging (byte-level and word-end BPE): no token reaches across a single space
or line feed between two visible characters, so a text may be cut there.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

CUT = re.compile(r"(?<=\S)(?=[ \n]\S)")
BLOCK = 1_000_000
WORDS_AT_ONCE = 128
KNOWN_WORDS = 800_000

_encoders: dict[tuple[str, bool, bool], WordEncoder] = {}


class WordEncoder:
    """Whole texts to token ids or, with ``spans``, to each token's character span.

    Holds up to ``KNOWN_WORDS`` encoded words, then starts anew; texts are
    taken in blocks of about ``BLOCK`` characters, so memory stays bounded for
    texts of any length. Strings that look like control tokens are plain text,
    or those tokens with ``control``.
    """

    def __init__(self, vocabulary: str, spans: bool = False, control: bool = False):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = not control
        self.spans = spans
        self.known: dict[str, bytes] = {}

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids (uint32), or an (n, 2) array of character spans."""
        text = text or ""
        out, at = [], 0
        while at < len(text):
            cut = CUT.search(text, at + BLOCK) if len(text) - at > BLOCK else None
            end = cut.start() if cut else len(text)
            out.append(self._block(text[at:end], at))
            at = end
        return np.concatenate(out) if out else self._values(b"")

    def _values(self, data: bytes) -> np.ndarray:
        return np.frombuffer(data, "<i8").reshape(-1, 2) if self.spans else np.frombuffer(data, "<u4")

    def _block(self, text: str, at: int) -> np.ndarray:
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        self.known[""] = b""
        words = text.replace("\n", " \n").split(" ")
        first, words[0], last = words[0], "", ""
        new = set(words).difference(self.known)
        if words.count("") > 1 or first.strip() != first or any(map(_has_outer_space, new)):
            first, *words = CUT.split(text)
            last = words.pop() if words else ""
            words = ["", *(w[1:] if w[0] == " " else w for w in words)]
            new = set(words).difference(self.known)
        new = list(new)
        for i in range(0, len(new), WORDS_AT_ONCE):
            self._learn(new[i : i + WORDS_AT_ONCE])
        parts = [self._direct(first), *map(self.known.__getitem__, words), self._direct(last)]
        values = self._values(b"".join(parts))
        if not self.spans:
            return values
        lengths = [len(first), *(len(w) + (w[:1] != "\n") * bool(w) for w in words)]
        return values + np.repeat(at + np.cumsum([0, *lengths]), [len(p) // 16 for p in parts])[:, None]

    def _direct(self, text: str) -> bytes:
        if not text:
            return b""
        found = self.tokenizer.encode(text, add_special_tokens=False)
        return np.array(found.offsets, "<i8").tobytes() if self.spans else np.array(found.ids, "<u4").tobytes()

    def _learn(self, words: list[str]) -> None:
        """Encode words in one go, as the text that they make in a row."""
        pieces = [w if w[0] == "\n" else " " + w for w in words]
        starts = np.cumsum([0, *map(len, pieces)])
        found = self.tokenizer.encode("".join(pieces), add_special_tokens=False)
        spans = np.array(found.offsets, "<i8").reshape(-1, 2)
        cuts = np.searchsorted(spans[:, 0], starts)
        values = spans - np.repeat(starts[:-1], np.diff(cuts))[:, None] if self.spans else np.array(found.ids, "<u4")
        data, at = values.tobytes(), (cuts * (16 if self.spans else 4)).tolist()
        self.known.update(zip(words, map(data.__getitem__, map(slice, at, at[1:]))))


def _has_outer_space(word: str) -> bool:
    """Whether a word has white space around it, but for one line feed before it."""
    return word == "\n" or word[-1].isspace() or word[word[0] == "\n"].isspace()


def encoder(vocabulary: str, spans: bool = False, control: bool = False) -> WordEncoder:
    """This worker's encoder for a vocabulary; its known words serve later tasks too."""
    key = (vocabulary, spans, control)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(vocabulary, spans, control)
    return _encoders[key]


def read_vocabulary(path: str) -> str:
    """A vocabulary file's text, to be sent to the executors, which need not have the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def id_type(vocabulary: str, end_id: int) -> str:
    """The narrowest little-endian type that holds every id."""
    from tokenizers import Tokenizer

    size = max(Tokenizer.from_str(vocabulary).get_vocab_size(), end_id + 1)
    return "<u2" if size <= 1 << 16 else "<u4"


def rows(batches: Iterable[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    """The values of ``columns`` row by row, one small slice of a batch at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            yield from zip(*(part.column(c).to_pylist() for c in columns))


def in_batches(records: Iterable[tuple], schema: pa.Schema, weight: int | None = None,
               most: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Group records into batches of up to 4,096 rows or ``most`` bytes in column ``weight``."""
    held, size = [], 0
    for record in records:
        held.append(record)
        size += len(record[weight]) if weight is not None else 0
        if len(held) >= 4096 or size >= most:
            yield _batch(held, schema)
            held, size = [], 0
    if held:
        yield _batch(held, schema)


def _batch(records: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*records)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def part_starts(spark: SparkSession, table: DataFrame, part: str, count: str) -> DataFrame:
    """Where each partition of a stored table starts in the whole: a prefix sum of its ``count``.

    The driver sees one total for each partition, however many rows there are.
    """
    from pyspark.sql import functions as F

    totals = sorted(tuple(r) for r in table.groupBy(part).agg(F.sum(count)).collect())
    starts = np.cumsum([0, *(n for _, n in totals)]).tolist()
    return F.broadcast(spark.createDataFrame(
        [(p, s) for (p, _), s in zip(totals, starts)], f"{part} int, before long"))
