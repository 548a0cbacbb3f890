"""Text quality by compression.

Text compresses better with a dictionary of text like it. Two dictionaries are
built from good and from bad labelled texts, and two more from the texts'
outlines, in which runs of letters or digits shrink to one character, so that
layout and punctuation count by themselves. How much smaller a text gets with
the good than with the bad dictionary, relative to its size without any, is
turned into a probability by logistic regression. A dictionary saves a bounded
number of bytes, so texts are compressed in blocks, each with the dictionaries
anew, and long texts show as much of a difference as short ones.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEVEL = 3
DICTIONARY_BYTES = 32_768
BLOCK_CHARS = 4_000
#: a, A or 0 for letters, capitals and digits; bytes of non-ASCII letters count as letters.
OUTLINE = bytes(ord("a") if i >= 128 else ord(re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "0", chr(i)))))
                for i in range(256))
RUNS = re.compile(rb"(?<=a)a+|(?<=A)A+|(?<=0)0+")


@dataclass(frozen=True)
class Model:
    """Dictionaries (good and bad text, good and bad outlines) and weights of the sizes that they give."""

    dictionaries: tuple[bytes, ...]
    weights: tuple[float, ...]

    def score(self, text: str | None) -> float:
        """The probability that a text is good."""
        values = _sizes(text or "", self.dictionaries) if self.dictionaries else ()
        return float(_logistic(self.weights[0] + np.dot(self.weights[1:], values)))


def _logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def outline(text: bytes) -> bytes:
    return RUNS.sub(b"", text.translate(OUTLINE))


@lru_cache(maxsize=1)
def _compressors(dictionaries: tuple[bytes, ...]) -> list[Callable[[bytes], bytes]]:
    made = []
    for data in dictionaries:
        dictionary = zstandard.ZstdCompressionDict(data)
        dictionary.precompute_compress(level=LEVEL)
        made.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary).compress)
    return made


_plain = zstandard.ZstdCompressor(level=LEVEL).compress


def _blocks(text: str) -> list[str]:
    return [text[at : at + BLOCK_CHARS] for at in range(0, len(text), BLOCK_CHARS)] or [""]


def _sizes(text: str, dictionaries: tuple[bytes, ...]) -> list[float]:
    """For a text and its outline: the difference between the dictionaries, and how far it compresses without.

    All are means over the text's blocks; the length counts up to one block.
    """
    good, bad, good_outline, bad_outline = _compressors(dictionaries)
    total = np.zeros(5)
    for block in _blocks(text):
        data = block.encode("utf-8", "replace")
        lines = outline(data)
        total += (len(bad(data)) - len(good(data)), len(bad_outline(lines)) - len(good_outline(lines)),
                  len(_plain(data)), len(_plain(lines)), len(data))
    difference, outline_difference, plain, plain_outline, length = total
    return [difference / plain, outline_difference / plain_outline, plain / max(length, 1), plain_outline / max(length, 1),
            np.log1p(min(len(text), BLOCK_CHARS))]


def _dictionary(pieces: list[bytes]) -> bytes:
    pieces = [piece for piece in pieces if piece]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces, level=LEVEL).as_bytes()
    except zstandard.ZstdError:  # too few texts to choose from: they are the dictionary
        return b"".join(pieces)[-DICTIONARY_BYTES:] or b" " * 8


def _regression(values: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Ridge logistic regression on standardised values, by Newton's method with steps that never raise the loss."""
    mean, scale = values.mean(0), values.std(0) + 1e-9
    x, signs = np.c_[np.ones(len(values)), (values - mean) / scale], 2 * labels - 1
    w, ridge = np.zeros(x.shape[1]), np.eye(x.shape[1])
    loss = lambda w: np.logaddexp(0, -signs * (x @ w)).sum() + w @ w / 2
    for _ in range(50):
        p = _logistic(x @ w)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (p - labels) + w)
        while loss(w - step) > loss(w) and np.abs(step).max() > 1e-9:
            step /= 2
        w -= step
    slopes = w[1:] / scale
    return (float(w[0] - slopes @ mean), *map(float, slopes))


def constant(labels: list[int]) -> Model:
    """A model for labels of one kind only, or none: every text gets that label's rate, smoothed."""
    rate = (sum(labels) + 1) / (len(labels) + 2)
    return Model((), (float(np.log(rate / (1 - rate))),))


def learn(docs: DataFrame, labels: DataFrame, most_labels: int = 8_000, most_blocks: int = 8_000) -> Model:
    """Fit on ``docs`` (doc_id, text) as ``labels`` (doc_id, quality: 1 good, 0 bad) mark them.

    At most ``most_labels`` labelled documents are learned from, chosen by a
    hash of their doc_id. Half of them give the dictionaries, built from at
    most ``most_blocks`` blocks of each label, chosen by hash from all blocks
    of the whole texts; the other half, compressed whole on the executors,
    gives the weights. Rows that share a doc_id count once, labels other than
    0 and 1 and null texts not at all. Empty tables, or labels of one kind
    only, give a model that scores every text alike.
    """
    @F.pandas_udf("array<string>")
    def blocks(texts: pd.Series) -> pd.Series:
        return texts.map(_blocks)

    chosen = labels.filter("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(
        F.min("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labels)
    known = docs.select("doc_id", "text").filter("text is not null").join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(
        F.min("text").alias("text"), F.min("quality").alias("quality"))
    half = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2))
    cut = known.filter(half == 0).select("quality", F.explode(blocks("text")).alias("block"))
    pieces = [[row[0].encode("utf-8", "replace") for row in cut.filter(F.col("quality") == label).select("block").orderBy(
        F.xxhash64("block"), "block").limit(most_blocks).collect()] for label in (1, 0)]
    if not all(pieces):
        return constant([row[0] for row in known.select("quality").collect()])
    dictionaries = tuple(_dictionary(own) for own in (*pieces, *([outline(block) for block in own] for own in pieces)))

    @F.pandas_udf("array<double>")
    def sizes(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: _sizes(text, dictionaries))

    measured = sorted(tuple(row) for row in known.filter(half == 1).select(F.col("quality").cast("int"), sizes("text")).collect())
    if len({label for label, _ in measured}) < 2:
        return constant([row[0] for row in known.select("quality").collect()])
    return Model(dictionaries, _regression(np.array([values for _, values in measured]), np.array([label for label, _ in measured], float)))


def score(text: Column, model: Model) -> Column:
    """The probability, from 0 to 1, that a text is good; a null text is scored as an empty one."""
    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return texts.map(model.score).astype(float)

    return scored(F.coalesce(text, F.lit("")))
