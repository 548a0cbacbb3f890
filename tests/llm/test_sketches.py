import random
import re

import pytest
from pyspark.sql import functions as F

from cropcast.llm import sketches

WORDS = "the of and stone river market winter cabbage price frost field rain highland trader cart".split()


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def shingles(text):
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


def test_estimates_of_short_texts_are_exact(documents):
    texts = ["one two three four five six seven", "ONE two three\nfour five six eight", "few words", "few words", "", None, " \n",
             "É a b c d e", "a a a a a a a a", prose(1, 90), prose(1, 60) + " " + prose(2, 30)]
    own = sketches.sketch_documents(documents(*enumerate(texts))).select("doc_id", "count", "sketch")
    other = own.select(F.col("doc_id").alias("other"), F.col("sketch").alias("with"))
    a, b = F.col("sketch"), F.col("with")
    for r in own.crossJoin(other).select("doc_id", "other", sketches.resemblance(a, b).alias("r"), sketches.containment(a, b).alias("c"),
                                         sketches.distinct_shingles(a).alias("n")).collect():
        x, y = shingles(texts[r.doc_id]), shingles(texts[r.other])
        assert r.n == len(x)
        assert r.r == pytest.approx(len(x & y) / len(x | y) if x | y else 1)
        assert r.c == pytest.approx(len(x & y) / len(x) if x else 1)


def test_estimates_of_long_texts_are_close(documents):
    a, b = prose(3, 6000), prose(4, 2000)
    docs = sketches.sketch_documents(documents((1, a), (2, a[: len(a) // 2] + " " + b)), k=1024)
    pair = docs.groupBy().pivot("doc_id", [1, 2]).agg(F.first("sketch"))
    one, two = F.col("1"), F.col("2")
    found = pair.select(sketches.resemblance(one, two, 1024), sketches.containment(one, two, 1024), sketches.distinct_shingles(one, 1024)).first()
    x, y = shingles(a), shingles(a[: len(a) // 2] + " " + b)
    assert found[0] == pytest.approx(len(x & y) / len(x | y), abs=0.06)
    assert found[1] == pytest.approx(len(x & y) / len(x), abs=0.08)
    assert found[2] == pytest.approx(len(x), rel=0.12)


def test_merged_sketches_equal_the_sketch_of_all_texts(spark, documents):
    texts = [prose(i, 120) for i in range(8)]
    rows = [*((1, t) for t in texts), *((2, t) for t in texts[:2] * 3), (3, ""), (None, None), (None, texts[0])]
    merged = {r.doc_id: r.sketch for r in sketches.merge(sketches.sketch_documents(documents(*rows)), "doc_id").collect()}
    single = lambda own: sorted({h for r in sketches.sketch_documents(documents(*enumerate(own)), k=10**6).collect() for h in r.sketch})
    assert merged == {1: single(texts)[:128], 2: single(texts[:2])[:128], 3: [], None: single(texts[:1])[:128]}
    assert sketches.merge(sketches.sketch_documents(documents()), "doc_id").count() == 0
