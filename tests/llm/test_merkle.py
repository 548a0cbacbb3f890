import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cropcast.llm import merkle


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """The root of ``leaves``, and the digests left and right of each leaf's path, built level by level."""
    paths, nodes = [[] for _ in leaves], [(leaf, [i]) for i, leaf in enumerate(leaves)]
    while len(nodes) > 1:
        above = []
        for at in range(0, len(nodes), 3):
            run = nodes[at:at + 3]
            for i, (_, below) in enumerate(run):
                for leaf in below:
                    paths[leaf].append(("".join(n for n, _ in run[:i]), "".join(n for n, _ in run[i + 1:])))
            above.append((digest(*(n for n, _ in run)), [leaf for _, below in run for leaf in below]))
        nodes = above
    return nodes[0][0], paths


@pytest.mark.parametrize("n", [1, 2, 3, 4, 9, 10, 27, 50, 82])
def test_positions_in_the_log_address_every_sibling(n):
    leaves = [digest(str(i)) for i in range(n)]
    log, top = merkle.grow(leaves)
    steps = merkle.siblings(log, n, merkle.levels_of(n))
    root, paths = tree(leaves)
    assert top == root
    assert [[(s[i // 3**h]["left"], s[i // 3**h]["right"]) for h, s in enumerate(steps)] for i in range(n)] == paths


@pytest.mark.parametrize("height", [1, 2, 6])
def test_every_row_is_proven_at_any_block_size(spark, height):
    rows = [(i, f"s{i % 3 if i % 7 else 0}") for i in range(60)] + [(5, "s1"), (5, "s1"), (None, "s1"), (7, None), (8, ""), (9, "é"), (None, None)]
    random.Random(height).shuffle(rows)
    docs = spark.createDataFrame([(i, s, "x") for i, s in rows], "doc_id long, source string, text string").repartition(5)
    proven = merkle.prove_rows(docs.select("*", merkle.row_digest("doc_id", "source").alias("digest")), ["doc_id"], height)
    found = proven.select("doc_id", "source", "text", "digest", "subroot", "root", "path", merkle.fold(F.col("digest"), F.col("path")).alias("folded"),
                          merkle.fold(F.sha2(F.lit("other"), 256), F.col("path")).alias("forged")).collect()
    frame = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for i, s in rows:
        groups.setdefault(s, []).append((i is not None, i or 0, digest(frame(i), frame(s))))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree([leaf for *_, leaf in sorted(groups[s])]) for s in names]
    root, above = tree([top for top, _ in trees])
    expected = [(s, leaf, top, tuple(path + up)) for s, (top, paths), up in zip(names, trees, above)
                for (*_, leaf), path in zip(sorted(groups[s]), paths)]
    key = lambda row: tuple(map(str, row))
    assert sorted(((r.source, r.digest, r.subroot, tuple(map(tuple, r.path))) for r in found), key=key) == sorted(expected, key=key)
    assert all(r.root == r.folded == root != r.forged and r.text == "x" for r in found)


def test_nothing_to_prove(spark):
    none = spark.createDataFrame([], "doc_id long, source string, digest string")
    assert merkle.prove_rows(none, ["doc_id"]).count() == 0
