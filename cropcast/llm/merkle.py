"""A manifest of a dataset: one hash for all rows, and a short proof for each.

The rows of a group are the leaves of a tree in which every three neighbours
are hashed to their parent, until one node, the group's root, remains. The
groups' roots are the leaves of the last tree, whose root stands for all rows.

Nodes are kept as a log in the order in which they are completed (postorder),
each after all nodes below it. Builders work side by side on aligned blocks of
``3 ** height`` leaves, so each block is a whole subtree, and the blocks' top
nodes are the leaves of the next level's blocks. In such a log a node's
position follows from the sizes of the subtrees before it, so the neighbours
that a proof needs are read without any index.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropcast.llm.encoding import in_batches, rows
from cropcast.session import run_folder
from cropcast.sources.sinks import write_parquet

ARITY = 3
#: Levels of a block: 729 leaves, so that a source of a few thousand rows already takes several tasks.
HEIGHT = 6
DIGEST = 32
STEP = pa.struct([("left", pa.string()), ("right", pa.string())])
LOG = pa.schema([("group", pa.binary()), ("block", pa.int64()), ("total", pa.int64()), ("log", pa.binary()), ("top", pa.string())])
LOG_DDL = "group binary, block long, total long, log binary, top string"
PATH_DDL = "array<struct<left:string,right:string>>"


def row_digest(*values: str | Column) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and its text, or ``-`` for null."""
    framed = (F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
              for v in (F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in values))
    return F.sha2(F.concat(*framed), 256)


def position(height: int | np.ndarray, index: int | np.ndarray, leaves: int) -> int | np.ndarray:
    """Where node ``index`` of the level ``height`` above the leaves stands in the log of a tree.

    Its last leaf follows ``e`` leaves and the parents that these completed,
    one for each full run of 3, 9, 27, ...; from there to the node the log
    holds one node for each level.
    """
    last = np.minimum((np.asarray(index) + 1) * ARITY**height, leaves) - 1
    done, span = last, ARITY
    while span < leaves:
        done, span = done + last // span, span * ARITY
    return done + height


def grow(leaves: list[str], height: int | None = None) -> tuple[bytes, str]:
    """The log of a tree of ``leaves`` (hex digests), and its top node.

    A tree ends at the level with a single node or, as part of a larger one,
    at ``height``, where a node may have but one child.
    """
    log, open_nodes = bytearray(), [[]]

    def add(level: int, node: str) -> None:
        log.extend(bytes.fromhex(node))
        if level == len(open_nodes):
            open_nodes.append([])
        open_nodes[level].append(node)
        if len(open_nodes[level]) == ARITY and level != height:
            close(level)

    def close(level: int) -> None:
        run, open_nodes[level] = open_nodes[level], []
        add(level + 1, sha256("".join(run).encode()).hexdigest())

    for leaf in leaves:
        add(0, leaf)
    level = 0
    top = levels_of(len(leaves)) if height is None else height
    while level < top:
        if open_nodes[level]:
            close(level)
        level += 1
    return bytes(log), open_nodes[top][0]


def levels_of(leaves: int) -> int:
    """How many levels a tree has above its leaves."""
    levels = 0
    while ARITY**levels < leaves:
        levels += 1
    return levels


def siblings(log: bytes, leaves: int, levels: int) -> list[list[dict[str, str]]]:
    """For each level of a tree, what each node is hashed with: the digests left and right of it."""
    digests = np.frombuffer(log, np.uint8).reshape(-1, DIGEST)
    steps = []
    for level in range(levels):
        at = position(level, np.arange(-(-leaves // ARITY**level)), leaves)
        text = digests[at].tobytes().hex()
        nodes = [text[i : i + 2 * DIGEST] for i in range(0, len(text), 2 * DIGEST)]
        runs = ("".join(nodes[i : i + ARITY]) for i in range(0, len(nodes), ARITY))
        steps.append([{"left": run[:i], "right": run[i + 2 * DIGEST :]} for run in runs for i in range(0, len(run), 2 * DIGEST)])
    return steps


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the nodes beside its path lead to."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all digests of a proof, from the leaf's neighbours up, left to right."""
    return F.sha2(F.array_join(F.flatten(F.transform(path, lambda step: F.array(step["left"], step["right"]))), ""), 256)


@dataclass(frozen=True)
class Tree:
    """Stored leaves with their places, and the logs of their blocks, of the blocks' tops, and so on up."""

    leaves: DataFrame
    logs: list[DataFrame]
    height: int

    def roots(self) -> DataFrame:
        """group and top, the root of each group."""
        return self.logs[-1].select("group", "top")


def _numbered(leaves: DataFrame, order: list[str], out: str) -> DataFrame:
    """``leaves`` with index, their place in their group, and total, the group's size.

    Tasks count the rows of their own range; sums of these counts tell where a
    range starts in a group that reaches over several.
    """
    def counted(batches):
        part, group, place = TaskContext.get().partitionId(), None, 0
        for batch in batches:
            places = []
            for own in batch.column("group").to_pylist():
                group, place = own, place + 1 if own == group else 0
                places.append(place)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([part] * len(places), pa.int32()), pa.array(places, pa.int64())], names=names)

    keys = [F.col(k).asc_nulls_first() for k in ("group", *order)]
    schema = leaves.withColumns({"part": F.lit(0), "place": F.lit(0).cast("long")}).schema
    names = schema.names
    # stored, so that a range that is computed again can't have other rows
    placed = write_parquet(leaves.repartitionByRange(*keys).sortWithinPartitions(*keys).mapInArrow(counted, schema), f"{out}/ranges")
    starts = placed.groupBy("group", "part").count().selectExpr(
        "group", "part", "sum(count) over (partition by group) as total",
        "coalesce(sum(count) over (partition by group order by part rows between unbounded preceding and 1 preceding), 0) as before")
    return placed.join(starts, ["group", "part"]).withColumn("index", F.col("place") + F.col("before")).drop("part", "place", "before")


def _blocks(nodes: DataFrame, height: int) -> DataFrame:
    """The log of each block of ``nodes`` (group, index, total, digest)."""
    size = ARITY**height

    def grown(batches):
        held = groupby(rows(batches, "group", "block", "total", "digest"), key=lambda r: r[:3])
        return in_batches(((*key, *grow([r[3] for r in own], height if key[2] > size else None)) for key, own in held), LOG, weight=3)

    return nodes.select("group", F.expr(f"index div {size}").alias("block"), "index", "total", "digest").repartition(
        "group", "block").sortWithinPartitions("group", "block", "index").mapInArrow(grown, LOG_DDL)


def build(leaves: DataFrame, order: list[str], height: int = HEIGHT) -> Tree:
    """Build a tree for each group of ``leaves`` (group, digest, ...), in order of the columns ``order``.

    ``group`` is binary and not null; digests are in hex. Other columns stay
    beside their leaves. No task holds more than one block's digests.
    """
    out = run_folder(leaves.sparkSession, "manifest")
    placed = write_parquet(_numbered(leaves, order, out), f"{out}/leaves")
    logs = [write_parquet(_blocks(placed, height), f"{out}/log-0")]
    while logs[-1].filter("block > 0").head(1):
        tops = logs[-1].select("group", F.col("block").alias("index"), F.expr(f"(total - 1) div {ARITY**height} + 1").alias("total"),
                               F.col("top").alias("digest"))
        logs.append(write_parquet(_blocks(tops, height), f"{out}/log-{len(logs)}"))
    return Tree(placed, logs, height)


def prove(tree: Tree, above: DataFrame) -> DataFrame:
    """The leaves of ``tree`` with path: for each step up, the digests left and right of the node.

    ``above`` (group, rest) holds the steps from each group's root on. The
    path of a block's top is found first and serves all leaves below it.
    """
    rest = above.withColumn("block", F.lit(0).cast("long"))
    for level in range(len(tree.logs) - 1, 0, -1):
        tops = tree.logs[level - 1].select("group", F.col("block").alias("index"))
        rest = _paths(tops, tree.logs[level].join(rest, ["group", "block"]), tree.height).select(
            "group", F.col("index").alias("block"), F.col("path").alias("rest"))
    return _paths(tree.leaves, tree.logs[0].join(rest, ["group", "block"]), tree.height)


def _paths(nodes: DataFrame, logs: DataFrame, height: int) -> DataFrame:
    """``nodes`` (group, index, ...) with path, read from the ``logs`` (group, block, total, log, rest) of their blocks."""
    size = ARITY**height
    asked = nodes.select("group", F.expr(f"index div {size}").alias("block"), "index", F.struct(*nodes.columns).alias("node"))
    sent = asked.unionByName(logs.select("group", "block", "total", "log", "rest"), allowMissingColumns=True)
    schema = nodes.withColumn("path", F.array().cast(PATH_DDL)).schema
    names = schema.names

    def found(batches):
        steps, rest, first = [], [], 0
        for batch in batches:
            indexes, paths = batch.column("index").to_pylist(), []
            for at, index in enumerate(indexes):
                if index is None:  # a block's log, ahead of its nodes
                    block, total, log, rest = (batch.column(c)[at].as_py() for c in ("block", "total", "log", "rest"))
                    first = block * size
                    steps = siblings(log, min(size, total - first), height if total > size else levels_of(total))
                else:
                    paths.append([*(step[(index - first) // ARITY**level] for level, step in enumerate(steps)), *rest])
            own = batch.column("node").filter(pa.array([i is not None for i in indexes]))
            for start in range(0, len(paths), 1024):
                yield pa.RecordBatch.from_arrays([*own.slice(start, 1024).flatten(), pa.array(paths[start : start + 1024], pa.list_(STEP))],
                                                 names=names)

    return sent.repartition("group", "block").sortWithinPartitions("group", "block", F.col("index").asc_nulls_first()).mapInArrow(found, schema)


def prove_rows(digests: DataFrame, order: list[str], height: int = HEIGHT) -> DataFrame:
    """Prove that each row of ``digests`` (source, digest, ...) belongs to the whole, source by source.

    Within a source, rows follow the columns ``order``, nulls first, then
    their digests; sources follow their names' bytes, null first. Returns all
    columns with subroot (the source's root), root (that of all rows) and
    path, which :func:`fold` leads from digest to root. Repeated rows are
    leaves of their own. An empty table gives no rows. Columns named group,
    index, total, part or place are not allowed beside them.
    """
    # a name's bytes after a mark: null comes first and differs from an empty name
    group = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).cast("binary")
    tree = build(digests.withColumn("group", group), [*order, "digest"], height)
    sources = build(tree.roots().select(F.lit(b"").alias("group"), F.col("group").alias("name"), F.col("top").alias("digest")), ["name"], height)
    above = prove(sources, sources.roots().select("group", F.array().cast(PATH_DDL).alias("rest"))).select(
        F.col("name").alias("group"), F.col("digest").alias("subroot"), F.col("path").alias("rest"))
    above = write_parquet(above, f"{run_folder(digests.sparkSession, 'manifest')}/sources")
    root = sources.roots().first()
    named = replace(tree, leaves=tree.leaves.join(above.select("group", "subroot"), "group"))
    return prove(named, above.select("group", "rest")).select(
        *digests.columns, "subroot", F.lit(root["top"] if root else None).cast("string").alias("root"), "path")
