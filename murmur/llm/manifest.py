"""A Merkle manifest of a data set: digests from which any row can be checked against one root.

Every row is a leaf. In each tree (of one language, say) every ``FANOUT`` consecutive nodes have a parent, until one is left. The roots of
all trees are the leaves of one more tree.

A tree is stored as append logs. Builders take aligned blocks of leaves and write every node at the moment it is complete, children
before parents; the blocks' roots are the leaves of the next tier, which is built alike. In such a log a node's place follows from the
sizes of the subtrees before it. So the siblings on the way from a leaf to the root are found without an index and
without building anything again.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from murmur.llm.storage import materialize
from murmur.session import ship_package

FANOUT = 8
#: Levels above the leaves in one block: builders take 4096 leaves each.
LEVELS = 4
DIGEST_CHARS = 64


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of a row's fields, each with its length in bytes before it, so that no two rows read alike; null is ``-``."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def height(leaves: int, total: int, most: int) -> int:
    """Levels above the leaves of a block, at ``most`` so many. Only a tier that fits into one block ends as soon as one node is left."""
    levels = 0
    while levels < most and (total > FANOUT**most or FANOUT**levels < leaves):
        levels += 1
    return levels


def append_log(leaves: list[bytes], levels: int) -> bytes:
    """The digests of a block's nodes in the order of their completion."""
    log, waiting = bytearray(), [[] for _ in range(levels + 1)]
    for number, leaf in enumerate(leaves, 1):
        log += leaf
        waiting[0].append(leaf)
        for level in range(levels):
            if number % FANOUT ** (level + 1) and number < len(leaves):
                break
            parent = hashlib.sha256(b"".join(waiting[level])).hexdigest().encode()
            waiting[level].clear()
            log += parent
            waiting[level + 1].append(parent)
    return bytes(log)


def log_places(level: int, numbers: np.ndarray, leaves: int) -> np.ndarray:
    """The places of a level's nodes in the log of a block with so many leaves.

    A node is complete with its last leaf. Before that leaf come all leaves before it and the parents complete by then, one for each full run.
    """
    last = np.minimum((numbers + 1) * FANOUT**level, leaves) - 1
    return last + sum(last // FANOUT**k for k in range(1, leaves.bit_length())) + level


def write_logs(nodes: DataFrame, levels: int) -> DataFrame:
    """tree, place, total, digest and log of each block of ``nodes`` (tree, place, total, digest); ``digest`` is the block's root."""

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        total = table["total"][0].as_py()
        log = append_log([d.encode() for d in table["digest"].to_pylist()], height(table.num_rows, total, levels))
        row = {"tree": table["tree"][0].as_py(), "place": table["place"][0].as_py() // block, "total": -(-total // block)}
        return pa.Table.from_pylist([row | {"digest": log[-DIGEST_CHARS:].decode(), "log": log}], schema)

    block = FANOUT**levels
    schema = pa.schema({"tree": pa.string(), "place": pa.int64(), "total": pa.int64(), "digest": pa.string(), "log": pa.binary()})
    ship_package(nodes.sparkSession)
    blocks = nodes.select("tree", "place", "total", "digest").groupBy("tree", F.expr(f"place div {block}"))
    return materialize(blocks.applyInArrow(build, "tree string, place long, total long, digest string, log binary"), "manifest")


def build_tiers(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """The leaves and the tiers of logs above them; in the last one every tree has a single block."""
    tiers = [leaves, write_logs(leaves, levels)]
    while not tiers[-1].where("total > 1").isEmpty():
        tiers.append(write_logs(tiers[-1], levels))
    return tiers


def number_leaves(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with place, their number within ``tree`` by ``order``, and total, the tree's size.

    Rows are sorted in ranges and counted by range, so a tree of any size is spread over all tasks.
    """
    ordered = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = materialize(ordered.withColumn("at", F.monotonically_increasing_id()), "leaves").withColumn("part", F.shiftright("at", 33))
    parts = rows.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part")) - F.col("n")
    parts = parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("total"))
    return rows.join(parts, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def descend(nodes: DataFrame, logs: DataFrame, levels: int) -> DataFrame:
    """``nodes`` with subroot, root and path: that of their block in ``logs``, after the siblings inside the block."""

    def extend(below: pa.Table, block: pa.Table) -> pa.Table:
        log, total = block["log"][0].as_py().decode(), below["total"][0].as_py()
        leaves, lefts, rights, steps = below.num_rows, [], [], []
        own = below["place"].to_numpy() % FANOUT**levels
        count = leaves
        for level in range(height(leaves, total, levels)):
            steps.append(len(lefts) + own // FANOUT**level)
            digests = [log[p * DIGEST_CHARS : (p + 1) * DIGEST_CHARS] for p in log_places(level, np.arange(count), leaves).tolist()]
            for number in range(count):
                first = number - number % FANOUT
                lefts.append("".join(digests[first:number]))
                rights.append("".join(digests[number + 1 : first + FANOUT]))
            count = -(-count // FANOUT)
        above = block["path"][0].as_py()
        steps += [np.full(leaves, len(lefts) + k) for k in range(len(above))]
        lefts += [step["left"] for step in above]
        rights += [step["right"] for step in above]
        pairs = pa.StructArray.from_arrays([pa.array(lefts, pa.string()), pa.array(rights, pa.string())], ["left", "right"])
        taken = pairs.take(pa.array(np.stack(steps, 1).ravel() if steps else np.zeros(0, np.int64)))
        paths = pa.ListArray.from_arrays(pa.array(np.arange(leaves + 1, dtype=np.int32) * len(steps)), taken)
        for name in ("subroot", "root"):
            below = below.append_column(name, pa.array([block[name][0].as_py()] * leaves, pa.string()))
        return below.append_column("path", paths).drop_columns("block")

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
    ship_package(nodes.sparkSession)
    below = nodes.withColumn("block", F.expr(f"place div {FANOUT**levels}")).groupBy("tree", "block")
    blocks = logs.select("tree", F.col("place").alias("block"), "log", "subroot", "root", "path").groupBy("tree", "block")
    return below.cogroup(blocks).applyInArrow(extend, f"{fields}, subroot string, root string, path array<struct<left: string, right: string>>")


class Manifest(NamedTuple):
    """The tiers of all trees, and those of the tree over their roots."""

    trees: list[DataFrame]
    top: list[DataFrame]
    levels: int

    def proofs(self) -> DataFrame:
        """Every leaf with subroot (its tree's root), root and path: the siblings' digests to the left and right, level by level up to the root."""
        no_path = F.expr("cast(array() as array<struct<left: string, right: string>>)")
        found = self.top[-1].withColumn("subroot", F.col("digest")).withColumn("root", F.col("digest")).withColumn("path", no_path)
        for nodes in reversed(self.top[:-1]):
            found = descend(nodes, found, self.levels)
        roots = found.select(F.col("of").alias("tree"), F.col("digest").alias("subroot"), "root", "path")
        found = self.trees[-1].join(roots, "tree")
        for nodes in reversed(self.trees[:-1]):
            found = descend(nodes, found, self.levels)
        return found


def build_manifest(rows: DataFrame, *order: str, levels: int = LEVELS) -> Manifest:
    """The manifest of ``rows`` (tree, digest, the columns ``order`` and others, which the proofs keep).

    Leaves follow ``order`` and then their digests, and trees follow their names, by bytes; null comes first. Repeated rows are leaves of their own.
    An empty table has no root. Builders take blocks of ``levels`` levels.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col("tree")), F.lit(""))  # keeps null apart from the empty name
    trees = build_tiers(number_leaves(rows.withColumn("tree", name), *order, "digest"), levels)
    roots = trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("of"), "digest")
    return Manifest(trees, build_tiers(number_leaves(roots, "of"), levels), levels)


def fold_path(digest: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to with its siblings; any other root than the manifest's shows a change."""
    return F.aggregate(path, digest, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all siblings' digests, level by level."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)
