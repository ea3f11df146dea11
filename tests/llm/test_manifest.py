"""The manifest against one that is built node by node in memory, on made-up rows."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from murmur.llm.manifest import build_manifest, fold_path, leaf_digest, path_digest


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root over ``nodes``, and for each of them the siblings level by level."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[k : k + 8] for k in range(0, len(nodes), 8)]
        for path, place in zip(paths, places, strict=True):
            run = runs[place // 8]
            path.append("".join(run[: place % 8] + run[place % 8 + 1 :]))
        nodes, places = [sha(*run) for run in runs], [p // 8 for p in places]
    return nodes[0], paths


@pytest.mark.parametrize("levels", [1, 2, 4])
def test_proofs_equal_direct_construction(spark, levels):
    sizes = {None: 3, "": 1, "a": 8, "b": 9, "é": 65, "long": 530}
    rows = [(k, tree, None if k % 7 == 0 else f"text {k}") for tree, size in sizes.items() for k in random.Random(size).sample(range(5000), size)]
    rows += [rows[-1], rows[-1], (None, "b", "no id")]
    df = spark.createDataFrame(rows, "doc_id long, tree string, text string")
    leaves = df.select("doc_id", "tree", leaf_digest(F.col("doc_id"), F.col("text")).alias("digest"))

    def field(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    wanted, roots, paths = [], [], []
    for tree in sorted(sizes, key=lambda t: b"" if t is None else b"=" + t.encode()):
        own = sorted((-1 if i is None else i, sha(field(i), field(text))) for i, t, text in rows if t == tree)
        root, below = climb([digest for _, digest in own])
        roots.append(root)
        paths.append(list(zip(own, below, strict=True)))
    top, above = climb(roots)
    for root, members, upper in zip(roots, paths, above, strict=True):
        wanted += [(i, digest, root, top, sha(*path, *upper), top) for (i, digest), path in members]
    found = build_manifest(leaves, "doc_id", levels=levels).proofs()
    got = found.select(F.coalesce("doc_id", F.lit(-1)), "digest", "subroot", "root", path_digest(F.col("path")), fold_path(F.col("digest"), F.col("path")))
    assert sorted(map(tuple, got.collect())) == sorted(wanted)
    changed = found.select((fold_path(F.sha2("digest", 256), F.col("path")) == F.col("root")).alias("same"))
    assert changed.where("same").count() == 0


def test_small_tables(spark):
    leaves = spark.createDataFrame([(1, "a", sha("x"))], "doc_id long, tree string, digest string")
    row = build_manifest(leaves, "doc_id").proofs().first()
    assert (row.subroot, row.root, row.path) == (sha("x"), sha("x"), [])
    assert build_manifest(leaves.limit(0), "doc_id").proofs().count() == 0
