"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is trained on a bounded sample: every node splits its vectors by k-means, down to leaves of a few
vectors. All rows are then indexed by the leaf that they fall into. A search walks the tree best bin
first: a priority queue holds the branches not taken yet by their distance, and leaves are visited until the number of
visits that gave the wanted recall on held-out vectors is reached.

Leaves are searched as a join of blocks of queries with blocks of vectors, so neither a large
leaf nor a popular one has to fit into one task. A task keeps only the nearest rows of each query over all blocks that it
searches, so what it passes on grows with the queries and not with the blocks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from murmur.llm.storage import map_arrow, materialize

SAMPLE_ROWS = 20_000
BRANCHES = 8
LEAF_ROWS = 400
RECALL = 0.96
BLOCK_ROWS = 2048
HELD_ROWS = 1_000_000


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances of all rows of ``a`` to all rows of ``b``, up to rounding."""
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


def split_by_means(rows: np.ndarray, branches: int, rng: np.random.Generator, rounds: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Centres by k-means and the centre of each row; centres without rows are left out."""
    centres = rows[rng.choice(len(rows), branches, replace=False)]
    for _ in range(rounds):
        near = squared_distances(rows, centres).argmin(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, rows)
        counts = np.bincount(near, minlength=len(centres))
        centres = sums[counts > 0] / counts[counts > 0, None]
    return centres, squared_distances(rows, centres).argmin(1)


class MeansTree:
    """Nodes with the centres of their branches; a child below 0 is leaf ``-child - 1``."""

    def __init__(self, sample: np.ndarray, branches: int = BRANCHES, leaf_rows: int = LEAF_ROWS, seed: int = 7) -> None:
        self.centres: list[np.ndarray] = []
        self.children: list[list[int]] = []
        self.leaves, rng = 0, np.random.default_rng(seed)
        self.visits = 1
        self._grow(sample, branches, leaf_rows, rng)

    def _grow(self, rows: np.ndarray, branches: int, leaf_rows: int, rng: np.random.Generator) -> int:
        centres, near = split_by_means(rows, branches, rng) if len(rows) > max(leaf_rows, branches) else (rows[:0], None)
        if len(centres) < 2 and self.centres:
            self.leaves += 1
            return -self.leaves
        node = len(self.centres)
        if len(centres) < 2:
            centres, near = rows.mean(0, keepdims=True), np.zeros(len(rows), int)
            self.centres.append(centres)
            self.leaves += 1
            self.children.append([-self.leaves])
            return node
        self.centres.append(centres)
        self.children.append([])
        self.children[node] = [self._grow(rows[near == k], branches, leaf_rows, rng) for k in range(len(centres))]
        return node

    def leaf_of(self, rows: np.ndarray) -> np.ndarray:
        """The leaf that each row falls into by taking the nearest branch at every node."""
        at, open_rows = np.zeros(len(rows), np.int64), np.arange(len(rows))
        while len(open_rows):
            for node in np.unique(at[open_rows]):
                here = open_rows[at[open_rows] == node]
                at[here] = np.array(self.children[node])[squared_distances(rows[here], self.centres[node]).argmin(1)]
            open_rows = open_rows[at[open_rows] >= 0]
        return -at - 1

    def best_leaves(self, query: np.ndarray, visits: int) -> list[int]:
        """The first leaves that a best-bin-first search reaches, nearest branches first."""
        queue, found = [(0.0, 0)], []
        while queue and len(found) < visits:
            _, node = heapq.heappop(queue)
            if node < 0:
                found.append(-node - 1)
                continue
            for distance, child in zip(squared_distances(query[None], self.centres[node])[0].tolist(), self.children[node], strict=True):
                heapq.heappush(queue, (distance, child))
        return found

    def calibrate(self, sample: np.ndarray, queries: np.ndarray, k: int, recall: float) -> None:
        """Widen the visits until ``recall`` of the ``k`` nearest sample rows of all queries lie in visited leaves."""
        leaf = self.leaf_of(sample)
        near = np.argpartition(squared_distances(queries, sample), min(k, len(sample)) - 1, axis=1)[:, :k]
        needed = []
        for query, rows in zip(queries, near, strict=True):
            place = np.empty(self.leaves, np.int64)
            order = self.best_leaves(query, self.leaves)
            place[order] = np.arange(1, len(order) + 1)
            needed.append(place[leaf[rows]])
        needed = np.sort(np.concatenate(needed))
        self.visits = int(needed[min(len(needed) - 1, int(recall * len(needed)))])


def nearest_of(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]], k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest rows of each query, from parts of query ids, vector ids and distances."""
    queries, ids, scores = (np.concatenate(c) for c in zip(*found, strict=True))
    order = np.lexsort((ids, scores, queries))
    queries = queries[order]
    best = np.arange(len(queries)) - np.searchsorted(queries, queries) < k
    return queries[best], ids[order][best], scores[order][best]


def valid_vectors(rows: DataFrame) -> DataFrame:
    """vec_id and embedding (doubles) of the rows with an id and a finite vector other than zero."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("vec_id").isNotNull() & finite & F.exists(vector, lambda x: x != 0)).select(F.col("vec_id").cast("long"), vector.alias("embedding"))


def matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def build_tree(vectors: DataFrame, k: int, recall: float, sample_rows: int) -> MeansTree | None:
    """Train and calibrate a tree on ``sample_rows`` vectors, the first by a hash of vec_id."""
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).toArrow()
    if not sample.num_rows:
        return None
    rows = matrix(sample["embedding"].combine_chunks())
    held = rows[::4] if len(rows) > 400 else rows  # other vectors than those that shaped the leaves
    tree = MeansTree(np.delete(rows, np.s_[::4], 0) if len(rows) > 400 else rows)
    tree.calibrate(rows, held[:: max(1, len(held) // 300)], k + 1, recall)
    return tree


def nearest_neighbours(rows: DataFrame, is_query: Column, k: int = 10, recall: float = RECALL, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The ``k`` nearest rows found for every row of ``rows`` (vec_id, embedding) that ``is_query`` marks.

    Returns query_id, rank (from 1), vec_id and score, the Euclidean distance in double precision; ties go
    to the smaller vec_id. Rows without an id, and vectors that are null, zero or hold null or non-finite
    components, take no part. All vectors must have one length. Of several vectors with one id the least counts.
    """
    vectors = materialize(valid_vectors(rows).groupBy("vec_id").agg(F.min("embedding").alias("embedding")), "vectors")
    tree = build_tree(vectors, k, recall, sample_rows)
    spark = rows.sparkSession
    if tree is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    shared = spark.sparkContext.broadcast(tree)

    def blocks(leaf: np.ndarray, ids: pa.Array, vectors: np.ndarray) -> pa.RecordBatch:
        """Rows of the same leaf in blocks of at most ``BLOCK_ROWS``."""
        order = np.argsort(leaf, kind="stable")
        edges = np.flatnonzero(np.append(True, np.diff(leaf[order]) != 0)) if len(order) else order
        edges = np.unique(np.concatenate((edges, *(np.arange(a, b, BLOCK_ROWS) for a, b in zip(edges, np.append(edges[1:], len(order)), strict=True)))))
        parts = np.split(order, edges[1:].astype(int)) if len(order) else []
        out = [(int(leaf[p[0]]), ids[p].astype("<i8").tobytes(), vectors[p].astype("<f8").tobytes()) for p in parts]
        columns = list(zip(*out, strict=True)) or [(), (), ()]
        types = (pa.int64(), pa.binary(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["leaf", "ids", "vectors"])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = matrix(batch["embedding"])
            yield blocks(shared.value.leaf_of(found), batch["vec_id"].to_numpy(), found)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = matrix(batch["embedding"])
            leaves = [shared.value.best_leaves(query, shared.value.visits) for query in found]
            row = np.repeat(np.arange(len(found)), [len(x) for x in leaves])
            yield blocks(np.array([leaf for x in leaves for leaf in x], np.int64), batch["vec_id"].to_numpy()[row], found[row])

    def compare(queries: np.ndarray, asked: np.ndarray, ids: np.ndarray, given: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The nearest rows of one block for each query of another."""
        near = squared_distances(asked, given)
        near[queries[:, None] == ids] = np.inf
        # Rounding can't hide a neighbour: all within a margin of the k-th nearest are measured exactly.
        edge = np.partition(near, k - 1, axis=1)[:, k - 1] if len(ids) > k else np.full(len(queries), np.inf)
        margin = 1e-9 * ((asked * asked).sum(1) + (given * given).sum(1).max())
        a, b = np.nonzero((near <= (edge + margin)[:, None]) & np.isfinite(near))
        return nearest_of([(queries[a], ids[b], np.sqrt(((asked[a] - given[b]) ** 2).sum(1)))], k)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["query_id", "vec_id", "score"]
        held, size = [], 0
        for batch in batches:
            for row in range(batch.num_rows):
                queries, ids = (np.frombuffer(batch[c][row].as_buffer(), "<i8") for c in ("queries", "ids"))
                asked, given = (np.frombuffer(batch[c][row].as_buffer(), "<f8") for c in ("asked", "vectors"))
                held.append(compare(queries, asked.reshape(len(queries), -1), ids, given.reshape(len(ids), -1)))
                size += len(held[-1][0])
                if size > HELD_ROWS:
                    held = [nearest_of(held, k)]
                    size = len(held[0][0])
                    if size > HELD_ROWS // 2:  # too many queries to hold: later blocks begin anew
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in held[0]], names)
                        held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in nearest_of(held, k)], names)

    schema = "leaf long, ids binary, vectors binary"
    indexed = map_arrow(vectors, index, schema)
    asked = map_arrow(vectors.where(is_query), visit, schema).select("leaf", F.col("ids").alias("queries"), F.col("vectors").alias("asked"))
    found = map_arrow(asked.join(indexed, "leaf").drop("leaf"), search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", F.col("rank").cast("int"), "vec_id", "score")
