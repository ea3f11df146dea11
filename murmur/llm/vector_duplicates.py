"""Near-duplicate vectors by lattice hashing.

Unit vectors are projected at random to pairs of eight dimensions, and each eight are decoded to the nearest point of the E8
lattice. The pair of points is a cell. Every table has projections of its own. A vector is stored in its own cell of each table
and also looks into the neighbouring cells that it lies closest to. Vectors that meet in a cell are compared by cosine.

With 12 tables and 2 neighbours each, two vectors at the limit of 0.93 meet with probability 0.995, those at 0.98 practically always; of
unrelated vectors one pair in a thousand is compared.

Equal vectors are one class. A cell with very many classes is cut into blocks, and every two blocks meet in a task of their
own. There each link is counted where its two vectors meet first, so no list of all links is needed; only as many links
are written as hold their components together.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.llm.components import connected_components
from murmur.llm.storage import map_arrow, materialize
from murmur.llm.words import mix
from murmur.session import ship_package

LEAST_COSINE = 0.93
TABLES = 12
PROBES = 2
#: Standard deviation of a projected unit vector's coordinates; the lattice's nearest points are 1.4 apart.
SPREAD = 0.5
BLOCK_ROWS = 1024
TASK_ROWS = 40_000

#: The 240 steps from a lattice point to its neighbours: two coordinates of 1 or -1, or all of 1/2 or -1/2 with an even number below 0.
STEPS = np.array(
    [np.eye(8)[i] * s + np.eye(8)[j] * t for i, j in itertools.combinations(range(8), 2) for s in (1, -1) for t in (1, -1)]
    + [signs for signs in itertools.product((0.5, -0.5), repeat=8) if sum(x < 0 for x in signs) % 2 == 0]
)


def nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest points with whole coordinates of an even sum."""
    points = np.rint(x)
    odd = np.flatnonzero(points.sum(1) % 2)
    rest = x[odd] - points[odd]
    worst = np.abs(rest).argmax(1)
    points[odd, worst] += np.where(rest[np.arange(len(odd)), worst] >= 0, 1, -1)
    return points


def nearest_lattice_points(x: np.ndarray) -> np.ndarray:
    """The nearest point of E8 to each row: whole coordinates of an even sum, or the same moved by 1/2 in all directions."""
    whole, half = nearest_even(x), nearest_even(x - 0.5) + 0.5
    return np.where((((x - whole) ** 2).sum(1) <= ((x - half) ** 2).sum(1))[:, None], whole, half)


def cell_keys(points: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """A 64-bit key of each row of lattice coordinates."""
    keys = seeds
    for column in np.rint(2 * points).astype(np.int64).view(np.uint64).T:
        keys = mix(keys * np.uint64(31) + column)
    return keys


def hash_vectors(unit: np.ndarray, seeds: np.ndarray, tables: int, probes: int) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's own cell in every table, and the neighbouring cells that it looks into."""
    rng = np.random.default_rng(unit.shape[1])
    homes = np.empty((len(unit), tables), np.uint64)
    near = np.empty((len(unit), tables, probes), np.uint64)
    for table in range(tables):
        x = unit @ (rng.normal(size=(unit.shape[1], 16)) * SPREAD) + rng.random(16)
        points = np.hstack((nearest_lattice_points(x[:, :8]), nearest_lattice_points(x[:, 8:])))
        numbered = mix(seeds + np.uint64(table + 1))
        homes[:, table] = cell_keys(points, numbered)
        closer = np.hstack(((x - points)[:, :8] @ STEPS.T, (x - points)[:, 8:] @ STEPS.T))
        best = np.argpartition(-closer, probes, axis=1)[:, :probes]
        for probe in range(probes):
            half, step = np.divmod(best[:, probe], len(STEPS))
            moved = points.copy()
            for side in (0, 1):
                moved[half == side, 8 * side : 8 * side + 8] += STEPS[step[half == side]]
            near[:, table, probe] = cell_keys(moved, numbered)
    return homes, near


def lattice_cells(classes: DataFrame, tables: int, probes: int) -> DataFrame:
    """``classes`` (node, copies, label_hash, embedding) with homes, the cells of each vector, and near, the cells that it looks into."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            homes = np.zeros((batch.num_rows, tables), np.uint64)
            near = np.zeros((batch.num_rows, tables, probes), np.uint64)
            lengths = batch["embedding"].value_lengths().to_numpy()
            seeds = batch["label_hash"].to_numpy().view(np.uint64)
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                vectors = batch["embedding"].take(pa.array(rows)).flatten().to_numpy().reshape(len(rows), -1)
                homes[rows], near[rows] = hash_vectors(unit_rows(vectors), seeds[rows], tables, probes)
            lists = [pa.ListArray.from_arrays(pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * (k.size // max(1, len(k)))), pa.array(k.ravel().view(np.int64))) for k in (homes, near)]
            yield pa.RecordBatch.from_arrays([batch["node"], batch["copies"], batch["embedding"], *lists], ["node", "copies", "embedding", "homes", "near"])

    return map_arrow(classes, run, "node long, copies long, embedding array<double>, homes array<long>, near array<long>")


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one; scaled first, so that very large and very small components don't overflow."""
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def spanning_links(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The places of a few links that connect all that the links ``a[i]``, ``b[i]`` connect."""
    nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    a, b, group, kept = ends[: len(a)], ends[len(a) :], np.arange(len(nodes)), []
    rest = np.arange(len(a))
    while len(rest):
        low, high = np.sort((group[a[rest]], group[b[rest]]), axis=0)
        rest, low, high = (x[low < high] for x in (rest, low, high))
        tops, each = np.unique(high, return_index=True)  # every group joins one smaller group, so no ring can form
        kept.append(rest[each])
        joined = np.arange(len(nodes))
        joined[tops] = low[each]
        while (joined[joined] != joined).any():
            joined = joined[joined]
        group = joined[group]
    return np.concatenate(kept) if kept else rest


def first_meeting(homes: np.ndarray, near: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The first cell in which the vectors ``a[i]`` and ``b[i]`` meet; the order of the two makes a difference only if they look into each other's."""
    first = np.zeros(len(a), np.int64)
    for table in reversed(range(homes.shape[1])):
        home_a, home_b = homes[a, table], homes[b, table]
        for probe in range(near.shape[2]):
            first = np.where(near[b, table, probe] == home_a, home_a, first)
        for probe in range(near.shape[2]):
            first = np.where(near[a, table, probe] == home_b, home_b, first)
        first = np.where(home_a == home_b, home_a, first)
    return first


def cell_links(cells: DataFrame, least: float, tables: int, probes: int) -> DataFrame:
    """a, b and n_links: links that hold components together (b not null), and parts of each class's number of linked vectors."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("key", "ascending"), ("i", "ascending"), ("j", "ascending"), ("node", "ascending")]).combine_chunks()
        node, copies, key, i, j, block = (table[c].to_numpy() for c in ("node", "copies", "key", "i", "j", "block"))
        is_home = table["is_home"].to_numpy()
        homes, near = (table[c].combine_chunks().flatten().to_numpy() for c in ("homes", "near"))
        homes, near = homes.reshape(len(node), tables), near.reshape(len(node), tables, probes)
        vectors = table["embedding"].combine_chunks()
        flat, bounds = vectors.flatten().to_numpy(), np.concatenate(([0], np.cumsum(vectors.value_lengths().to_numpy())))
        fresh = np.flatnonzero(np.append(True, (np.diff(key) != 0) | (np.diff(i) != 0) | (np.diff(j) != 0)))
        found_a, found_b = [], []
        for first, end in zip(fresh.tolist(), [*fresh[1:].tolist(), len(key)], strict=True):
            unit = unit_rows(flat[bounds[first] : bounds[end]].reshape(end - first, -1))
            a, b = np.nonzero(np.triu(unit @ unit.T >= least, 1))
            a, b = a + first, b + first
            right = (is_home[a] | is_home[b]) & ((i[a] == j[a]) | (block[a] != block[b]))
            a, b = a[right], b[right]
            new = first_meeting(homes, near, a, b) == key[first]
            found_a.append(a[new])
            found_b.append(b[new])
        a, b = np.concatenate(found_a), np.concatenate(found_b)
        counts = np.bincount(a, copies[b], len(node)) + np.bincount(b, copies[a], len(node))
        some, few = np.flatnonzero(counts), spanning_links(node[a], node[b])
        return pa.table(
            {
                "a": np.concatenate((node[some], node[a[few]])),
                "b": pa.array(np.concatenate((node[some], node[b[few]])), mask=np.arange(len(some) + len(few)) < len(some)),
                "n_links": np.concatenate((counts[some].astype(np.int64), np.zeros(len(few), np.int64))),
            }
        )

    ship_package(cells.sparkSession)
    return cells.groupBy("task").applyInArrow(compare, "a long, b long, n_links long")


def meeting_places(hashed: DataFrame) -> DataFrame:
    """A row for each class and cell block in which it meets others, with what the comparison needs."""
    seats = hashed.select("node", F.explode("homes").alias("key"), F.lit(True).alias("is_home")).union(hashed.select("node", F.explode("near"), F.lit(False)))
    sizes = seats.groupBy("key").agg(F.count("*").alias("rows"), F.count_if("is_home").alias("stored")).where("rows > 1 and stored > 0")
    blocks = F.ceil(F.col("rows") / BLOCK_ROWS).cast("int")
    placed = seats.join(sizes.select("key", blocks.alias("blocks")), "key").withColumn("block", F.expr("pmod(hash(node), blocks)"))
    others = F.explode(F.expr("sequence(0, blocks - 1)"))
    placed = placed.select("node", "key", "is_home", "block", others.alias("other"))
    return materialize(placed.select("node", "key", "is_home", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")), "cells")


def usable(vector: Column) -> Column:
    """Whether a vector has finite components only, and one other than zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_duplicate_vectors(rows: DataFrame, least: float = LEAST_COSINE, tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """The links of every row of ``rows`` (vec_id, embedding, label) with rows of the same label at a cosine of ``least`` or more.

    Returns vec_id, n_links (other rows linked directly), component_id (the smallest vec_id reachable by links) and kept (vec_id is the
    component's own). Rows without a label, and vectors that are null, zero, of another length or hold null or non-finite
    components, are linked with nothing. Rows with the same vec_id are vectors of their own. A row without vec_id is linked like any
    other; it is kept only if its component has no vec_id at all.
    """
    vector = F.col("embedding").cast("array<double>")
    named = rows.select(F.col("vec_id").cast("long"), vector.alias("embedding"), F.when(usable(vector), F.col("label")).alias("label"))
    classes = named.where("label is not null").groupBy("label", "embedding").agg(F.min("vec_id").alias("least_id"), F.count("*").alias("copies"))
    classes = materialize(classes.withColumn("node", F.monotonically_increasing_id()), "vectors")
    seeded = classes.select("node", "copies", F.xxhash64("label", F.size("embedding")).alias("label_hash"), "embedding")
    hashed = materialize(lattice_cells(seeded, tables, probes), "lattice-cells")
    places = meeting_places(hashed)
    tasks = places.count() // TASK_ROWS + 1
    cells = places.withColumn("task", F.expr(f"pmod(xxhash64(key, i, j), {tasks})")).join(hashed, "node")
    found = materialize(cell_links(cells, least, tables, probes), "links")
    counts = found.where("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("n_links").alias("n_links"))
    labels = connected_components(found.where("b is not null").select("a", "b"))
    known = classes.join(counts, "node", "left").join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = known.groupBy("component").agg(F.min("least_id").alias("component_id"))
    known = known.join(smallest, "component").select("label", "embedding", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    linked = named.join(known, ["label", "embedding"], "left").select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return linked.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
