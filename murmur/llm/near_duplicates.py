"""Near-duplicate documents by MinHash with tensored banding, confirmed on whole shingle sets.

A document's set holds its distinct runs of five words, unless another size is asked for, with A-Z in lower case; a shorter
document is one shingle, an empty one has none and is linked with nothing. Documents
are linked if their sets' intersection is at least 80 % of the union.

Candidates come from a few small collections of minhashes. Every pair of collections
forms a table, whose key is the pair of their values: 12 collections of 2 minhashes give
66 tables of 4 minhashes, for 24 minhashes in all instead of 264. Two documents at the limit of 0.8 share a key
with probability 0.9999, and with more at greater similarity.

Hot groups are cut down before anything is compared: equal sets are one class, and a
document's collections are dropped where no other class has the same value. In a table
bucket every class is first compared with the bucket's first class only. Classes that these links have not
joined to their bucket's largest group are then compared with that group and with each other, in blocks, so no link is lost and
no pairs are written out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murmur.llm.components import connected_components
from murmur.llm.storage import map_arrow, materialize
from murmur.llm.words import LOWER, find_words, hash_windows, hash_words, mix, ranges, rows_of, text_slices

COLLECTIONS = 12
HASHES_EACH = 2
SHINGLE_WORDS = 5
PERCENT = 80
BLOCK_ROWS = 512


def shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, end row, hashes, bounds)``: each text's distinct shingles in ascending order."""
    for first, end, data, offsets in text_slices(column):
        data = LOWER[data]
        starts, ends, bounds = find_words(data, offsets)
        words = hash_words(data, starts, ends)
        rows = rows_of(bounds)
        windows = hash_windows(words, size)
        inside = rows[: len(windows)] == rows[size - 1 :] if len(windows) else np.zeros(0, bool)
        hashes, owners = [windows[inside]], [rows[: len(windows)][inside]]
        counts = np.diff(bounds)
        for length in range(1, size):  # the whole of a text shorter than a shingle
            short = np.flatnonzero(counts == length)
            if len(short):
                whole = words[bounds[short]]
                for k in range(1, length):
                    whole = mix(whole + np.uint64(length)) + words[bounds[short] + k]
                hashes.append(mix(whole ^ np.uint64(length)))
                owners.append(short)
        hashes, owners = np.concatenate(hashes), np.concatenate(owners)
        order = np.argsort(hashes, kind="stable")
        order = order[np.argsort(owners[order], kind="stable")]
        hashes, owners = hashes[order], owners[order]
        fresh = np.ones(len(hashes), bool)
        fresh[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
        hashes, owners = hashes[fresh], owners[fresh]
        yield first, end, hashes, np.searchsorted(owners, np.arange(end - first + 1))


def sketch(docs: DataFrame, size: int, collections: int, hashes_each: int) -> DataFrame:
    """doc_id, n_shingles, class_hash (of the whole set; null if empty) and bands (one value per collection)."""
    count = collections * hashes_each
    factors = mix(np.arange(1, 2 * count + 1, dtype=np.uint64)) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, hashes, bounds in shingle_sets(batch["text"], size):
                n = np.diff(bounds)
                full = np.flatnonzero(n)
                at = bounds[:-1][full]
                bands = np.zeros((len(full), collections), np.uint64)
                total = np.zeros(end - first, np.uint64)
                if len(full):
                    total[full] = mix(np.add.reduceat(mix(hashes ^ factors[0]), at) + n[full].astype(np.uint64))
                    for k in range(count):
                        scrambled = hashes * factors[2 * k]
                        scrambled = (scrambled ^ (scrambled >> np.uint64(32))) * factors[2 * k + 1]
                        least = np.minimum.reduceat(scrambled, at)
                        column = k // hashes_each
                        bands[:, column] = mix(bands[:, column] + least + np.uint64(k + 1))
                edges = np.concatenate(([0], np.cumsum(n > 0) * collections)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(first, end - first),
                        pa.array(n),
                        pa.array(total.view(np.int64), mask=n == 0),
                        pa.ListArray.from_arrays(pa.array(edges), pa.array(bands.ravel().view(np.int64))),
                    ],
                    ["doc_id", "n_shingles", "class_hash", "bands"],
                )

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return map_arrow(rows, run, "doc_id long, n_shingles long, class_hash long, bands array<long>")


def table_entries(classes: DataFrame) -> DataFrame:
    """rep and key of every table bucket that a class may share with another one.

    ``classes`` has rep, n_shingles and bands. Only collection values that occur in two classes or more can fill a bucket
    with two, so all others go before the pairs of collections are formed.
    """
    values = classes.select("rep", "n_shingles", F.posexplode("bands").alias("place", "value"))
    shared = values.groupBy("place", "value").agg(F.min("rep").alias("low"), F.max("rep").alias("high")).where("low < high")
    kept = values.join(shared.select("place", "value"), ["place", "value"], "left_semi")
    lists = kept.groupBy("rep", "n_shingles").agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("v"))
    pairs = F.expr(
        "flatten(transform(v, (a, i) -> transform(slice(v, i + 2, size(v)), b -> xxhash64(a.place, a.value, b.place, b.value))))"
    )
    return lists.where(F.size("v") > 1).select("rep", "n_shingles", F.explode(pairs).alias("key"))


def shingles_of(docs: DataFrame, needed: DataFrame, size: int) -> DataFrame:
    """doc_id and shingles of the documents whose doc_id is in ``needed``."""
    texts = docs.join(needed.hint("merge"), "doc_id", "left_semi")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, hashes, bounds in shingle_sets(batch["text"], size):
                each = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(hashes.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, end - first), each], ["doc_id", "shingles"])

    return map_arrow(texts, sets, "doc_id long, shingles array<long>")


def candidates(docs: DataFrame, entries: DataFrame) -> DataFrame:
    """doc_id and text of the documents that share a bucket; all comparisons read these only.

    Their number grows with the corpus, so they are joined by shuffle at every size.
    """
    buckets = entries.groupBy("key").agg(F.min("rep").alias("low"), F.max("rep").alias("high")).where("low < high")
    needed = entries.join(buckets, "key", "left_semi").select(F.col("rep").alias("doc_id")).distinct()
    return docs.select(F.col("doc_id").cast("long"), "text").join(needed.hint("merge"), "doc_id", "left_semi")


def centre_links(entries: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) of a bucket's first class with the others, confirmed on whole sets."""
    centres = entries.groupBy("key").agg(F.min(F.struct("rep", "n_shingles")).alias("centre"))
    pairs = entries.join(centres, "key").where("rep <> centre.rep")
    # Sets can only be similar enough if the smaller one has so large a part of the larger one's size.
    sizes = 100 * F.least("n_shingles", "centre.n_shingles") >= percent * F.greatest("n_shingles", "centre.n_shingles")
    pairs = materialize(pairs.where(sizes).select(F.col("centre.rep").alias("a"), F.col("rep").alias("b")).distinct(), "pairs")
    whole = shingles_of(docs, pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct(), size)
    left = pairs.join(whole.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b")
    both = left.join(whole.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a")
    common = F.size(F.array_intersect("x", "y"))
    return both.where(100 * common >= percent * (F.size("x") + F.size("y") - common)).select("a", "b").distinct()


def outsiders(entries: DataFrame, labels: DataFrame) -> DataFrame:
    """top, rep, component and outside: the classes of all buckets that still hold several components.

    ``top`` is the bucket's most frequent component, and ``outside`` tells whether the class lies in another one. Of two classes of
    a bucket that aren't joined, at least one lies outside.
    """
    placed = entries.join(labels, entries["rep"] == labels["node"], "left").select("key", "rep", F.coalesce("component", "rep").alias("component"))
    sizes = placed.groupBy("key", "component").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("key").agg(F.max(F.struct("n", "component")).alias("top"), F.count("*").alias("groups")).where("groups > 1")
    found = placed.join(largest.select("key", F.col("top.component").alias("top")), "key").select("top", "rep", "component").distinct()
    return found.withColumn("outside", F.col("component") != F.col("top"))


def outside_links(seats: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) of the classes outside with all classes under the same ``top``, at least one for each component reached.

    Both sides are cut into blocks, and every block of outsiders meets every block of classes in a task of its own.
    """
    counts = seats.groupBy("top").agg(
        F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("rows"), F.ceil(F.count_if("outside") / BLOCK_ROWS).cast("int").alias("asking")
    )
    asks = F.expr("transform(sequence(0, rows - 1), k -> struct(pmod(hash(rep), asking) as i, k as j, true as asks))")
    given = F.expr("transform(sequence(0, asking - 1), k -> struct(k as i, pmod(hash(rep), rows) as j, false as asks))")
    cells = seats.join(counts, "top").withColumn("cells", F.when(F.col("outside"), F.concat(asks, given)).otherwise(given))
    whole = shingles_of(docs, seats.select(F.col("rep").alias("doc_id")).distinct(), size)
    placed = cells.join(whole, cells["rep"] == whole["doc_id"]).select("top", "rep", "component", "shingles", F.inline("cells"))

    def compare(table: pa.Table) -> pa.Table:
        asks = table["asks"].combine_chunks()
        asking, rows = (table.filter(m) for m in (asks, pc.invert(asks)))
        reps, components = rows["rep"].to_numpy(), rows["component"].to_numpy()
        lists = rows["shingles"].combine_chunks()
        hashes, sizes = lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
        owners = np.repeat(np.arange(len(reps)), sizes)
        order = np.argsort(hashes, kind="stable")
        hashes, owners = hashes[order], owners[order]
        links = []
        for rep, component, shingles in zip(asking["rep"].to_pylist(), asking["component"].to_pylist(), asking["shingles"], strict=True):
            own = shingles.values.to_numpy()
            first, last = np.searchsorted(hashes, own), np.searchsorted(hashes, own, "right")
            common = np.bincount(owners[ranges(first, last - first)], minlength=len(reps))
            near = np.flatnonzero((100 * common >= percent * (sizes + len(own) - common)) & (components != component))
            near = near[np.unique(components[near], return_index=True)[1]]
            links += [(rep, other) for other in reps[near].tolist()]
        a, b = zip(*links, strict=True) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return placed.groupBy("top", "i", "j").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT, collections: int = COLLECTIONS, hashes_each: int = HASHES_EACH) -> DataFrame:
    """The component of every row of ``docs`` (doc_id, text).

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable by links) and kept (doc_id is
    the component's own). Rows with the same doc_id count as one document with several
    texts; of these, an empty one is its own component. A row without doc_id is linked with nothing: its component is null and it is kept.
    """
    rows = materialize(sketch(docs, size, collections, hashes_each), "minhashes")
    named = rows.where("doc_id is not null and class_hash is not null")
    first = F.min(F.struct("doc_id", "bands")).alias("first")
    classes = named.groupBy("class_hash", "n_shingles").agg(first).select("class_hash", "n_shingles", F.col("first.doc_id").alias("rep"), "first.bands")
    classes = materialize(classes, "classes")
    entries = materialize(table_entries(classes), "buckets")
    docs = materialize(candidates(docs, entries), "candidates")
    links = materialize(centre_links(entries, docs, size, percent), "links")
    seats = materialize(outsiders(entries, connected_components(links)), "outsiders")
    more = materialize(outside_links(seats, docs, size, percent), "links")
    same_id = named.join(classes.select("class_hash", "n_shingles", "rep"), ["class_hash", "n_shingles"]).where("doc_id <> rep")
    repeated = named.groupBy("doc_id").agg(F.min("class_hash").alias("low"), F.max("class_hash").alias("high")).where("low <> high")
    bridges = same_id.join(repeated, "doc_id", "left_semi").select(F.col("rep").alias("a"), F.col("doc_id").alias("b"))
    labels = connected_components(links.union(more).union(bridges))
    found = rows.join(classes.select("class_hash", "n_shingles", "rep"), ["class_hash", "n_shingles"], "left")
    found = found.join(labels, found["rep"] == labels["node"], "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "rep", "doc_id")).alias("component_id")
    return found.select("doc_id", "n_shingles", component).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def drop_near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """Keep one document of each group of near duplicates, with all of its columns.

    Of rows with the same doc_id one stays; rows without doc_id all stay.
    """
    dropped = near_duplicates(docs, size).where("not kept").select(F.col("doc_id").alias("dropped_id")).distinct()
    kept = docs.join(dropped, docs["doc_id"] == dropped["dropped_id"], "left_anti")
    repeated = docs.groupBy("doc_id").count().where("doc_id is not null and count > 1").select(F.col("doc_id").alias("repeated_id"))
    once = kept.join(repeated, kept["doc_id"] == repeated["repeated_id"], "left_anti")
    twice = kept.join(repeated, kept["doc_id"] == repeated["repeated_id"], "left_semi")
    number = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.xxhash64("text"), "text"))
    first = twice.select(F.struct("*").alias("row"), number.alias("number")).where("number = 1").select("row.*")
    return once.unionByName(first)
