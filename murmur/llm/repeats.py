"""Remove passages that an earlier document already has, word for word.

A word goes if a window of 13 consecutive words covers it whose words also stand in a row in a
document with a smaller doc_id. Windows are judged on the texts as given.

1. Anchors: every document is cut into blocks of 7 words that do not overlap, and these blocks are
   indexed. All rolling windows of 7 words probe the index. Any repeated window of 13 words holds a whole
   block, so blocks that no other place matches rule out nearly all of the text.
2. Extension: around the blocks that were hit, every window of 13 words whose blocks were all
   hit is compared with the same windows of other documents. Overlapping windows join into the
   maximal exact repeat.

Hashes travel as packed arrays, split by hash range, so the number of rows that Spark moves does not grow with the number of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.llm.storage import free_shuffles, map_arrow, materialize
from murmur.llm.words import find_words, hash_windows, hash_words, ranges, rows_of, text_slices

WINDOW_WORDS = 13
#: Hashes are split into a power of two of groups, each for about so much text; small inputs have 64 of them.
GROUP_BYTES = 16 << 20
LEAST_BITS = 6
KEY = "passage_row_key"
STARTS = "passage_starts"
PLACES = "row_key long, places array<int>"


def to_planes(values: np.ndarray) -> bytes:
    """Store equal bytes of all numbers together, which shuffle compression then shortens."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()


def from_planes(blobs: pa.ChunkedArray, dtype: type) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    parts = [np.ascontiguousarray(np.frombuffer(b.as_buffer(), np.uint8).reshape(size, -1).T).view(dtype).ravel() for b in blobs]
    return np.concatenate(parts) if parts else np.zeros(0, dtype)


def window_rows(bounds: np.ndarray, count: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rolling windows that lie in one row: their index, row and position among its words."""
    rows = rows_of(bounds)
    inside = np.flatnonzero(rows[: max(0, count - size + 1)] == rows[size - 1 :]) if count >= size else np.zeros(0, np.int64)
    return inside, rows[inside], inside - bounds[rows[inside]]


def grouped_places(keys: np.ndarray, places: np.ndarray) -> pa.Table:
    """One row per key with the list of its places."""
    order = np.argsort(keys, kind="stable")
    keys, first = np.unique(keys[order], return_index=True)
    edges = np.append(first, len(order)).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(edges), pa.array(places[order].astype(np.int32)))
    return pa.table({"row_key": pa.array(keys, pa.int64()), "places": lists})


def hit_blocks(docs: DataFrame, block: int, bits: int) -> DataFrame:
    """row_key and places (block numbers) of the blocks that a window elsewhere matches."""

    def probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_keys = batch[KEY].to_numpy()
            for first, end, data, offsets in text_slices(batch["text"]):
                starts, ends, bounds = find_words(data, offsets)
                words = hash_words(data, starts, ends)
                index, rows, position = window_rows(bounds, len(words), block)
                hashes = hash_windows(words, block)[index] >> np.uint64(32 - bits) if len(index) else np.zeros(0, np.uint64)
                aligned = np.flatnonzero(position % block == 0)
                aligned = aligned[np.argsort(hashes[aligned], kind="stable")]
                hashes, known = np.sort(hashes), hashes[aligned]
                thrice = np.zeros(len(hashes), bool)
                thrice[2:] = hashes[2:] == hashes[:-2]
                hashes = hashes[~thrice]
                limits = np.arange((1 << bits) + 1, dtype=np.uint64) << np.uint64(32)
                at, of = np.searchsorted(hashes, limits), np.searchsorted(known, limits)
                keys, numbers = row_keys[first:end][rows[aligned]], (position[aligned] // block).astype(np.int32)
                out = [
                    (
                        g,
                        to_planes(np.diff(hashes[at[g] : at[g + 1]].astype(np.uint32), prepend=np.uint32(0))),
                        to_planes(known[of[g] : of[g + 1]].astype(np.uint32)),
                        to_planes(keys[of[g] : of[g + 1]]),
                        to_planes(numbers[of[g] : of[g + 1]]),
                    )
                    for g in np.flatnonzero(np.diff(at)).tolist()
                ]
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)], names)

    def match(table: pa.Table) -> pa.Table:
        rolling = [np.cumsum(from_planes([b], np.uint32), dtype=np.uint32) for b in table["rolling"]]
        rolling = np.sort(np.concatenate(rolling))
        known = from_planes(table["known"], np.uint32)
        first = np.searchsorted(rolling, known)
        again = np.minimum(first + 1, len(rolling) - 1)
        hit = (again > first) & (rolling[again] == known)
        return grouped_places(from_planes(table["row_keys"], np.int64)[hit], from_planes(table["numbers"], np.int32)[hit])

    names = ["part", "rolling", "known", "row_keys", "numbers"]
    blobs = map_arrow(docs.select(KEY, "text"), probes, "part long, rolling binary, known binary, row_keys binary, numbers binary")
    return blobs.groupBy("part").applyInArrow(match, PLACES)


def earlier_windows(docs: DataFrame, hits: DataFrame, size: int, block: int, bits: int) -> DataFrame:
    """row_key and places (first words) of the windows that also start in a document with a smaller doc_id."""

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_keys, doc_ids = batch[KEY].to_numpy(), batch["doc_id"].to_numpy()
            lists = batch["places"].cast(pa.list_(pa.int32()))
            edges, numbers = lists.offsets.to_numpy(), lists.values.to_numpy()
            for first, end, data, offsets in text_slices(batch["text"]):
                starts, ends, bounds = find_words(data, offsets)
                words = hash_words(data, starts, ends)
                index, rows, position = window_rows(bounds, len(words), size)
                if not len(index):
                    continue
                own = numbers[edges[first] : edges[end]]
                origin = np.repeat(bounds[:-1], np.diff(edges[first : end + 1]))
                missed = np.zeros(len(words) + 1, np.int32)  # counts the blocks without a hit that start before a word
                place = np.arange(len(words)) - np.repeat(bounds[:-1], np.diff(bounds))
                missed[1:] = place % block == 0
                missed[origin + own * block + 1] = 0
                missed = np.cumsum(missed, dtype=np.int32)
                begin = index + -position % block
                stop = index + size - block + 1
                good = missed[np.maximum(stop, begin)] == missed[begin]
                index, rows, position = index[good], rows[good], position[good]
                hashes = hash_windows(words, size)[index]
                order = np.argsort(hashes, kind="stable")
                hashes, rows, position = hashes[order], rows[order], position[order].astype(np.int32)
                limits = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
                at = np.concatenate(([0], np.searchsorted(hashes, limits), [len(hashes)]))
                keys, ids = row_keys[first:end][rows], doc_ids[first:end][rows]
                out = [
                    (g, *(to_planes(column[at[g] : at[g + 1]]) for column in (hashes, ids, keys, position)))
                    for g in np.flatnonzero(np.diff(at)).tolist()
                ]
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)], names)

    def later(table: pa.Table) -> pa.Table:
        hashes, ids = from_planes(table["hashes"], np.uint64), from_planes(table["ids"], np.int64)
        order = np.lexsort((ids, hashes))
        hashes, ids = hashes[order], ids[order]
        first = np.ones(len(hashes), bool)
        first[1:] = hashes[1:] != hashes[:-1]
        least = ids[np.flatnonzero(first)][np.cumsum(first) - 1]
        order = order[ids > least]
        return grouped_places(from_planes(table["row_keys"], np.int64)[order], from_planes(table["positions"], np.int32)[order])

    names = ["part", "hashes", "ids", "row_keys", "positions"]
    joined = docs.select(KEY, "doc_id", "text").join(hits.withColumnRenamed("row_key", KEY), KEY)
    blobs = map_arrow(joined, candidates, "part long, hashes binary, ids binary, row_keys binary, positions binary")
    return blobs.groupBy("part").applyInArrow(later, PLACES)


def gather_places(lists: DataFrame) -> DataFrame:
    return lists.groupBy("row_key").agg(F.flatten(F.collect_list("places")).alias("places"))


def with_row_key(docs: DataFrame, name: str = KEY) -> DataFrame:
    """Tell rows apart by doc_id and text, so that rows with the same doc_id keep their own passages."""
    return docs.withColumn(name, F.xxhash64("doc_id", "text"))


def free_name(name: str, taken: list[str]) -> str:
    """``name``, lengthened until none of the columns ``taken`` has it in any case."""
    while name.lower() in {other.lower() for other in taken}:
        name += "_"
    return name


def repeated_passages(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """row_key and places: the first words of all windows that an earlier document has, per row of ``docs``."""
    block = (size + 1) // 2
    named = with_row_key(docs.where("doc_id is not null and text is not null").select("doc_id", "text").withColumn("doc_id", F.col("doc_id").cast("long")))
    total = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(24, max(LEAST_BITS, int(total // GROUP_BYTES).bit_length()))
    hits = materialize(gather_places(hit_blocks(named, block, bits)), "anchor-hits")
    return materialize(gather_places(earlier_windows(named, hits, size, block, bits)), "passages")


def cut_repeats(docs: DataFrame, size: int = WINDOW_WORDS, counts: bool = True) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) without the words of repeated passages.

    Words that stay keep the white space after them. ``counts`` adds n_words (in the text as given) and
    n_removed, in place of columns with these names. Rows with a null doc_id or text stay as they are and remove nothing
    elsewhere; a null text has no words.
    """
    extra = ["n_words", "n_removed"] if counts else []
    docs = docs.drop(*extra)
    names = docs.columns
    key, places_name = free_name(KEY, names), free_name(STARTS, names)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch[places_name].fill_null([]).cast(pa.list_(pa.int32()))
            edges, places = lists.offsets.to_numpy(), lists.values.to_numpy()
            for first, end, data, offsets in text_slices(batch["text"]):
                starts, ends, bounds = find_words(data, offsets)
                rows = rows_of(bounds)
                begin = places[edges[first] : edges[end]] + np.repeat(bounds[:-1], np.diff(edges[first : end + 1]))
                cover = np.bincount(begin, minlength=len(starts) + 1) - np.bincount(begin + size, minlength=len(starts) + 1)[: len(starts) + 1]
                gone = np.cumsum(cover)[: len(starts)] > 0
                stops = np.append(starts[1:], len(data))
                last = np.flatnonzero(np.append(rows[1:] != rows[:-1], True)) if len(rows) else np.zeros(0, np.int64)
                stops[last] = offsets[1:][rows[last]]
                keep = np.ones(len(data), bool)
                keep[ranges(starts[gone], stops[gone] - starts[gone])] = False
                kept = np.concatenate(([0], np.cumsum(keep)))[offsets]
                given = batch["text"].slice(first, end - first)
                text = pa.LargeStringArray.from_buffers(end - first, pa.py_buffer(kept.astype(np.int64)), pa.py_buffer(data[keep]))
                text = pc.if_else(given.is_null(), None, text).cast(given.type)
                columns = [text if name == "text" else batch[name].slice(first, end - first) for name in names]
                removed = np.bincount(rows[gone], minlength=end - first)
                columns += [pa.array(np.diff(bounds)), pa.array(removed.astype(np.int64))] if counts else []
                yield pa.RecordBatch.from_arrays(columns, [*names, *extra])

    found = repeated_passages(docs, size).select(F.col("row_key").alias(key), F.col("places").alias(places_name))
    free_shuffles(docs.sparkSession)
    joined = with_row_key(docs.withColumn("doc_id", F.col("doc_id").cast("long")), key).join(found, key, "left")
    schema = docs.withColumn("doc_id", F.col("doc_id").cast("long")).schema
    for name in extra:
        schema = schema.add(name, "long")
    return map_arrow(joined.select(*names, places_name), cut, schema)
