"""Best-fit decreasing packing of tokenized documents into sequences of a fixed length.

Documents longer than a sequence are cut into full pieces and a rest. The longest pieces
are placed first, each into the open sequence with the least room that still holds it,
found in a segment tree over the remaining capacities. Pieces of equal length are alike,
so the tree places them by the number: planning the whole corpus needs only its count of
pieces by length, and takes the same time at any size. The pieces then look up their
places in parallel.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.llm.encoding import LibraryEncoder, tokenizer_path, worker_encoder
from murmur.llm.storage import map_arrow, materialize

PIECES = "doc_id long, piece int, start long, length long, ids array<int>"


class OpenSequences:
    """Open sequences by remaining capacity, in a segment tree that finds the tightest fit."""

    def __init__(self, capacity: int) -> None:
        self.size = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.size)
        self.runs: list[list[tuple[int, int]]] = [[] for _ in range(self.size)]

    def add(self, room: int, first: int, count: int) -> None:
        """Open ``count`` sequences from number ``first`` on, with ``room`` left in each."""
        if room and count:
            self.runs[room].append((first, count))
            self._change(room, count)

    def _change(self, room: int, count: int) -> None:
        node = room + self.size
        while node:
            self.counts[node] += count
            node //= 2

    def tightest(self, length: int) -> int:
        """The least room of at least ``length`` that an open sequence has, or 0."""
        node = length + self.size
        if self.counts[node]:
            return length
        while node > 1:
            if node % 2 == 0 and self.counts[node + 1]:
                node += 1
                while node < self.size:
                    node = 2 * node if self.counts[2 * node] else 2 * node + 1
                return node - self.size
            node //= 2
        return 0

    def take(self, room: int, most: int) -> tuple[int, int]:
        """Take up to ``most`` consecutive sequences with this room: the first one and their number."""
        first, count = self.runs[room].pop()
        if count > most:
            self.runs[room].append((first + most, count - most))
            count = most
        self._change(room, -count)
        return first, count


def plan_packing(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Place pieces, given as their number by length, by best-fit decreasing.

    Returns rows (length, first rank, sequence, pieces a sequence, offset): the pieces of a length
    are ranked from 0; those from the first rank on fill consecutive sequences from the given one, from the offset on.
    """
    sequences, opened, plan = OpenSequences(capacity), 0, []
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = sequences.tightest(length)
            each = (room or capacity) // length
            wanted = max(1, left // each)
            if room:
                first, count = sequences.take(room, wanted)
            else:
                room, first, count = capacity, opened, wanted
                opened += wanted
            each = min(each, left)
            plan.append((length, rank, first, each, capacity - room))
            sequences.add(room - each * length, first, count)
            rank, left = rank + each * count, left - each * count
    return np.array(plan, np.int64).reshape(-1, 5)


def cut_documents(docs: DataFrame, capacity: int, end_id: int | None, tokenizer: str | None = None) -> DataFrame:
    """Encode ``docs`` (doc_id, text), end each with ``end_id`` and cut it into pieces of at most ``capacity`` ids.

    Returns doc_id, piece (from 0), start, length and ids. A null text is empty; a document without any id has no piece.
    """
    path = tokenizer_path(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(LibraryEncoder, path)
        for batch in batches:
            for first, end, ids, bounds in encoder.encode(batch["text"]):
                if end_id is not None:
                    ids = np.insert(ids, bounds[1:], end_id)
                    bounds = bounds + np.arange(len(bounds))
                lengths = np.diff(bounds)
                pieces = -(-lengths // capacity)
                row = np.repeat(np.arange(end - first), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(capacity, lengths[row] - start)
                edges = np.concatenate(([0], np.cumsum(length))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(first, end - first).take(pa.array(row)),
                        pa.array(piece.astype(np.int32)),
                        pa.array(start),
                        pa.array(length),
                        pa.ListArray.from_arrays(pa.array(edges), pa.array(ids.astype(np.int32))),
                    ],
                    ["doc_id", "piece", "start", "length", "ids"],
                )

    return map_arrow(docs.select(F.col("doc_id").cast("long"), "text"), cut, PIECES)


def with_checksum(pieces: DataFrame) -> DataFrame:
    """Replace ``ids`` by ids_crc32, their checksum as little-endian unsigned 32-bit integers."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, edges = batch["ids"].values.to_numpy().astype("<u4"), batch["ids"].offsets.to_numpy()
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)]
            kept = [name for name in batch.schema.names if name != "ids"]
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in kept), pa.array(sums, pa.int64())], [*kept, "ids_crc32"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema if f.name != "ids")
    return map_arrow(pieces, check, f"{schema}, ids_crc32 long")


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add sequence_id and offset to ``pieces`` (doc_id, piece, length and any other columns).

    Equal lengths lie together after a range shuffle. The driver gets one row per length and
    partition, which ranks all pieces of a length; it never sees the pieces.
    """
    order = F.monotonically_increasing_id()
    ordered = pieces.repartitionByRange("length", "doc_id", "piece").sortWithinPartitions("length")
    ordered = materialize(ordered.withColumn("place", order).withColumn("part", F.shiftright("place", 33)), "ordered-pieces")
    groups = ordered.groupBy("length", "part").agg(F.min("place"), F.count("*")).orderBy("length", "part").collect()
    table = np.array([tuple(g) for g in groups], np.int64).reshape(-1, 4)
    totals: dict[int, int] = {}
    ranks = np.zeros(len(table), np.int64)
    for k, (length, _, _, count) in enumerate(table.tolist()):
        ranks[k] = totals.get(length, 0)
        totals[length] = totals.get(length, 0) + count
    plan = plan_packing(totals, capacity)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    shared = pieces.sparkSession.sparkContext.broadcast((table, ranks, plan))
    kept = [name for name in pieces.columns]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, ranks, plan = shared.value
        wide = np.int64(1) << 40
        group_keys, plan_keys = table[:, 0] * wide + table[:, 1], plan[:, 0] * wide + plan[:, 1]
        for batch in batches:
            length, position = batch["length"].to_numpy(), batch["place"].to_numpy()
            group = np.searchsorted(group_keys, length * wide + batch["part"].to_numpy())
            rank = ranks[group] + position - table[group, 2]
            _, first, sequence, each, offset = plan[np.searchsorted(plan_keys, length * wide + rank, "right") - 1].T
            at = rank - first
            columns = [*(batch[name] for name in kept), pa.array(sequence + at // each), pa.array(offset + at % each * length)]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "sequence_id", "offset"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return map_arrow(ordered, place, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, capacity: int = 2048, end_id: int | None = 0, tokenizer: str | None = None) -> DataFrame:
    """Pack ``docs`` (doc_id, text): one row per piece with its ids and its place in a sequence.

    Documents are encoded once; the pieces are placed without their ids, which join the result at the end.
    """
    numbered = cut_documents(docs, capacity, end_id, tokenizer).withColumn("piece_no", F.monotonically_increasing_id())
    pieces = materialize(numbered, "pieces")
    placed = place_pieces(pieces.drop("ids"), capacity).select("piece_no", "sequence_id", "offset")
    return pieces.join(placed, "piece_no").drop("piece_no")


def pack_layout(docs: DataFrame, capacity: int = 2048, end_id: int | None = 0, tokenizer: str | None = None) -> DataFrame:
    """As :func:`pack_documents`, with a checksum of each piece's ids in place of the ids."""
    return place_pieces(materialize(with_checksum(cut_documents(docs, capacity, end_id, tokenizer)), "pieces"), capacity)
