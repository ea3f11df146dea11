"""Token files: documents' ids packed into the fewest bits that the vocabulary needs.

A file holds the ids of consecutive documents as one stream, cut into blocks of
``BLOCK_IDS`` ids. Every id takes ``bits`` bits, most significant first, and each block
starts on a byte of its own::

    blocks | doc_ids int64[n] | lengths int64[n] | block offsets int64[blocks] | tail int64[6]

The tail is (magic number, bits, ids a block, ids, documents, blocks); all numbers are
little-endian. Any block can be read and unpacked by itself, so a reader gets any range of ids
without touching the rest of the file.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murmur.llm.encoding import LibraryEncoder, tokenizer_path, worker_encoder
from murmur.llm.storage import map_arrow, materialize
from murmur.session import fresh_dir

MAGIC = 0x4B4F5452554D
BLOCK_IDS = 1 << 16
READ_IDS = 1 << 20
NO_DOC = -(1 << 63)


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Pack unsigned ids below ``2**bits``; the last byte is filled with zero bits."""
    if bits % 8 == 0:
        return np.ascontiguousarray(ids.astype(">u4").view(np.uint8).reshape(-1, 4)[:, 4 - bits // 8 :]).tobytes()
    shifts = np.arange(bits - 1, -1, -1, dtype=np.uint32)
    return np.packbits(((ids.astype(np.uint32)[:, None] >> shifts) & np.uint32(1)).astype(np.uint8)).tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of a packed block."""
    raw = np.frombuffer(data, np.uint8)
    if bits % 8 == 0:
        out = np.zeros((count, 4), np.uint8)
        out[:, 4 - bits // 8 :] = raw[: count * bits // 8].reshape(count, -1)
        return out.view(">u4").ravel().astype(np.uint32)
    each = np.unpackbits(raw, count=count * bits).reshape(count, bits)
    return each.astype(np.uint32) @ (np.uint32(1) << np.arange(bits - 1, -1, -1, dtype=np.uint32))


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


class TokenFileWriter:
    """Writes one token file; it gets its name only once it is whole."""

    def __init__(self, path: str, bits: int) -> None:
        self.fs, self.path = open_folder(path)
        self.draft = f"{self.path}.{uuid.uuid4().hex}.part"
        self.fs.create_dir(self.path.rpartition("/")[0], recursive=True)
        self.out = self.fs.open_output_stream(self.draft)
        self.bits, self.rest = bits, np.zeros(0, np.uint32)
        self.docs, self.lengths, self.offsets, self.at, self.ids = [], [], [], 0, 0

    def _block(self, ids: np.ndarray) -> None:
        self.offsets.append(self.at)
        data = pack(ids, self.bits)
        self.out.write(data)
        self.at += len(data)

    def add(self, doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> None:
        """Append documents, whose ids stand one after the other in ``ids``."""
        self.docs.append(doc_ids)
        self.lengths.append(lengths)
        self.ids += len(ids)
        ids = np.concatenate((self.rest, ids))
        whole = len(ids) - len(ids) % BLOCK_IDS
        for first in range(0, whole, BLOCK_IDS):
            self._block(ids[first : first + BLOCK_IDS])
        self.rest = ids[whole:].copy()

    def close(self) -> int:
        """Finish the file and return its number of ids."""
        if len(self.rest):
            self._block(self.rest)
        docs = np.concatenate((np.zeros(0, np.int64), *self.docs)).astype("<i8")
        lengths = np.concatenate((np.zeros(0, np.int64), *self.lengths)).astype("<i8")
        tail = np.array([MAGIC, self.bits, BLOCK_IDS, self.ids, len(docs), len(self.offsets)], "<i8")
        for part in (docs, lengths, np.array(self.offsets, "<i8"), tail):
            self.out.write(part.tobytes())
        self.out.close()
        self.fs.move(self.draft, self.path)
        return self.ids


class TokenFile:
    """Random access to a token file."""

    def __init__(self, path: str) -> None:
        system, name = open_folder(path)
        self.file = system.open_input_file(name)
        size = self.file.size()
        magic, self.bits, self.block, self.n_ids, docs, blocks = np.frombuffer(self.file.read_at(48, size - 48), "<i8").tolist()
        if magic != MAGIC:
            raise ValueError(f"not a token file: {path}")
        index = np.frombuffer(self.file.read_at(8 * (2 * docs + blocks), size - 48 - 8 * (2 * docs + blocks)), "<i8")
        self.doc_ids, self.lengths, self.offsets = index[:docs], index[docs : 2 * docs], index[2 * docs :]

    def read(self, start: int, end: int) -> np.ndarray:
        """The ids from ``start`` up to ``end``; only the blocks that hold them are read."""
        if end <= start:
            return np.zeros(0, np.uint32)
        first, last = start // self.block, (end - 1) // self.block
        counts = [min(self.block, self.n_ids - k * self.block) for k in range(first, last + 1)]
        parts = [unpack(self.file.read_at((n * self.bits + 7) // 8, int(self.offsets[first + k])), self.bits, n) for k, n in enumerate(counts)]
        return np.concatenate(parts)[start - first * self.block : end - first * self.block]

    def documents(self) -> Iterator[tuple[int, np.ndarray]]:
        """Every document's id and its token ids, in the file's order."""
        ends = np.cumsum(self.lengths)
        first = 0
        while first < len(ends):
            start = int(ends[first] - self.lengths[first])
            last = max(first + 1, int(np.searchsorted(ends, start + READ_IDS, "right")))
            ids = self.read(start, int(ends[last - 1]))
            for k in range(first, last):
                end = int(ends[k]) - start
                yield int(self.doc_ids[k]), ids[end - int(self.lengths[k]) : end]
            first = last


def write_token_files(docs: DataFrame, folder: str, end_id: int | None = None, tokenizer: str | None = None) -> DataFrame:
    """Encode ``docs`` (doc_id, text) and write token files in ascending order of doc_id.

    Every document ends with ``end_id``, if given; a null text is empty, a null doc_id comes
    first. Each task writes one file for its range of doc_ids. A repeated task writes the same file again.
    Returns one row per file: file_no, path, n_docs, n_ids and start, the ids in all files before it.
    """
    path = tokenizer_path(tokenizer)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, n = worker_encoder(LibraryEncoder, path), None, 0
        number = TaskContext.get().partitionId()
        name = f"{folder}/tokens-{number:06d}.bin"
        top = encoder.tokenizer.get_vocab_size(with_added_tokens=True) - 1
        bits = max(1, top.bit_length(), (end_id or 0).bit_length())
        for batch in batches:
            keys = batch["doc_id"].fill_null(NO_DOC).to_numpy(zero_copy_only=False)
            for first, end, ids, bounds in encoder.encode(batch["text"]):
                writer = writer or TokenFileWriter(name, bits)
                if end_id is not None:
                    ids = np.insert(ids, bounds[1:], end_id)
                    bounds = bounds + np.arange(len(bounds))
                writer.add(keys[first:end], np.diff(bounds), ids)
                n += end - first
        if writer:
            yield pa.RecordBatch.from_pydict({"file_no": [number], "path": [name], "n_docs": [n], "n_ids": [writer.close()]})

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = materialize(map_arrow(ordered, write, "file_no long, path string, n_docs long, n_ids long"), "token-files")
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """Read token files back: doc_id, start (ids of all documents before it), n_tokens, ids_crc32.

    The checksum is taken over the ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                token_file = TokenFile(row["path"])
                sums = [zlib.crc32(ids.astype("<u4").tobytes()) for _, ids in token_file.documents()]
                lengths = token_file.lengths
                keys = pa.array(token_file.doc_ids, mask=token_file.doc_ids == NO_DOC)
                columns = [keys, row["start"] + np.cumsum(lengths) - lengths, lengths, np.array(sums, np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = files.select("path", "start").repartition(files.sparkSession.sparkContext.defaultParallelism * 4, "path")
    return map_arrow(spread, read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenize_to_files(docs: DataFrame, end_id: int = 2, tokenizer: str | None = None) -> DataFrame:
    """Write ``docs`` as token files in a new shared folder and return what the files hold."""
    return read_token_files(write_token_files(docs, fresh_dir(docs.sparkSession, "tokens"), end_id, tokenizer))
