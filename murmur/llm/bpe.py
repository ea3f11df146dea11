"""Byte-pair encoding and decoding by batched numpy merge rounds.

The symbols of many words stand in one flat array. Every round looks up all neighbouring pairs by
binary search among the sorted pair keys of the merge table, takes each word's pair of lowest rank
and joins it everywhere in the word. Words without a known pair are done and leave the array. Very long words, such as gene sequences, take
their rounds alone: each looks only at the pairs beside the last joins.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.llm.encoding import PLAIN_WORD, WordIds, letter_symbols, tokenizer_path, worker_encoder
from murmur.llm.storage import map_arrow
from murmur.llm.words import ranges

NO_RANK = np.int64(1) << 40
#: Words of more symbols take their rounds alone.
LONG_WORD = 1000


class MergeTable:
    """Merges of a BPE vocabulary as sorted pair keys with their ranks and results."""

    def __init__(self, vocab: dict[str, int], merges: list, suffix: str) -> None:
        self.width = np.int64(max(vocab.values()) + 1)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        left, right = (np.array([vocab[p[k]] for p in pairs], np.int64) for k in (0, 1))
        result = np.array([vocab[a + b] for a, b in pairs], np.int64)
        ranks = np.arange(len(pairs))
        # A result that an earlier merge uses must be offered to that merge before the pair is joined again.
        first_use = np.full(self.width, NO_RANK)
        np.minimum.at(first_use, np.concatenate((left, right)), np.concatenate((ranks, ranks)))
        self.one_by_one = first_use[result] < ranks
        keys = left * self.width + right
        self.order = np.argsort(keys)
        self.keys, self.result, self.pairs = keys[self.order], result, keys
        codes = {ord(s[0]) for s in vocab if len(s) == 1}
        self.inner, self.last = (np.full(max(codes) + 2, -1, np.int64) for _ in range(2))
        for code in codes:
            self.inner[code] = vocab[chr(code)]
            self.last[code] = vocab.get(chr(code) + suffix, -1)

    def encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in one array, and the number of ids of each. Pieces aren't empty."""
        codes = np.frombuffer("".join(pieces).encode("utf-32-le"), np.uint32).astype(np.int64)
        codes = np.minimum(codes, len(self.inner) - 1)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        symbols, owners = self.inner[codes], np.repeat(np.arange(len(pieces)), sizes)
        ends = np.cumsum(sizes) - 1
        symbols[ends] = self.last[codes[ends]]
        known = symbols >= 0  # the library leaves out what has no symbol
        symbols, owners = symbols[known], owners[known]
        done = []
        is_long = (np.bincount(owners, minlength=len(pieces)) > LONG_WORD)[owners]
        for owner in np.unique(owners[is_long]):
            found = self.encode_long(symbols[owners == owner])
            done.append((np.full(len(found), owner), found))
        symbols, owners = symbols[~is_long], owners[~is_long]
        while len(symbols):
            pairs = symbols[:-1] * self.width + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
            ranks = np.full(len(symbols), NO_RANK)
            ranks[:-1] = np.where((self.keys[at] == pairs) & (owners[:-1] == owners[1:]), self.order[at], NO_RANK)
            opens = np.flatnonzero(np.append(True, owners[1:] != owners[:-1]))
            lengths = np.diff(np.append(opens, len(symbols)))
            least = np.minimum.reduceat(ranks, opens)
            over = np.repeat(least == NO_RANK, lengths)
            done.append((owners[over], symbols[over]))
            joins = np.flatnonzero((ranks == np.repeat(least, lengths)) & ~over)
            if len(joins):
                # Of pairs that overlap, as in "aaa", every second one is joined, from the left.
                begins = np.append(True, np.diff(joins) > 1)
                joins = joins[(joins - joins[begins][np.cumsum(begins) - 1]) % 2 == 0]
                first = np.append(True, owners[joins[1:]] != owners[joins[:-1]])
                joins = joins[first | ~self.one_by_one[ranks[joins]]]
                symbols[joins] = self.result[ranks[joins]]
                over[joins + 1] = True
            symbols, owners = symbols[~over], owners[~over]
        owners, symbols = (np.concatenate(c) if done else np.zeros(0, np.int64) for c in (list(zip(*done, strict=True)) or ((), ())))
        order = np.argsort(owners, kind="stable")
        return symbols[order].astype(np.uint32), np.bincount(owners, minlength=len(pieces))

    def encode_long(self, symbols: np.ndarray) -> np.ndarray:
        """The ids of one long word."""
        word = LongWord(self, symbols)
        while word.ranks:
            word.join_lowest()
        return word.symbols[word.symbols >= 0]


class LongWord:
    """The symbols of one word with their neighbours, and the places of each known pair by rank."""

    def __init__(self, table: MergeTable, symbols: np.ndarray) -> None:
        self.table, self.symbols = table, symbols.copy()
        self.after, self.before = np.arange(1, len(symbols) + 1), np.arange(-1, len(symbols) - 1)
        self.ranks: list[int] = []
        self.places: dict[int, list[np.ndarray]] = {}
        self.offer(np.arange(len(symbols)))

    def pairs(self, places: np.ndarray) -> np.ndarray:
        """The key of the pair that starts at each place; -1 without a next symbol or if the place was joined to the one before."""
        after = self.after[places]
        known = (after < len(self.symbols)) & (self.symbols[places] >= 0)
        return np.where(known, self.symbols[places] * self.table.width + self.symbols[np.minimum(after, len(self.symbols) - 1)], -1)

    def offer(self, places: np.ndarray) -> None:
        """File the places whose pairs the vocabulary knows."""
        pairs = self.pairs(places)
        at = np.minimum(np.searchsorted(self.table.keys, pairs), len(self.table.keys) - 1)
        known = self.table.keys[at] == pairs
        places, ranks = places[known], self.table.order[at[known]]
        order = np.argsort(ranks, kind="stable")
        places, ranks = places[order], ranks[order]
        opens = np.flatnonzero(np.append(True, ranks[1:] != ranks[:-1])) if len(ranks) else ranks
        for rank, part in zip(ranks[opens].tolist(), np.split(places, opens[1:]), strict=False):
            if rank not in self.places:
                heapq.heappush(self.ranks, rank)
            self.places.setdefault(rank, []).append(part)

    def join_lowest(self) -> None:
        rank = heapq.heappop(self.ranks)
        places = np.unique(np.concatenate(self.places.pop(rank)))
        places = places[self.pairs(places) == self.table.pairs[rank]]
        if not len(places):
            return
        begins = np.append(True, self.after[places[:-1]] != places[1:])
        number = np.arange(len(places))
        places = places[(number - number[begins][np.cumsum(begins) - 1]) % 2 == 0]  # of overlapping pairs every second one
        rest = places[1:] if self.table.one_by_one[rank] else places[:0]
        places = places[: len(places) - len(rest)]
        gone = self.after[places]
        self.symbols[places], self.symbols[gone] = self.table.result[rank], -1
        self.after[places] = self.after[gone]
        inner = self.after[places] < len(self.symbols)
        self.before[self.after[places][inner]] = places[inner]
        earlier = self.before[places]
        self.offer(np.unique(np.concatenate((places, earlier[earlier >= 0], rest))))


class MergeEncoder(WordIds):
    """Encodes and decodes with a vocabulary file; the library only normalizes and splits unusual words."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        if spec["decoder"] or spec["post_processor"] or not model["end_of_word_suffix"]:
            raise ValueError(f"not a vocabulary of words with an end mark: {path}")
        self.table = MergeTable(model["vocab"], model["merges"], model["end_of_word_suffix"])
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.added_pattern = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        self.library = Tokenizer.from_file(path)
        self.symbols = letter_symbols(self.library)
        names = {i: t for t, i in (model["vocab"] | self.added).items()}
        self.names = pa.array([names.get(i) for i in range(max(names) + 1)], pa.large_string())
        super().__init__()

    def split(self, word: str) -> list[str]:
        """The pieces of a word that merges never cross, in the vocabulary's own symbols."""
        return [piece for piece, _ in self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(word)) if piece]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        pieces: dict[str, int] = {}
        used, counts = [], np.zeros(len(words), np.int64)
        for k, word in enumerate(words):
            if match := PLAIN_WORD.fullmatch(word):
                found = [match[1].translate(self.symbols), match[2]] if match[2] else [match[1].translate(self.symbols)]
            elif self.added_pattern and "<" in word:
                found = []
                for part in self.added_pattern.split(word):
                    found += [part] if part in self.added else self.split(part)
            else:
                found = self.split(word)
            counts[k] = len(found)
            used += [pieces.setdefault(piece, len(pieces)) for piece in found]
        whole = [self.added.get(piece) for piece in pieces]
        ids, lengths = self.table.encode(list(pieces))
        starts = np.cumsum(lengths) - lengths
        for place in [k for k, i in enumerate(whole) if i is not None]:
            starts[place], lengths[place] = len(ids), 1
            ids = np.append(ids, np.uint32(whole[place]))
        used = np.array(used, np.int64)
        totals = np.concatenate(([0], np.cumsum(lengths[used])))[np.concatenate(([0], np.cumsum(counts)))]
        return ids[ranges(starts[used], lengths[used])], np.diff(totals)

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Each row's text: the names of its tokens, special ones too, with a space between them."""
        names = self.names.take(pa.array(ids.astype(np.int64)))
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), names), pa.scalar(" ", pa.large_string()))


def encode_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """doc_id and ids (array) of every row of ``docs`` (doc_id, text); a null text has no ids."""
    path = tokenizer_path(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(MergeEncoder, path)
        for batch in batches:
            for first, end, ids, bounds in encoder.encode(batch["text"]):
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, end - first), lists], ["doc_id", "ids"])

    return map_arrow(docs.select(F.col("doc_id").cast("long"), "text"), encode, "doc_id long, ids array<int>")


def round_trip_digests(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode every row of ``docs`` (doc_id, text) and return digests of both results.

    ids_sha256 covers the ids as little-endian unsigned 32-bit integers, decoded_sha256 the decoded text in UTF-8.
    """
    path = tokenizer_path(tokenizer)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(MergeEncoder, path)
        for batch in batches:
            for first, end, ids, bounds in encoder.encode(batch["text"]):
                raw = ids.astype("<u4")
                _, offsets, data = (texts := encoder.decode(ids, bounds)).buffers()
                edges, data = np.frombuffer(offsets, np.int64)[: len(texts) + 1].tolist(), memoryview(data or b"")
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(first, end - first),
                        pa.array(np.diff(bounds)),
                        pa.array([hashlib.sha256(raw[a:b]).hexdigest() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]),
                        pa.array([hashlib.sha256(data[a:b]).hexdigest() for a, b in zip(edges[:-1], edges[1:], strict=True)]),
                    ],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return map_arrow(docs.select(F.col("doc_id").cast("long"), "text"), digest, schema)
