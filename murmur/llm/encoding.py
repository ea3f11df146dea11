"""Encode text columns with the tokenizers library, once per distinct word.

When a vocabulary drops white space, a text's ids are those of its words, one after the
other. Each Python worker then keeps the ids of the words it has met, and a batch costs
one look-up per distinct word and one gather for all of its ids.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from murmur.llm.words import SLICE_BYTES, find_words, hash_words, ranges, text_slices

TOKENIZER_FILE = "word_bpe_49k.json"
MEMO_WORDS = 2_000_000


LETTERS = "".join(c for c in map(chr, range(65, 256)) if c.isalpha() and c not in "ªµº")
#: Latin letters, perhaps with ASCII marks after them (no apostrophe): two pieces that encode by themselves.
PLAIN_WORD = re.compile(f"([{LETTERS}]+)([!-&(-/:-@[-`{{-~]*)")


def letter_symbols(tokenizer) -> dict[int, str]:
    """The lower-case symbols that the vocabulary's merges have for each Latin letter, for ``str.translate``."""
    return {ord(c): tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(c))[0][0] for c in LETTERS}


def tokenizer_path(path: str | None = None) -> str:
    """The vocabulary file; by default the word-level one in the folder TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def with_room(values: np.ndarray, used: int, size: int) -> np.ndarray:
    """``values``, of which the first ``used`` count, in an array of at least ``size``. Arrays double, so that adding to them rarely copies."""
    if size <= len(values):
        return values
    out = np.empty(max(size, 2 * len(values)), values.dtype)
    out[:used] = values[:used]
    return out


class WordIds:
    """Ids of texts whose words are encoded independently; remembers up to ``MEMO_WORDS`` words.

    The words met are kept in a hash table of numpy arrays, keyed by their 64-bit hashes,
    so a whole batch is looked up at once. A worker keeps it as long as it lives, so it is compact: about 50 bytes a word.
    """

    #: Texts are encoded in slices of about so many bytes.
    slice_bytes = SLICE_BYTES

    def __init__(self) -> None:
        self.forget()

    def forget(self) -> None:
        self.keys = np.zeros(1 << 16, np.uint64)
        self.places = np.zeros(1 << 16, np.int32)
        self.count = 0
        #: The ids of word k are flat[edges[k] : edges[k + 1]].
        self.edges, self.flat = np.zeros(1 << 15, np.int64), np.zeros(1 << 17, np.uint32)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in one array, and the number of ids of each."""
        raise NotImplementedError

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each word among those remembered, or -1."""
        mask = np.uint64(len(self.keys) - 1)
        found = np.full(len(hashes), -1, np.int64)
        left, slots = np.arange(len(hashes)), hashes & mask
        while len(left):
            keys = self.keys[slots]
            hit = keys == hashes[left]
            found[left[hit]] = self.places[slots[hit]]
            on = ~hit & (keys != 0)
            left, slots = left[on], (slots[on] + np.uint64(1)) & mask
        return found

    def _insert(self, hashes: np.ndarray, places: np.ndarray) -> None:
        mask = np.uint64(len(self.keys) - 1)
        slots = hashes & mask
        while len(hashes):
            free = self.keys[slots] == 0
            self.keys[slots[free]] = hashes[free]
            won = free & (self.keys[slots] == hashes)
            self.places[slots[won]] = places[won]
            hashes, places, slots = hashes[~won], places[~won], (slots[~won] + np.uint64(1)) & mask

    def remember(self, hashes: np.ndarray, words: list[str]) -> None:
        """Encode new words, given by distinct hashes."""
        ids, lengths = self.encode_words(words)
        count, used = self.count + len(words), int(self.edges[self.count])
        self.edges = with_room(self.edges, self.count + 1, count + 1)
        self.edges[self.count + 1 : count + 1] = used + np.cumsum(lengths)
        self.flat = with_room(self.flat, used, used + len(ids))
        self.flat[used : used + len(ids)] = ids
        places = np.arange(self.count, count, dtype=np.int32)
        self.count = count
        if 5 * count > 3 * len(self.keys):
            filled = self.keys != 0
            keys, kept = self.keys[filled], self.places[filled]
            size = 1 << (2 * count).bit_length()
            self.keys, self.places = np.zeros(size, np.uint64), np.zeros(size, np.int32)
            self._insert(keys, kept)
        self._insert(hashes, places)

    def encode(self, column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Yield ``(first row, end row, ids, bounds)``; row ``r`` of these has ``ids[bounds[r]:bounds[r + 1]]``."""
        for first, end, data, offsets in text_slices(column, self.slice_bytes):
            yield first, end, *self._encode_slice(data, offsets)

    def _encode_slice(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts, ends, bounds = find_words(data, offsets)
        hashes = hash_words(data, starts, ends)
        if self.count > MEMO_WORDS:
            self.forget()
        places = self.find(hashes)
        if len(missing := np.flatnonzero(places < 0)):
            new, at = np.unique(hashes[missing], return_index=True)
            at = missing[at]
            self.remember(new, [data[a:b].tobytes().decode() for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)])
            places[missing] = self.find(hashes[missing])
        opens = self.edges[places]
        lengths = self.edges[places + 1] - opens
        return self.flat[ranges(opens, lengths)], np.concatenate(([0], np.cumsum(lengths)))[bounds]


class LibraryEncoder(WordIds):
    """The tokenizers library's own ids, without added special tokens.

    A vocabulary whose ids depend on white space encodes whole texts instead; two short
    probes tell which kind it is.
    """

    #: The library encodes word by word, so larger slices save no time and only take memory.
    slice_bytes = 1 << 20

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        one = self.encode_text
        self.by_word = one(" \nAb,  cd.\t") == one("Ab,") + one("cd.") == one("ab") + one(",") + one("cd") + one(".")
        self.symbols = letter_symbols(self.tokenizer) if self.by_word else {}
        super().__init__()

    def encode_text(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        tokenize, plain, found = self.tokenizer.model.tokenize, PLAIN_WORD.fullmatch, []
        stems: dict[str, list[int]] = {}
        marks: dict[str, list[int]] = {"": []}
        for word in words:
            if match := plain(word):
                stem = match[1].translate(self.symbols)
                if (ids := stems.get(stem)) is None:
                    ids = stems[stem] = [token.id for token in tokenize(stem)]
                if (after := marks.get(match[2])) is None:
                    after = marks[match[2]] = self.encode_text(match[2])
                found.append(ids + after if after else ids)
            else:
                found.append(self.encode_text(word))
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((i for ids in found for i in ids), np.uint32, int(lengths.sum())), lengths

    def _encode_slice(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if self.by_word:
            return super()._encode_slice(data, offsets)
        found = [self.encode_text(data[a:b].tobytes().decode()) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        bounds = np.concatenate(([0], np.cumsum([len(ids) for ids in found]))).astype(np.int64)
        return np.fromiter((i for ids in found for i in ids), np.uint32, int(bounds[-1])), bounds


_encoders: dict[tuple[type, str], WordIds] = {}


def worker_encoder(kind: type[WordIds], path: str) -> WordIds:
    """One encoder per Python worker, shared by the tasks that it runs."""
    if (kind, path) not in _encoders:
        _encoders[kind, path] = kind(path)
    return _encoders[kind, path]
