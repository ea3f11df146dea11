"""Encoders against the tokenizers library, token files, token counts and packing. All texts are made up."""

from __future__ import annotations

import hashlib
import random
import time
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from murmur.llm.bpe import MergeEncoder, MergeTable, encode_documents, round_trip_digests
from murmur.llm.encoding import LibraryEncoder, tokenizer_path
from murmur.llm.length_histogram import token_counts
from murmur.llm.packing import pack_documents, pack_layout, plan_packing
from murmur.llm.token_files import TokenFile, pack, read_token_files, tokenize_to_files, unpack, write_token_files

TEXTS = [None, "", "  a b ", "don't DON'T <|endoftext|>x y<|startoftext|>", "\x85a b\xa0c É é ΑΣ Σ", "İstanbul ß ﬁ", "\n\n", "x" * 5000]
TEXTS += ["12a3 ,.!? ..", "a\x1cb \x0bc\x0c", "I'll we're s't", "́abc", "日本語 😀", "a,b. A.", "\x00 a\x00b", "aaaaaaa hahahaha mississippi", "the same", "the same"]
DOCS = "doc_id long, text string, start string"


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path())


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "own column") for i, t in enumerate(TEXTS)] + [(None, "no id", "x"), (3, "again", "x"), (99, "word " * 5000, "x")]
    return spark.createDataFrame(rows, DOCS)


@pytest.mark.parametrize("kind", [LibraryEncoder, MergeEncoder])
def test_ids_equal_the_library(library, kind):
    draw = random.Random(3)
    made = ["".join(draw.choice("ab'st<|>.é ße\n1") for _ in range(60)) for _ in range(300)]
    column, encoder = pa.array([*TEXTS, *made]), kind(tokenizer_path())
    for first, end, ids, bounds in encoder.encode(column):
        for row in range(first, end):
            wanted = library.encode(column[row].as_py() or "", add_special_tokens=False).ids
            assert ids[bounds[row - first] : bounds[row - first + 1]].tolist() == wanted
            if kind is MergeEncoder:
                assert encoder.decode(ids, bounds)[row - first].as_py() == library.decode(wanted, skip_special_tokens=False)


def test_long_words_equal_the_library_and_take_linear_time(library):
    draw, encoder = random.Random(8), MergeEncoder(tokenizer_path())
    words = ["".join(draw.choice(letters) for _ in range(n)) for letters in ("acgt", "a", "ab", "etaoinshrdlu", "hahaé") for n in (1001, 5000)]
    start = time.process_time()
    words.append("".join(draw.choice("acgtn") for _ in range(400_000)))
    for word, (_, _, ids, _) in zip(words, (next(encoder.encode(pa.array([w]))) for w in words), strict=True):
        assert ids.tolist() == library.encode(word, add_special_tokens=False).ids
    assert time.process_time() - start < 120


def test_remembered_words_take_little_memory(library):
    draw, encoder = random.Random(5), LibraryEncoder(tokenizer_path())
    words = ["".join(draw.choices("abcdefghiklmnoprstuvwy", k=9)) for _ in range(100_000)]
    tracemalloc.start()
    try:
        for k in range(0, len(words), 10_000):
            text = " ".join(words[k : k + 10_000])
            ids = next(encoder.encode(pa.array([text])))[2]
            assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
        del text, ids
        kept = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert kept < 120 * len(words)


def test_regular_long_words_keep_their_own_ids(spark, library):
    """Two words that sums of powers can't tell apart, whatever the base."""
    pattern = "a"
    while len(pattern) < 4096:
        pattern += pattern.translate(str.maketrans("ab", "ba"))
    texts = [pattern, pattern.translate(str.maketrans("ab", "ba")), f"{pattern} x"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ids = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert ids[0] != ids[1]
    for end, job in ((2, tokenize_to_files), (0, lambda d: pack_layout(d, capacity=1 << 14, end_id=0))):
        wanted = [zlib.crc32(np.array([*i, end], "<u4").tobytes()) for i in ids]
        assert [r.ids_crc32 for r in job(docs).orderBy("doc_id").collect()] == wanted
    digests = [(len(i), sha(np.array(i, "<u4").tobytes()), sha(library.decode(i, skip_special_tokens=False).encode())) for i in ids]
    assert [tuple(r)[1:] for r in round_trip_digests(docs).orderBy("doc_id").collect()] == digests


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_merge_that_an_earlier_merge_needs_is_joined_alone():
    vocab = {s: i for i, s in enumerate(["a", "b", "c", "c.", "b.", "a.", "ab", "bc", "abc", "abcab"])}
    table = MergeTable(vocab, [["b", "c"], ["a", "bc"], ["abc", "ab"], ["a", "b"], ["ab", "c"]], ".")
    assert table.one_by_one.tolist() == [False, False, False, True, True]


@pytest.mark.parametrize("bits", [1, 7, 8, 11, 16, 17, 24])
def test_packed_ids_come_back(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001).astype(np.uint32)
    data = pack(ids, bits)
    assert len(data) == (1001 * bits + 7) // 8
    assert (unpack(data, bits, 1001) == ids).all()


def test_token_files_hold_all_documents_in_order(docs, library, tmp_path):
    rows = sorted(((r.doc_id, r.text) for r in docs.where("doc_id is not null and text is distinct from 'again'").collect()))
    got = {r.doc_id: tuple(r) for r in tokenize_to_files(docs.where("doc_id is not null and text is distinct from 'again'")).collect()}
    start = 0
    for doc_id, text in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert got[doc_id] == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    files = write_token_files(docs, str(tmp_path / "t"), 2)
    assert read_token_files(files).count() == docs.count()
    one = TokenFile(files.first()["path"])
    whole = one.read(0, one.n_ids)
    assert (one.read(3, 17) == whole[3:17]).all()
    assert tokenize_to_files(docs.limit(0)).count() == 0


def test_token_counts_answer_every_limit(docs, library):
    lengths = [len(library.encode(r.text or "", add_special_tokens=False).ids) for r in docs.collect()]
    for row in token_counts(docs).collect():
        assert row.n_docs == lengths.count(row.n_tokens)
        assert row.docs_longer == sum(n > row.n_tokens for n in lengths)
        assert row.tokens_kept == sum(min(n, row.n_tokens) for n in lengths)


def test_packing_is_gapless_and_tight(docs):
    rows = pack_layout(docs, capacity=64).collect()
    sums = [zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in pack_documents(docs, capacity=64).collect()]
    assert sorted(sums) == sorted(r.ids_crc32 for r in rows)
    places: dict[int, list] = {}
    for row in rows:
        places.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for pieces in places.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 64
    assert len(places) <= -(-sum(r.length for r in rows) // 64) + 1
    assert pack_documents(docs.limit(0)).count() == 0


def test_plan_equals_best_fit_decreasing_piece_by_piece():
    draw = random.Random(5)
    for _ in range(50):
        counts = {draw.randint(1, 40): draw.randint(1, 9) for _ in range(12)}
        rooms: list[int] = []
        for length in sorted((n for n, k in counts.items() for _ in range(k)), reverse=True):
            fits = [r for r in rooms if r >= length]
            if fits:
                rooms.remove(min(fits))
            rooms.append((min(fits) if fits else 40) - length)
        plan = plan_packing(counts, 40)
        ends = [0]
        for length, first, sequence, each, _ in plan.tolist():
            later = [p[1] for p in plan.tolist() if p[0] == length and p[1] > first]
            ends.append(sequence + (min(later, default=counts[length]) - first) // each)
        assert max(ends) == len(rooms)


def test_round_trip_covers_all_rows(docs):
    assert round_trip_digests(docs).count() == encode_documents(docs).count() == docs.count()
    assert encode_documents(docs).where(F.size("ids") == 0).count() == sum(not (t or "").strip() for t in TEXTS)
