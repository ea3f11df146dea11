"""Near duplicates and repeated passages against brute force, on made-up texts."""

from __future__ import annotations

import random
import re

import pytest

from murmur.llm.components import connected_components
from murmur.llm.near_duplicates import drop_near_duplicates, near_duplicates
from murmur.llm.repeats import cut_repeats

SPACE = re.compile(r"[\x20\x09-\x0D]+")


def words(text: str | None) -> list[str]:
    return [w for w in SPACE.split(text or "") if w]


@pytest.fixture(scope="module")
def rows():
    draw, made = random.Random(1), []
    for i in range(240):
        base = [draw.choice("abcdefgh") + draw.choice("xyz") for _ in range(draw.choice([0, 2, 3, 4, 12, 13, 14, 40, 60]))]
        if i % 3 and made:
            source = words(draw.choice(made)[1])
            at = draw.randrange(len(source) + 1)
            base = base[:5] + source[at : at + draw.randrange(40)] + base[5:]
        if i % 5 == 0 and made:
            base = words(draw.choice(made)[1])
        if i % 10 == 0 and base:
            base[draw.randrange(len(base))] = f"Q{i}"
        made.append((None if i % 50 == 7 else i, None if i % 60 == 9 else draw.choice([" ", "  ", "\n"]).join(base), "kept column"))
    return [*made, made[3], made[3]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string")


def test_repeated_windows_go(docs, rows):
    first: dict[tuple, int] = {}
    for doc_id, text, _ in rows:
        w = words(text)
        for k in range(len(w) - 12):
            if doc_id is not None:
                first[tuple(w[k : k + 13])] = min(first.get(tuple(w[k : k + 13]), doc_id), doc_id)
    wanted = []
    for doc_id, text, _ in rows:
        w, gone = words(text), set()
        for k in range(len(w) - 12):
            if doc_id is not None and first[tuple(w[k : k + 13])] < doc_id:
                gone.update(range(k, k + 13))
        wanted.append((doc_id, len(w), len(gone), [x for k, x in enumerate(w) if k not in gone]))
    got = [(r.doc_id, r.n_words, r.n_removed, words(r.text)) for r in cut_repeats(docs).collect()]
    assert sorted(got, key=str) == sorted(wanted, key=str)
    assert cut_repeats(docs, counts=False).schema == docs.schema
    assert cut_repeats(docs.limit(0)).count() == 0


@pytest.mark.parametrize("size", [4, 5])
def test_components_equal_brute_force(docs, rows, size):
    def shingles(text):
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in words(text)]
        return {tuple(w[k : k + size]) for k in range(len(w) - size + 1)} if len(w) >= size else {tuple(w)} - {()}

    sets = [(doc_id, shingles(text)) for doc_id, text, _ in rows]
    root = {doc_id: doc_id for doc_id, _ in sets if doc_id is not None}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in sets:
        for j, b in sets:
            if i is not None and j is not None and i < j and a and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    wanted = [(i, len(s), None if i is None else find(i), i is None or find(i) == i) for i, s in sets]
    assert sorted(map(tuple, near_duplicates(docs, size).collect()), key=str) == sorted(wanted, key=str)
    kept = drop_near_duplicates(docs, size)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(i for i in ids if i is not None) == sorted({i for i in root if find(i) == i})
    assert ids.count(None) == sum(i is None for i, _ in sets)


def test_documents_with_scattered_changes_stay(spark):
    first = [f"w{k}" for k in range(400)]
    second = [f"other{k}" if k % 40 == 20 else word for k, word in enumerate(first)]
    docs = spark.createDataFrame([(1, " ".join(first)), (2, " ".join(second))], "doc_id long, text string")
    assert drop_near_duplicates(docs).count() == 2  # 346 of 446 runs of five words are shared
    assert drop_near_duplicates(docs, size=4).count() == 1  # 357 of 437 runs of four words


def test_chain_is_one_component(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 90), (90, 90)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{k: 0 for k in range(41)}, 90: 90, 100: 90}
