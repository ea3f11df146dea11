"""Spelling variants against the comparison of all words, on made-up words."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from murmur.llm import spelling
from murmur.llm.spelling import runs_of_letters, spelling_variants


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if a == b or len(b) - len(a) > 1:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[k + (len(a) == len(b)) :] == b[k + 1 :]


@pytest.mark.parametrize("chunk_words", [200, 12])
def test_variants_equal_brute_force(spark, monkeypatch, chunk_words):
    monkeypatch.setattr(spelling, "CHUNK_WORDS", chunk_words)
    draw, counts = random.Random(3), {}
    for _ in range(60):
        word = draw.choice(["", "common", "comm"]) + "".join(draw.choice("abcé") for _ in range(draw.randrange(3, 9)))
        counts[word] = draw.choice([3, 5, 6, 40, 300])
        for _ in range(6):
            at = draw.randrange(len(word) + 1)
            word = word[:at] + draw.choice(["", "a", "ü"]) + word[at + draw.randrange(2) :]
            counts.setdefault(word, draw.choice([4, 5, 8, 50]))
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,), ("",)]
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w in words:
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 5 * words[w] else None

    def root(w):
        while form[w]:
            w = form[w]
        return w

    wanted = [(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()]
    got = spelling_variants(spark.createDataFrame(rows, "word string")).collect()
    assert sorted(map(tuple, got), key=str) == sorted(wanted, key=str)
    assert any(form[w] and form[form[w]] for w in words)


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0


def test_runs_keep_accents(spark):
    texts = spark.createDataFrame([("Éa-Bc d1E\nçÀ",), (None,)], "text string")
    assert [r[0] for r in texts.select(runs_of_letters(F.col("text"))).collect()] == [["Éa", "bc", "d", "e", "çÀ"], None]
