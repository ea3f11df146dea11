"""The whole pipeline on made-up documents: each stage takes effect, and odd rows and empty tables pass through."""

from __future__ import annotations

import random
import tempfile

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from murmur.llm.encoding import tokenizer_path

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"
# Names that the stages use themselves, as columns that happen to be in the input.
CLASHES = ["n_words", "n_removed", "kept", "piece", "start", "passage_row_key", "component_id", "row_key", "places", "passage_starts", "dropped_id", "repeated_id", "row", "number", "ids"]


def words(seed, count):
    draw = random.Random(seed)
    return ["".join(draw.choice("abcdefghijklmnoprstuvw") for _ in range(draw.randint(3, 8))) for _ in range(count)]


def documents():
    shared = words(100, 60)
    texts = {n: words(n, 90) for n in range(1, 7)}
    texts[7] = [*texts[1][:-1], "changed"]
    texts[8], texts[9] = words(8, 80) + shared, shared + words(9, 80)
    texts[10] = [*words(10, 70), 'password="Zq81xTrw0PlmVb7"', *words(11, 20)]  # not a real password
    texts[11] = words(12, 60_000)
    texts[12] = ["again"] * 90
    texts[13] = words(13, 10)
    return {n: " ".join(text) for n, text in texts.items()}


def store(spark, rows, labels, clashes=()):
    folder = tempfile.mkdtemp(prefix="corpus-")
    docs = spark.createDataFrame(rows, DOCUMENTS).withColumns({name: F.lit("own") for name in clashes})
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{folder}/labels.parquet")
    return folder


def packed_ids(rows):
    """Token ids by document, its pieces joined in order, without the end id."""
    found = {}
    for row in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        found.setdefault(row.doc_id, []).extend(row.ids)
    assert all(ids[-1] == 0 for ids in found.values())
    return {n: ids[:-1] for n, ids in found.items()}


@pytest.mark.parametrize("clashes", [(), CLASHES])
def test_each_stage_takes_effect(spark, clashes):
    texts = documents()
    rows = [(n, text, "en", "web", len(text)) for n, text in texts.items()]
    rows += [(2, texts[2], None, None, None), (20, None, None, None, None), (21, "", "en", "web", 0), (None, None, None, None, None)]
    labels = [(1, 1, 0), (2, None, None), (None, 0, 0), (99, 0, 1)]
    found = packed_ids(corpus_pipeline.run(spark, store(spark, rows, labels, clashes)).collect())
    kept = {n: texts[n] for n in (1, 2, 3, 4, 5, 6, 8, 9, 10, 11)}
    kept[9] = " ".join(texts[9].split()[60:])
    kept[10] = texts[10].replace('password="Zq81xTrw0PlmVb7', "[secret]")
    tokenizer = Tokenizer.from_file(tokenizer_path())
    assert set(found) == set(kept)
    assert [n for n in kept if found[n] != tokenizer.encode(kept[n], add_special_tokens=False).ids] == []


def test_empty_tables(spark):
    assert corpus_pipeline.run(spark, store(spark, [], [])).count() == 0
