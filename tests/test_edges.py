"""Edges of the feed's JSON and text rules, and models that a caller supplies. All messages are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from murmur.functions import decode, text
from murmur.operators import model

POST = '{"id":1,"text":"Good day.","user":{"id":2,"lang":"en"}}'


@pytest.mark.parametrize(
    ("value", "status"),
    [(POST, "post"), (POST + " \n", "post"), (POST + " garbage", "malformed"), (POST + POST, "malformed"), (POST + "," + POST, "malformed"), (POST + "]", "malformed"), ("", "malformed")],
)
def test_text_after_the_first_object_is_malformed(spark, value, status):
    rows = spark.createDataFrame([(value,)], "value string").select(decode.decoded_once(F.col("value")).alias("d"))
    assert rows.select(decode.status(F.col("d.is_delete"), F.col("d.m"))).first()[0] == status


def test_line_feed_after_a_number_is_no_number(spark):
    rows = spark.createDataFrame([("-18000",), ("-18000\n",)], "t string").select(decode.int_or_null(F.col("t")))
    assert [r[0] for r in rows.collect()] == [-18000, None]


def test_times_beyond_the_range_are_unknown(spark):
    rows = spark.createDataFrame([("1772452800000",), ("999999999999999999",), ("5\n",)], "t string").select(decode.event_time(F.col("t")).isNull())
    assert [r[0] for r in rows.collect()] == [False, True, True]


def test_space_before_a_unicode_line_separator_stays(spark):
    rows = spark.createDataFrame([("  Hi there. \u2028 ",)], "t string").select(text.split_sentences(F.col("t")))
    assert rows.first()[0] == ["Hi there.", "\u2028"]


def test_supplied_model_labels_on_workers_and_is_read_anew(spark, tmp_path):
    class Fixed:
        def __init__(self, spec):
            self.name = spec["name"]

        def predict(self, texts):
            return [self.name] * len(texts)

    model.register_model_kind("fixed", Fixed)
    rows = spark.createDataFrame([("a",), ("b",)], "sentence string")
    for name in ("first", "second"):
        model.save_python_model(spark, str(tmp_path / "m"), "fixed", name=name)
        assert {r["label"] for r in model.label_sentences(rows, str(tmp_path / "m")).collect()} == {name}
