"""Sentence splitting, eligibility and tokens."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from murmur.functions import text as T

# Sentences made up for the test, with the rule that drops each (None = kept).
SENTENCES = [
    ("This is good.", None),
    ("", "empty"),
    ("http://a.example is down.", "link"),
    ("See https://a.example/x now.", "link"),
    ("See HTTP://a.example now.", None),
    ("See (https://a.example) or www.a.example now.", None),
    ("@sam hello.", "mention"),
    ("RT @sam: hello.", "mention"),
    ("Hi\u000b@sam", "mention"),
    ("Mail a@b.example today.", None),
    ("Meet @ noon (@sam) #lunch", None),
    ("The café is good.", "non_ascii"),
    ("It’s good.", "non_ascii"),
    ("Good\u0085", "non_ascii"),
    ("@sam https://x.example", "link"),
]


@pytest.mark.parametrize("index", range(len(SENTENCES)))
def test_drop_reason(spark, index):
    sentence, reason = SENTENCES[index]
    got = spark.createDataFrame([(sentence,)], "s STRING").select(T.drop_reason(F.col("s"))).first()[0]
    assert got == reason


def split(spark, text):
    return spark.createDataFrame([(text,)], "t STRING").select(T.split_sentences(F.col("t"))).first()[0]


def test_split_rules(spark):
    assert split(spark, "  Hi there.  Wow!! ok\u000bgo?yes. ") == ["Hi there.", "Wow!!", "ok go?yes."]
    assert split(spark, "Wait... what?\tNo!\n\nYes") == ["Wait...", "what?", "No!", "Yes"]
    assert split(spark, "") == [""]
    assert split(spark, " \t ") == [""]
    assert split(spark, None) is None
    assert split(spark, "A. B. C") == ["A. B.", "C"]


def test_joined_sentences_give_normalized_text(spark):
    texts = ["One. Two!  Three?\nFour", "Dr. Who. x", "a.b. c", "   ", "End."]
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    rows = df.select(
        F.array_join(T.split_sentences(F.col("t")), " ").alias("joined"), T.normalize_space(F.col("t")).alias("norm")
    ).collect()
    for row in rows:
        assert row["joined"] == row["norm"]


def test_tokens(spark):
    df = spark.createDataFrame([("It's GOOD, 2 good4u!",), ("123 ...",)], "s STRING")
    got = [r[0] for r in df.select(T.tokens(F.col("s"))).collect()]
    assert got == [["it", "s", "good", "good", "u"], []]
