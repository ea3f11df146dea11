"""Generated texts: tallies never exceed eligible sentences; folding counts every one of them."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from murmur.functions import text as T
from murmur.functions.lexicon import Lexicon
from murmur.operators import sentiment

LEXICON = Lexicon({"good": 2, "great": 4, "bad": -2, "awful": -4})
WORDS = ["good", "great", "bad", "awful", "plain", "Good", "@sam", "https://x.example", "a@b.example", "café", "42"]
ENDS = [".", "!", "?", "...", "!!", ""]
GAPS = [" ", "  ", "\t", "\n", "\u000b", " ", " \r\n "]


def sentence_text():
    return st.builds(
        lambda words, end: " ".join(words) + end,
        st.lists(st.sampled_from(WORDS), min_size=0, max_size=6),
        st.sampled_from(ENDS),
    )


texts = st.builds(
    lambda parts, gaps: "".join(p + g for p, g in zip(parts, gaps)),
    st.lists(sentence_text(), min_size=0, max_size=5),
    st.lists(st.sampled_from(GAPS), min_size=5, max_size=5),
)


def python_eligible_count(text: str) -> int:
    """Brute force of the splitting and eligibility rules in plain Python."""
    norm = re.sub(r"[ \t\n\x0b\f\r]+", " ", text).strip(" ")
    sentences = re.split(r"(?<=[.!?]) ", norm)
    ok = 0
    for s in sentences:
        if s == "" or re.search(r"(^|[ \t\n\x0b\f\r])https?://", s) or re.search(r"(^|[ \t\n\x0b\f\r])@[^ \t\n\x0b\f\r]", s):
            continue
        if any(ord(c) > 0x7F for c in s):
            continue
        ok += 1
    return ok


@settings(max_examples=5, deadline=None)
@given(st.lists(texts, min_size=1, max_size=30))
def test_tallies_bounded_by_eligible_sentences(spark, batch):
    rows = [(i, dt.datetime(2024, 1, 1), str(i), t) for i, t in enumerate(batch)]
    posts = spark.createDataFrame(rows, "msg_seq BIGINT, arrival_ts TIMESTAMP, id STRING, text STRING").repartition(3)
    plain = sentiment.post_tallies(posts, LEXICON).withColumnRenamed("positive", "p").withColumnRenamed(
        "neutral", "u").withColumnRenamed("negative", "n")
    folded = sentiment.post_tallies(posts, LEXICON, True).select(
        "msg_seq", (F.col("positive") + F.col("neutral") + F.col("negative")).alias("folded")
    )
    eligible = posts.select("msg_seq", F.size(T.eligible_sentences(T.split_sentences(F.col("text")))).alias("e"))
    out = plain.join(folded, "msg_seq").join(eligible, "msg_seq").collect()
    assert len(out) == len(batch)
    for r in out:
        assert r["p"] + r["u"] + r["n"] <= r["e"] == r["folded"]
        assert r["e"] == python_eligible_count(batch[r["msg_seq"]])
