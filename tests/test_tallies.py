"""Labels, scores and per-post tallies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from murmur.functions.lexicon import Lexicon, label_for_score
from murmur.operators import sentiment

T0 = dt.datetime(2024, 1, 1, 12, 0)


def test_label_thresholds(spark):
    scores = [-9, -5, -4, -1, 0, 1, 4, 5, 12]
    df = spark.createDataFrame([(s,) for s in scores], "score INT")
    got = [r[0] for r in df.select(label_for_score(F.col("score"))).collect()]
    assert got == ["Very negative", "Very negative", "Negative", "Negative", "Neutral", "Positive", "Positive",
                   "Very positive", "Very positive"]


def test_tally_from_labels(spark):
    rows = [
        ("a", ["Positive", "Neutral", "Negative", "Positive"]),
        ("b", ["Very positive", "Very negative", "Neutral"]),
        ("c", []),
        ("d", None),
    ]
    df = spark.createDataFrame(rows, "id STRING, labels ARRAY<STRING>")
    plain = {r["id"]: tuple(r["t"]) for r in df.select("id", sentiment.tally_from_labels(F.col("labels")).alias("t")).collect()}
    folded = {
        r["id"]: tuple(r["t"])
        for r in df.select("id", sentiment.tally_from_labels(F.col("labels"), True).alias("t")).collect()
    }
    assert plain == {"a": (2, 1, 1), "b": (0, 1, 0), "c": (0, 0, 0), "d": (0, 0, 0)}
    assert folded == {"a": (2, 1, 1), "b": (1, 1, 1), "c": (0, 0, 0), "d": (0, 0, 0)}


LEXICON = Lexicon({"good": 3, "superb": 5, "bad": -3, "awful": -3, "terrible": -3, "meh": 0})


def tallies(spark, texts, fold=False):
    rows = [(i, T0, "same-id", t) for i, t in enumerate(texts)]
    posts = spark.createDataFrame(rows, "msg_seq BIGINT, arrival_ts TIMESTAMP, id STRING, text STRING")
    out = sentiment.post_tallies(posts, LEXICON, fold).orderBy("msg_seq").collect()
    return [(r["positive"], r["neutral"], r["negative"]) for r in out]


def test_post_tallies(spark):
    texts = [
        "This is good. This is bad. Nothing here.",
        "Superb! Awful and terrible!",
        "@sam this is good. Good mail from a@b.example today.",
        None,
        "",
        "The café is good. Good good.",
    ]
    # "Good good." scores 6 (very positive): counted only when extremes are folded in.
    assert tallies(spark, texts) == [(1, 1, 1), (0, 0, 0), (1, 0, 0), (0, 0, 0), (0, 0, 0), (0, 0, 0)]
    assert tallies(spark, texts, fold=True) == [(1, 1, 1), (1, 0, 1), (1, 0, 0), (0, 0, 0), (0, 0, 0), (1, 0, 0)]


def test_repeated_ids_stay_separate(spark):
    assert len(tallies(spark, ["Good.", "Good."])) == 2


def test_score_counts_each_occurrence(spark):
    df = spark.createDataFrame([(["good", "good", "bad", "meh", "other"],), ([],)], "tokens ARRAY<STRING>")
    got = [r[0] for r in df.select(LEXICON.score_tokens("tokens")).collect()]
    assert got == [3, 0]


def test_join_scoring_equals_inline_scoring(spark):
    rows = [(1, 0, ["good", "good", "bad"]), (1, 1, []), (2, 0, ["superb", "x"]), (3, 0, ["meh"])]
    tokenized = spark.createDataFrame(rows, "msg_seq BIGINT, pos INT, tokens ARRAY<STRING>")
    table = spark.createDataFrame(list(LEXICON.weights.items()) + [("not good", 4)], "term STRING, weight INT")
    inline = sorted(sentiment.sentence_scores(tokenized, LEXICON).collect())
    joined = sorted(sentiment.score_sentences_by_join(tokenized, table).collect())
    assert inline == joined


def test_join_tallies_equal_inline_tallies(spark):
    texts = [
        "This is good. This is bad. Nothing here.",
        "Superb! Awful and terrible!",
        "@sam this is good. Good mail from a@b.example today.",
        None,
        "",
        "The café is good. Good good.",
    ]
    rows = [(i, T0, "same-id", t) for i, t in enumerate(texts)]
    posts = spark.createDataFrame(rows, "msg_seq BIGINT, arrival_ts TIMESTAMP, id STRING, text STRING")
    table = spark.createDataFrame(list(LEXICON.weights.items()), "term STRING, weight INT")
    for fold in (False, True):
        inline = sorted(tuple(r) for r in sentiment.post_tallies(posts, LEXICON, fold).collect())
        joined = sorted(tuple(r) for r in sentiment.post_tallies_by_join(posts, table, fold).collect())
        assert inline == joined


def test_scoring_by_join_is_chosen_by_a_setting(spark, sf_small, scoring_by_join):
    from murmur.plans import rolling

    joined_df = rolling.rolling_sentiment(spark, sf_small)
    assert "INSET" not in joined_df._jdf.queryExecution().executedPlan().toString()
    joined = sorted(joined_df.collect())
    spark.conf.unset("spark.murmur.scoring")
    assert joined == sorted(rolling.rolling_sentiment(spark, sf_small).collect())
