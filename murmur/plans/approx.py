"""Bounded-memory estimates: distinct accounts, frequent terms, score quantiles.

Each uses a mergeable sketch, so partial sketches are built per task and only sketches
cross the shuffle, however many rows or distinct values a group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.functions.timeparts import utc_date
from murmur.operators import windows as W
from murmur.plans.common import english_feed
from murmur.plans.sentences import tokenized_sentences, sentence_rows_with_scores

# HyperLogLog precision: 2^14 registers, about 0.8% relative standard error.
HLL_LG_K = 14
# Frequent-items sketch size for the daily top terms: a count is off by at most a few
# parts in 100,000 of the day's tokens, and exact while a day has fewer distinct tokens.
TOP_TERMS_TRACKED = 100_000
# Quantile sketch accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct posting accounts per 15-minute window sliding by 1 minute.

    One HyperLogLog sketch per minute is unioned into each window, the same pane scheme
    as the exact counts, and cheap enough for the live stream.
    """
    posts = english_feed(spark, data_dir)
    panes = W.pane_aggregate(posts, "arrival_ts", W.WINDOW_SLIDE, {"sketch": F.hll_sketch_agg("user_id", HLL_LG_K)})
    rolled = W.roll_panes(panes, W.WINDOW_SIZE, W.WINDOW_SLIDE, {"sketch": "hll"})
    return rolled.select(
        "window_start", "window_end", F.hll_sketch_estimate("sketch").cast("double").alias("accounts_est")
    )


def approx_top_terms(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The most frequent tokens of eligible sentences per UTC day, from a frequent-items sketch."""
    tokens = tokenized_sentences(spark, data_dir).select(
        utc_date(F.col("arrival_ts")).alias("day"), F.explode("tokens").alias("term")
    )
    daily = tokens.groupBy("day").agg(F.expr(f"approx_top_k(term, {top}, {TOP_TERMS_TRACKED})").alias("top"))
    return daily.select("day", F.explode("top").alias("t")).select(
        "day", F.col("t.item").alias("term"), F.col("t.count").cast("double").alias("count_est")
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median and 90th percentile of eligible-sentence scores per UTC day."""
    scores = sentence_rows_with_scores(spark, data_dir).select(utc_date(F.col("arrival_ts")).alias("day"), "score")
    daily = scores.groupBy("day").agg(
        F.count(F.lit(1)).alias("sentences"),
        F.percentile_approx("score", [0.5, 0.9], QUANTILE_ACCURACY).alias("q"),
    )
    return daily.select(
        "day", "sentences", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90")
    )
