"""Sketch-based estimates stay within their stated error of brute-force answers."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from murmur.functions.timeparts import utc_date
from murmur.plans import approx
from murmur.plans.common import english_feed
from murmur.plans.sentences import tokenized_sentences, sentence_rows_with_scores


def test_distinct_accounts_within_tolerance(spark, sf_mid):
    est = {r["window_start"]: r["accounts_est"] for r in approx.approx_distinct_accounts(spark, sf_mid).collect()}
    posts = english_feed(spark, sf_mid).select("user_id", "arrival_ts")
    exact = (
        posts.groupBy(F.window("arrival_ts", "15 minutes", "1 minute").alias("w"))
        .agg(F.count_distinct("user_id").alias("n"))
        .select(F.col("w.start").alias("window_start"), "n")
        .collect()
    )
    assert len(exact) == len(est)
    for row in exact:
        assert abs(est[row["window_start"]] - row["n"]) <= max(0.05 * row["n"], 2)


def test_top_terms_within_tolerance(spark, sf_mid):
    got = approx.approx_top_terms(spark, sf_mid).collect()
    tokens = tokenized_sentences(spark, sf_mid).select(utc_date(F.col("arrival_ts")).alias("day"), F.explode("tokens").alias("term"))
    counts = tokens.groupBy("day", "term").count()
    exact = {(r["day"], r["term"]): r["count"] for r in counts.collect()}
    ranked = counts.withColumn("r", F.row_number().over(Window.partitionBy("day").orderBy(F.desc("count"), "term")))
    twentieth = {r["day"]: r["count"] for r in ranked.where("r = 20").collect()}
    by_day = {}
    for r in got:
        by_day.setdefault(r["day"], set()).add(r["term"])
        assert abs(r["count_est"] - exact[(r["day"], r["term"])]) <= 0.05 * exact[(r["day"], r["term"])]
    for (day, term), n in exact.items():
        bar = twentieth.get(day)
        if bar is None:
            continue
        if n >= 1.2 * bar:
            assert term in by_day[day]
        if n < 0.8 * bar:
            assert term not in by_day.get(day, set())
    assert all(len(terms) <= 20 for terms in by_day.values())


def test_score_quantiles_within_rank_error(spark, sf_mid):
    got = {r["day"]: r for r in approx.approx_score_quantiles(spark, sf_mid).collect()}
    scores = sentence_rows_with_scores(spark, sf_mid).select(utc_date(F.col("arrival_ts")).alias("day"), "score")
    per_day = {}
    for r in scores.collect():
        per_day.setdefault(r["day"], []).append(r["score"])
    assert set(per_day) == set(got)
    for day, values in per_day.items():
        values.sort()
        n = len(values)
        assert got[day]["sentences"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            ranks = [i + 1 for i, v in enumerate(values) if v == got[day][col]]
            assert any(abs(rank - q * n) <= 0.01 * n + 1 for rank in ranks)
