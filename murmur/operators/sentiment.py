"""Sentence scores and per-post tallies.

The tally of a post counts its eligible sentences per class. It is computed inside the
post's row with array functions -- split, filter, score, count -- so it is stateless,
needs no shuffle, keeps posts whose tally is all zeros and never merges redelivered
posts that share an id. The same code runs on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.functions import text as T
from murmur.functions.lexicon import (
    NEGATIVE,
    NEUTRAL,
    POSITIVE,
    VERY_NEGATIVE,
    VERY_POSITIVE,
    Lexicon,
    label_for_score,
    matchable_terms,
)

TALLY_COLUMNS = ("positive", "neutral", "negative")


def sentence_scores(tokenized: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``msg_seq, pos, score, label`` for each tokenized eligible sentence."""
    scored = tokenized.select("msg_seq", "pos", lexicon.score_tokens("tokens").alias("score"))
    return scored.withColumn("label", label_for_score(F.col("score")))


def score_sentences_by_join(tokenized: DataFrame, lexicon_table: DataFrame) -> DataFrame:
    """The same scores for a word list too large to inline.

    Tokens are exploded and joined to the word list on the term; AQE picks broadcast or
    sort-merge from the real sizes and splits hot terms. The sum is regrouped by
    sentence, and sentences with no tokens keep a score of 0.
    """
    terms = matchable_terms(lexicon_table).groupBy("term").agg(F.sum("weight").cast("int").alias("weight"))
    occurrences = tokenized.select("msg_seq", "pos", F.explode("tokens").alias("term"))
    summed = (
        occurrences.join(terms, "term", "inner")
        .groupBy("msg_seq", "pos")
        .agg(F.sum("weight").cast("int").alias("hit"))
    )
    scored = tokenized.select("msg_seq", "pos").join(summed, ["msg_seq", "pos"], "left")
    return scored.select("msg_seq", "pos", F.coalesce("hit", F.lit(0)).alias("score")).withColumn(
        "label", label_for_score(F.col("score"))
    )


def with_scores(posts: DataFrame, lexicon: Lexicon, text_col: str = "text", out: str = "_scores") -> DataFrame:
    """Adds the scores of each post's eligible sentences, in order (null for null text)."""
    eligible = posts.withColumn("_eligible", T.eligible_sentences(T.split_sentences(F.col(text_col))))
    return eligible.withColumn(out, F.expr(lexicon.sentence_scores_sql("_eligible"))).drop("_eligible")


def _count(values: Column, predicate) -> Column:
    return F.coalesce(F.size(F.filter(values, predicate)), F.lit(0)).cast("bigint")


def tally_from_scores(scores: Column, fold_extremes: bool = False) -> Column:
    """Struct ``positive, neutral, negative`` counted from a score array.

    By default very positive (5 and up) and very negative (-5 and below) count nowhere;
    with ``fold_extremes`` they count as positive and negative.
    """
    if fold_extremes:
        pos = _count(scores, lambda s: s >= 1)
        neg = _count(scores, lambda s: s <= -1)
    else:
        pos = _count(scores, lambda s: (s >= 1) & (s <= 4))
        neg = _count(scores, lambda s: (s >= -4) & (s <= -1))
    neu = _count(scores, lambda s: s == 0)
    return F.struct(pos.alias("positive"), neu.alias("neutral"), neg.alias("negative"))


def tally_from_labels(labels: Column, fold_extremes: bool = False) -> Column:
    """Struct ``positive, neutral, negative`` counted from a label array; other labels count nowhere."""
    positive = [POSITIVE, VERY_POSITIVE] if fold_extremes else [POSITIVE]
    negative = [NEGATIVE, VERY_NEGATIVE] if fold_extremes else [NEGATIVE]
    return F.struct(
        _count(labels, lambda x: x.isin(positive)).alias("positive"),
        _count(labels, lambda x: x == F.lit(NEUTRAL)).alias("neutral"),
        _count(labels, lambda x: x.isin(negative)).alias("negative"),
    )


def with_tally(rows: DataFrame, tally: Column) -> DataFrame:
    """Adds the three tally columns to ``rows``."""
    return rows.withColumn("_tally", tally).select(
        *rows.columns, *[F.col("_tally")[c].alias(c) for c in TALLY_COLUMNS]
    )


def post_tallies(posts: DataFrame, lexicon: Lexicon, fold_extremes: bool = False) -> DataFrame:
    """Each post row with ``positive, neutral, negative`` counts of its eligible sentences.

    The score array is its own column: the three counters all read it, which keeps
    Catalyst from inlining (and so repeating) the split-and-score work per counter.
    """
    scored = with_scores(posts, lexicon)
    return with_tally(scored, tally_from_scores(F.col("_scores"), fold_extremes)).drop("_scores")


def post_tallies_by_join(posts: DataFrame, lexicon_table: DataFrame, fold_extremes: bool = False) -> DataFrame:
    """Per-post tallies for a word list too large to fold into the plan.

    Eligible sentences are exploded with their position, scored with
    :func:`score_sentences_by_join`, counted per delivery (``msg_seq``, unique, so the
    shuffle is even) and joined back to the posts, so posts without an eligible sentence
    keep a zero tally and redelivered posts stay separate.
    """
    sentences = posts.select(
        "msg_seq", F.posexplode(T.eligible_sentences(T.split_sentences(F.col("text")))).alias("pos", "sentence")
    )
    tokenized = sentences.select("msg_seq", "pos", T.tokens(F.col("sentence")).alias("tokens"))
    scores = score_sentences_by_join(tokenized, lexicon_table)
    if fold_extremes:
        bands = {"positive": F.col("score") >= 1, "negative": F.col("score") <= -1}
    else:
        bands = {"positive": F.col("score").between(1, 4), "negative": F.col("score").between(-4, -1)}
    bands["neutral"] = F.col("score") == 0
    counts = scores.groupBy("msg_seq").agg(
        *[F.count(F.when(bands[c], 1)).alias(f"_{c}") for c in TALLY_COLUMNS]
    )
    joined = posts.join(counts, "msg_seq", "left")
    return joined.select(
        *posts.columns, *[F.coalesce(F.col(f"_{c}"), F.lit(0)).cast("bigint").alias(c) for c in TALLY_COLUMNS]
    )
