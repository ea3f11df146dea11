"""Sentence-level operators: split posts into sentence rows, mark eligibility, tokenize.

These explode posts into one row per sentence and are meant for inspection and
reporting. The per-post tally does not use them: it works on sentence arrays inside
each post row (see :mod:`murmur.operators.sentiment`) so it never regroups by post.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.functions import text as T


def post_sentences(posts: DataFrame) -> DataFrame:
    """One row per post row and sentence: ``msg_seq, arrival_ts, id, pos, sentence``.

    ``pos`` counts from 0 in text order. Null text gives no row; blank text gives one
    empty sentence at position 0.
    """
    return posts.select(
        "msg_seq", "arrival_ts", "id", F.posexplode(T.split_sentences(F.col("text"))).alias("pos", "sentence")
    )


def eligible_sentences(sentences: DataFrame) -> DataFrame:
    """Adds ``reason`` (first failed rule, else null) and ``eligible``."""
    reason = T.drop_reason(F.col("sentence"))
    return sentences.withColumn("reason", reason).withColumn("eligible", F.col("reason").isNull())


def sentence_tokens(eligible: DataFrame) -> DataFrame:
    """Eligible sentences with their lower-case a-z tokens."""
    return eligible.where("eligible").withColumn("tokens", T.tokens(F.col("sentence")))


def outcome_column():
    return F.coalesce(F.col("reason"), F.lit(T.OUTCOME_KEPT))


def sentence_drop_reasons(eligible: DataFrame) -> DataFrame:
    """Sentences per outcome: ``kept`` or the rule that dropped them."""
    return eligible.groupBy(outcome_column().alias("outcome")).agg(F.count(F.lit(1)).alias("sentences"))
