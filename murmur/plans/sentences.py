"""Batch jobs at sentence and token level: splitting, eligibility, scores, tallies, word-list use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.functions import formats
from murmur.functions.lexicon import matchable_terms
from murmur.functions.timeparts import utc_date
from murmur.operators import sentences as S
from murmur.operators import sentiment
from murmur.operators.abbreviations import learn_abbreviations, sentences_with_abbreviations
from murmur.plans.common import english_feed, english_tallies, lexicon, scores_by_join
from murmur.sources import read_lexicon


def post_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each English post's text as ordered sentence rows."""
    return S.post_sentences(english_feed(spark, data_dir))


def learned_sentences(posts: DataFrame) -> DataFrame:
    """Split posts into sentences without cutting after abbreviations, which are learned from the same posts."""
    return sentences_with_abbreviations(posts, learn_abbreviations(posts))


def _eligible(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.eligible_sentences(S.post_sentences(english_feed(spark, data_dir)))


def eligible_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sentence with whether it may be scored and, if not, the first rule it fails."""
    return _eligible(spark, data_dir).select("msg_seq", "pos", "sentence", "eligible", "reason")


def sentence_drop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentences kept and dropped by each eligibility rule."""
    return S.sentence_drop_reasons(_eligible(spark, data_dir))


def tokenized_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible sentences with their tokens."""
    return S.sentence_tokens(_eligible(spark, data_dir))


def sentence_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each eligible sentence's lower-case a-z tokens, in order."""
    return tokenized_sentences(spark, data_dir).select("msg_seq", "pos", "tokens")


def sentence_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each eligible sentence's word-list score and five-way label."""
    tokenized = tokenized_sentences(spark, data_dir)
    if scores_by_join(spark):
        return sentiment.score_sentences_by_join(tokenized, read_lexicon(spark, data_dir))
    return sentiment.sentence_scores(tokenized, lexicon(spark, data_dir))


def post_tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per English-post row: eligible sentences labelled Positive, Neutral and Negative."""
    tallies = english_tallies(spark, data_dir)
    return tallies.select("msg_seq", "arrival_ts", "id", "positive", "neutral", "negative")


def post_tallies_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-post tallies counting very positive and very negative sentences as positive and negative."""
    tallies = english_tallies(spark, data_dir, fold_extremes=True)
    return tallies.select("msg_seq", "arrival_ts", "id", "positive", "neutral", "negative")


def format_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post's tally as a four-line text block headed by its id."""
    tallies = english_tallies(spark, data_dir)
    text = formats.format_tally(F.col("id"), F.col("positive"), F.col("neutral"), F.col("negative"))
    return tallies.select("msg_seq", text.alias("tally_text"))


def _token_counts_per_sentence() -> F.Column:
    """(token, occurrences in this sentence) for each distinct token of the sentence."""
    distinct = F.array_distinct(F.col("tokens"))
    return F.transform(
        distinct,
        lambda t: F.struct(t.alias("token"), F.size(F.filter(F.col("tokens"), lambda x: x == t)).alias("n")),
    )


def _terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct word-list terms that can match a token."""
    return matchable_terms(read_lexicon(spark, data_dir)).select("term").distinct()


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact token counts over eligible sentences, with the number of sentences holding each token.

    Each sentence contributes one row per distinct token, so the shuffle carries
    partial sums per token and task, however common a token is. Membership in the word
    list is a join of the (distinct) tokens with the terms, which AQE broadcasts when
    the term list is small.
    """
    per_sentence = tokenized_sentences(spark, data_dir).select(F.explode(_token_counts_per_sentence()).alias("tc"))
    counts = per_sentence.groupBy(F.col("tc.token").alias("token")).agg(
        F.sum("tc.n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("sentences")
    )
    terms = _terms(spark, data_dir).select(F.col("term").alias("token"), F.lit(True).alias("in_lexicon"))
    joined = counts.join(terms, "token", "left")
    return joined.select("token", "occurrences", "sentences", F.coalesce("in_lexicon", F.lit(False)).alias("in_lexicon"))


def _matched_per_sentence(spark: SparkSession, data_dir: str, tokenized: DataFrame) -> DataFrame:
    """``arrival_ts, n_tokens, n_matched`` per eligible sentence."""
    if scores_by_join(spark):
        terms = _terms(spark, data_dir)
        hits = (
            tokenized.select("msg_seq", "pos", F.explode("tokens").alias("term"))
            .join(terms, "term")
            .groupBy("msg_seq", "pos")
            .agg(F.count(F.lit(1)).alias("n_matched"))
        )
        joined = tokenized.join(hits, ["msg_seq", "pos"], "left")
        return joined.select("arrival_ts", F.size("tokens").alias("n_tokens"), F.coalesce("n_matched", F.lit(0)).alias("n_matched"))
    matched = lexicon(spark, data_dir).matched_tokens("tokens")
    return tokenized.select("arrival_ts", F.size("tokens").alias("n_tokens"), matched.alias("n_matched"))


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of arrival: eligible sentences, their tokens, and how many tokens the word list matches."""
    per_sentence = _matched_per_sentence(spark, data_dir, tokenized_sentences(spark, data_dir)).select(
        utc_date(F.col("arrival_ts")).alias("day"), "n_tokens", "n_matched"
    )
    daily = per_sentence.groupBy("day").agg(
        F.count(F.lit(1)).alias("sentences"),
        F.sum("n_tokens").cast("bigint").alias("tokens"),
        F.sum("n_matched").cast("bigint").alias("matched"),
        F.count(F.when(F.col("n_matched") > 0, 1)).alias("scored_sentences"),
    )
    share = F.when(F.col("tokens") != 0, F.col("matched") / F.col("tokens"))
    return daily.select("day", "sentences", "tokens", "matched", share.alias("matched_share"), "scored_sentences")


def unmatched_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-list terms that can never match (a character outside a-z) or never occur as a token.

    The distinct tokens (a partial aggregate per task) are anti-joined with the terms.
    """
    terms = read_lexicon(spark, data_dir)
    used = tokenized_sentences(spark, data_dir).select(F.explode("tokens").alias("term")).distinct()
    outside = F.col("term").rlike("[^a-z]")
    unmatchable = terms.where(outside).select("term", "weight", F.lit("unmatchable").alias("reason"))
    unused = (
        terms.where(~outside)
        .join(used, "term", "left_anti")
        .select("term", "weight", F.lit("unused").alias("reason"))
    )
    return unmatchable.unionByName(unused)


def sentence_rows_with_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """``arrival_ts, score`` for every eligible sentence of English posts."""
    if scores_by_join(spark):
        tokenized = tokenized_sentences(spark, data_dir).select("msg_seq", "pos", "arrival_ts", "tokens")
        scores = sentiment.score_sentences_by_join(tokenized, read_lexicon(spark, data_dir))
        return tokenized.join(scores, ["msg_seq", "pos"]).select("arrival_ts", "score")
    scored = sentiment.with_scores(english_feed(spark, data_dir), lexicon(spark, data_dir))
    return scored.select("arrival_ts", F.explode("_scores").alias("score"))

