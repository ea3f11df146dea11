"""Sentence labels from a caller-supplied model, and the rolling job built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from murmur.operators import model as MODEL
from murmur.operators import sentences as S
from murmur.operators import windows as W
from murmur.plans.common import english_feed, lexicon, scores_by_join
from murmur.plans.rolling import rolling_sentiment
from murmur.plans.sentences import sentence_scores
from murmur.session import fresh_dir

TALLY = ("positive", "neutral", "negative")


def save_lexicon_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> str:
    """Save the word list as a Python model (the default scorer behind the model interface)."""
    lex = lexicon(spark, data_dir)
    model_dir = model_dir or fresh_dir(spark, "lexicon-model")
    return MODEL.save_python_model(spark, model_dir, "lexicon", weights=lex.weights)


def model_sentiment(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Label every eligible sentence of English posts with the supplied model.

    Without ``model_path`` the labels are those of the word list: it is saved as the model, or
    joined if the session asks for that.
    """
    if model_path is None and scores_by_join(spark):
        return sentence_scores(spark, data_dir).select("msg_seq", "pos", "label")
    model_path = model_path or save_lexicon_model(spark, data_dir)
    sentences = S.eligible_sentences(S.post_sentences(english_feed(spark, data_dir))).where("eligible")
    labeled = MODEL.label_sentences(sentences.select("msg_seq", "pos", "sentence"), model_path)
    return labeled.select("msg_seq", "pos", "label")


def model_rolling_sentiment(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Rolling sentiment with sentence labels from the supplied model (without one, from the word list)."""
    if model_path is None and scores_by_join(spark):
        return rolling_sentiment(spark, data_dir)
    model_path = model_path or save_lexicon_model(spark, data_dir)
    tallies = MODEL.model_tallies(english_feed(spark, data_dir), model_path)
    return W.sliding_counts(tallies, sums=TALLY).select("window_start", "window_end", *TALLY)
