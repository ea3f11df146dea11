"""Word-list scores in which the words before a word can reverse or strengthen its weight."""

from __future__ import annotations

from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.functions.lexicon import label_for_score, matchable_terms
from murmur.operators.regression import ridge
from murmur.sinks.tables import saved

#: How many words before a word can change its weight.
REACH = 3


def weighted_tokens(tokenized: DataFrame, effects: DataFrame, *keys: str) -> DataFrame:
    """``keys`` and words: each sentence's tokens in order, with their columns of ``effects`` (token and numbers; 0 for other tokens)."""
    numbers = [c for c in effects.columns if c != "token"]
    each = tokenized.select(*keys, F.posexplode("tokens").alias("at", "token")).join(effects, "token", "left")
    return each.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("at", "token", *[F.coalesce(c, F.lit(0)).alias(c) for c in numbers]))).alias("words"))


def term_weights(lexicon_table: DataFrame) -> DataFrame:
    terms = matchable_terms(lexicon_table)
    return terms.groupBy(F.col("term").alias("token")).agg(F.sum("weight").cast("double").alias("weight"))


def features_udf(size: int):
    """A vector of ``size`` numbers from cells (place, value); values at the same place add up."""

    def features(cells):
        values = {}
        for cell in cells:
            values[cell.place] = values.get(cell.place, 0.0) + cell.value
        return Vectors.sparse(size, values)

    return F.udf(features, VectorUDT())


def learn_context(labelled: DataFrame, lexicon_table: DataFrame, penalty: float) -> DataFrame:
    """token and factor: how much a token adds to the weights of the words after it, in parts of these weights.

    ``labelled`` has a unique sentence_id, tokens and the target score. The factors minimize the sum of squared errors plus ``penalty`` times the sum of
    their squares, which is a regression on the weights that follow each token.
    """
    tokens = [r.token for r in labelled.select(F.explode("tokens").alias("token")).distinct().orderBy("token").collect()]
    if not tokens:
        return labelled.sparkSession.createDataFrame([], "token STRING, factor DOUBLE")
    places = labelled.sparkSession.createDataFrame(list(enumerate(tokens)), "place INT, token STRING")
    # The target goes along with the tokens, so that sentences meet only the vocabulary and are never joined with one another.
    words = weighted_tokens(labelled, places.join(term_weights(lexicon_table), "token", "left"), "sentence_id", "target")
    following = F.expr(f"transform(words, (t, i) -> struct(t.place, aggregate(slice(words, i + 2, {REACH}), 0D, (s, x) -> s + x.weight) as value))")
    plain = F.expr("aggregate(words, 0D, (s, x) -> s + x.weight)")
    rows = words.select(features_udf(len(tokens))(following).alias("features"), (F.col("target") - plain).alias("target"))
    factors = ridge(saved(rows, "context-features"), penalty)
    return labelled.sparkSession.createDataFrame(list(zip(tokens, factors, strict=True)), "token STRING, factor DOUBLE")


def score_in_context(tokenized: DataFrame, lexicon_table: DataFrame, factors: DataFrame) -> DataFrame:
    """msg_seq, pos, score and label of tokenized sentences: each word's weight times 1 plus the factors of the words before it."""
    effects = term_weights(lexicon_table).join(factors, "token", "full")
    before = f"aggregate(slice(words, greatest(i - {REACH - 1}, 1), least(i, {REACH})), 0D, (s, x) -> s + x.factor)"
    score = F.expr(f"aggregate(transform(words, (t, i) -> t.weight * (1 + {before})), 0D, (s, x) -> s + x)")
    scored = weighted_tokens(tokenized, effects, "msg_seq", "pos").select("msg_seq", "pos", score.alias("score"))
    found = tokenized.select("msg_seq", "pos").join(scored, ["msg_seq", "pos"], "left").withColumn("score", F.coalesce("score", F.lit(0.0)))
    return found.withColumn("label", label_for_score(F.round("score")))
