"""Judging and learning sentiment from human labels.

* :func:`lexicon_label_agreement` -- word-list labels against human labels.
* :func:`term_weight_fit`         -- a weight per word by ridge regression (Spark ML).
* :func:`train_sentiment_classifier` -- a five-class classifier (Spark ML ordinal regression), saved for
  :func:`murmur.plans.models.model_sentiment`.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer, RegexTokenizer, SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.functions import text as T
from murmur.functions.lexicon import LABELS, label_for_score
from murmur.operators.context import learn_context, score_in_context, term_weights
from murmur.operators.networks import spread_weights, word_links
from murmur.operators.regression import ridge
from murmur.operators.sentiment import score_sentences_by_join
from murmur.plans.common import lexicon, scores_by_join
from murmur.plans.sentences import tokenized_sentences
from murmur.session import fresh_dir
from murmur.sources import read_labeled_sentences, read_lexicon

# Regression targets for the five labels.
LABEL_TARGETS = {"Very negative": -2.0, "Negative": -1.0, "Neutral": 0.0, "Positive": 1.0, "Very positive": 2.0}
RIDGE_PENALTY = 1.0
# The word-list score of one step between labels, and the penalty on the effects of words on those after them.
TARGET_SCORE = 2.5
CONTEXT_PENALTY = 10.0
# Vocabulary size that leaves no word out; the vectorizer takes the number of words if it is smaller.
ALL_WORDS = 2**31 - 1
# Held-out rows for the classifier: sentence_id divisible by this.
TEST_MODULUS = 5


def labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labeled sentences with a known label and their a-z tokens."""
    rows = read_labeled_sentences(spark, data_dir).where(F.col("label").isin(*LABELS))
    return rows.withColumn("tokens", T.tokens(F.col("text")))


def lexicon_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How word-list labels line up with human labels: rows per (label, predicted)."""
    rows = labeled(spark, data_dir)
    if scores_by_join(spark):
        keyed = rows.select(F.col("sentence_id").alias("msg_seq"), F.lit(0).alias("pos"), "tokens", "label")
        scores = score_sentences_by_join(keyed, read_lexicon(spark, data_dir))
        scored = keyed.join(scores.select("msg_seq", "pos", "score"), ["msg_seq", "pos"])
    else:
        scored = rows.withColumn("score", lexicon(spark, data_dir).score_tokens("tokens"))
    predicted = scored.select("label", label_for_score(F.col("score")).alias("predicted"))
    return predicted.groupBy("label", "predicted").agg(F.count(F.lit(1)).alias("sentences"))


def term_weight_fit(spark: SparkSession, data_dir: str, penalty: float = RIDGE_PENALTY) -> DataFrame:
    """Per-token weights minimizing sum (target - sum of token weights)^2 + penalty * sum w^2.

    Token counts are vectorized with ``CountVectorizer``.
    """
    target = F.create_map(*[F.lit(x) for kv in LABEL_TARGETS.items() for x in kv])[F.col("label")]
    rows = labeled(spark, data_dir).select("tokens", target.alias("target"))
    vectorizer = CountVectorizer(inputCol="tokens", outputCol="features", minDF=1.0, vocabSize=ALL_WORDS).fit(rows)
    data = vectorizer.transform(rows).select("features", "target")
    weights = zip(vectorizer.vocabulary, ridge(data, penalty), strict=True)
    return spark.createDataFrame(list(weights), "token STRING, weight DOUBLE")


def negation_aware_scores(spark: SparkSession, data_dir: str, penalty: float = CONTEXT_PENALTY) -> DataFrame:
    """Score sentences so that the words before a word can reverse or strengthen its weight, as learned from human labels."""
    target = F.create_map(*[F.lit(x) for kv in LABEL_TARGETS.items() for x in kv])[F.col("label")] * TARGET_SCORE
    rows = labeled(spark, data_dir).select("sentence_id", "tokens", target.alias("target"))
    terms = read_lexicon(spark, data_dir)
    return score_in_context(tokenized_sentences(spark, data_dir), terms, learn_context(rows, terms, penalty))


def spread_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weights for words outside the word list from the words that they occur with."""
    words, links = word_links(tokenized_sentences(spark, data_dir))
    return words.join(spread_weights(words, links, term_weights(read_lexicon(spark, data_dir))), "token").select("token", "sentences", "weight")


CLASSIFIER_PENALTY = 0.05


def classifier_pipeline() -> Pipeline:
    """Tokens -> counts -> linear regression on the ordinal target -> nearest label.

    The five labels are ordered, so the classifier regresses the -2 .. 2 target on
    token counts and rounds the prediction to the nearest label (clamped at both ends);
    on held-out rows this beats a multinomial logistic regression on the same counts.
    """
    tokenizer = RegexTokenizer(inputCol="text", outputCol="words", pattern="[a-z]+", gaps=False, toLowercase=True)
    counts = CountVectorizer(inputCol="words", outputCol="features", minDF=1.0, vocabSize=ALL_WORDS)
    regression = LinearRegression(
        featuresCol="features", labelCol="target", predictionCol="prediction", regParam=CLASSIFIER_PENALTY,
        elasticNetParam=0.0, maxIter=200,
    )
    # LABELS runs from most negative to most positive, matching targets -2 .. 2.
    names = ", ".join(f"'{label}'" for label in LABELS)
    to_label = SQLTransformer(
        statement=(
            f"SELECT *, element_at(array({names}), "
            "CAST(greatest(-2, least(2, round(prediction))) AS INT) + 3) AS predicted FROM __THIS__"
        )
    )
    return Pipeline(stages=[tokenizer, counts, regression, to_label])


def train_sentiment_classifier(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train on sentences whose id is not divisible by 5, save the model, label the others.

    Every training row counts, repeated and conflicting texts included, and the word list
    is not used. The saved model (a Spark ML pipeline ending in a ``predicted`` label
    column) can be passed to :func:`murmur.plans.models.model_sentiment`.
    """
    target = F.create_map(*[F.lit(x) for kv in LABEL_TARGETS.items() for x in kv])[F.col("label")]
    rows = read_labeled_sentences(spark, data_dir).where(F.col("label").isin(*LABELS))
    held_out = F.col("sentence_id") % TEST_MODULUS == 0
    fitted = classifier_pipeline().fit(rows.where(~held_out).withColumn("target", target))
    model_dir = model_dir or fresh_dir(spark, "sentiment-classifier")
    fitted.write().overwrite().save(model_dir)
    predicted = PipelineModel.load(model_dir).transform(rows.where(held_out))
    return predicted.select("sentence_id", "label", "predicted")
