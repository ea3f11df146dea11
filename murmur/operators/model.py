"""Sentence labels from a caller-supplied model.

A model maps one sentence's text to one of the five labels. Two kinds are supported:

* a saved Spark ML ``PipelineModel`` (for example the classifier trained by
  :func:`murmur.plans.learn.train_sentiment_classifier`), applied with ``transform``;
* a Python model saved as a folder with ``model.json``. The spec is read once on the
  driver and travels with the UDF; each Python worker builds the model once and applies
  it to Arrow batches with an iterator pandas UDF. The built-in kind
  ``lexicon`` scores with a word list exactly as the default scorer does; other kinds
  can be registered with :func:`register_model_kind`.

Only sentences that passed the eligibility rules are ever shown to a model, and each
sentence's label depends on its text alone.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.functions import text as T
from murmur.functions.lexicon import NEGATIVE, NEUTRAL, POSITIVE, VERY_NEGATIVE, VERY_POSITIVE
from murmur.operators import sentiment
from murmur.session import exists, read_text, ship_package, write_bytes

MODEL_FILE = "model.json"
_TOKEN = re.compile("[a-z]+")


class LexiconModel:
    """The word-list scorer as a Python model (used to check the model path end to end)."""

    def __init__(self, weights: dict[str, int]):
        self.weights = weights

    def label(self, text: str) -> str:
        score = sum(self.weights.get(t, 0) for t in _TOKEN.findall(text.lower()))
        if score <= -5:
            return VERY_NEGATIVE
        if score <= -1:
            return NEGATIVE
        if score == 0:
            return NEUTRAL
        if score <= 4:
            return POSITIVE
        return VERY_POSITIVE

    def predict(self, texts: Sequence[str]) -> list[str]:
        return [self.label(t) for t in texts]


def load_lexicon_model(spec: dict) -> LexiconModel:
    return LexiconModel(spec["weights"])


_KINDS: dict[str, Callable[[dict], object]] = {"lexicon": load_lexicon_model}
_LOADED: dict[str, object] = {}


def register_model_kind(kind: str, loader: Callable[[dict], object]) -> None:
    """Register a loader turning a ``model.json`` spec into an object with ``predict(texts)``."""
    _KINDS[kind] = loader


def save_python_model(spark, path: str, kind: str, **spec) -> str:
    """Save a Python model spec as ``<path>/model.json`` (local or remote folder)."""
    write_bytes(spark, f"{path.rstrip('/')}/{MODEL_FILE}", json.dumps({"kind": kind, **spec}).encode())
    return path


def read_model_spec(spark, path: str) -> dict:
    """The model spec saved at ``path``, read once on the driver."""
    return json.loads(read_text(spark, f"{path.rstrip('/')}/{MODEL_FILE}"))


def load_python_model(spec: dict, loader: Callable[[dict], object]):
    """Build (once per worker process) the Python model described by ``spec``.

    Models are told apart by the whole spec, so one saved anew at the same path takes effect.
    """
    key = json.dumps(spec, sort_keys=True)
    if key not in _LOADED:
        _LOADED[key] = loader(spec)
    return _LOADED[key]


def is_python_model(spark, path: str) -> bool:
    """True when ``path`` holds a Python model spec (rather than a Spark ML pipeline)."""
    return exists(spark, f"{path.rstrip('/')}/{MODEL_FILE}")


def sentence_labeler(spec: dict) -> Callable[[Column], Column]:
    """A column function: sentence text -> label, by the Python model of ``spec``.

    The spec and its kind's loader travel with the function; each worker process builds the model once.
    """
    loader = _KINDS[spec["kind"]]

    @F.pandas_udf("string")
    def label(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = load_python_model(spec, loader)
        for texts in batches:
            yield pd.Series(model.predict(texts.tolist()), index=texts.index)

    return label


def array_labeler(spec: dict) -> Callable[[Column], Column]:
    """A column function: array of sentences -> array of labels, one model call per batch."""
    loader = _KINDS[spec["kind"]]

    @F.pandas_udf("array<string>")
    def labels(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = load_python_model(spec, loader)
        for arrays in batches:
            flat = [s for a in arrays if a is not None for s in a]
            predicted = iter(model.predict(flat))
            out = [None if a is None else [next(predicted) for _ in range(len(a))] for a in arrays]
            yield pd.Series(out, index=arrays.index)

    return labels


def label_sentences(sentences: DataFrame, model_path: str, text_col: str = "sentence") -> DataFrame:
    """Adds ``label`` to each row of ``sentences`` from the model at ``model_path``."""
    spark = sentences.sparkSession
    if is_python_model(spark, model_path):
        ship_package(spark)
        spec = read_model_spec(spark, model_path)
        return sentences.withColumn("label", sentence_labeler(spec)(F.col(text_col)))
    from pyspark.ml import PipelineModel

    model = PipelineModel.load(model_path)
    renamed = sentences.withColumnRenamed(text_col, "text") if text_col != "text" else sentences
    out = model.transform(renamed).withColumnRenamed("predicted", "label")
    if text_col != "text":
        out = out.withColumnRenamed("text", text_col)
    return out.select(*sentences.columns, "label")


def model_tallies(posts: DataFrame, model_path: str, fold_extremes: bool = False) -> DataFrame:
    """Per-post tallies with sentence labels from the supplied model.

    A Python model gets each post's eligible sentences as one array, so posts are never
    regrouped and the same code runs on a stream. A saved Spark ML model labels the
    exploded sentences; the labels are then counted per delivery (``msg_seq``, a unique
    key, so the shuffle is even) and joined back so posts without eligible sentences keep
    a zero tally. That path is for batch jobs.
    """
    eligible = posts.withColumn("_eligible", T.eligible_sentences(T.split_sentences(F.col("text"))))
    spark = posts.sparkSession
    if is_python_model(spark, model_path):
        ship_package(spark)
        labeler = array_labeler(read_model_spec(spark, model_path))
        labeled = eligible.withColumn("_labels", labeler(F.col("_eligible"))).drop("_eligible")
        tally = sentiment.tally_from_labels(F.col("_labels"), fold_extremes)
        return sentiment.with_tally(labeled, tally).drop("_labels")
    sentences = eligible.select("msg_seq", F.explode("_eligible").alias("sentence"))
    labels = label_sentences(sentences, model_path)
    per_post = labels.groupBy("msg_seq").agg(F.collect_list("label").alias("_labels"))
    joined = posts.join(per_post, "msg_seq", "left")
    tally = sentiment.tally_from_labels(F.col("_labels"), fold_extremes)
    return sentiment.with_tally(joined, tally).drop("_labels")
