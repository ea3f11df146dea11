"""Models: the word list behind the model interface, ridge weights, and the classifier."""

from __future__ import annotations

import numpy as np

from murmur.plans import learn, models, rolling, sentences


def test_lexicon_model_matches_default_scorer(spark, sf_small):
    labels = models.model_sentiment(spark, sf_small).collect()
    scores = sentences.sentence_scores(spark, sf_small).select("msg_seq", "pos", "label").collect()
    assert sorted(labels) == sorted(scores)


def test_model_rolling_sentiment_matches_rolling_sentiment(spark, sf_small):
    a = sorted(models.model_rolling_sentiment(spark, sf_small).collect())
    b = sorted(rolling.rolling_sentiment(spark, sf_small).collect())
    assert a == b


def test_ridge_weights_are_the_exact_minimizer(spark, sf_mid):
    got = {r["token"]: r["weight"] for r in learn.term_weight_fit(spark, sf_mid).collect()}
    rows = learn.labeled(spark, sf_mid).select("label", "tokens").collect()
    vocab = sorted({t for r in rows for t in r["tokens"]})
    index = {t: i for i, t in enumerate(vocab)}
    x = np.zeros((len(rows), len(vocab)))
    y = np.array([learn.LABEL_TARGETS[r["label"]] for r in rows])
    for i, r in enumerate(rows):
        for t in r["tokens"]:
            x[i, index[t]] += 1
    exact = np.linalg.solve(x.T @ x + learn.RIDGE_PENALTY * np.eye(len(vocab)), x.T @ y)
    assert set(got) == set(vocab)
    for t, w in zip(vocab, exact):
        assert abs(got[t] - w) <= max(1e-3 * abs(w), 1e-4)


def test_classifier_beats_majority_label(spark, sf_mid):
    out = learn.train_sentiment_classifier(spark, sf_mid).collect()
    assert out and all(r["predicted"] in learn.LABEL_TARGETS for r in out)
    accuracy = sum(r["label"] == r["predicted"] for r in out) / len(out)
    counts = {}
    for r in out:
        counts[r["label"]] = counts.get(r["label"], 0) + 1
    assert accuracy > max(counts.values()) / len(out)
    assert all(r["sentence_id"] % 5 == 0 for r in out)


def test_spark_ml_model_through_model_interface(spark, sf_small, tmp_path):
    model_dir = str(tmp_path / "classifier")
    learn.train_sentiment_classifier(spark, sf_small, model_dir)
    labels = models.model_sentiment(spark, sf_small, model_dir).collect()
    assert labels and all(r["label"] in learn.LABEL_TARGETS for r in labels)
    windows = models.model_rolling_sentiment(spark, sf_small, model_dir).collect()
    counts = rolling.rolling_post_counts(spark, sf_small).collect()
    assert sorted(r["window_start"] for r in windows) == sorted(r["window_start"] for r in counts)
    eligible = sum(1 for _ in labels)
    assert sum(r["positive"] + r["neutral"] + r["negative"] for r in windows) <= 15 * eligible
