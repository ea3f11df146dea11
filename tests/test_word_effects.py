"""Learned abbreviations, effects of words on those after them, and weights spread over linked words, each against a direct computation."""

from __future__ import annotations

import collections
import math
import random

import numpy as np
from pyspark.sql import functions as F

from murmur.functions.text import split_sentences
from murmur.operators import context
from murmur.operators.abbreviations import learn_abbreviations, sentences_with_abbreviations
from murmur.operators.context import learn_context, score_in_context
from murmur.operators.networks import spread_weights, word_links
from murmur.plans import learn, sentences


def test_abbreviations_are_learned_and_not_cut(spark):
    # Texts made up for the test, with their sentences.
    draw, made = random.Random(2), []
    words = ["".join(draw.choice("abcdefgh") for _ in range(draw.randrange(3, 8))) for _ in range(80)]
    for _ in range(300):
        post = []
        for _ in range(draw.randrange(1, 4)):
            inner = [draw.choice(["Dr.", "approx.", "e.g."]) if draw.random() < 0.15 else draw.choice(words) for _ in range(8)]
            post.append(" ".join([*inner, draw.choice(words)]) + draw.choice(".!?"))
        made.append(post)
    posts = spark.createDataFrame([(k, " \t ".join(post)) for k, post in enumerate(made)] + [(1000, None), (1001, " "), (1002, "It was Dr.")], "msg_seq long, text string")
    learned = learn_abbreviations(posts)
    assert {r[0] for r in learned.collect()} == {"dr", "approx", "e.g"}
    got = collections.defaultdict(list)
    for row in sentences_with_abbreviations(posts, learned).orderBy("msg_seq", "pos").collect():
        assert row.pos == len(got[row.msg_seq])
        got[row.msg_seq].append(row.sentence)
    assert got == {**dict(enumerate(made)), 1001: [""], 1002: ["It was Dr."]}
    plain = posts.select("msg_seq", F.posexplode(split_sentences(F.col("text"))).alias("pos", "sentence"))
    assert sorted(plain.collect()) == sorted(sentences_with_abbreviations(posts, learned.limit(0)).collect())
    assert learn_abbreviations(posts.limit(0)).count() == 0


LEXICON = [("good", 3), ("bad", -3), ("so-so", 1)]


def test_not_good_is_no_longer_positive(spark):
    labelled = [("good", 2.5), ("not good", -2.5), ("very good", 5.0), ("bad", -2.5), ("not bad", 2.5), ("very bad", -5.0)] * 20
    rows = spark.createDataFrame([(k, text.split(), target) for k, (text, target) in enumerate(labelled)], "sentence_id long, tokens array<string>, target double")
    terms = spark.createDataFrame(LEXICON, "term string, weight int")
    factors = learn_context(rows, terms, penalty=1.0)
    texts = ["it is not good", "very good", "not one two good", "not one two three good", "good not", "", "nothing"]
    feed = spark.createDataFrame([(k, 0, text.split()) for k, text in enumerate(texts)], "msg_seq long, pos int, tokens array<string>")
    labels = [r.label for r in score_in_context(feed, terms, factors).orderBy("msg_seq").collect()]
    assert labels == ["Negative", "Very positive", "Negative", "Positive", "Positive", "Neutral", "Neutral"]
    plain = [r.score for r in score_in_context(feed, terms, learn_context(rows.limit(0), terms, 1.0)).orderBy("msg_seq").collect()]
    assert plain == [3, 3, 3, 3, 3, 0, 0]


def test_context_scores_equal_the_exact_minimum(spark, sf_mid):
    weights = {r.term: r.weight for r in spark.read.parquet(f"{sf_mid}/lexicon_terms.parquet").collect()}
    rows = [(r.tokens, learn.LABEL_TARGETS[r.label] * 2.5) for r in learn.labeled(spark, sf_mid).select("tokens", "label").collect()]
    index = {t: k for k, t in enumerate(sorted({t for tokens, _ in rows for t in tokens}))}
    x, y = np.zeros((len(rows), len(index))), np.zeros(len(rows))
    for k, (tokens, target) in enumerate(rows):
        values = [weights.get(t, 0) for t in tokens]
        y[k] = target - sum(values)
        for at, token in enumerate(tokens):
            x[k, index[token]] += sum(values[at + 1 : at + 4])
    factors = np.linalg.solve(x.T @ x + 10 * np.eye(len(index)), x.T @ y)
    tokens = {(r.msg_seq, r.pos): r.tokens for r in sentences.sentence_tokens(spark, sf_mid).collect()}
    got = learn.negation_aware_scores(spark, sf_mid).collect()
    assert len(got) == len(tokens)
    for row in got:
        own = tokens[row.msg_seq, row.pos]
        effects = [factors[index[t]] if t in index else 0 for t in own]
        exact = sum(weights.get(t, 0) * (1 + sum(effects[max(0, at - 3) : at])) for at, t in enumerate(own))
        assert math.isclose(row.score, exact, rel_tol=1e-3, abs_tol=1e-3)


def test_learning_joins_labelled_sentences_with_the_vocabulary_only(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(context, "saved", lambda rows, label: seen.append(rows) or rows)
    rows = spark.createDataFrame([(k, ["not", "good"][k % 2 :], 5.0 * (k % 2) - 2.5) for k in range(20)], "sentence_id long, tokens array<string>, target double")
    learn_context(rows, spark.createDataFrame(LEXICON, "term string, weight int"), penalty=1.0)
    plan = seen[0]._jdf.queryExecution().optimizedPlan().toString()
    # One join adds the weights to the vocabulary, the other adds the vocabulary to the sentences' words, which a join can't send to every worker.
    assert [line.split("Join ")[1].split(",")[0] for line in plan.splitlines() if "Join " in line] == ["LeftOuter", "LeftOuter"]


def test_spread_weights_solve_their_equations(spark):
    draw = random.Random(4)
    made = [[draw.choice("abcdefghijklmnop") for _ in range(draw.randrange(1, 6))] for _ in range(200)] + [["alone"], [], ["good", "q"], ["good", "q"]]
    known = {"a": 4.0, "b": -2.0, "good": 3.0}
    sets = [set(tokens) for tokens in made]
    held = collections.Counter(t for s in sets for t in s)
    free = sorted(set(held) - set(known))
    a, b = np.eye(len(free)), np.zeros(len(free))
    for i, u in enumerate(free):
        for v in held:
            n = sum(u in s and v in s for s in sets)
            link = max(0, n * math.log(n * len(sets) / (held[u] * held[v]))) if n and u != v else 0
            a[i, i] += link
            if v in known:
                b[i] += link * known[v]
            elif link:
                a[i, free.index(v)] -= link
    exact = dict(zip(free, np.linalg.solve(a, b), strict=True))
    words, links = word_links(spark.createDataFrame([(t,) for t in made], "tokens array<string>"))
    assert {r.token: r.sentences for r in words.collect()} == held
    got = {r.token: r.weight for r in spread_weights(words, links, spark.createDataFrame(list(known.items()), "token string, weight double")).collect()}
    assert got.keys() == exact.keys() and all(math.isclose(got[t], exact[t], rel_tol=1e-3, abs_tol=1e-4) for t in free)
    assert spread_weights(words.limit(0), links, words.selectExpr("token", "1D as weight")).count() == 0
