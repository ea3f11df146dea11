"""Weights that spread over a network of words that occur together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.sinks.tables import saved

#: The root of the sum of squared errors at which the solution counts as exact; no single weight is off by more.
TOLERANCE = 1e-5


def word_links(tokenized: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Words with the number of sentences that hold them, and the links (u, v, link) between words, in both directions.

    A link is the number of shared sentences times the logarithm of how much that exceeds chance; links no stronger than chance are left out.
    """
    sentences = tokenized.select(F.array_distinct("tokens").alias("tokens"))
    total = sentences.count()
    words = saved(sentences.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count("*").alias("sentences")), "words")
    ordered = sentences.select(F.sort_array("tokens").alias("tokens"))
    pairs = ordered.select(F.posexplode("tokens").alias("at", "u"), "tokens").select("u", F.explode(F.expr("slice(tokens, at + 2, size(tokens))")).alias("v"))
    shared = pairs.groupBy("u", "v").agg(F.count("*").alias("n"))
    for side in ("u", "v"):
        shared = shared.join(words.select(F.col("token").alias(side), F.col("sentences").alias(f"n_{side}")), side)
    n = F.col("n")
    links = shared.withColumn("link", n * F.log(n * total / (F.col("n_u") * F.col("n_v")))).where("link > 0")
    both = F.explode(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v"))))
    return words, saved(links.select("link", both.alias("e")).select("e.u", "e.v", "link"), "word-links")


def spread_weights(words: DataFrame, links: DataFrame, known: DataFrame) -> DataFrame:
    """token and weight of all ``words`` without a known weight (token, weight).

    Each weight is the sum of link times weight over the linked words, divided by 1 plus the sum of the links. These equations are
    solved together by conjugate gradients, scaled by each word's own factor: every step is a join of the links with the words, and only a few sums reach the
    driver.
    """
    free = words.join(known, "token", "left_anti").select("token")
    inner = links.join(free.withColumnRenamed("token", "u"), "u", "left_semi")
    given = inner.join(known.select(F.col("token").alias("v"), "weight"), "v", "left").groupBy(F.col("u").alias("token"))
    sides = given.agg(F.sum("link").alias("links"), F.sum(F.col("link") * F.col("weight")).alias("pull"))
    scale, pull = 1 + F.coalesce("links", F.lit(0.0)), F.coalesce("pull", F.lit(0.0))
    start = free.join(sides, "token", "left").select("token", scale.alias("scale"), F.lit(0.0).alias("weight"), pull.alias("rest"))
    state = saved(start.withColumn("step", F.col("rest") / F.col("scale")), "weights")
    inner = saved(inner.join(known.select(F.col("token").alias("v")), "v", "left_anti"), "free-links")
    while True:
        gap = state.agg(F.sum(F.col("rest") * F.col("rest")).alias("error"), F.sum(F.col("rest") * F.col("rest") / F.col("scale")).alias("scaled")).first()
        if not gap.error or gap.error**0.5 <= TOLERANCE:
            return state.select("token", "weight")
        moved = inner.join(state.select(F.col("token").alias("v"), "step"), "v").groupBy(F.col("u").alias("token")).agg(F.sum(F.col("link") * F.col("step")).alias("moved"))
        image = F.col("scale") * F.col("step") - F.coalesce("moved", F.lit(0.0))
        state = saved(state.join(moved, "token", "left").withColumn("image", image).drop("moved"), "weights")
        length = gap.scaled / state.agg(F.sum(F.col("step") * F.col("image"))).first()[0]
        state = state.withColumn("weight", F.col("weight") + length * F.col("step")).withColumn("rest", F.col("rest") - length * F.col("image"))
        turn = state.agg(F.sum(F.col("rest") * F.col("rest") / F.col("scale"))).first()[0] / gap.scaled
        state = saved(state.withColumn("step", F.col("rest") / F.col("scale") + turn * F.col("step")).drop("image"), "weights")
