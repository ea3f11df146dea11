"""What the public talks about: words on the rise and sentiment towards accounts."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmur.functions.timeparts import floor_to, utc_date
from murmur.plans.common import english_tallies
from murmur.plans.sentences import tokenized_sentences

TALLY = ("positive", "neutral", "negative")
HOURS_BEFORE = 24


def trending_terms(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Each hour, the words of eligible sentences that rose most above their share of the 24 hours before.

    A word's rise is its occurrences less those expected from its earlier share; equal rises rank by word. Hours with no words
    in them or before them are left out. Counts per hour and word are summed within tasks first, and the earlier
    hours are looked up among a word's own hourly counts, so no task holds more than one word's hours.
    """
    tokens = tokenized_sentences(spark, data_dir).select(floor_to(F.col("arrival_ts"), "1 hour").alias("hour_start"), F.explode("tokens").alias("term"))
    counts = tokens.groupBy("hour_start", "term").agg(F.count(F.lit(1)).alias("occurrences"))
    hour = F.expr("unix_seconds(hour_start) div 3600")
    counts = counts.withColumn("hour", hour)
    totals = counts.groupBy("hour").agg(F.sum("occurrences").alias("total"))
    later = totals.select(F.explode(F.sequence(F.col("hour") + 1, F.col("hour") + HOURS_BEFORE)).alias("hour"), "total")
    totals = totals.join(later.groupBy("hour").agg(F.sum("total").alias("before_total")), "hour")
    earlier = Window.partitionBy("term").orderBy("hour").rangeBetween(-HOURS_BEFORE, -1)
    words = counts.withColumn("before_count", F.coalesce(F.sum("occurrences").over(earlier), F.lit(0))).join(totals, "hour")
    # The rise times before_total: a whole number, so equal rises compare as equal.
    wide = {c: F.col(c).cast("decimal(19,0)") for c in ("occurrences", "before_total", "total", "before_count")}
    rise = wide["occurrences"] * wide["before_total"] - wide["total"] * wide["before_count"]
    ranked = words.withColumn("rise", rise).where("rise > 0").withColumn(
        "rank", F.row_number().over(Window.partitionBy("hour_start").orderBy(F.desc("rise"), "term"))
    )
    expected = (F.col("total") * F.col("before_count") / F.col("before_total")).alias("expected")
    return ranked.where(F.col("rank") <= top).select("hour_start", "rank", "term", "occurrences", "before_count", expected)


def mention_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and mentioned account, the English posts that mention it and their sentence classes.

    A post counts once for each account it names, whatever the case of the name's letters. Sentences with a mention are
    never scored, so a post's other sentences speak for it.
    """
    mentions = F.from_json(F.get_json_object("value", "$.entities.user_mentions"), "array<struct<screen_name: string>>")
    names = F.transform(mentions, lambda m: F.translate(m["screen_name"], string.ascii_uppercase, string.ascii_lowercase))
    posts = english_tallies(spark, data_dir).select(
        utc_date(F.col("arrival_ts")).alias("day"), *TALLY, F.explode(F.array_distinct(names)).alias("screen_name")
    )
    return posts.where("screen_name <> ''").groupBy("day", "screen_name").agg(
        F.count(F.lit(1)).alias("posts"), *[F.sum(c).cast("bigint").alias(c) for c in TALLY]
    )
