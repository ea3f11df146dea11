"""Shared inputs of the batch jobs: the decoded feed, English posts, the word list, tallies.

Two session settings apply to every batch job:

* ``spark.murmur.scoring`` -- how sentences are scored with the word list. ``inline`` (the default) folds the list
  into the plan, with no join and no shuffle; ``join`` joins tokens with it, for lists of any length.
* ``spark.murmur.feed.partitions`` -- spread the feed over this many partitions before it is decoded. Unset, the feed
  keeps the partitions of its scan, which saves a shuffle of the raw text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from murmur.functions.lexicon import Lexicon
from murmur.operators import messages, sentiment
from murmur.sources import read_feed, read_lexicon

SCORING = "spark.murmur.scoring"
FEED_PARTITIONS = "spark.murmur.feed.partitions"


def spread(df: DataFrame, partitions: int | str | None, *keys: str) -> DataFrame:
    """Hash-partition ``df`` on ``keys`` (``msg_seq`` by default, which is unique) if ``partitions`` is given."""
    return df.repartition(int(partitions), *(keys or ("msg_seq",))) if partitions else df


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed, over as many partitions as the session asks for."""
    return spread(read_feed(spark, data_dir), spark.conf.get(FEED_PARTITIONS, None))


def decoded_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.decode_messages(feed(spark, data_dir))


def english_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.english_posts(decoded_feed(spark, data_dir))


def scores_by_join(spark: SparkSession) -> bool:
    """Whether the session asks for scoring by a join instead of a word list folded into the plan."""
    way = spark.conf.get(SCORING, "inline")
    if way not in ("inline", "join"):
        raise ValueError(f"{SCORING} must be inline or join")
    return way == "join"


def lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """The word list, ready to be folded into a plan."""
    return Lexicon.from_table(read_lexicon(spark, data_dir))


def english_tallies(spark: SparkSession, data_dir: str, fold_extremes: bool = False) -> DataFrame:
    """English-post rows with their sentence tallies (one row per delivery)."""
    posts = english_feed(spark, data_dir)
    if scores_by_join(spark):
        return sentiment.post_tallies_by_join(posts, read_lexicon(spark, data_dir), fold_extremes)
    return sentiment.post_tallies(posts, lexicon(spark, data_dir), fold_extremes)
