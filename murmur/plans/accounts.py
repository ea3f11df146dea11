"""Per-account reports: heavy and automated senders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmur.functions.timeparts import utc_date
from murmur.plans.common import english_feed, english_tallies

TALLY = ("positive", "neutral", "negative")


def numeric_id_order(col: str):
    """Sort keys ordering account ids as numbers, ascending, with nulls last."""
    return [F.col(col).isNull().asc(), F.col(col).try_cast("decimal(38,0)").asc(), F.col(col).asc()]


def account_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """English-post rows and sentence classes per account (``user.id`` as text)."""
    tallies = english_tallies(spark, data_dir)
    return tallies.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("posts"), *[F.sum(c).cast("bigint").alias(c) for c in TALLY]
    )


def top_accounts(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` accounts by English-post rows on each UTC day; ties by the smaller numeric id.

    The rank filter lets Spark keep only each task's best rows per day before the
    shuffle (a window group limit), so a day's ranking never gathers all its accounts.
    """
    posts = english_feed(spark, data_dir).select(utc_date(F.col("arrival_ts")).alias("day"), "user_id")
    counts = posts.groupBy("day", "user_id").agg(F.count(F.lit(1)).alias("posts"))
    order = Window.partitionBy("day").orderBy(F.col("posts").desc(), *numeric_id_order("user_id"))
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("day", F.col("rank").cast("int").alias("rank"), "user_id", "posts")
