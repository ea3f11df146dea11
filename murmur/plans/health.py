"""Feed-health reports that sit beside the rolling jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.functions import decode
from murmur.functions.timeparts import floor_to
from murmur.operators import windows as W
from murmur.plans.common import decoded_feed, english_feed

# A post counts as late when it arrives this many seconds or more after its creation.
LATE_AFTER_SECONDS = 60


def hourly_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per UTC hour of arrival and status, to see when the feed degrades."""
    decoded = decoded_feed(spark, data_dir)
    return decoded.groupBy(floor_to(F.col("arrival_ts"), "1 hour").alias("hour_start"), "status").agg(
        F.count(F.lit(1)).alias("messages")
    )


def late_post_share_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rolling window, English posts and the share that arrived a minute or more after creation.

    Posts without a usable creation time are counted as posts but never as late.
    """
    posts = english_feed(spark, data_dir)
    created = decode.event_time(F.col("timestamp_ms"))
    late = (F.unix_micros("arrival_ts") - F.unix_micros(created)) >= F.lit(LATE_AFTER_SECONDS * 1_000_000)
    flagged = posts.withColumn("late_posts", F.coalesce(late, F.lit(False)).cast("bigint"))
    counts = W.sliding_counts(flagged, count_name="posts", sums=("late_posts",))
    return counts.select(
        "window_start", "window_end", "posts", "late_posts", (F.col("late_posts") / F.col("posts")).alias("late_share")
    )
