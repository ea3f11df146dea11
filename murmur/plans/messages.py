"""Batch jobs over raw messages: status, typed landing, quarantine, feed health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmur.operators import messages as M
from murmur.plans.common import decoded_feed, english_feed, feed
from murmur.session import fresh_dir
from murmur.sinks.tables import write_partitioned
from murmur.sources import read_feed


def message_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message tagged post, delete, no_language or malformed instead of failing on bad input."""
    return M.message_status(decoded_feed(spark, data_dir))


def message_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per status, to monitor feed health."""
    return M.message_status_counts(decoded_feed(spark, data_dir))


def english_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts of accounts whose language is exactly ``en``."""
    return english_feed(spark, data_dir).select("msg_seq", "arrival_ts", "id", "text", "utc_offset")


def land_messages(decoded: DataFrame, table_dir: str, quarantine_dir: str) -> DataFrame:
    """Write the typed message table, which is returned, and the quarantine, both partitioned by arrival date.

    Only the arrival dates present in ``decoded`` are replaced in the typed table, so rerunning a day (or
    any range of days) replaces those days and never duplicates rows. The table keeps the raw text of unusable
    messages as ``value``; the quarantine is derived from it, so every message is decoded once and a day
    without bad messages left loses its old quarantine.
    """
    raw = F.when(M.is_unusable(F.col("status")), F.col("value")).alias("value")
    landed = write_partitioned(decoded.select(*M.INGEST_COLUMNS, raw), table_dir, "arrival_ts")
    write_partitioned(M.message_quarantine(landed), quarantine_dir, "arrival_ts", whole=True)
    return landed


def message_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land the feed as the typed message table (and quarantine) and return the landed table."""
    out_dir = out_dir or fresh_dir(spark, "message-ingest")
    table_dir, quarantine_dir = f"{out_dir}/messages", f"{out_dir}/quarantine"
    return land_messages(decoded_feed(spark, data_dir), table_dir, quarantine_dir).select(*M.INGEST_COLUMNS)


def message_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Set aside unusable messages with their raw text, as a table of their own."""
    out_dir = out_dir or fresh_dir(spark, "quarantine")
    unusable = M.message_quarantine(decoded_feed(spark, data_dir))
    return write_partitioned(unusable, out_dir, "arrival_ts", whole=True).select("msg_seq", "arrival_ts", "status", "value")


def message_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which top-level JSON keys occur in the feed and in how many messages."""
    return M.message_key_profile(feed(spark, data_dir))


def deduplicated_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop redelivered copies of a message (same text byte for byte), keeping the first delivery."""
    return M.deduplicated_messages(read_feed(spark, data_dir))


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long posts take from creation to arrival, bucketed, to choose a watermark delay."""
    return M.arrival_lateness(decoded_feed(spark, data_dir))


def utc_offset_post_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """English posts per account UTC offset and their share, to size partition skew.

    The grouped result has one row per distinct offset, so the share's total is a
    window over that small result only.
    """
    counts = english_feed(spark, data_dir).groupBy("utc_offset").agg(F.count(F.lit(1)).alias("posts"))
    total = F.sum("posts").over(Window.partitionBy())
    return counts.select("utc_offset", "posts", (F.col("posts") / total).alias("share"))
