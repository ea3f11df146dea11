"""Backfilling the rolling counts and sentiment over the archive as a day-partitioned table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.functions.timeparts import MICROS_PER_DAY, duration_micros, utc_date
from murmur.functions.decode import STATUS_POST
from murmur.operators import messages as M
from murmur.operators import sentiment
from murmur.operators import windows as W
from murmur.plans.common import lexicon
from murmur.session import fresh_dir
from murmur.sinks.tables import DATE_PARTITION, replace_partitions
from murmur.sources import read_feed

TALLY = ("positive", "neutral", "negative")
REPORT_COLUMNS = ("day", "window_start", "window_end", "post_count", *TALLY)


def _utc_midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def daily_windows(
    spark: SparkSession, data_dir: str, first_day: dt.date | None = None, last_day: dt.date | None = None
) -> DataFrame:
    """Rolling counts and sentiment for windows starting on ``first_day`` .. ``last_day`` (UTC).

    A window starting on a day holds rows up to 15 minutes into the next day, so the
    feed is read from the first day's midnight to 15 minutes past the last day; the
    arrival-time filter reaches the Parquet scan. A window's values therefore never
    depend on how the archive is split into days.
    """
    feed = read_feed(spark, data_dir)
    span = duration_micros(W.WINDOW_SIZE)
    if first_day is not None:
        feed = feed.where(F.col("arrival_ts") >= F.lit(_utc_midnight(first_day)))
    if last_day is not None:
        end = _utc_midnight(last_day) + dt.timedelta(microseconds=MICROS_PER_DAY + span)
        feed = feed.where(F.col("arrival_ts") < F.lit(end))
    tallies = sentiment.post_tallies(M.english_posts(M.decode_messages(feed)), lexicon(spark, data_dir))
    windows = W.sliding_counts(tallies, sums=TALLY).withColumn("day", utc_date(F.col("window_start")))
    if first_day is not None:
        windows = windows.where(F.col("day") >= F.lit(first_day))
    if last_day is not None:
        windows = windows.where(F.col("day") <= F.lit(last_day))
    return windows.select(*REPORT_COLUMNS)


def daily_windows_from_landed(
    spark: SparkSession,
    landed_dir: str,
    data_dir: str,
    first_day: dt.date | None = None,
    last_day: dt.date | None = None,
) -> DataFrame:
    """The same windows from the typed message table that the landing jobs write.

    The typed table is partitioned by arrival date and already decoded, so a backfill of
    a few days lists and reads only those days' partitions (plus the next day, cut at
    15 minutes past midnight) and parses no JSON.
    """
    typed = spark.read.parquet(landed_dir)
    span = duration_micros(W.WINDOW_SIZE)
    if first_day is not None:
        typed = typed.where(F.col(DATE_PARTITION) >= F.lit(first_day))
        typed = typed.where(F.col("arrival_ts") >= F.lit(_utc_midnight(first_day)))
    if last_day is not None:
        typed = typed.where(F.col(DATE_PARTITION) <= F.lit(last_day + dt.timedelta(days=1)))
        end = _utc_midnight(last_day) + dt.timedelta(microseconds=MICROS_PER_DAY + span)
        typed = typed.where(F.col("arrival_ts") < F.lit(end))
    posts = typed.where((F.col("status") == F.lit(STATUS_POST)) & (F.col("user_lang") == F.lit(M.ENGLISH)))
    tallies = sentiment.post_tallies(posts.select(*M.INGEST_COLUMNS), lexicon(spark, data_dir))
    windows = W.sliding_counts(tallies, sums=TALLY).withColumn("day", utc_date(F.col("window_start")))
    if first_day is not None:
        windows = windows.where(F.col("day") >= F.lit(first_day))
    if last_day is not None:
        windows = windows.where(F.col("day") <= F.lit(last_day))
    return windows.select(*REPORT_COLUMNS)


def daily_window_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_day: dt.date | None = None,
    last_day: dt.date | None = None,
) -> DataFrame:
    """Backfill the days ``first_day`` .. ``last_day`` (all days by default) and return the table.

    Every day of the range is replaced, those that have become empty included; other days stay.
    """
    out_dir = out_dir or fresh_dir(spark, "daily-window-report")
    first, last = first_day or dt.date.min, last_day or dt.date.max
    windows = daily_windows(spark, data_dir, first_day, last_day)
    return replace_partitions(windows, out_dir, "day", lambda day: first <= day <= last).select(*REPORT_COLUMNS)
