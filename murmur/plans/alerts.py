"""Alerts on windows whose mood is unusual against the time before them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.operators import windows as W
from murmur.plans.rolling import TALLY, minute_totals, roll_minute_totals
from murmur.sinks.tables import saved

# Standard errors above the usual share from which a window is reported.
ALERT_FROM = 3.0


def unusual_windows(minutes: DataFrame, baseline: str = "30 days") -> DataFrame:
    """Rolling windows with a test of their share of negative sentences against the ``baseline`` before each of them.

    ``minutes`` holds one-minute totals. ``z`` is how many standard errors the window's negative sentences lie above what the baseline's
    share would give; it is null where either side has no sentences or the baseline knows only one outcome. Minutes without posts
    change nothing, and a baseline that reaches back before the first minute uses what there is. The baseline's sums come from running
    totals, so its length costs nothing.
    """
    counted = sum((F.col(c) for c in TALLY[1:]), F.col(TALLY[0]))
    windows = roll_minute_totals(minutes).select("window_start", "window_end", counted.alias("counted"), "negative")
    measured = minutes.select("minute_start", counted.alias("base_counted"), F.col("negative").alias("base_negative"))
    before = W.roll_long_sums(measured, baseline, W.WINDOW_SLIDE, ["base_counted", "base_negative"], pane_col="minute_start")
    before = before.select(F.col("window_end").alias("window_start"), "base_counted", "base_negative")
    both = windows.join(before, "window_start", "left").fillna(0, ["base_counted", "base_negative"])
    share = F.try_divide(F.col("base_negative"), F.col("base_counted"))
    spread = F.sqrt(F.col("counted") * share * (1 - share))
    z = F.when(spread > 0, (F.col("negative") - F.col("counted") * share) / spread)
    tested = both.withColumn("z", z).withColumn("alert", F.coalesce(F.col("z") >= ALERT_FROM, F.lit(False)))
    return tested.select("window_start", "window_end", "counted", "negative", "base_counted", "base_negative", "z", "alert")


def sentiment_alerts(spark: SparkSession, data_dir: str, baseline: str = "3 days") -> DataFrame:
    """Each minute, whether the last 15 minutes hold unusually many negative sentences against the days before them."""
    return unusual_windows(saved(minute_totals(spark, data_dir), "minute-totals"), baseline)
