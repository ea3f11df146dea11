"""The rolling jobs over the feed archive, and reports derived from their windows.

Every window is 15 minutes long and slides by 1 minute unless a job says otherwise; a
row's time is its arrival time. Each job reads the feed once, decodes each message once,
and aggregates per one-minute pane before expanding panes into windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmur.functions import decode
from murmur.functions import formats
from murmur.functions.timeparts import MICROS_PER_MINUTE, floor_to, shift
from murmur.operators import sentences as S
from murmur.operators import windows as W
from murmur.operators import messages
from murmur.operators.gaps import missing_minutes
from murmur.plans.common import decoded_feed, english_feed, english_tallies
from murmur.session import fresh_dir
from murmur.sinks.tables import saved
from murmur.sources import read_feed

TALLY = ("positive", "neutral", "negative")


def rolling_post_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each minute, the English posts received in the last 15 minutes (redeliveries count again)."""
    counts = W.sliding_counts(english_feed(spark, data_dir))
    return counts.select("window_start", "window_end", "post_count")


def configurable_window_counts(
    spark: SparkSession, data_dir: str, size: str = "60 minutes", slide: str = "5 minutes"
) -> DataFrame:
    """Rolling English post counts with a chosen window size and slide (size a multiple of slide)."""
    counts = W.sliding_counts(english_feed(spark, data_dir), size=size, slide=slide)
    return counts.select("window_start", "window_end", "post_count")


def moving_day_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each minute, English posts and their sentence classes over the last 24 hours, to see the mood without the daily cycle."""
    minutes = saved(minute_totals(spark, data_dir), "minute-totals").withColumnRenamed("posts", "post_count")
    return W.roll_long_sums(minutes, "24 hours", W.WINDOW_SLIDE, ["post_count", *TALLY], pane_col="minute_start")


def _rolling_tallies(spark: SparkSession, data_dir: str, fold_extremes: bool) -> DataFrame:
    tallies = english_tallies(spark, data_dir, fold_extremes)
    return W.sliding_counts(tallies, sums=TALLY)


def rolling_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each minute, positive, neutral and negative eligible sentences of the last 15 minutes' English posts."""
    return _rolling_tallies(spark, data_dir, False).select("window_start", "window_end", *TALLY)


def rolling_sentiment_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling sentiment counting very positive and very negative sentences as positive and negative."""
    return _rolling_tallies(spark, data_dir, True).select("window_start", "window_end", *TALLY)


def minute_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute partial totals of English posts and sentence classes."""
    tallies = english_tallies(spark, data_dir)
    return W.pane_totals(tallies, sums=TALLY)


def roll_minute_totals(minutes: DataFrame, size: str = W.WINDOW_SIZE, slide: str = W.WINDOW_SLIDE) -> DataFrame:
    """Merge one-minute partial totals into sliding windows, each counter into itself."""
    merged = W.roll_panes(
        minutes.withColumnRenamed("posts", "post_count"),
        size,
        slide,
        {"post_count": "sum", "positive": "sum", "neutral": "sum", "negative": "sum"},
        pane_col="minute_start",
    )
    return merged.select(
        "window_start", "window_end", *[F.col(c).cast("bigint").alias(c) for c in ("post_count", *TALLY)]
    )


def window_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding 15-minute windows built from one-minute partial totals."""
    return roll_minute_totals(minute_totals(spark, data_dir))


def window_first_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling sentiment plus the id of each window's earliest English-post row (ties by lower msg_seq)."""
    tallies = english_tallies(spark, data_dir)
    measures = {
        "first": F.min(messages.delivery_order(F.col("arrival_ts"), F.col("msg_seq"))),
        **{c: F.sum(c) for c in TALLY},
    }
    panes = W.pane_aggregate(tallies, "arrival_ts", W.WINDOW_SLIDE, measures)
    rolled = W.roll_panes(panes, W.WINDOW_SIZE, W.WINDOW_SLIDE, {"first": "min", **{c: "sum" for c in TALLY}})
    rolled = rolled.withColumn("msg_seq", messages.delivery_number(F.col("first")))
    # Only the messages that come first in some window are decoded for their ids.
    named = read_feed(spark, data_dir).join(rolled.select("msg_seq").distinct(), "msg_seq", "left_semi")
    ids = messages.decode_messages(named).select("msg_seq", F.col("id").alias("first_id"))
    return rolled.join(ids, "msg_seq").select(
        "window_start", "window_end", "first_id", *[F.col(c).cast("bigint").alias(c) for c in TALLY]
    )


def distinct_post_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling English post counts where a post id counts once, at its earliest arrival.

    The earliest arrival per id is a partial (map-side) min, so a hot id costs one row
    per task in the shuffle. Rows without an id each count: they are told apart by their delivery number.
    """
    unnamed = F.when(F.col("id").isNull(), F.col("msg_seq")).alias("unnamed")
    firsts = english_feed(spark, data_dir).groupBy("id", unnamed).agg(F.min("arrival_ts").alias("arrival_ts"))
    return W.sliding_counts(firsts).select("window_start", "window_end", "post_count")


def event_time_post_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling English post counts by creation time (``timestamp_ms``), late arrivals included."""
    posts = english_feed(spark, data_dir).withColumn("created", decode.event_time(F.col("timestamp_ms")))
    return W.sliding_counts(posts, time_col="created").select("window_start", "window_end", "post_count")


def language_mix_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling post counts per exact account language (posts of any language)."""
    rows = messages.posts(decoded_feed(spark, data_dir))
    counts = W.sliding_counts(rows, keys=["user_lang"], count_name="posts")
    return counts.select("window_start", "window_end", "user_lang", "posts")


def utc_offset_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling sentiment per account UTC offset; null offsets form their own group."""
    tallies = english_tallies(spark, data_dir)
    counts = W.sliding_counts(tallies, keys=["utc_offset"], sums=TALLY)
    return counts.select("window_start", "window_end", "utc_offset", "post_count", *TALLY)


def drop_reason_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling counts of sentences per outcome: kept, or the rule that dropped them."""
    rows = S.eligible_sentences(S.post_sentences(english_feed(spark, data_dir)))
    rows = rows.select("arrival_ts", S.outcome_column().alias("outcome"))
    counts = W.sliding_counts(rows, keys=["outcome"], count_name="sentences")
    return counts.select("window_start", "window_end", "outcome", "sentences")


def _account_order(user_id: F.Column) -> F.Column:
    """Tie order among accounts with equal posts: real ids before null, then smaller numeric id."""
    return F.struct(user_id.isNull().alias("no_id"), user_id.try_cast("decimal(38,0)").alias("num"), user_id.alias("id"))


def window_busiest_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window, the account with the most English-post rows (ties by smaller numeric id) and its share.

    Counting every (account, window) pair would expand each account's minutes into 15
    windows. Instead only *busy* minutes are expanded -- those in which an account posted twice, or
    posted again within less than a window before or after: an account with two or more posts in a window
    has only busy minutes there. Where every account has one post, the answer is the
    first account in tie order, which is a plain per-minute minimum rolled into windows.
    The posts per account and minute are written once and everything else is derived from them.
    """
    posts = english_feed(spark, data_dir).select("user_id", "arrival_ts")
    per_minute = W.pane_aggregate(posts, "arrival_ts", W.WINDOW_SLIDE, {"n": F.count(F.lit(1))}, keys=["user_id"])
    path = fresh_dir(spark, "account-minutes")
    per_minute.write.parquet(path)
    per_minute = spark.read.schema(per_minute.schema).parquet(path)
    span = F.lit((W.panes_per_window(W.WINDOW_SIZE, W.WINDOW_SLIDE) - 1) * MICROS_PER_MINUTE)
    step = Window.partitionBy("user_id").orderBy("pane_start")
    at = F.unix_micros("pane_start")
    after, before = at - F.lag(at).over(step), F.lead(at).over(step) - at
    busy = per_minute.withColumn("gap", F.least(after, before)).where((F.col("n") >= 2) | (F.col("gap") <= span))
    per_account = W.roll_panes(busy, W.WINDOW_SIZE, W.WINDOW_SLIDE, {"n": "sum"}, keys=["user_id"])
    rank = F.struct(F.col("n"), F.lit(0) - F.col("user_id").isNull().cast("int"), (-F.col("user_id").try_cast("decimal(38,0)")))
    best_burst = per_account.groupBy("window_start").agg(F.max_by(F.struct("user_id", "n"), rank).alias("burst"))
    panes = per_minute.groupBy("pane_start").agg(F.sum("n").alias("total"), F.min(_account_order(F.col("user_id"))).alias("first"))
    windows = W.roll_panes(panes, W.WINDOW_SIZE, W.WINDOW_SLIDE, {"total": "sum", "first": "min"})
    joined = windows.join(best_burst, "window_start", "left")
    burst_wins = F.coalesce(F.col("burst.n"), F.lit(0)) >= 2
    top_id = F.when(burst_wins, F.col("burst.user_id")).otherwise(F.col("first.id"))
    top_posts = F.when(burst_wins, F.col("burst.n")).otherwise(F.lit(1)).cast("bigint")
    return joined.select(
        "window_start",
        top_id.alias("top_user_id"),
        top_posts.alias("top_posts"),
        (top_posts / F.col("total")).alias("share"),
    )


def hourly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly, non-overlapping English post counts and sentence totals."""
    tallies = english_tallies(spark, data_dir)
    hours = W.pane_totals(tallies, slide="1 hour", count_name="post_count", sums=TALLY, start_name="hour_start")
    return hours.select("hour_start", "post_count", *TALLY)


def hourly_distinct_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct accounts and English-post rows per UTC hour of arrival."""
    posts = english_feed(spark, data_dir).select(floor_to(F.col("arrival_ts"), "1 hour").alias("hour_start"), "user_id")
    # Distinct (hour, account) first: a partial aggregate that collapses hot accounts per task.
    per_account = posts.groupBy("hour_start", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_account.groupBy("hour_start").agg(
        F.count("user_id").alias("accounts"), F.sum("n").cast("bigint").alias("posts")
    )


def sentiment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window, the shares of positive, neutral and negative among counted sentences."""
    windows = rolling_sentiment(spark, data_dir)
    counted = F.col("positive") + F.col("neutral") + F.col("negative")

    def share(c):
        return F.when(F.col("counted") != 0, F.col(c) / F.col("counted"))

    return windows.withColumn("counted", counted).select(
        "window_start",
        "counted",
        share("positive").alias("positive_share"),
        share("neutral").alias("neutral_share"),
        share("negative").alias("negative_share"),
    )


def sentiment_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each window against the window starting 15 minutes earlier (an equi-join on the shifted start)."""
    windows = rolling_sentiment(spark, data_dir).select("window_start", "positive", "negative")
    earlier = windows.select(
        shift(F.col("window_start"), 15 * MICROS_PER_MINUTE).alias("window_start"),
        F.col("positive").alias("prev_positive"),
        F.col("negative").alias("prev_negative"),
    )
    joined = windows.join(earlier, "window_start", "left")
    return joined.select(
        "window_start",
        "positive",
        "negative",
        "prev_positive",
        "prev_negative",
        (F.col("positive") - F.col("prev_positive")).alias("delta_positive"),
        (F.col("negative") - F.col("prev_negative")).alias("delta_negative"),
    )


def result_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rolling sentiment window as the JSON document the store receives, bounds included."""
    windows = rolling_sentiment(spark, data_dir)
    doc = formats.window_document(
        F.col("window_start"), F.col("window_end"), F.col("positive"), F.col("neutral"), F.col("negative")
    )
    return windows.select("window_start", doc.alias("document"))


def legacy_result_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each window's totals as the original three-counter document (no window bounds)."""
    windows = rolling_sentiment(spark, data_dir)
    doc = formats.counters_document(F.col("positive"), F.col("neutral"), F.col("negative"))
    return windows.select("window_start", doc.alias("document"))


def idle_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes between the first and last arrival in which no message arrived at all."""
    feed = read_feed(spark, data_dir).select(floor_to(F.col("arrival_ts"), "1 minute").alias("minute_start"))
    return missing_minutes(spark, feed, "minute_start")
