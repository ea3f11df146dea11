"""Rolling counts by creation time that are corrected when posts arrive late.

A window's count is published at its end, and again at the end of each later minute in which more of its posts arrived, up to a
horizon. Posts are first counted per minute of creation and arrival, and the state of a window is two numbers, however many posts and
publications it has. Timers publish windows that get no more posts and drop the state once the horizon has passed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from murmur.functions import decode
from murmur.functions.timeparts import duration_micros, floor_to, shift
from murmur.operators.windows import WINDOW_SIZE, WINDOW_SLIDE, panes_per_window
from murmur.session import settings, ship_package
from murmur.sources.tables import stream_feed
from murmur.streaming import rolling

HORIZON = "60 minutes"
# How long after its last post a window may stay open: its length, the horizon and a minute to spare.
LIFETIME = "76 minutes"
REVISIONS = "window_start TIMESTAMP, window_end TIMESTAMP, revision INT, as_of TIMESTAMP, post_count BIGINT"
PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def timestamp(millis: int) -> dt.datetime:
    """The time as a worker hands it to Spark, whatever the worker's own time zone."""
    return dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(milliseconds=millis)


class WindowRevisions(StatefulProcessor):
    """Keeps two numbers per window: its posts so far and how often it was published.

    A micro-batch brings only minutes that have ended, so each count that is due by the watermark is final and leaves at once. Only the
    posts of a window that hasn't ended wait, for its first publication.
    """

    def __init__(self, size: str, horizon: str) -> None:
        self.size, self.horizon = duration_micros(size) // 1000, duration_micros(horizon) // 1000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.known = handle.getValueState("known", "posts BIGINT, revisions INT")

    def published(self, start: int, revision: int, as_of: int, posts: int) -> Row:
        end = timestamp(start + self.size)
        return Row(window_start=timestamp(start), window_end=end, revision=revision, as_of=timestamp(as_of), post_count=posts)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        start, now = key[0], timerValues.getCurrentWatermarkInMs()
        end = start + self.size
        added: dict[int, int] = {}
        for row in rows:
            added[row.as_of] = added.get(row.as_of, 0) + row.posts
        known = self.known.get()
        posts, revisions = known or (0, 0)
        if posts and not revisions:
            added.setdefault(end, 0)
        for as_of in sorted(added):
            posts += added[as_of]
            if as_of <= now:
                yield self.published(start, revisions, as_of, posts)
                revisions += 1
        if now >= end + self.horizon:
            self.known.clear()
            return
        self.known.update((posts, revisions))
        if not known:
            self.handle.registerTimer(end + self.horizon)
            if not revisions:
                self.handle.registerTimer(end)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        known, end = self.known.get(), key[0] + self.size
        if not known:
            return
        posts, revisions = known
        if not revisions:
            yield self.published(key[0], 0, end, posts)
            self.known.update((posts, 1))
        if expiredTimerInfo.getExpiryTimeInMs() >= end + self.horizon:
            self.known.clear()

    def close(self) -> None:
        pass


def revised_counts(
    messages: DataFrame,
    heartbeats: DataFrame | None = None,
    delay: str = rolling.DELAY,
    horizon: str = HORIZON,
    size: str = WINDOW_SIZE,
    slide: str = WINDOW_SLIDE,
) -> DataFrame:
    """One row per window and publication: ``window_start, window_end, revision, as_of, post_count``.

    ``post_count`` holds the window's English posts that arrived before ``as_of``, redeliveries again, and ``revision`` numbers a
    window's rows from 0. ``horizon`` is a whole number of slides; posts that would only be published later than that after the window's
    end are left out. So are posts without a creation time.
    """
    panes_per_window(horizon, slide)
    step, length = duration_micros(slide), duration_micros(size)
    posts = rolling.english_or_beat(messages, heartbeats).withWatermark("arrival_ts", delay)
    created = F.when(F.col("english") == 0, F.col("arrival_ts")).otherwise(decode.event_time(F.col("timestamp_ms")))
    panes = (
        posts.withColumn("created", floor_to(created, slide))
        .where("created is not null")
        .groupBy(F.window("arrival_ts", slide).alias("arrived"), "created")
        .agg(F.sum("english").alias("posts"))
        .where("posts > 0")
    )
    back = F.explode(F.sequence(F.lit(0), F.lit(panes_per_window(size, slide) - 1))).alias("back")
    windows = panes.select(F.window_time("arrived").alias("arrived_by"), F.col("arrived.end").alias("closed"), "created", "posts", back)
    start = shift(F.col("created"), -F.col("back").cast("bigint") * F.lit(step).cast("bigint"))
    end = shift(start, length)
    as_of = F.greatest("closed", end)
    due = windows.where(as_of <= shift(end, duration_micros(horizon)))
    keyed = due.select("arrived_by", F.unix_millis(start).alias("start"), F.unix_millis(as_of).alias("as_of"), "posts")
    ship_package(messages.sparkSession)
    return keyed.groupBy("start").transformWithState(WindowRevisions(size, horizon), REVISIONS, "append", "eventTime")


def start_revised_counts(
    spark: SparkSession,
    landing_dir: str,
    heartbeat_dir: str,
    checkpoint_dir: str,
    output_dir: str,
    horizon: str = HORIZON,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    delay: str = rolling.DELAY,
    interval: str = rolling.INTERVAL,
    name: str | None = None,
) -> StreamingQuery:
    """Start the stream of corrected counts, which appends each publication once to Parquet files.

    Timers need state in RocksDB, so this query uses it whatever the session's setting.
    """
    feed = rolling.observed(stream_feed(spark, landing_dir, max_files_per_trigger))
    counts = revised_counts(feed, rolling.heartbeat_stream(spark, heartbeat_dir), delay, horizon)
    writer = rolling.standing(counts, checkpoint_dir, available_now, interval, name)
    with settings(spark, {**rolling.WINDOW_STATE, PROVIDER: ROCKSDB}):
        return writer.format("parquet").start(output_dir)
