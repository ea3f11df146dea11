"""The rolling jobs as standing Structured Streaming queries.

Messages are read from a landing folder as a file stream (files are taken oldest
first). Time is the arrival time; each window is aggregated in the state store and written
once, in append mode, when the watermark passes its end. The watermark stays ``DELAY`` behind the latest arrival
time, so files and heartbeats may land out of order by that much without a post being lost. Sinks are checkpointed file
sinks, so a stop and a restart from the checkpoint neither lose nor repeat a window.

Spark's watermark only moves when rows arrive. To close the last windows of an idle
stream, a *heartbeat* -- a one-row file holding only an arrival time -- is landed in a
separate heartbeat folder that the query reads as a second stream. Heartbeats reach the
aggregation with weight zero, so they move the watermark without being counted; windows
that hold only heartbeats are dropped after aggregation. A heartbeat says that everything which arrived before its time has
landed, up to the delay. A live deployment lands one every minute or so (``python -m murmur heartbeat``); a bounded replay lands one after its input is drained
(:func:`drain`).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from murmur.functions import formats
from murmur.functions.lexicon import Lexicon
from murmur.functions.timeparts import duration_micros
from murmur.operators import messages as M
from murmur.operators import sentiment
from murmur.operators.model import is_python_model, model_tallies
from murmur.operators.windows import WINDOW_SIZE, WINDOW_SLIDE
from murmur.session import settings
from murmur.sinks.documents import StoreOptions, batch_document_writer, document_folder
from murmur.sources.tables import FEED_SCHEMA, stream_feed

TALLY = ("positive", "neutral", "negative")
# How far files and heartbeats may land out of arrival order.
DELAY = "2 minutes"
# How often a standing query looks for new files.
INTERVAL = "1 minute"
# The name under which progress reports hold a batch's arrivals.
ARRIVALS = "arrivals"
# Posts are summed by minute before they are dealt out, so the state of a windowed stream is a few thousand rows at any volume.
# Every partition costs each micro-batch a task and a commit per aggregation. A checkpoint keeps the number that it began with.
WINDOW_STATE = {"spark.sql.shuffle.partitions": "4"}


def heartbeat_stream(spark: SparkSession, heartbeat_dir: str) -> DataFrame:
    """Heartbeat files as a stream with the feed's schema (value null)."""
    return spark.readStream.schema(FEED_SCHEMA).parquet(heartbeat_dir)


def write_heartbeat(spark: SparkSession, heartbeat_dir: str, at: dt.datetime) -> None:
    """Land one heartbeat row at arrival time ``at``."""
    row = spark.createDataFrame([(-1, None, at, None)], FEED_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(heartbeat_dir)


def english_or_beat(messages: DataFrame, heartbeats: DataFrame | None) -> DataFrame:
    """English posts of the stream, plus heartbeat rows, with an ``english`` weight column."""
    posts = M.english_posts(M.decode_messages(messages)).withColumn("english", F.lit(1))
    if heartbeats is None:
        return posts
    # A heartbeat keeps only its arrival time; every other column is null and it weighs 0.
    columns = [
        F.col("arrival_ts") if f.name == "arrival_ts" else F.lit(None).cast(f.dataType).alias(f.name)
        for f in posts.schema.fields
        if f.name != "english"
    ]
    beats = heartbeats.select(*columns, F.lit(0).alias("english"))
    return posts.unionByName(beats)


def _windowed(rows: DataFrame, sums: dict[str, F.Column], size: str, slide: str, merges=None) -> DataFrame:
    """Stream aggregation into sliding windows by panes, as two chained stateful steps.

    Rows are first summed per ``slide``-long pane; each closed pane is then added into
    the ``size / slide`` windows that contain it (``window_time`` gives the pane's
    event time). A row updates one pane instead of every window, and the second step
    only sees one row per pane. Both steps run in append mode under the same watermark.
    """
    panes = rows.groupBy(F.window("arrival_ts", slide).alias("p")).agg(
        *[expr.alias(name) for name, expr in sums.items()]
    )
    timed = panes.select(F.window_time("p").alias("pane_time"), *sums.keys())
    merges = merges or {}
    return timed.groupBy(F.window("pane_time", size, slide).alias("w")).agg(
        *[merges.get(name, F.sum)(name).alias(name) for name in sums]
    )


def rolling_counts(
    messages: DataFrame,
    heartbeats: DataFrame | None = None,
    delay: str = DELAY,
    size: str = WINDOW_SIZE,
    slide: str = WINDOW_SLIDE,
) -> DataFrame:
    """Closed windows of English post counts: ``window_start, window_end, post_count``."""
    rows = english_or_beat(messages, heartbeats).withWatermark("arrival_ts", delay)
    counts = _windowed(rows, {"post_count": F.sum("english")}, size, slide)
    return counts.where(F.col("post_count") > 0).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), F.col("post_count").cast("bigint")
    )


def observed(messages: DataFrame) -> DataFrame:
    """``messages``, whose number and newest arrival each progress report of the query then holds."""
    newest = F.unix_micros(F.max("arrival_ts"))
    return messages.observe(ARRIVALS, F.count(F.lit(1)).alias("messages"), newest.alias("newest_arrival_us"))


def rolling_sentiment(
    messages: DataFrame,
    scorer: Lexicon | str,
    heartbeats: DataFrame | None = None,
    delay: str = DELAY,
    size: str = WINDOW_SIZE,
    slide: str = WINDOW_SLIDE,
    fold_extremes: bool = False,
) -> DataFrame:
    """Closed windows of sentence totals: ``window_start, window_end, positive, neutral, negative``.

    Posts are scored one by one inside their rows (never regrouped by post id); a
    window exists when it holds at least one English post, even if all its tallies are 0. ``scorer`` is a word list, or the folder of
    a Python model, which is read once, now.
    """
    posts = english_or_beat(messages, heartbeats)
    if isinstance(scorer, Lexicon):
        rows = sentiment.post_tallies(posts, scorer, fold_extremes)
    elif is_python_model(posts.sparkSession, scorer):
        rows = model_tallies(posts, scorer, fold_extremes)
    else:
        raise ValueError("a stream takes a word list or a Python model; Spark ML models label batches only")
    rows = rows.withWatermark("arrival_ts", delay)
    sums = {"posts": F.sum("english"), **{c: F.sum(F.col(c) * F.col("english")) for c in TALLY}}
    totals = _windowed(rows, sums, size, slide)
    return totals.where(F.col("posts") > 0).select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        *[F.col(c).cast("bigint").alias(c) for c in TALLY],
    )


def distinct_accounts(
    messages: DataFrame,
    heartbeats: DataFrame | None = None,
    delay: str = DELAY,
    size: str = WINDOW_SIZE,
    slide: str = WINDOW_SLIDE,
    lg_k: int = 14,
) -> DataFrame:
    """Closed windows with an estimate of distinct posting accounts: ``window_start, window_end, accounts_est``.

    One HyperLogLog sketch per minute pane is unioned into each window, so state holds
    a small sketch per open pane and window, whatever the number of accounts.
    """
    rows = english_or_beat(messages, heartbeats).withWatermark("arrival_ts", delay)
    sums = {"posts": F.sum("english"), "sketch": F.hll_sketch_agg("user_id", lg_k)}
    merges = {"sketch": lambda c: F.hll_union_agg(c, True)}
    windows = _windowed(rows, sums, size, slide, merges)
    return windows.where(F.col("posts") > 0).select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        F.hll_sketch_estimate("sketch").cast("double").alias("accounts_est"),
    )


def standing(windows: DataFrame, checkpoint_dir: str, available_now: bool, interval: str, name: str | None) -> DataStreamWriter:
    """A writer that emits closed windows only and restarts from ``checkpoint_dir``."""
    writer = windows.writeStream.outputMode("append").option("checkpointLocation", checkpoint_dir)
    writer = writer.queryName(name) if name else writer
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_rolling_counts(
    spark: SparkSession,
    landing_dir: str,
    heartbeat_dir: str,
    checkpoint_dir: str,
    output_dir: str | None = None,
    sink: str = "parquet",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    delay: str = DELAY,
    interval: str = INTERVAL,
    name: str | None = None,
) -> StreamingQuery:
    """Start the rolling count stream; ``sink`` is ``console`` or a file format such as ``parquet``.

    Unless it runs once over what is ``available_now``, it looks for new files every ``interval``. Progress reports carry ``name``.
    """
    feed = observed(stream_feed(spark, landing_dir, max_files_per_trigger))
    counts = rolling_counts(feed, heartbeat_stream(spark, heartbeat_dir), delay)
    writer = standing(counts, checkpoint_dir, available_now, interval, name)
    with settings(spark, WINDOW_STATE):
        if sink == "console":
            return writer.format("console").option("truncate", "false").start()
        return writer.format(sink).start(output_dir)


def start_rolling_sentiment(
    spark: SparkSession,
    landing_dir: str,
    heartbeat_dir: str,
    checkpoint_dir: str,
    scorer: Lexicon | str,
    options: StoreOptions,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    delay: str = DELAY,
    connector: str | None = None,
    per_batch: bool = False,
    interval: str = INTERVAL,
    name: str | None = None,
) -> StreamingQuery:
    """Start the rolling sentiment stream writing one JSON document per closed window.

    Sentences are labelled by ``scorer``, a word list or the folder of the caller's Python model; a model that is saved again takes
    effect at the next start.
    By default documents go to the collection folder through the checkpointed file sink.
    With ``per_batch`` (implied by ``connector``) each micro-batch is written by
    :func:`murmur.sinks.documents.batch_document_writer`: upserts keyed by window bounds
    through the named connector, or one replaceable folder per batch. The store options
    are validated before the query starts; a failure names the problem only, never an
    option value.
    """
    options.validate()
    folder = document_folder(options) if connector is None else None
    feed = observed(stream_feed(spark, landing_dir, max_files_per_trigger))
    totals = rolling_sentiment(feed, scorer, heartbeat_stream(spark, heartbeat_dir), delay)
    writer = standing(totals, checkpoint_dir, available_now, interval, name)
    with settings(spark, WINDOW_STATE):
        if per_batch or connector is not None:
            return writer.foreachBatch(batch_document_writer(options, connector)).start()
        return writer.options(**formats.DOCUMENT_JSON_OPTIONS).format("json").start(folder)


def read_documents(spark: SparkSession, options: StoreOptions) -> DataFrame:
    """The documents a folder-backed store holds (committed files only)."""
    schema = "window_start TIMESTAMP, window_end TIMESTAMP, positive BIGINT, neutral BIGINT, negative BIGINT"
    return spark.read.schema(schema).options(**formats.DOCUMENT_JSON_OPTIONS).json(document_folder(options))


def too_late(progress: dict) -> int:
    """The rows that a micro-batch left out because their windows were closed."""
    return sum(int(o.get("numRowsDroppedByWatermark", 0)) for o in progress.get("stateOperators", []))


def last_watermark(query: StreamingQuery) -> dt.datetime | None:
    """The latest event-time watermark a query reported, if any."""
    marks = [p.get("eventTime", {}).get("watermark") for p in query.recentProgress]
    marks = [m for m in marks if m]
    if not marks:
        return None
    return dt.datetime.strptime(max(marks), "%Y-%m-%dT%H:%M:%S.%fZ").replace(tzinfo=dt.timezone.utc)


def drain(
    spark: SparkSession,
    start: Callable[[], StreamingQuery],
    heartbeat_dir: str,
    size: str = WINDOW_SIZE,
    delay: str = DELAY,
) -> None:
    """Run an ``availableNow`` query over what has landed, then close its last windows.

    After the input is processed, a heartbeat is landed late enough that the watermark
    passes the end of every open window: the latest event time (the watermark plus the
    delay) plus one window length plus the delay again. The query then runs once more
    from its checkpoint, which emits every window still open and nothing else.
    """
    query = start()
    query.awaitTermination()
    mark = last_watermark(query)
    if mark is None or mark.year < 1971:
        return
    beat = mark + dt.timedelta(microseconds=duration_micros(size) + 2 * duration_micros(delay))
    write_heartbeat(spark, heartbeat_dir, beat)
    start().awaitTermination()
