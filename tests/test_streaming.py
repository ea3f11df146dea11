"""Streaming jobs on made-up landed files: windows close once, restarts repeat nothing."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from murmur.functions.lexicon import Lexicon
from murmur.sinks.documents import StoreOptions, StoreOptionsError
from murmur.sources.tables import FEED_SCHEMA
from murmur.streaming import rolling as RS

D = dt.datetime(2024, 1, 1)


def post(i, text="Good."):
    # A message made up for the test.
    return f'{{"id":{i},"text":"{text}","user":{{"id":{i},"lang":"en"}}}}'


BATCHES = [
    [(1, "1", D.replace(hour=12), post(1)), (2, "2", D.replace(hour=12, second=59, microsecond=999000), post(2, "Fine."))],
    [(3, "3", D.replace(hour=12, minute=1), post(3, "Bad.")), (4, None, D.replace(hour=12, minute=5), "{'broken'")],
    [(5, "5", D.replace(hour=12, minute=15), post(5, "Meh."))],
]
LEXICON = Lexicon({"good": 2, "bad": -2})


def land(spark, landing, i):
    spark.createDataFrame(BATCHES[i], FEED_SCHEMA).coalesce(1).write.parquet(f"{landing}/{i:02d}")


def test_counts_stream_survives_restart_and_closes_idle_windows(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing, beats = f"{root}/landing", f"{root}/beats"
    os.makedirs(beats)

    def start():
        return RS.start_rolling_counts(spark, f"{landing}/*", beats, f"{root}/ck", f"{root}/out", max_files_per_trigger=1)

    land(spark, landing, 0)
    start().awaitTermination()
    land(spark, landing, 1)
    land(spark, landing, 2)
    RS.drain(spark, start, beats)
    RS.drain(spark, start, beats)
    rows = spark.read.parquet(f"{root}/out").collect()
    starts = [r["window_start"] for r in rows]
    assert len(starts) == len(set(starts)) == 30
    assert sum(r["post_count"] for r in rows) == 4 * 15


def test_window_state_takes_few_partitions_whatever_the_session_has(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    beats, before = f"{root}/beats", spark.conf.get("spark.sql.shuffle.partitions")
    os.makedirs(beats)
    land(spark, f"{root}/landing", 0)
    options = StoreOptions(database="db", collection="windows", uri=f"file:{root}/store")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        queries = [
            RS.start_rolling_counts(spark, f"{root}/landing/*", beats, f"{root}/counts", f"{root}/out"),
            RS.start_rolling_sentiment(spark, f"{root}/landing/*", beats, f"{root}/sentiment", LEXICON, options),
        ]
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for query in queries:
        query.awaitTermination()
        assert [o["numShufflePartitions"] for o in query.lastProgress["stateOperators"]] == [4, 4]


def test_posts_that_land_after_a_later_heartbeat_count(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    beats, noon = f"{root}/beats", D.replace(hour=12)
    for name, second in (("1", 0), ("2", 40)):
        rows = [(int(name), name, noon + dt.timedelta(seconds=second), post(int(name)))]
        spark.createDataFrame(rows, FEED_SCHEMA).write.parquet(f"{root}/{name}")

    def start():
        return RS.start_rolling_counts(spark, f"{root}/landing*/", beats, f"{root}/ck", f"{root}/out")

    os.rename(f"{root}/1", f"{root}/landing1")
    RS.write_heartbeat(spark, beats, noon + dt.timedelta(minutes=1))
    start().awaitTermination()
    start().awaitTermination()
    os.rename(f"{root}/2", f"{root}/landing2")
    RS.drain(spark, start, beats)
    assert sum(r["post_count"] for r in spark.read.parquet(f"{root}/out").collect()) == 30


def test_sentiment_stream_writes_one_document_per_window(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing, beats = f"{root}/landing", f"{root}/beats"
    os.makedirs(beats)
    options = StoreOptions(database="db", collection="windows", uri=f"file:{root}/store")

    def start():
        return RS.start_rolling_sentiment(spark, f"{landing}/*", beats, f"{root}/ck", LEXICON, options, max_files_per_trigger=1)

    for i in range(3):
        land(spark, landing, i)
    RS.drain(spark, start, beats)
    docs = RS.read_documents(spark, options).collect()
    assert len(docs) == len({d["window_start"] for d in docs}) == 30
    assert sum(d["positive"] for d in docs) == 15
    assert sum(d["negative"] for d in docs) == 15
    assert sum(d["neutral"] for d in docs) == 2 * 15


def test_invalid_store_options_fail_before_start(spark):
    import pytest

    with pytest.raises(StoreOptionsError):
        RS.start_rolling_sentiment(spark, "/nonexistent", "/nonexistent", "/nonexistent", LEXICON, StoreOptions())


def test_sentiment_stream_per_batch_writer(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing, beats = f"{root}/landing", f"{root}/beats"
    os.makedirs(beats)
    options = StoreOptions(database="db", collection="windows", uri=f"file:{root}/store")

    def start():
        return RS.start_rolling_sentiment(
            spark, f"{landing}/*", beats, f"{root}/ck", LEXICON, options, max_files_per_trigger=1, per_batch=True
        )

    for i in range(3):
        land(spark, landing, i)
    RS.drain(spark, start, beats)
    docs = RS.read_documents(spark, options).collect()
    assert len(docs) == len({d["window_start"] for d in docs}) == 30
    assert sum(d["positive"] for d in docs) == 15


def _post_at(i, post_id, arrival, created_ms):
    # A message made up for the test.
    value = (f'{{"id":{post_id},"text":"Hi.","timestamp_ms":"{created_ms}",'
             f'"user":{{"id":{post_id},"lang":"en"}}}}')
    return (i, str(post_id), arrival, value)


def test_distinct_accounts_stream(spark):
    from murmur.sources.tables import stream_feed

    root = tempfile.mkdtemp(prefix="stream-")
    os.makedirs(f"{root}/beats")
    for i in range(3):
        land(spark, f"{root}/landing", i)

    def start():
        est = RS.distinct_accounts(stream_feed(spark, f"{root}/landing/*", 1), RS.heartbeat_stream(spark, f"{root}/beats"))
        return (est.writeStream.option("checkpointLocation", f"{root}/ck").trigger(availableNow=True)
                .format("parquet").start(f"{root}/out"))

    RS.drain(spark, start, f"{root}/beats")
    got = {r["window_start"]: r["accounts_est"] for r in spark.read.parquet(f"{root}/out").collect()}
    assert len(got) == 30
    # Four English posts from four accounts: 12:00 and 12:00:59 (accounts 1, 2), 12:01 (3), 12:15 (5).
    assert got[D.replace(hour=11, minute=46)] == 2
    assert got[D.replace(hour=12, minute=0)] == 3
    assert got[D.replace(hour=12, minute=1)] == 2
    assert got[D.replace(hour=12, minute=15)] == 1
