"""Corrected window counts on a small made-up feed, across a restart, against counts worked out directly."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

from murmur.sources.tables import FEED_SCHEMA
from murmur.streaming import revisions
from murmur.streaming import rolling as RS

NOON = dt.datetime(2024, 1, 1, 12)
# Created and arrived, in seconds after noon; all made up for the test.
EARLY = [(0, 1), (30, 59), (30, 60), (70, 71), (0, 899), (5, 900), (5, 905)]
LATE = [(10, 1000), (10, 4439), (10, 4440), (20, 5000), (1000, 5001), (6000, 5990), (6000, 6001), (None, 6002)]


def land(spark, folder, posts):
    rows = []
    for i, (created, arrived) in enumerate(posts):
        stamp = "" if created is None else f',"timestamp_ms":"{int((NOON - dt.datetime(1970, 1, 1)).total_seconds() + created) * 1000}"'
        rows.append((i, "1", NOON + dt.timedelta(seconds=arrived), f'{{"id":{i}{stamp},"text":"Ok.","user":{{"id":1,"lang":"en"}}}}'))
    spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.parquet(folder)


def expected(posts, horizon):
    """Every publication of every window, in minutes after noon."""
    posts = [(created // 60, arrived // 60 + 1) for created, arrived in posts if created is not None]
    found = []
    for start in {minute - back for minute, _ in posts for back in range(15)}:
        due = Counter(max(by, start + 15) for minute, by in posts if start <= minute < start + 15)
        times = sorted(t for t in due if t <= start + 15 + horizon)
        found += [(start, start + 15, n, t, sum(due[u] for u in times[: n + 1])) for n, t in enumerate(times)]
    return sorted(found)


def minutes(moment):
    return (moment - NOON) // dt.timedelta(minutes=1)


def test_late_posts_correct_their_windows_until_the_horizon(spark):
    root = tempfile.mkdtemp(prefix="revisions-")
    beats, queries = f"{root}/beats", []
    os.makedirs(beats)

    def start():
        queries.append(revisions.start_revised_counts(spark, f"{root}/landing/*", beats, f"{root}/ck", f"{root}/out"))
        return queries[-1]

    land(spark, f"{root}/landing/0", EARLY)
    start().awaitTermination()
    land(spark, f"{root}/landing/1", LATE)
    RS.drain(spark, start, beats, size=revisions.LIFETIME)
    rows = spark.read.parquet(f"{root}/out").collect()
    found = sorted((minutes(r.window_start), minutes(r.window_end), r.revision, minutes(r.as_of), r.post_count) for r in rows)
    assert found == expected(EARLY + LATE, 60)
    assert max(r.revision for r in rows) > 1
    states = {o["operatorName"]: o["numRowsTotal"] for o in queries[-1].lastProgress["stateOperators"]}
    assert next(kept for name, kept in states.items() if name.startswith("transformWithState")) == 0, states


def test_state_does_not_grow_with_the_number_of_corrections(spark):
    root = tempfile.mkdtemp(prefix="revisions-")
    os.makedirs(f"{root}/beats")
    land(spark, f"{root}/landing/0", [(10, 60 * minute) for minute in range(16, 40)])
    query = revisions.start_revised_counts(spark, f"{root}/landing/*", f"{root}/beats", f"{root}/ck", f"{root}/out")
    query.awaitTermination()
    kept = next(o for o in query.lastProgress["stateOperators"] if o["operatorName"].startswith("transformWithState"))
    # The posts were created in one minute, which 15 windows hold.
    assert kept["numRowsTotal"] == 15
    assert max(r.revision for r in spark.read.parquet(f"{root}/out").collect()) > 15
