"""Sliding windows by panes: boundaries, merges and laws."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from murmur.operators import windows as W
from murmur.plans.rolling import roll_minute_totals

D = dt.datetime(2024, 1, 1)


def at(h, m, s=0, us=0):
    return D.replace(hour=h, minute=m, second=s, microsecond=us)


TALLIES = [
    ("a", at(12, 0), 1, 0, 0),
    ("b", at(12, 0, 59, 999000), 0, 2, 0),
    ("c", at(12, 1), 0, 0, 3),
    ("d", at(12, 15), 0, 0, 0),
]
SCHEMA = "id STRING, arrival_ts TIMESTAMP, positive BIGINT, neutral BIGINT, negative BIGINT"


def expected_f4():
    rows = {}
    for k in range(30):
        start = at(11, 46) + dt.timedelta(minutes=k)
        if start == at(11, 46):
            rows[start] = (2, 1, 2, 0)
        elif start <= at(12, 0):
            rows[start] = (3, 1, 2, 3)
        elif start == at(12, 1):
            rows[start] = (2, 0, 0, 3)
        else:
            rows[start] = (1, 0, 0, 0)
    return rows


def test_sliding_windows_f4(spark):
    df = spark.createDataFrame(TALLIES, SCHEMA)
    out = W.sliding_counts(df, sums=("positive", "neutral", "negative")).collect()
    got = {r["window_start"]: (r["post_count"], r["positive"], r["neutral"], r["negative"]) for r in out}
    assert got == expected_f4()
    assert all(r["window_end"] - r["window_start"] == dt.timedelta(minutes=15) for r in out)


def test_merging_partials_adds_like_to_like(spark):
    start = at(12, 0)
    minutes = spark.createDataFrame(
        [(start, 1, 1, 2, 3), (start + dt.timedelta(minutes=1), 1, 10, 20, 30)],
        "minute_start TIMESTAMP, posts BIGINT, positive BIGINT, neutral BIGINT, negative BIGINT",
    )
    row = roll_minute_totals(minutes).where(F.col("window_start") == F.lit(start)).first()
    assert (row["post_count"], row["positive"], row["neutral"], row["negative"]) == (2, 11, 22, 33)


def direct(df, size="15 minutes", slide="1 minute"):
    """Brute force: every row placed in each of its windows by Spark's own window function."""
    w = df.groupBy(F.window("arrival_ts", size, slide).alias("w")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("positive").alias("p")
    )
    return sorted((r["w"]["start"], r["n"], r["p"]) for r in w.collect())


@settings(max_examples=8, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 3 * 24 * 60 * 60 * 1000), st.integers(0, 5)), min_size=1, max_size=40
    ),
    st.sampled_from([("15 minutes", "1 minute"), ("60 minutes", "5 minutes"), ("10 minutes", "10 minutes")]),
)
def test_panes_equal_direct_windows(spark, rows, shape):
    size, slide = shape
    data = [(str(i), D + dt.timedelta(milliseconds=ms), p, 0, 0) for i, (ms, p) in enumerate(rows)]
    df = spark.createDataFrame(data, SCHEMA).repartition(3)
    panes = W.sliding_counts(df, size=size, slide=slide, sums=("positive",))
    got = sorted((r["window_start"], r["post_count"], r["positive"]) for r in panes.collect())
    assert got == direct(df, size, slide)
    per_row = W.panes_per_window(size, slide)
    assert sum(g[1] for g in got) == per_row * len(rows)


def test_size_must_be_multiple_of_slide():
    import pytest

    with pytest.raises(ValueError):
        W.panes_per_window("15 minutes", "4 minutes")


@pytest.mark.parametrize("keys", [(), ("lang",)])
def test_long_windows_by_running_totals_equal_direct_ones(spark, monkeypatch, keys):
    monkeypatch.setattr(W, "BLOCK_PANES", 50)
    draw = random.Random(7)
    minutes = [draw.choice([0, 400, 900]) + draw.randrange(60) for _ in range(120)]
    rows = [(D + dt.timedelta(minutes=m), draw.choice(["en", None, "de"]), draw.randrange(5)) for m in minutes]
    panes = W.pane_aggregate(spark.createDataFrame(rows, "arrival_ts TIMESTAMP, lang STRING, n BIGINT"), "arrival_ts", "1 minute", {"n": F.sum("n")}, keys)
    for size in ("1 minute", "130 minutes", "10 hours"):
        direct = W.roll_panes(panes, size, "1 minute", {"n": "sum"}, keys)
        assert sorted(map(str, W.roll_long_sums(panes, size, "1 minute", ["n"], keys).collect())) == sorted(map(str, direct.collect()))
    assert W.roll_long_sums(panes.limit(0), "10 hours", "1 minute", ["n"], keys).count() == 0
