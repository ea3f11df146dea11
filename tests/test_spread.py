"""Spreading the feed over partitions on request."""

from __future__ import annotations

from murmur.plans.common import spread


def test_rows_are_spread_evenly_over_the_partitions_asked_for(spark):
    df = spark.range(0, 4000, numPartitions=1).withColumnRenamed("id", "msg_seq")
    sizes = spread(df, 6).rdd.glom().map(len).collect()
    assert len(sizes) == 6 and sum(sizes) == 4000 and max(sizes) < 2 * 4000 / 6


def test_rows_with_the_same_key_share_a_partition(spark):
    df = spark.range(0, 400, numPartitions=3).selectExpr("id AS msg_seq", "id % 5 AS utc_offset")
    parts = spread(df, 4, "utc_offset").rdd.glom().collect()
    assert len(parts) == 4
    assert sum(len({r["utc_offset"] for r in part}) for part in parts) == 5


def test_a_scan_is_left_alone_unless_asked(spark):
    df = spark.range(0, 100, numPartitions=1)
    assert spread(df, None) is df
