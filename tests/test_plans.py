"""Plan shape: one JSON parse per message, no Python in the default path, pruned scans."""

from __future__ import annotations

from murmur.plans import messages, rolling

# The scan reads only what decoding and timing need.
NARROW_SCAN = "ReadSchema: struct<arrival_ts:timestamp,value:string>"


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rolling_sentiment_plan(spark, sf_small):
    plan = physical(rolling.rolling_sentiment(spark, sf_small))
    assert plan.count("from_json(StructField(id") == 1
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "INSET" in plan
    assert NARROW_SCAN in plan


def test_counts_plan_has_two_aggregation_shuffles(spark, sf_small):
    plan = physical(rolling.rolling_post_counts(spark, sf_small))
    assert NARROW_SCAN in plan
    assert plan.count("ENSURE_REQUIREMENTS") == 2
    assert plan.count("partial_") >= 2


def test_posts_are_counted_once_in_one_scan(spark, sf_small):
    plan = physical(rolling.distinct_post_counts(spark, sf_small))
    assert plan.count("FileScan") == 1


def test_repeated_messages_are_found_without_sorting_their_texts(spark, sf_small):
    plan = physical(messages.deduplicated_messages(spark, sf_small))
    assert "HashAggregate" in plan and "Sort" not in plan
