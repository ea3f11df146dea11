"""Conversations: long chains, loops and missing parents."""

from __future__ import annotations

from murmur.plans.threads import thread_roots


def test_chains_of_any_length_reach_their_root_and_loops_do_not(spark):
    chain = [(str(i), str(i - 1)) for i in range(1, 38)]
    branch = [("x", "20"), ("y", "x")]
    loop = [("p", "q"), ("q", "r"), ("r", "p"), ("into", "p"), ("self", "self")]
    replies = spark.createDataFrame(chain + branch + loop, "id STRING, parent STRING")
    found = {r["id"]: (r["root"], r["steps"]) for r in thread_roots(replies).collect()}
    assert found == {str(i): ("0", i) for i in range(38)} | {"x": ("0", 21), "y": ("0", 22)}


def test_no_replies(spark):
    assert thread_roots(spark.createDataFrame([], "id STRING, parent STRING")).count() == 0
