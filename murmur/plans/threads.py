"""Conversations: replies followed back to the post that began them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.operators import messages as M
from murmur.plans.common import decoded_feed, english_tallies
from murmur.sinks.tables import saved


def thread_roots(replies: DataFrame) -> DataFrame:
    """id, root and steps (from the post to the root) for every post that replies lead to or from.

    ``replies`` has the distinct ids of posts and the parent of each, which is itself a post. In every round a
    post looks up the post it points at and takes over what that one points at, which doubles the distance covered. So the
    number of rounds grows with the logarithm of the longest chain. Posts that lead into a loop never reach a root; they are all
    that is left once a round finishes no post, and aren't returned.
    """
    parents = replies.select(F.col("parent").alias("id")).distinct()
    roots = parents.join(replies, "id", "left_anti").select("id", F.col("id").alias("root"), F.lit(0).alias("steps"))
    done = saved(roots, "thread-roots")
    open_posts = saved(replies.select("id", F.col("parent").alias("at"), F.lit(1).alias("steps")), "thread-steps")
    left = open_posts.count()
    while left:
        ends = done.select(F.col("id").alias("at"), "root", F.col("steps").alias("rest"))
        hops = open_posts.select(F.col("id").alias("at"), F.col("at").alias("next"), F.col("steps").alias("hop"))
        moved = open_posts.join(ends, "at", "left").join(hops, "at", "left")
        steps = F.col("steps") + F.coalesce("rest", "hop", F.lit(0))
        moved = saved(moved.select("id", "root", F.coalesce("next", "at").alias("at"), steps.alias("steps")), "thread-steps")
        finished = moved.where("root IS NOT NULL").select("id", "root", "steps")
        done = done.union(finished)
        open_posts = moved.where("root IS NULL").select("id", "at", "steps")
        before, left = left, open_posts.count()
        if left == before:
            break
    return done


def thread_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, depth, accounts and sentence classes of every conversation of at least two posts.

    Redeliveries of a post count once, by the first delivery. A post whose parent isn't in the feed begins a conversation.
    """
    parent = F.get_json_object("value", "$.in_reply_to_status_id").alias("parent")
    rows = M.posts(decoded_feed(spark, data_dir)).where("id IS NOT NULL")
    rows = saved(rows.select("id", M.delivery_order(F.col("arrival_ts"), F.col("msg_seq")).alias("delivery"), "user_id", parent), "thread-posts")
    firsts = rows.groupBy("id").agg(F.min("delivery").alias("delivery"))
    posts = saved(rows.join(firsts, ["id", "delivery"], "left_semi"), "thread-posts")
    known = posts.select(F.col("id").alias("parent"))
    replies = posts.where("parent IS NOT NULL").select("id", "parent").join(known, "parent", "left_semi")
    members = thread_roots(replies).join(posts, "id").select("root", "steps", "user_id", M.delivery_number(F.col("delivery")).alias("msg_seq"))
    tallies = english_tallies(spark, data_dir).select("msg_seq", "positive", "neutral", "negative")
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("positive", "neutral", "negative")]
    totals = members.join(tallies, "msg_seq", "left").groupBy(F.col("root").alias("root_id"))
    return totals.agg(
        F.count("*").alias("posts"), F.count_distinct("user_id").alias("accounts"), F.max("steps").alias("depth"), *sums
    )
