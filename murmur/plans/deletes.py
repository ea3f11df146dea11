"""Delete notices: matching them to posts, leaving withdrawn posts out, and the post archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.functions import decode
from murmur.functions.decode import STATUS_DELETE, STATUS_MALFORMED
from murmur.operators import messages as M
from murmur.operators import windows as W
from murmur.operators.archive import merge_posts, read_archive
from murmur.plans.common import decoded_feed
from murmur.session import fresh_dir
from murmur.sinks.tables import saved, write_partitioned
from murmur.sources import read_feed


def delete_notices(decoded: DataFrame) -> DataFrame:
    """Delete notices that name a post: ``msg_seq, arrival_ts, deleted_id``."""
    notices = decoded.where(F.col("status") == F.lit(STATUS_DELETE))
    return notices.where(F.col("deleted_id").isNotNull()).select("msg_seq", "arrival_ts", "deleted_id")


def feed_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete notices of the feed, decoding only messages that can hold a delete key."""
    feed = read_feed(spark, data_dir).where(decode.may_have_delete_key(F.col("value")))
    return delete_notices(M.decode_messages(feed))


def deleted_post_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delete notice with whether the post it names occurs in the feed, and its first arrival.

    The feed is decoded once, into the ids of its posts and notices. Only posts that a notice names are grouped; they are few beside all
    posts of the feed.
    """
    ids = saved(decoded_feed(spark, data_dir).select("msg_seq", "arrival_ts", "status", "id", "deleted_id"), "post-ids")
    notices = delete_notices(ids)
    posts = M.posts(ids).select(F.col("id").alias("deleted_id"), "arrival_ts")
    named = posts.join(notices.select("deleted_id").distinct(), "deleted_id", "left_semi")
    firsts = named.groupBy("deleted_id").agg(F.min("arrival_ts").alias("first_post_arrival"))
    matched = notices.join(firsts, "deleted_id", "left")
    return matched.select(
        "msg_seq", "deleted_id", F.col("first_post_arrival").isNotNull().alias("found"), "first_post_arrival"
    )


def rolling_counts_net_of_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling English post counts leaving out every post that any delete notice names.

    English-post rows are anti-joined on the distinct deleted ids (AQE broadcasts the id
    set when it is small and otherwise shuffles both sides by id); rows without an id
    always stay.
    """
    withdrawn = feed_notices(spark, data_dir).select(F.col("deleted_id").alias("id")).distinct()
    posts = M.english_posts(decoded_feed(spark, data_dir)).select("id", "arrival_ts")
    kept = posts.join(withdrawn, "id", "left_anti")
    return W.sliding_counts(kept).select("window_start", "window_end", "post_count")


def post_archive_upsert(spark: SparkSession, data_dir: str, archive_dir: str | None = None) -> DataFrame:
    """Merge the feed into an archive of distinct posts keyed by post id and return the archive."""
    archive_dir = archive_dir or fresh_dir(spark, "post-archive")
    merge_posts(spark, archive_dir, decoded_feed(spark, data_dir))
    return read_archive(spark, archive_dir)


def location_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """user_id and the greatest post id up to which the account's locations are withdrawn."""
    value = F.col("value")
    feed = read_feed(spark, data_dir).where(value.contains("scrub_geo") | value.contains("\\u00"))
    usable = M.decode_messages(feed).where(F.col("status") != F.lit(STATUS_MALFORMED))
    up_to = F.get_json_object("value", "$.scrub_geo.up_to_status_id").try_cast("decimal(38,0)")
    notices = usable.select(F.get_json_object("value", "$.scrub_geo.user_id").alias("user_id"), up_to.alias("up_to"))
    return notices.where("user_id IS NOT NULL AND up_to IS NOT NULL").groupBy("user_id").agg(F.max("up_to").alias("up_to"))


def compliance_purge(spark: SparkSession, data_dir: str, archive_dir: str | None = None) -> DataFrame:
    """Write the feed's posts without withdrawn content, and return what was kept.

    Posts that a delete notice names are left out with all their redeliveries. Posts whose location was withdrawn stay without
    geo, coordinates and place. Notices apply whenever they arrived. The archive holds no raw messages.
    """
    archive_dir = archive_dir or fresh_dir(spark, "purged-posts")
    withdrawn = feed_notices(spark, data_dir).select(F.col("deleted_id").alias("id")).distinct()
    kept = M.posts(decoded_feed(spark, data_dir)).join(withdrawn, "id", "left_anti")
    located = kept.join(location_notices(spark, data_dir), "user_id", "left")
    removed = F.coalesce(F.col("id").try_cast("decimal(38,0)") <= F.col("up_to"), F.lit(False))
    places = [F.when(~removed, F.get_json_object("value", f"$.{c}")).alias(c) for c in ("geo", "coordinates", "place")]
    purged = located.select("msg_seq", "arrival_ts", "id", "text", *places, removed.alias("geo_removed"))
    return write_partitioned(purged, archive_dir, "arrival_ts", whole=True).select("msg_seq", "arrival_ts", "id", "text", "geo_removed")
