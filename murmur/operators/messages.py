"""Message-level operators: decode, tag, filter, quarantine, deduplicate and profile.

All of these are narrow (no shuffle) except the counts, the key profile and the
deduplication, which aggregate with a map-side partial step first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.functions import decode
from murmur.functions.decode import STATUS_MALFORMED, STATUS_NO_LANGUAGE, STATUS_POST

ENGLISH = "en"

INGEST_COLUMNS = ("msg_seq", "arrival_ts", "status", "id", "text", "user_lang", "utc_offset")


def decode_messages(feed: DataFrame) -> DataFrame:
    """Every message with its status and typed fields (null for malformed messages).

    Output: ``msg_seq, msg_key, arrival_ts, value, status, id, text, user_id, user_lang,
    utc_offset, timestamp_ms, deleted_id``. One row per input row.
    """
    parsed = feed.select("*", decode.decoded_once(F.col("value")).alias("_d"))
    m = F.col("_d.m")
    tagged = parsed.withColumn("status", decode.status(F.col("_d.is_delete"), m))
    usable = F.col("status") != F.lit(STATUS_MALFORMED)

    def field(expr):
        return F.when(usable, expr)

    return tagged.select(
        "msg_seq",
        "msg_key",
        "arrival_ts",
        "value",
        "status",
        field(m["id"]).alias("id"),
        field(m["text"]).alias("text"),
        field(m["user"]["id"]).alias("user_id"),
        field(m["user"]["lang"]).alias("user_lang"),
        field(decode.utc_offset(m)).alias("utc_offset"),
        field(m["timestamp_ms"]).alias("timestamp_ms"),
        F.when(F.col("status") == F.lit(decode.STATUS_DELETE), decode.deleted_id(m)).alias("deleted_id"),
    )


def message_status(decoded: DataFrame) -> DataFrame:
    """``msg_seq, status`` for every message."""
    return decoded.select("msg_seq", "status")


def message_ingest(decoded: DataFrame) -> DataFrame:
    """The typed message table: one row per message, broken ones kept with null fields."""
    return decoded.select(*INGEST_COLUMNS)


def english_posts(decoded: DataFrame, language: str = ENGLISH) -> DataFrame:
    """Posts whose account language equals ``language`` exactly (case-sensitive, untrimmed).

    The post's own top-level language plays no part; redeliveries stay separate rows and
    delete notices remove nothing.
    """
    return decoded.where((F.col("status") == F.lit(STATUS_POST)) & (F.col("user_lang") == F.lit(language)))


def posts(decoded: DataFrame) -> DataFrame:
    """Rows of status post, any language."""
    return decoded.where(F.col("status") == F.lit(STATUS_POST))


def is_unusable(status: Column) -> Column:
    """Broken messages and notices without an account language."""
    return status.isin(STATUS_MALFORMED, STATUS_NO_LANGUAGE)


def message_quarantine(decoded: DataFrame) -> DataFrame:
    """Messages that cannot be used, with their raw text copied byte for byte."""
    return decoded.where(is_unusable(F.col("status"))).select(
        "msg_seq", "arrival_ts", "status", "value"
    )


def message_status_counts(decoded: DataFrame) -> DataFrame:
    """Messages per status, redeliveries included."""
    return decoded.groupBy("status").agg(F.count(F.lit(1)).alias("messages"))


def message_key_profile(feed: DataFrame) -> DataFrame:
    """How many messages carry each top-level JSON key (strict JSON objects only)."""
    strict = F.from_json(F.col("value"), decode.VALIDITY_SCHEMA, decode.STRICT_JSON_OPTIONS)
    # The explode keeps the parse from being repeated in each condition on its result.
    parsed = feed.select("value", F.explode(F.array(strict)).alias("strict"))
    valid = F.col("strict").isNotNull() & F.col("strict")[decode.CORRUPT].isNull() & decode.is_one_object(F.col("value"))
    keys = F.when(valid, F.array_distinct(F.json_object_keys(F.col("value"))))
    return (
        parsed.select(F.explode(keys).alias("key_name"))
        .groupBy("key_name")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


# Microseconds from the year 1 to 1970, which make every arrival time positive.
ERA_MICROS = 62_135_596_800_000_000


def delivery_order(arrival: Column, msg_seq: Column) -> Column:
    """Arrival time and delivery number in one decimal, ordered by time and then by number.

    Spark finds the least of such a number by hashing, while the least of a struct needs all rows sorted.
    """
    time = (F.unix_micros(arrival) + F.lit(ERA_MICROS)).cast("decimal(19,0)") * F.expr(f"CAST({2**64} AS DECIMAL(20,0))")
    return (time.cast("decimal(38,0)") + msg_seq.cast("decimal(19,0)") + F.expr(f"CAST({2**63} AS DECIMAL(19,0))")).cast("decimal(38,0)")


def delivery_number(order: Column) -> Column:
    """The delivery number in a :func:`delivery_order`."""
    return (order % F.expr(f"CAST({2**64} AS DECIMAL(20,0))") - F.expr(f"CAST({2**63} AS DECIMAL(19,0))")).cast("bigint")


def delivery_time(order: Column) -> Column:
    """The arrival time in a :func:`delivery_order`."""
    number = order % F.expr(f"CAST({2**64} AS DECIMAL(20,0))")
    micros = ((order - number) / F.expr(f"CAST({2**64} AS DECIMAL(20,0))")).cast("bigint") - F.lit(ERA_MICROS)
    return F.timestamp_micros(micros)


def deduplicated_messages(feed: DataFrame) -> DataFrame:
    """One row per distinct ``value`` (byte for byte): the earliest delivery, ties by lower msg_seq."""
    first = F.min(delivery_order(F.col("arrival_ts"), F.col("msg_seq"))).alias("first")
    return feed.groupBy("value").agg(first).select(
        delivery_number(F.col("first")).alias("msg_seq"), delivery_time(F.col("first")).alias("arrival_ts"), "value"
    )


LATENESS_BUCKETS = ("early", "0-1s", "1s-1m", "1m-10m", "10m-1h", "1h+", "unknown")


def arrival_lateness(decoded: DataFrame) -> DataFrame:
    """Posts by how long they took from creation (``timestamp_ms``) to arrival."""
    created = decode.event_time(F.col("timestamp_ms"))
    lateness = (F.unix_micros("arrival_ts") - F.unix_micros(created)) / F.lit(1_000_000.0)
    bucket = (
        F.when(lateness.isNull(), F.lit("unknown"))
        .when(lateness < 0, F.lit("early"))
        .when(lateness < 1, F.lit("0-1s"))
        .when(lateness < 60, F.lit("1s-1m"))
        .when(lateness < 600, F.lit("1m-10m"))
        .when(lateness < 3600, F.lit("10m-1h"))
        .otherwise(F.lit("1h+"))
    )
    return (
        posts(decoded)
        .select(bucket.alias("bucket"), lateness.alias("lateness_s"))
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("posts"), F.max("lateness_s").alias("max_lateness_s"))
    )
