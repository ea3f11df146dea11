"""Message status and typed fields for every branch of the decoding rules."""

from __future__ import annotations

import datetime as dt

import pytest

from murmur.operators import messages as M

T0 = dt.datetime(2024, 1, 1, 12, 0)

# Messages made up for the test, one per rule; the last column is the expected status.
CASES = [
    ('{"id":1075000000000000001,"text":"Good.","user":{"lang":"en","utc_offset":-18000}}', "post"),
    ('{"id":2,"text":"Hola.","lang":"es","user":{"lang":"en","utc_offset":null}}', "post"),
    ('{"id":3,"text":"Hi.","lang":"en","user":{"lang":"fr"}}', "post"),
    ('{"id":4,"text":"Hi.","user":{"lang":"en-gb"}}', "post"),
    ('{"id":5,"text":"Hi.","user":{"lang":"EN"}}', "post"),
    ('{"id":6,"text":"Hi.","user":{"lang":"en","delete":1}}', "post"),
    ('{"id":7,"user":{"lang":"en","utc_offset":"abc"}}', "post"),
    ('{"delete":{"status":{"id":2}}}', "delete"),
    ('{"delete":null,"id":9,"text":"Hi.","user":{"lang":"en"}}', "delete"),
    ('{"d\\u0065lete":{"status":{"id":3}}}', "delete"),
    ('{"delete":1,"user":"bob"}', "delete"),
    ('{"id":10,"text":"Hi.","user":{"lang":null}}', "no_language"),
    ('{"limit":{"track":5}}', "no_language"),
    ('{"id":11,"user":null}', "no_language"),
    ('{"id":12,"user":"bob"}', "malformed"),
    ('{"id":13,"user":{"lang":"en"},"text":', "malformed"),
    ('[{"id":14,"user":{"lang":"en"}}]', "malformed"),
    ("{'id': 15, 'user': {'lang': 'en'}}", "malformed"),
    ("{'delete': 1}", "malformed"),
    ("", "malformed"),
    ("rate limited, retry later", "malformed"),
]


@pytest.fixture(scope="module")
def decoded(spark):
    rows = [(i, None, T0, v) for i, (v, _) in enumerate(CASES)]
    feed = spark.createDataFrame(rows, "msg_seq BIGINT, msg_key STRING, arrival_ts TIMESTAMP, value STRING")
    return {r["msg_seq"]: r for r in M.decode_messages(feed).collect()}


@pytest.mark.parametrize("index", range(len(CASES)))
def test_status(decoded, index):
    assert decoded[index]["status"] == CASES[index][1], CASES[index][0]


def test_ids_keep_every_digit(decoded):
    assert decoded[0]["id"] == "1075000000000000001"


def test_offsets(decoded):
    assert decoded[0]["utc_offset"] == -18000
    assert decoded[1]["utc_offset"] is None
    assert decoded[6]["utc_offset"] is None


def test_malformed_rows_have_no_fields(decoded):
    for i, (_, status) in enumerate(CASES):
        if status == "malformed":
            row = decoded[i]
            assert (row["id"], row["text"], row["user_lang"], row["utc_offset"]) == (None, None, None, None)


def test_english_posts_follow_account_language_exactly(decoded, spark):
    english = [i for i, row in decoded.items() if row["status"] == "post" and row["user_lang"] == "en"]
    assert sorted(english) == [0, 1, 5, 6]


def test_deleted_id_is_text(decoded):
    assert decoded[7]["deleted_id"] == "2"
    assert decoded[8]["deleted_id"] is None


def test_offset_text_rules(spark):
    from pyspark.sql import functions as F

    from murmur.functions.decode import int_or_null

    values = ["-18000", "+3600", "3600.5", "+01:00", "abc", " 12", "99999999999", "0"]
    df = spark.createDataFrame([(v,) for v in values], "t STRING")
    got = [r[0] for r in df.select(int_or_null(F.col("t"))).collect()]
    assert got == [-18000, 3600, None, None, None, None, None, 0]
