"""The post archive: merges are idempotent and delete marks follow late notices."""

from __future__ import annotations

import datetime as dt
import tempfile

from murmur.operators import messages as M
from murmur.operators.archive import merge_posts, read_archive

T0 = dt.datetime(2024, 1, 1, 12, 0)


def feed(spark, rows):
    return spark.createDataFrame(rows, "msg_seq BIGINT, msg_key STRING, arrival_ts TIMESTAMP, value STRING")


# Messages made up for the test.
POST_1 = '{"id":1,"text":"Hi.","user":{"id":10,"lang":"en"}}'
POST_2 = '{"id":2,"text":"Yo.","user":{"id":20,"lang":"es"}}'
DELETE_1 = '{"delete":{"status":{"id":1,"user_id":10}}}'


def snapshot(spark, archive):
    return sorted(tuple(r) for r in read_archive(spark, archive).collect())


def test_merge_is_idempotent_and_marks_late_deletes(spark):
    archive = tempfile.mkdtemp(prefix="archive-")
    first = [
        (1, "10", T0, POST_1),
        (2, "20", T0 + dt.timedelta(minutes=1), POST_2),
        (3, "10", T0 + dt.timedelta(days=1), POST_1),
    ]
    second = first[1:] + [(4, "10", T0 + dt.timedelta(days=2), DELETE_1), (5, None, T0, "not json")]
    merge_posts(spark, archive, M.decode_messages(feed(spark, first)))
    once = snapshot(spark, archive)
    assert [(r[0], r[5], r[6]) for r in once] == [("1", 2, False), ("2", 1, False)]
    merge_posts(spark, archive, M.decode_messages(feed(spark, first)))
    assert snapshot(spark, archive) == once
    merge_posts(spark, archive, M.decode_messages(feed(spark, second)))
    merged = snapshot(spark, archive)
    assert [(r[0], r[1], r[2], r[5], r[6]) for r in merged] == [("1", "10", "en", 2, True), ("2", "20", "es", 1, False)]
    assert merged[0][3] == T0 and merged[0][4] == T0 + dt.timedelta(days=1)


def test_merge_rewrites_only_the_days_of_its_posts(spark):
    archive = tempfile.mkdtemp(prefix="archive-")
    day = 86_400_000 << 22

    def message(post_id):
        # Made up for the test.
        return f'{{"id":{post_id},"text":"Hi.","user":{{"id":10,"lang":"en"}}}}'

    def files():
        return {f.split("id_day=")[1] for f in read_archive(spark, archive).inputFiles()}

    old = [(1, "10", T0, message(5 * day)), (2, "10", T0, message(6 * day - 1)), (3, "10", T0, message(7 * day)), (4, "10", T0, message(2**70))]
    merge_posts(spark, archive, M.decode_messages(feed(spark, old)))
    before = files()
    assert {f.split("/")[0] for f in before} == {"5", "7", "-1"}
    deleted = f'{{"delete":{{"status":{{"id":{7 * day},"user_id":10}}}}}}'
    merge_posts(spark, archive, M.decode_messages(feed(spark, [(5, "10", T0, message(8 * day)), (6, "10", T0, deleted)])))
    assert {f for f in before if not f.startswith("7/")} == before & files()
    assert {r[0]: r[6] for r in snapshot(spark, archive)} == {str(5 * day): False, str(6 * day - 1): False, str(7 * day): True, str(8 * day): False, str(2**70): False}


def test_merge_without_posts_leaves_an_empty_archive(spark):
    archive = tempfile.mkdtemp(prefix="archive-")
    merge_posts(spark, archive, M.decode_messages(feed(spark, [(1, None, T0, "not json")])))
    assert snapshot(spark, archive) == []
