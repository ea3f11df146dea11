"""Readers for the landed feed and its side tables, in batch and as streams."""

from murmur.sources.tables import (
    FEED_SCHEMA,
    read_feed,
    read_labeled_sentences,
    read_launch_args,
    read_lexicon,
    read_stored_windows,
    read_table,
    stream_feed,
    text_messages,
)

__all__ = [
    "FEED_SCHEMA",
    "read_feed",
    "read_labeled_sentences",
    "read_launch_args",
    "read_lexicon",
    "read_stored_windows",
    "read_table",
    "stream_feed",
    "text_messages",
]
