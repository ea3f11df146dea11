"""Column expressions: JSON decoding, sentence rules, lexicon scoring, formats and time buckets."""

from murmur.functions import decode, formats, lexicon, text, timeparts

__all__ = ["decode", "formats", "lexicon", "text", "timeparts"]
