"""Sentence splitting, eligibility rules and tokenization, as JVM-side column expressions.

Splitting (our own rule, standing in for a full NLP sentence splitter): every run of
ASCII whitespace becomes one space, the ends are trimmed, and the text is cut after each
``.``, ``!`` or ``?`` that is directly followed by a space; that space is dropped. Other
characters -- including no-break space, U+0085 and U+2028 -- are left alone.

A sentence is skipped for scoring when it is empty, holds a link or a mention at its
start or after ASCII whitespace, or holds any character above U+007F. The link and
mention rules are case-sensitive searches, so ``HTTP://x``, ``(https://x)``, ``www.x``,
``a@b.example``, ``(@name)`` and a lone ``@`` pass, while ``RT @name: ...`` does not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace: space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_SPACE = r"[ \t\n\x0B\f\r]"
SPACE_RUN = ASCII_SPACE + "+"
SENTENCE_BREAK = r"(?<=[.!?]) "
# The three skip patterns (Java regex, searched anywhere in the sentence).
LINK = r"(^|[ \t\n\x0B\f\r])https?://"
MENTION = r"(^|[ \t\n\x0B\f\r])@[^ \t\n\x0B\f\r]"
NON_ASCII = r"[^\x00-\x7F]"
TOKEN = "[a-z]+"

REASON_EMPTY = "empty"
REASON_LINK = "link"
REASON_MENTION = "mention"
REASON_NON_ASCII = "non_ascii"
OUTCOME_KEPT = "kept"
OUTCOMES = (OUTCOME_KEPT, REASON_EMPTY, REASON_LINK, REASON_MENTION, REASON_NON_ASCII)


def normalize_space(text: Column) -> Column:
    """Collapse ASCII whitespace runs to one space and trim that space at both ends."""
    return F.trim(F.regexp_replace(text, SPACE_RUN, " "))


def split_sentences(text: Column) -> Column:
    """Ordered sentence array; null text gives null, blank text one empty sentence."""
    return F.split(normalize_space(text), SENTENCE_BREAK, -1)


def is_empty(sentence: Column) -> Column:
    return F.length(sentence) == 0


def has_link(sentence: Column) -> Column:
    return sentence.rlike(LINK)


def has_mention(sentence: Column) -> Column:
    return sentence.rlike(MENTION)


def has_non_ascii(sentence: Column) -> Column:
    return sentence.rlike(NON_ASCII)


def drop_reason(sentence: Column) -> Column:
    """The first rule a sentence fails (empty, link, mention, non_ascii), else null."""
    return (
        F.when(is_empty(sentence), F.lit(REASON_EMPTY))
        .when(has_link(sentence), F.lit(REASON_LINK))
        .when(has_mention(sentence), F.lit(REASON_MENTION))
        .when(has_non_ascii(sentence), F.lit(REASON_NON_ASCII))
    )


# All skip rules as one search, so each sentence is scanned once when only eligibility matters.
ANY_SKIP = f"^$|{LINK}|{MENTION}|{NON_ASCII}"


def is_eligible(sentence: Column) -> Column:
    return ~sentence.rlike(ANY_SKIP)


def eligible_sentences(sentences: Column) -> Column:
    """The eligible members of a sentence array, in order."""
    return F.filter(sentences, is_eligible)


def tokens(sentence: Column) -> Column:
    """Maximal runs of a-z in the lower-cased sentence, repeats kept."""
    return F.regexp_extract_all(F.lower(sentence), F.lit(TOKEN), 0)
