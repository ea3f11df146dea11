"""Decoding raw JSON messages into typed post fields and a status.

A message is read once with ``from_json`` into a narrow schema. Every leaf is read as
text, so a JSON number keeps all of its digits and an object arrives as its JSON text;
only ``user`` is a struct, which makes a ``user`` that is neither an object nor null a
corrupt record. The status rules, first match wins:

* ``delete``      -- the message is one strict JSON object with a top-level ``delete`` key
                     (whatever its value, null included);
* ``malformed``   -- not one strict JSON object, or ``user`` is neither an object nor null;
* ``no_language`` -- ``user`` or ``user.lang`` is absent or null (limit and other notices);
* ``post``        -- everything else.

Key presence cannot be read from ``from_json`` (a null value and a missing key look the
same), so ``json_object_keys`` decides it; since that function accepts single quotes, a
second strict parse with a text-only schema confirms the object is valid JSON. Both run
only on the few messages whose text contains ``delete`` (or an escaped letter of it, which
could spell the key another way), so the common path parses each message once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STATUS_POST = "post"
STATUS_DELETE = "delete"
STATUS_NO_LANGUAGE = "no_language"
STATUS_MALFORMED = "malformed"
STATUSES = (STATUS_POST, STATUS_DELETE, STATUS_NO_LANGUAGE, STATUS_MALFORMED)

CORRUPT = "_corrupt"

# Narrow read schema: only the paths the jobs use. Leaves are text on purpose.
MESSAGE_SCHEMA = (
    "id STRING, text STRING, timestamp_ms STRING, `delete` STRING, "
    "user STRUCT<id: STRING, lang: STRING, utc_offset: STRING>, "
    f"{CORRUPT} STRING"
)
# A schema that cannot mismatch: used only to test strict validity.
VALIDITY_SCHEMA = f"`delete` STRING, {CORRUPT} STRING"

STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowUnquotedControlChars": "false",
    "allowBackslashEscapingAnyCharacter": "false",
}

INT_TEXT = r"^[+-]?[0-9]+\z"
# The last millisecond whose microseconds fit into a timestamp.
MAX_MILLIS = (2**63 - 1) // 1000
# An escape that spells a letter of "delete" (d, e, l or t).
ESCAPED_KEY_LETTER = r"\\u00(64|65|6[cC]|74)"


def is_one_object(value: Column) -> Column:
    """True when nothing but white space follows the first JSON object.

    The JSON reader stops after the first object, so text after it shows only when the
    value is read as the one element of an array.
    """
    elements = F.json_array_length(F.concat(F.lit("["), value, F.lit("]")))
    return F.coalesce(value.rlike(r"\}[ \t\r\n]*\z") & (elements == 1), F.lit(False))


def parse_message(value: Column) -> Column:
    """The decoded message struct; null unless ``value`` is one object with nothing after it."""
    return F.when(is_one_object(value), F.from_json(value, MESSAGE_SCHEMA, STRICT_JSON_OPTIONS))


def may_have_delete_key(value: Column) -> Column:
    """A cheap superset test for :func:`has_delete_key`: false means surely no delete key."""
    # Only an escaped letter of the key could spell it another way.
    return value.contains("delete") | (value.contains("\\u00") & value.rlike(ESCAPED_KEY_LETTER))


def has_delete_key(value: Column) -> Column:
    """True when ``value`` is one strict JSON object with a top-level ``delete`` key."""
    candidate = may_have_delete_key(value)
    strict = F.from_json(value, VALIDITY_SCHEMA, STRICT_JSON_OPTIONS)
    keyed = F.array_contains(F.json_object_keys(value), "delete")
    valid = strict.isNotNull() & strict[CORRUPT].isNull() & is_one_object(value)
    return F.when(candidate, F.coalesce(keyed & valid, F.lit(False))).otherwise(F.lit(False))


def status(is_delete: Column, parsed: Column) -> Column:
    """The message status from the delete-key test and the decoded struct.

    Both inputs should be computed once per row (see :func:`decoded_once`); this CASE
    then only reads their fields, so it is cheap to repeat where Catalyst inlines it.
    """
    malformed = parsed.isNull() | parsed[CORRUPT].isNotNull()
    return (
        F.when(is_delete, F.lit(STATUS_DELETE))
        .when(malformed, F.lit(STATUS_MALFORMED))
        .when(parsed["user"].isNull() | parsed["user"]["lang"].isNull(), F.lit(STATUS_NO_LANGUAGE))
        .otherwise(F.lit(STATUS_POST))
    )


def decoded_once(value: Column) -> Column:
    """A generator giving one struct ``m`` (decoded message), ``is_delete`` per message.

    Filters on decoded fields are pushed down by Catalyst with the projection's
    expressions substituted in, which would repeat the JSON parse once per reference.
    A one-element ``explode`` is a barrier to that: the parse and the key test run
    exactly once per message, and filters stay above them.
    """
    one = F.struct(parse_message(value).alias("m"), has_delete_key(value).alias("is_delete"))
    return F.explode(F.array(one))


def int_or_null(text: Column) -> Column:
    """An optional sign and digits within INT range, else null (no trimming, no decimals)."""
    return F.when(text.rlike(INT_TEXT), text.try_cast("int"))


def utc_offset(parsed: Column) -> Column:
    return int_or_null(parsed["user"]["utc_offset"])


def event_time(timestamp_ms: Column) -> Column:
    """Creation time from ``timestamp_ms`` (milliseconds as text); null unless all digits and in range."""
    millis = F.when(timestamp_ms.rlike(r"^[0-9]+\z"), timestamp_ms.try_cast("bigint"))
    return F.timestamp_millis(F.when(millis <= MAX_MILLIS, millis))


def deleted_id(parsed: Column) -> Column:
    """``delete.status.id`` of a delete notice, as text with every digit kept."""
    return F.get_json_object(parsed["delete"], "$.status.id")


def account_key(value: Column) -> Column:
    """The account that a raw message concerns: its author, or the account that a notice names. Null without one, or if it isn't one JSON object."""
    notices = ("delete", "scrub_geo", "status_withheld")
    nested = ", ".join(f"`{n}` STRING" for n in notices)
    message = F.from_json(value, f"user STRING, {nested}, {CORRUPT} STRING", STRICT_JSON_OPTIONS)
    named = [F.get_json_object(message["user"], "$.id"), F.get_json_object(message["delete"], "$.status.user_id")]
    named += [F.get_json_object(message[n], "$.user_id") for n in notices[1:]]
    return F.when(is_one_object(value) & message[CORRUPT].isNull(), F.coalesce(*named))
