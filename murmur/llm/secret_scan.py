"""Find secrets in text: known shapes, and strings that are too random to be words.

Three shapes are always reported: values assigned to names like ``password`` or ``api_key``, cloud access
keys, and long runs of hex digits. Beyond these, a window slides over every long string of key
characters, and the Shannon entropy of its characters is kept up by incremental counts. A string is reported where
a window's entropy passes the limit for its character class, unless the allow-list names its form. Short windows of random keys and names in
mixed case overlap in entropy; between two limits, only strings that don't consist of words are reported.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.llm.storage import map_arrow

ASSIGNED = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ASSIGNED_NAME = re.compile("password|passwd|secret|token|api_?key", re.ASCII | re.IGNORECASE)
ACCESS_KEY = re.compile("AKIA[A-Z0-9]{16,}")
HEX_RUN = re.compile("[0-9a-f]{24,}")
CANDIDATE = re.compile("[A-Za-z0-9+/_-]{20,}={0,2}")
LEAST_VALUE = 6
WINDOW = 20

#: Least entropy in bits a character of a window, by the characters that the whole string is made of: for strings that don't consist of words, and for all.
LIMITS = (
    ("hex", re.compile("[0-9A-Fa-f]+"), 2.9, 2.9),
    ("letters of one case and digits", re.compile("[a-z0-9]+|[A-Z0-9]+"), 3.38, 3.38),
    ("letters and digits", re.compile("[A-Za-z0-9]+"), 3.6, 3.8),
    ("key characters", re.compile("[A-Za-z0-9+/_=-]+"), 3.6, 3.9),
)
#: Letters and digits between other key characters, such as a key after a prefix.
PART = re.compile("[A-Za-z0-9]{20,}")
#: Words, abbreviations and numbers in a name. Those of names are longer than this on average, those of random keys shorter.
PIECE = re.compile("[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
WORD_LENGTH = 3.2

#: Forms that are random or long but no secrets.
ALLOWED = re.compile(
    "|".join(
        (
            "[0-9_-]+",  # numbers and dates
            "[A-Za-z]+",  # words
            "[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",  # UUIDs
            "([A-Z]?[a-z]*[0-9]{0,4}[/_-])*[A-Z]?[a-z]*[0-9]{0,4}",  # paths and names made of words
            "[A-Z_/-]+[0-9]{0,4}",  # constants
        )
    )
)
KINDS = ("assign", "access", "hex", "entropy")

_TERMS = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]


def highest_entropy(text: str) -> float:
    """The greatest Shannon entropy, in bits a character, of any window of ``WINDOW`` characters."""
    counts: dict[str, int] = {}
    total = least = 0.0
    for k, char in enumerate(text):
        n = counts.get(char, 0)
        counts[char] = n + 1
        total += _TERMS[n + 1] - _TERMS[n] if n < WINDOW else 0
        if k >= WINDOW:
            old = text[k - WINDOW]
            n = counts[old]
            counts[old] = n - 1
            total += _TERMS[n - 1] - _TERMS[n] if n <= WINDOW else 0
        if k == WINDOW - 1 or k >= WINDOW and total < least:
            least = total
    return math.log2(WINDOW) - least / WINDOW


def is_random(string: str) -> bool:
    """Whether a string of key characters is too random for a name."""
    if ALLOWED.fullmatch(string):
        return False
    least, sure = next(limits for _, form, *limits in LIMITS if form.fullmatch(string))
    entropy = highest_entropy(string)
    if entropy >= sure:
        return True
    if entropy >= least:
        pieces = PIECE.findall(string)
        if sum(map(len, pieces)) < WORD_LENGTH * len(pieces):
            return True
    return any(part != string and is_random(part) for part in PART.findall(string))


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind number) of all secrets in order, in code points; kinds overlap where several apply."""
    found = []
    if ASSIGNED_NAME.search(text):
        found += [(m.start(), m.end(), 0) for m in ASSIGNED.finditer(text) if m.end(1) - m.start(1) >= LEAST_VALUE]
    if "AKIA" in text:
        found += [(m.start(), m.end(), 1) for m in ACCESS_KEY.finditer(text)]
    for match in CANDIDATE.finditer(text):
        string = match[0]
        found += [(match.start() + m.start(), match.start() + m.end(), 2) for m in HEX_RUN.finditer(string)]
        if is_random(string):
            found.append((match.start(), match.end(), 3))
    return sorted(found)


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, end, kind in spans)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """All secrets of every row of ``docs`` (doc_id, text); null reads as the empty text.

    Returns doc_id, n_assign, n_access, n_hex, base_sha256 (of the spans of these three kinds), spans (of all
    kinds, as ``kind:start:end`` with the end exclusive) and n_entropy.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                spans = find_secrets(text.as_py() or "")
                kinds = [kind for _, _, kind in spans]
                digest = hashlib.sha256(_joined([s for s in spans if s[2] < 3]).encode()).hexdigest()
                rows.append((kinds.count(0), kinds.count(1), kinds.count(2), digest, _joined(spans), kinds.count(3)))
            columns = list(zip(*rows, strict=True)) or [()] * 6
            types = [pa.int64()] * 3 + [pa.string()] * 2 + [pa.int64()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(c, t) for c, t in zip(columns, types, strict=True))], names)

    names = ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_entropy"]
    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_entropy long"
    return map_arrow(docs.select(F.col("doc_id").cast("long"), "text"), scan, schema)


def redact(text: str, mark: str) -> str:
    """``text`` with every secret, or run of overlapping ones, replaced by ``mark``."""
    parts, at = [], 0
    for start, end, _ in find_secrets(text):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if parts else text


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with the secrets in ``text`` replaced by ``mark``; all rows and other columns stay."""

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [redact(text, mark) if (text := value.as_py()) else text for value in batch["text"]]
            place = batch.schema.get_field_index("text")
            yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))

    return map_arrow(docs, replace, docs.schema)
