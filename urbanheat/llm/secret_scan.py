"""Credentials in texts: where they stand and of which kind.

An Aho-Corasick automaton finds the keywords that begin most kinds of secrets in
one walk over the text; regular expressions are tried only there. Runs of hex
digits have no keyword of their own: the digits are first mapped to one letter,
and a plain search finds long runs of it. Tokens that end in a checksum of
themselves are reported only when it is right.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "github", "npm")
ASSIGNED_CHARS, ACCESS_CHARS, HEX_CHARS = 6, 20, 24

#: Keyword, kind, and the expression that must match where the keyword starts.
_ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I)
_ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
_GITHUB = re.compile(rb"gh[pousr]_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")
_NPM = re.compile(rb"npm_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")
PATTERNS = {
    **dict.fromkeys(("password", "passwd", "secret", "token", "apikey", "api_key"), ("assign", _ASSIGN)),
    "akia": ("access", _ACCESS),
    **dict.fromkeys(("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), ("github", _GITHUB)),
    "npm_": ("npm", _NPM),
}
_HEX_RUN = re.compile(rb"[0-9a-f]+")
_HEX_MAP = bytes(ord("h") if chr(code) in "0123456789abcdef" else ord(" ") for code in range(256))
_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def token_checksum(body: bytes) -> str:
    """The six closing characters of a token: the CRC-32 of the rest in base 62."""
    value, digits = zlib.crc32(body), ""
    while value:
        value, digit = divmod(value, 62)
        digits = _BASE62[digit] + digits
    return digits.rjust(6, "0")


def keyword_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for word in PATTERNS:
        automaton.add_word(word, word)
    automaton.make_automaton()
    return automaton


def _valid(kind: str, match: re.Match) -> bool:
    if kind == "assign":
        return len(match[2]) >= ASSIGNED_CHARS
    if kind == "access":
        return len(match[0]) >= ACCESS_CHARS
    return match[2].decode() == token_checksum(match[1])


def find_secrets(text: str, keywords: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all secrets in ``text``, in code points, by start and kind.

    Matches of a kind do not overlap and the leftmost comes first; one that is too
    short or has a wrong checksum is dropped but still covers its place.
    """
    raw = text.encode("latin-1", "replace")  # one byte for each code point; secrets are ASCII
    found, ends = [], dict.fromkeys(KINDS, 0)
    hits = sorted((end + 1 - len(word), *PATTERNS[word]) for end, word in keywords.iter(raw.lower().decode("latin-1")))
    for start, kind, pattern in hits:
        if start >= ends[kind] and (match := pattern.match(raw, start)):
            ends[kind] = match.end()
            if _valid(kind, match):
                found.append((kind, start, match.end()))
    digits, at = raw.translate(_HEX_MAP), 0
    while (at := digits.find(b"h" * HEX_CHARS, at)) >= 0:
        end = _HEX_RUN.match(raw, at).end()
        found.append(("hex", at, end))
        at = end
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def scan_secrets(documents: DataFrame) -> DataFrame:
    """(``doc_id``, ``spans``) for every row of ``documents``, secrets or none.

    ``spans`` is an array of (``kind``, ``start``, ``end``) in code points, end
    exclusive, sorted by start and then by kind. Null and empty texts have none;
    texts of any length are scanned whole; repeated rows are returned each time.
    Other columns are not read.
    """

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        keywords = keyword_automaton()
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(text.as_py() or "", keywords)] for text in batch["text"]]
            yield pa.record_batch([batch["doc_id"], pa.array(spans, kind)], ["doc_id", "spans"])

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(scanned, "doc_id long, spans array<struct<kind string, start int, end int>>")
