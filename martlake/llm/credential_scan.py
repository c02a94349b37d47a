r"""Secret scans: plain credential patterns, and credentials that come in several parts.

**Plain kinds**, reported wherever they match:

* ``assign``: ``password = ...``, ``token: "..."`` and the like, with a value of 6 characters or more;
* ``access``: access key identifiers, ``AKIA`` and 16 characters or more;
* ``hex``: 24 lower-case hex digits or more.

**Linked kinds.** Some parts prove nothing alone: an identifier (``client_id=...``), a long mixed token, the
address of a service. They are reported only where complementary parts meet within one scope, a run of
lines without a blank line between them, at most ``REACH`` characters apart:

* ``identifier``: a client, user or account id near a secret;
* ``secret``: a token of 20 or more letters, digits, ``+``, ``/``, ``_`` and ``-``, in both cases and with digits, near an identifier.
  What follows ``;base64,`` is a file embedded in a data URL and no token;
* ``endpoint``: a URL or host of a service near an identifier or a secret that link to each other.

``access`` spans count as identifiers; ``assign`` and ``hex`` spans count as secrets. Parts are joined as
intervals in one sweep over sorted starts, so a text with many parts costs no more than sorting them.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from martlake.llm.texts import add_columns

KINDS = ("assign", "access", "hex", "identifier", "secret", "endpoint")
PLAIN = KINDS[:3]
REACH = 300

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
IDENTIFIER = re.compile(r"""(?:client|account|user|access_?key)_?id["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{4,}|(?:user(?:name)?|login)\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{4,}""", re.I | re.A)
SECRET = re.compile(r"(?<![A-Za-z0-9+/_-])(?<!;base64,)(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{20,}")
ENDPOINT = re.compile(r"""(?:https?|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqps?|s3a?)://[^\s"'<>|]+|(?<![\w.-])[a-z0-9-]+(?:\.[a-z0-9-]+)*\.amazonaws\.com""", re.A)
BLANK_LINE = re.compile(r"\n[ \t\r]*\n")


class Span(NamedTuple):
    """Half-open range of characters; ``rank`` is the kind's place in ``KINDS``."""

    start: int
    rank: int
    end: int

    def __str__(self) -> str:
        return f"{KINDS[self.rank]}:{self.start}:{self.end}"


def _spans(pattern: re.Pattern, kind: str, text: str) -> list[Span]:
    rank = KINDS.index(kind)
    return [Span(m.start(), rank, m.end()) for m in pattern.finditer(text)]


def plain_spans(text: str) -> list[Span]:
    """Spans of the plain kinds, by start and kind."""
    assign = KINDS.index("assign")
    found = [Span(m.start(), assign, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    return sorted(found + _spans(ACCESS, "access", text) + _spans(HEX, "hex", text))


class _Near:
    """Finds whether a span of a sorted set lies within reach of another span and in its scope."""

    def __init__(self, spans: list[Span], breaks: list[int]):
        self.spans, self.breaks = sorted(spans), breaks
        self.starts = [s.start for s in self.spans]
        # the furthest end so far, so one look to the left is enough
        self.ends, furthest = [], 0
        for s in self.spans:
            furthest = max(furthest, s.end)
            self.ends.append(furthest)

    def has(self, span: Span) -> bool:
        scope = bisect_right(self.breaks, span.start)
        low = max(span.start - REACH, self.breaks[scope - 1] if scope else 0)
        high = min(span.end + REACH, self.breaks[scope] if scope < len(self.breaks) else span.end + REACH)
        after = bisect_left(self.starts, high)
        return after > 0 and self.ends[after - 1] > low


def linked_spans(text: str, plain: list[Span]) -> list[Span]:
    """Spans of the linked kinds whose complementary parts occur with them."""
    access = KINDS.index("access")
    identifiers = _spans(IDENTIFIER, "identifier", text)
    ids = identifiers + [s for s in plain if s.rank == access]
    if not ids:
        return []
    breaks = [m.start() for m in BLANK_LINE.finditer(text)]
    taken = _Near(plain, [])
    tokens = [s for s in _spans(SECRET, "secret", text) if not any(
        p.start < s.end and s.start < p.end for p in _around(taken, s))]
    secrets = tokens + [s for s in plain if s.rank != access]
    near_id, near_secret = _Near(ids, breaks), _Near(secrets, breaks)
    pairs = [s for s in ids if near_secret.has(s)]
    if not pairs:
        return []
    # a long secret can stand between the identifier and the endpoint
    near_pair = _Near(pairs + [s for s in secrets if near_id.has(s)], breaks)
    return sorted(
        [s for s in identifiers if near_secret.has(s)]
        + [s for s in tokens if near_id.has(s)]
        + [s for s in _spans(ENDPOINT, "endpoint", text) if near_pair.has(s)])


def _around(near: _Near, span: Span) -> list[Span]:
    """The spans that could overlap ``span``: those that start before its end, back to a gap."""
    at = bisect_left(near.starts, span.end)
    first = at
    while first and near.ends[first - 1] > span.start:
        first -= 1
    return near.spans[first:at]


def scan_credentials(documents: DataFrame) -> DataFrame:
    """doc_id, n_assign, n_access, n_hex, base_sha256, spans of every document.

    ``spans`` lists all spans as ``kind:start:end`` by start, then kind, with
    commas between; ``base_sha256`` is the SHA-256 of that list for the plain kinds alone. Positions
    count characters and ends are exclusive. A NULL text counts as empty. Repeated
    rows each return, and other columns are ignored.
    """
    fields = [T.StructField(f"n_{k}", T.LongType()) for k in PLAIN] + [
        T.StructField("base_sha256", T.StringType()), T.StructField("spans", T.StringType())]

    def compute(texts: pa.Array) -> list:
        rows = []
        for text in texts.to_pylist():
            plain = plain_spans(text or "")
            spans = sorted(plain + linked_spans(text or "", plain))
            ranks = [s.rank for s in plain]
            base = ",".join(map(str, plain))
            rows.append((*map(ranks.count, range(len(PLAIN))), sha256(base.encode()).hexdigest(), ",".join(map(str, spans))))
        return list(zip(*rows)) if rows else [[] for _ in fields]

    return add_columns(documents.select("doc_id", "text"), "text", fields, compute).drop("text")
