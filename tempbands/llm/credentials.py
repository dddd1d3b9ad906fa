"""Secret scan that links the parts of a credential.

Some strings are secrets on their own: assigned passwords and tokens, access keys,
long hexadecimal strings.  Others are weak candidates that only mean something
together: a user or client name, a service address, a key-like string without a
label.  Every part is an interval of the text.  Weak ones are joined with the
intervals of complementary parts around them and reported only where such a part
lies within reach.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

SCOPE = 300  # characters around a weak candidate

SPANS = "array<struct<kind: string, start: int, end: int>>"

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")  # whole runs, so the same as runs of 24 or more
STRONG_KINDS = ("assign", "access", "hex")

IDENTITY = re.compile(
    r"""\b(?:user(?:name)?|login|account|client_?id)["']?\x20?[:=]\x20?["']?[A-Za-z0-9_.@-]{3,64}""", re.I | re.A
)
ENDPOINT = re.compile(r"""\b(?:https?|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqps?)://[^\s"'<>]+""", re.A)
KEY_LIKE = re.compile(r"(?<![A-Za-z0-9+/=_-])[A-Za-z0-9+/]{32,}={0,2}(?![A-Za-z0-9+/=_-])")
WEAK_KINDS = ("identity", "endpoint", "keylike")
KINDS = STRONG_KINDS + WEAK_KINDS

Span = tuple[int, int, str]

# What makes a weak part worth reporting, by role.
COMPLEMENTS = {
    "identity": ("assign", "hex", "keylike"),
    "endpoint": ("assign", "access"),
    "keylike": ("access", "identity"),
}


def strong_spans(text: str) -> list[Span]:
    """Secrets that stand on their own: leftmost, non-overlapping matches of each kind."""
    spans = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    return spans


def _mixed(text: str) -> bool:
    return any(c.isdigit() for c in text) and any(c.islower() for c in text) and any(c.isupper() for c in text)


def weak_spans(text: str, strong: list[Span]) -> list[Span]:
    """Parts that are no secret alone, outside the strong ones."""
    spans = [(m.start(), m.end(), "identity") for m in IDENTITY.finditer(text)]
    if "://" in text:
        spans += [(m.start(), m.end(), "endpoint") for m in ENDPOINT.finditer(text)]
    spans += [(m.start(), m.end(), "keylike") for m in KEY_LIKE.finditer(text) if _mixed(m[0])]
    if not spans or not strong:
        return spans
    strong = sorted(strong)
    starts = [s[0] for s in strong]
    ends, last = [], 0  # furthest end up to here
    for s in strong:
        last = max(last, s[1])
        ends.append(last)
    return [s for s in spans if not (at := bisect_left(starts, s[1])) or ends[at - 1] <= s[0]]


def linked_spans(strong: list[Span], weak: list[Span], scope: int = SCOPE) -> list[Span]:
    """The weak parts that have a complementary part within ``scope`` characters.

    The gap between the two intervals counts, however long they are.  An interval
    join that only asks whether a partner exists, so it stays linear (but for
    sorting) however many parts lie close together.
    """
    starts: dict[str, list[int]] = {kind: [] for kind in KINDS}
    ends: dict[str, list[int]] = {kind: [] for kind in KINDS}  # furthest end up to here
    for start, end, kind in sorted(strong + weak):
        starts[kind].append(start)
        ends[kind].append(max(end, ends[kind][-1]) if ends[kind] else end)

    def near(start: int, end: int, kind: str) -> bool:
        at = bisect_right(starts[kind], end + scope)
        return at > 0 and ends[kind][at - 1] >= start - scope

    return [(start, end, kind) for start, end, kind in weak if any(near(start, end, k) for k in COMPLEMENTS[kind])]


def find_secrets(text: str | None, scope: int = SCOPE) -> list[Span]:
    """All reported spans ``(start, end, kind)`` by start, then kind; characters, end exclusive."""
    if not text:
        return []
    strong = strong_spans(text)
    found = strong + linked_spans(strong, weak_spans(text, strong), scope)
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def secret_spans(text: Column, scope: int = SCOPE) -> Column:
    """Column of the secrets in a text, as ``SPANS``.  Null and empty texts hold none."""

    @F.pandas_udf(SPANS)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(
                [[{"kind": k, "start": a, "end": b} for a, b, k in find_secrets(t, scope)] for t in texts], dtype=object
            )

    return scan(text)


def redact(text: str | None, scope: int = SCOPE) -> str | None:
    """The text with every reported span replaced by its kind, as in ``[assign]``."""
    if not text:
        return text
    parts, at = [], 0
    for start, end, kind in find_secrets(text, scope):
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redacted(text: Column, scope: int = SCOPE) -> Column:
    """Column of the texts without their secrets; null stays null."""

    @F.pandas_udf("string")
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([redact(t, scope) for t in texts], dtype=object)

    return clean(text)
