"""Secret scans that link the parts of a credential.

Strong patterns are reported wherever they stand. Weak ones (a random-looking
token, an account name, a host) are common in harmless text, so they are
reported only where complementary parts lie within the same scope: a stretch
of text without a blank line in which the parts are at most ``reach``
characters apart.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "key", "account", "endpoint")
ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                      r"([A-Za-z0-9+/_.=-]+)", re.ASCII | re.IGNORECASE)
ASSIGNED_NAMES = ("password", "passwd", "secret", "token", "api")
MIN_ASSIGNED = 8
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")

KEY = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])"
                 r"[A-Za-z0-9+/_-]{24,}={0,2}")
ACCOUNT = re.compile(r"(?:user(?:name)?|login|account|client_?id|access_?key_?id)"
                     r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9@._-]{3,})""", re.ASCII | re.IGNORECASE)
ENDPOINT = re.compile(r"[a-z][a-z0-9+.-]{1,20}://[A-Za-z0-9._~:@-]+|"
                      r"""(?:host|server|endpoint)["']?\x20*[:=]\x20*["']?[A-Za-z0-9.-]+""",
                      re.ASCII)
BLANK_LINE = re.compile(r"\n[ \t\r]*\n")

#: What a part is good for: a secret needs an identifier or an endpoint, and the other way round.
SECRET_KINDS, OTHER_KINDS = {"assign", "hex", "key"}, {"access", "account", "endpoint"}
WEAK_KINDS = {"key", "account", "endpoint"}

Span = tuple[int, int, str]  # start, end, kind


def strong_spans(text: str) -> list[Span]:
    """Matches of the strong patterns; a too short assigned value is none."""
    found = []
    lowered = text.lower()
    if any(name in lowered for name in ASSIGNED_NAMES):
        found += [(*m.span(), "assign") for m in ASSIGNED.finditer(text)
                  if len(m[2]) >= MIN_ASSIGNED]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    found += [(*m.span(), "hex") for m in HEX.finditer(text)]
    return found


def weak_spans(text: str) -> list[Span]:
    found = [(*m.span(), "key") for m in KEY.finditer(text)]
    if "=" in text or ":" in text:
        found += [(*m.span(), "account") for m in ACCOUNT.finditer(text)]
        found += [(*m.span(), "endpoint") for m in ENDPOINT.finditer(text)]
    return found


def linked(strong: list[Span], weak: list[Span], text: str, reach: int) -> list[Span]:
    """The weak spans with a complementary part within their scope.

    An interval join on sorted starts: only the nearest complementary part on
    either side has to be looked at. A weak span inside a strong one is no
    part of its own.
    """
    covered = sorted(strong)
    starts = [s[0] for s in covered]

    def inside(span: Span) -> bool:
        i = bisect_left(starts, span[1])
        return any(s[0] < span[1] and span[0] < s[1] for s in covered[max(0, i - 3):i])

    parts = sorted(covered + [w for w in weak if not inside(w)])
    breaks = [m.start() for m in BLANK_LINE.finditer(text)]
    by_role = {True: [p for p in parts if p[2] in SECRET_KINDS],
               False: [p for p in parts if p[2] in OTHER_KINDS]}
    first = {role: [p[0] for p in of] for role, of in by_role.items()}
    found = []
    for p in parts:
        if p[2] not in WEAK_KINDS:
            continue
        role = p[2] not in SECRET_KINDS
        i = bisect_left(first[role], p[0])
        for other in by_role[role][max(0, i - 1):i + 1]:
            (_, left, _), (right, _, _) = sorted((p, other))
            if right - left <= reach and \
                    bisect_left(breaks, left) == bisect_left(breaks, right):
                found.append(p)
                break
    return found


def find_credentials(docs: DataFrame, text: str = "text", reach: int = 200) -> DataFrame:
    """``docs`` without its text, with ``spans``: an array of (start, end, kind)
    in code points, ordered by start and then in the order of ``KINDS``.

    Null and empty texts have no spans. Rows are kept as they are, repeated
    ones included; an existing column ``spans`` is replaced.
    """
    others = [c for c in docs.columns if c not in (text, "spans")]
    scanned = docs.select(F.struct(*others).alias("row"), F.col(text).alias("text"))

    @F.pandas_udf("array<struct<start:long,end:long,kind:string>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            out = []
            for t in texts:
                strong = strong_spans(t) if t else []
                weak = weak_spans(t) if t else []
                spans = strong + (linked(strong, weak, t, reach) if weak else [])
                spans.sort(key=lambda s: (s[0], KINDS.index(s[2]), s[1]))
                out.append([{"start": s, "end": e, "kind": k} for s, e, k in spans])
            yield pd.Series(out)

    return scanned.select("row.*", scan("text").alias("spans"))
