"""Personal data in texts: fixed patterns, and what repeats or resembles it.

E-mail addresses, IP addresses, card and phone numbers that match their pattern
are always reported. The same phone written without its plus sign, or an account
named by the first part of an address, matches none. A skip-chain conditional
random field finds those: candidates are labelled jointly over the whole text, where

* each candidate has potentials of its own, learned from the shapes that marked data
  takes once the deciding mark is hidden;
* neighbouring candidates share potentials, as contact details stand together;
* candidates that repeat or resemble one another, however far apart, are tied to one
  label of their own, so one marked occurrence speaks for all. Loopy message passing
  over these ties takes work in proportion to the candidates, not to their pairs.

The weights are learned piece by piece from the matches of the fixed patterns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
NONE = len(KINDS)  # label of candidates that are no personal data

# Every pattern starts where a run of its characters starts, so a long run is read once.
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NUMBER = re.compile(r"(?<![0-9])\(?[0-9](?:[\x20().-]{0,2}[0-9])+")
WORD = re.compile(r"[A-Za-z0-9_%+-]++(?:\.[A-Za-z0-9_%+-]++)*")
NOT_DIGIT = re.compile(r"[^0-9]+")
MIN_DIGITS, MAX_DIGITS = 9, 19
MIN_ACCOUNT = 4
COINCIDENCE = 3000.0  # similar candidates agree this much oftener than not, before any is seen
LEAST_SHAPE = -5.0  # log-probability that looks alone cannot push a kind below

Span = tuple[int, int, str]  # start, end, kind


def luhn(digits: str) -> bool:
    """Whether a number's last digit is right for the others."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def marked_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns, leftmost and non-overlapping within a kind."""
    found, free = [], 0
    if "@" in text:
        for m in DOMAIN.finditer(text):
            start = free + len(text[free:m.start()].rstrip(LOCAL))
            if start < m.start():
                found.append((start, m.end(), "email"))
                free = m.end()
            else:
                free = max(free, m.start())
    found += [(*m.span(), "ip") for m in IP.finditer(text)
              if all(len(p) <= 3 and int(p or 0) <= 255
                     for p in (part.lstrip("0") for part in m[0].split(".")))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = NOT_DIGIT.sub("", m[0])
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((*m.span(), "card"))
    if "+" in text:
        found += [(*m.span(), "phone") for m in PHONE.finditer(text)
                  if 10 <= len(NOT_DIGIT.sub("", m[0])) <= 15]
    return found


@dataclass
class Candidates:
    """Spans that may be personal data, in order of their start."""

    spans: list[Span] = field(default_factory=list)
    labels: list[int] = field(default_factory=list)  # of marked ones, NONE for others
    shapes: list[str] = field(default_factory=list)
    keys: list[str] = field(default_factory=list)  # equal for what resembles each other


def shape(text: str) -> str:
    """What a candidate looks like without the mark that decides its kind."""
    digits = len(NOT_DIGIT.sub("", text))
    if any(c.isalpha() for c in text):
        return f"word {min(len(text) // 4, 5)} {digits > 0} {'.' in text}"
    return f"number {min(digits, MAX_DIGITS + 1)} {'(' in text} {'-' in text} {'.' in text}"


def candidates(text: str) -> Candidates:
    """The marked spans of a text, its other long numbers, and other uses of the first
    parts of its addresses."""
    rows, taken, accounts = [], [], set()
    for start, end, kind in marked_spans(text):
        written = text[start:end]
        taken.append((start, end))
        if kind == "email":
            written = written.split("@")[0]
            accounts.add(written.lower())
            key = written.lower()
        else:
            written = written.lstrip("+")
            key = NOT_DIGIT.sub("", written)[-MIN_DIGITS:]
        rows.append((start, end, KINDS.index(kind), shape(written), key))
    others = []
    for m in NUMBER.finditer(text):
        if m.end() - m.start() >= MIN_DIGITS:
            digits = NOT_DIGIT.sub("", m[0])
            if MIN_DIGITS <= len(digits) <= MAX_DIGITS:
                others.append((*m.span(), NONE, shape(m[0]), digits[-MIN_DIGITS:]))
    accounts = {a for a in accounts if len(a) >= MIN_ACCOUNT and not a.isalpha()}
    if accounts:
        others += [(*m.span(), NONE, shape(m[0]), m[0].lower()) for m in WORD.finditer(text)
                   if m[0].lower() in accounts]
    taken.sort()
    i, reach = 0, 0
    for row in sorted(others):  # keep those that touch no marked span
        while i < len(taken) and taken[i][0] < row[1]:
            reach = max(reach, taken[i][1])
            i += 1
        if reach <= row[0]:
            rows.append(row)
    rows.sort(key=lambda r: r[:3])
    out = Candidates()
    for start, end, label, looks, key in rows:
        out.spans.append((start, end, KINDS[label] if label < NONE else ""))
        out.labels.append(label)
        out.shapes.append(looks)
        out.keys.append(key)
    return out


@dataclass(frozen=True)
class FieldModel:
    """Weights of the random field: per shape, between neighbours, between similar ones."""

    shapes: dict[str, np.ndarray]
    other_shapes: np.ndarray
    neighbours: np.ndarray
    similar: float
    reach: int = 200  # characters between neighbours that share potentials
    rounds: int = 12


@dataclass(frozen=True)
class Training:
    """The field learns from at most about ``max_rows`` texts, chosen by their hash."""

    max_rows: int = 20_000
    smoothing: float = 1.0
    seed: int = 5


def fit_field(docs: DataFrame, text: str = "text", training: Training = Training()) -> FieldModel:
    """Learn the weights from the marked data in a bounded sample of the texts.

    Tasks count shapes by label, labels of neighbours, and how often similar marked
    candidates agree; only those few counts leave them. Without any text the
    weights are neutral, and nothing beyond the fixed patterns is found.
    """
    share = min(1.0, training.max_rows / max(docs.count(), 1))
    draw = F.pmod(F.xxhash64(F.lit(training.seed), text), F.lit(1_000_000))
    chosen = docs.where(F.col(text).rlike("[0-9@]") & (draw < round(share * 1_000_000))) \
                 .select(F.col(text).alias("text"))
    reach = FieldModel({}, np.zeros(0), np.zeros(0), 0.0).reach

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[tuple, int] = {}
        for batch in batches:
            for content in batch["text"]:
                found = candidates(content)
                last: dict[str, int] = {}
                for i, label in enumerate(found.labels):
                    events = [("shape", found.shapes[i], label)]
                    if i and found.spans[i][0] - found.spans[i - 1][1] <= reach:
                        events.append(("next", str(found.labels[i - 1]), label))
                    if label < NONE:
                        before = last.get(found.keys[i])
                        if before is not None:
                            events.append(("similar", "", int(before == label)))
                        last[found.keys[i]] = label
                    for event in events:
                        seen[event] = seen.get(event, 0) + 1
        yield pd.DataFrame([(*k, n) for k, n in seen.items()], columns=["what", "at", "label", "n"])

    counts = (chosen.mapInPandas(count, "what string, at string, label int, n long")
              .groupBy("what", "at", "label").agg(F.sum("n").alias("n")).collect())
    add = training.smoothing
    shapes: dict[str, np.ndarray] = {}
    pairs = np.full((NONE + 1, NONE + 1), add)
    agree = np.array([add, COINCIDENCE * add])  # similar candidates that differ, that agree
    for what, at, label, n in counts:
        if what == "shape":
            shapes.setdefault(at, np.full(NONE + 1, add / NONE))[label] += n
        elif what == "next":
            pairs[int(at), label] += n
        else:
            agree[label] += n
    together = pairs * pairs.sum() / (pairs.sum(1, keepdims=True) * pairs.sum(0, keepdims=True))
    unknown = np.full(NONE + 1, add / NONE)
    unknown[NONE] = 20 * add
    weigh = lambda n: np.maximum(np.log(n / n.sum()), LEAST_SHAPE)
    return FieldModel({at: weigh(n) for at, n in shapes.items()}, weigh(unknown),
                      np.clip(np.log(together), -1.0, 1.0), float(np.log(agree[1] / agree[0])))


def _spread(message: np.ndarray, potentials: np.ndarray) -> np.ndarray:
    """Log-messages through an edge, each scaled to a largest entry of 0."""
    out = np.logaddexp.reduce(message[:, :, None] + potentials[None], axis=1)
    return out - out.max(axis=1, keepdims=True)


def label_jointly(found: Candidates, model: FieldModel) -> np.ndarray:
    """Probability of every label for every candidate, by loopy message passing."""
    n = len(found.spans)
    own = np.array([model.shapes.get(s, model.other_shapes) for s in found.shapes])
    known = np.array(found.labels)
    marked = np.flatnonzero(known < NONE)
    own[marked] = -30.0
    own[marked, known[marked]] = 0.0
    names, group = np.unique(found.keys, return_inverse=True)
    starts, ends = (np.array([s[i] for s in found.spans]) for i in (0, 1))
    near = (starts[1:] - ends[:-1] <= model.reach)[:, None]
    alike = np.eye(NONE + 1) * model.similar
    right, left, tie = (np.zeros((n, NONE + 1)) for _ in range(3))  # messages that arrive
    for _ in range(model.rounds):
        to_group = _spread(own + right + left, alike)
        total = np.zeros((len(names), NONE + 1))
        np.add.at(total, group, to_group)
        tie = (tie + _spread(total[group] - to_group, alike)) / 2
        if n > 1:
            right[1:] = near * _spread((own + right + tie)[:-1], model.neighbours)
            left[:-1] = near * _spread((own + left + tie)[1:], model.neighbours.T)
    belief = own + right + left + tie
    belief = np.exp(belief - belief.max(axis=1, keepdims=True))
    return belief / belief.sum(axis=1, keepdims=True)


def personal_spans(text: str, model: FieldModel,
                   least: float = 0.9) -> list[tuple[int, int, str, bool]]:
    """Spans that a pattern marks (True), and others (False) that are personal data
    with a probability of at least ``least``."""
    found = candidates(text)
    spans = [(*span, True) for span, label in zip(found.spans, found.labels) if label < NONE]
    if len(spans) < len(found.spans):
        for span, label, p in zip(found.spans, found.labels, label_jointly(found, model)):
            if label == NONE and p[:NONE].max() >= least:
                spans.append((*span[:2], KINDS[int(p[:NONE].argmax())], False))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def find_personal_data(docs: DataFrame, model: FieldModel, text: str = "text") -> DataFrame:
    """``docs`` without its text, with ``spans``: an array of (start, end, kind,
    marked) in code points, ordered by start and then in the order of ``KINDS``.

    Null and empty texts have no spans; long texts are searched whole. Rows are
    kept as they are, repeated ones included; an existing column ``spans`` is replaced.
    """
    others = [c for c in docs.columns if c not in (text, "spans")]
    searched = docs.select(F.struct(*others).alias("row"), F.col(text).alias("text"))

    @F.pandas_udf("array<struct<start:long,end:long,kind:string,marked:boolean>>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[{"start": s, "end": e, "kind": k, "marked": m}
                              for s, e, k, m in (personal_spans(t, model) if t else [])]
                             for t in texts])

    return searched.select("row.*", search("text").alias("spans"))
