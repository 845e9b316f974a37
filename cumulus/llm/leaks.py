"""Benchmark decontamination: passages of benchmark items inside documents.

Each window of a document that may hold an item is embedded by random walks:
a walk copies the current word at every step and moves on or stays, as a
random function of step and word says. Texts a few edits apart soon walk in
step again, so their embeddings agree in many places (edit distance becomes
Hamming distance). A few sampled places of a walk form a signature; a window
and an item that share the signature of any walk are compared exactly, by the
edit distance in words. The number of walks is raised until copies with as
many edits as allowed are found at the target rate.

Windows are as long as the item and lie where the document shares a run of
``seed`` words with it. With few edits such a run must exist, so no other
window can hold the item.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.llm.storage import stored
from cumulus.llm.words import PUNCTUATED, chunks, mix, word_hashes

TABLE_BITS = 22


@dataclass(frozen=True)
class Matching:
    """edits: allowed edits as a share of the item's words, below 1 / (seed + 1).
    sampled: places of a walk in a signature. recall: wanted rate of finds.
    block: items searched for in one pass over the documents."""

    edits: float = 0.15
    seed: int = 3
    sampled: int = 2
    recall: float = 0.99
    block: int = 20_000


def runs(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` words."""
    joined = words
    for k in range(1, n):
        joined = mix(joined[:-1] + np.uint64(k) * words[k:]) if len(joined) else joined
    return joined


def edit_distance(item: np.ndarray, region: np.ndarray) -> tuple[int, int, int]:
    """Fewest word edits between ``item`` and any part of ``region``, and where
    the part begins and ends; the leftmost end wins ties."""
    row = np.zeros(len(region) + 1, np.int64)
    from_ = np.arange(len(region) + 1)
    steps = np.arange(len(region) + 1)
    for i, word in enumerate(item, 1):
        other = np.empty_like(row)
        begin = np.empty_like(from_)
        other[0], begin[0] = i, 0
        swap, drop = row[:-1] + (region != word), row[1:] + 1
        other[1:] = np.minimum(swap, drop)
        begin[1:] = np.where(swap <= drop, from_[:-1], from_[1:])
        level = other - steps  # insertions: a running minimum along the row
        best = np.minimum.accumulate(level)
        source = np.maximum.accumulate(np.where(level == best, steps, 0))
        row, from_ = best + steps, begin[source]
    end = int(row.argmin())
    return int(row[end]), int(from_[end]), end


class Items:
    """Benchmark items with their runs of words and embeddings."""

    def __init__(self, ids: list[int], texts: pa.Array, matching: Matching):
        self.matching = matching
        words, firsts = word_hashes(texts, PUNCTUATED)
        kept = np.diff(firsts) >= matching.seed
        self.ids = np.array(ids, np.int64)[kept]
        self.first, self.length = firsts[:-1][kept], np.diff(firsts)[kept]
        self.words = words
        hashes, items, offsets = [], [], []
        for i, (a, n) in enumerate(zip(self.first, self.length)):
            found = runs(words[a:a + n], matching.seed)
            hashes.append(found)
            items.append(np.full(len(found), i))
            offsets.append(np.arange(len(found)))
        self.walks = 8
        if not len(self.ids):
            return
        hashes = np.concatenate(hashes)
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.item, self.offset = np.concatenate(items)[order], np.concatenate(offsets)[order]
        self.maybe = np.zeros(1 << TABLE_BITS, bool)
        self.maybe[self.hashes >> np.uint64(64 - TABLE_BITS)] = True
        while self.walks < 256 and self._found_copies() < matching.recall:
            self.walks *= 2

    def agree(self, words: np.ndarray, start: np.ndarray, end: np.ndarray,
              item: np.ndarray) -> np.ndarray:
        """Whether a walk's signature is shared by the window of ``words`` from
        ``start`` (the text ends at ``end``) and the item."""
        n = self.length[item]
        met = np.zeros(len(item), bool)
        rng = np.random.default_rng(3)
        for _ in range(self.walks):
            places = np.sort(rng.random(self.matching.sampled))
            odd = rng.integers(0, 2 ** 63, 2 * int(n.max(initial=0)) + 1, np.uint64) * \
                np.uint64(2) + np.uint64(1)
            todo = np.flatnonzero(~met)
            if not len(todo):
                break
            sides = []
            for text, first, last in ((words, start[todo], end[todo]),
                                      (self.words, self.first[item[todo]],
                                       self.first[item[todo]] + n[todo])):
                at, seen = first.copy(), []
                stops = [(2 * n[todo] * p).astype(np.int64) for p in places]
                kept = [np.zeros(len(todo), np.uint64) for _ in places]
                for step in range(int(stops[-1].max()) + 1):
                    word = text[np.minimum(at, last - 1)]
                    word = np.where(at < last, word, np.uint64(0))
                    for stop, keep in zip(stops, kept):
                        np.copyto(keep, word, where=stop == step)
                    at += ((word * odd[step]) >> np.uint64(63)).astype(np.int64)
                sides.append(kept)
            met[todo] = np.all([a == b for a, b in zip(*sides)], 0)
        return met

    def _found_copies(self) -> float:
        """Share of items found again after as many random edits as allowed."""
        rng = np.random.default_rng(4)
        some = np.resize(np.arange(len(self.ids)), 400)
        copies = []
        for i in some:
            copy = list(self.words[self.first[i]:self.first[i] + self.length[i]])
            for _ in range(int(self.matching.edits * self.length[i])):
                at, kind = rng.integers(len(copy)), rng.integers(3)
                copy[at:at + (kind > 0)] = [] if kind == 1 else [rng.integers(1, 2 ** 63, None, np.uint64)]
            copies.append(np.array(copy, np.uint64))
        ends = np.cumsum([len(c) for c in copies])
        starts = ends - [len(c) for c in copies]
        return float(self.agree(np.concatenate(copies), starts, ends, some).mean())

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int, int]]:
        """(text, item, edits, first word, last word) of the best match of each
        item in each text; words count from 0."""
        words, firsts = word_hashes(texts, PUNCTUATED)
        found = runs(words, self.matching.seed)
        at = np.flatnonzero(self.maybe[found >> np.uint64(64 - TABLE_BITS)])
        low = np.searchsorted(self.hashes, found[at])
        times = np.searchsorted(self.hashes, found[at], "right") - low
        of = np.repeat(np.arange(len(at)), times)
        entry = low[of] + np.arange(len(of)) - np.repeat(np.cumsum(times) - times, times)
        place, item = at[of], self.item[entry]
        text = np.searchsorted(firsts, place, "right") - 1
        inside = place + self.matching.seed <= firsts[text + 1]
        start = np.maximum(place - self.offset[entry], firsts[text])
        windows = np.unique(np.stack([text, item, start], 1)[inside], axis=0)
        text, item, start = windows.T
        if not len(text):
            return
        end = firsts[text + 1]
        close = np.flatnonzero(self.agree(words, start, end, item))
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for t, i, s in windows[close].tolist():
            n = int(self.length[i])
            allowed = int(self.matching.edits * n)
            a = max(int(firsts[t]), s - allowed)
            b = min(int(firsts[t + 1]), s + n + allowed)
            if (known := best.get((t, i))) and (known[0] == 0 or known[1] <= a < known[2]):
                continue
            edits, x, y = edit_distance(self.words[self.first[i]:self.first[i] + n], words[a:b])
            if edits <= allowed and (not known or edits < known[0]):
                best[t, i] = (edits, a + x, a + y)
        for (t, i), (edits, x, y) in sorted(best.items()):
            yield t, int(self.ids[i]), edits, x - int(firsts[t]), y - int(firsts[t]) - 1


def leaks_udf(items: Items):
    """Column function: the leaks (item_id, edits, first_word, last_word) of a text."""
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32()),
                                   ("first_word", pa.int64()), ("last_word", pa.int64())]))
        for texts in batches:
            out: list[list[tuple]] = []
            for chunk in chunks(texts):
                rows: list[list[tuple]] = [[] for _ in range(len(chunk))]
                if len(items.ids):
                    for t, *leak in items.search(chunk):
                        rows[t].append(tuple(leak))
                out += rows
            yield pa.array([[dict(zip(("item_id", "edits", "first_word", "last_word"), leak))
                             for leak in row] for row in out], kind)

    return F.arrow_udf(
        scan, "array<struct<item_id:long,edits:int,first_word:long,last_word:long>>")


def with_leaks(docs: DataFrame, benchmark: DataFrame, matching: Matching = Matching(),
               text: str = "text") -> DataFrame:
    """``docs`` with ``leaks``: the benchmark items (item_id, text) found in each.

    Words are what ASCII white space and punctuation separate, A-Z count as
    a-z. Items of fewer than ``seed`` words, null ones included, are too short
    to tell and match nothing; null and empty texts have no leaks. A large
    benchmark is cut into blocks; each is searched for in a pass of its own, whose
    finds are stored, so it takes more passes, not more memory. An existing column
    ``leaks`` is replaced.
    """
    found = docs.drop("leaks")
    columns = [F.col(f"`{c}`") for c in found.columns]
    items = benchmark.select(F.col("item_id").cast("long"), "text").dropna().distinct()
    n_blocks = max(1, -(-items.count() // matching.block))

    def search(block: int) -> Column:
        rows = sorted(items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block)
                      .collect())
        return leaks_udf(Items([r[0] for r in rows], pa.array([r[1] for r in rows], pa.string()),
                               matching))(F.col(text))

    if n_blocks == 1:
        return found.select(*columns, search(0).alias("leaks"))
    items = stored(items, "items")
    # finds depend on the text alone, so its digest leads them back to the documents
    digest = F.sha2(F.col(text).cast("binary"), 256)
    passes = [stored(found.select(digest.alias("_digest"), search(block).alias("leaks")), "leaks")
              .where(F.size("leaks") > 0).withColumn("_block", F.lit(block))
              for block in range(n_blocks)]
    by_text = (reduce(DataFrame.union, passes).dropDuplicates(["_digest", "_block"])
               .groupBy("_digest").agg(F.array_sort(F.flatten(F.collect_list("leaks"))).alias("leaks")))
    return found.join(by_text, digest == F.col("_digest"), "left").select(
        *columns, F.coalesce("leaks", F.array().cast(by_text.schema["leaks"].dataType)).alias("leaks"))
