"""Removal of repeated byte strings with suffix arrays.

A byte is removed if a string of ``length`` bytes that covers it also starts
earlier: in a document with a smaller id, or earlier in the same one.

Texts are dealt into shards by content. The smallest hash of short strings
inside a window of ``length`` bytes is the window's anchor, so equal windows
have equal anchors and meet in one shard. Neighbouring windows with the same
anchor form a stretch. Stretches that are equal as a whole are settled by
their hashes. The rest, at the edges of repeated passages, go as bytes to
their shard. A suffix array (Larsson-Sadakane refinement) and common prefix
lengths (Kasai's order, all stretches in step) find the equal windows there.
A shard that outgrows ``shard_bytes`` is cut; windows of later parts are looked
up in the sorted windows of earlier parts by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.llm.storage import stored
from cumulus.llm.words import chunks, mix, text_bytes

PLACE_BITS = 28  # a text holds at most 2**28 bytes
_BYTES = np.random.default_rng(8).integers(0, 2 ** 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BACK = pow(_BASE, -1, 2 ** 64)


@dataclass(frozen=True)
class Repeats:
    """length: bytes of a repeated string. gram: bytes of the strings that
    anchors are chosen from."""

    length: int = 100
    gram: int = 32
    shard_bytes: int = 4 << 20


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def stretches(raw: np.ndarray, offsets: np.ndarray, plan: Repeats) -> dict[str, np.ndarray]:
    """All stretches of some texts: text, start and end (in the text), the hash
    of the anchor, and the hash of all bytes with the anchor's place."""
    n = len(raw) - plan.length + 1
    none = {c: np.zeros(0, np.int64) for c in ("text", "start", "end", "anchor", "whole")}
    if n <= 0:
        return none
    if len(raw) > 1 << PLACE_BITS:
        raise ValueError(f"a text of {len(raw)} bytes is too long; cut it below {1 << PLACE_BITS}")
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTES[raw] * _powers(_BASE, len(raw)), out=sums[1:])
    back = _powers(_BACK, len(raw))
    grams = mix((sums[plan.gram:] - sums[:-plan.gram]) * back[:len(raw) - plan.gram + 1])
    places = np.arange(len(grams), dtype=np.uint64)
    low = (grams >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | places
    reach, wanted = 1, plan.length - plan.gram + 1  # minima over a window's grams, by doubling
    while 2 * reach <= wanted:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    if reach < wanted:
        low = np.minimum(low[:len(low) - (wanted - reach)], low[wanted - reach:])
    at = (low & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:n]
    sound = np.arange(n) + plan.length <= offsets[text + 1]
    first = sound.copy()
    first[1:] &= ~sound[:-1] | (at[1:] != at[:-1]) | (text[1:] != text[:-1])
    begin = np.flatnonzero(first)
    if not len(begin):
        return none
    last = np.flatnonzero(sound & np.append(first[1:] | ~sound[1:], True))
    end = last + plan.length
    whole = mix((sums[end] - sums[begin]) * back[begin]
                + mix((at[begin] - begin).astype(np.uint64) << np.uint64(32)
                      | (end - begin).astype(np.uint64)))
    text = text[begin]
    return {"text": text, "start": begin - offsets[text], "end": end - offsets[text],
            "anchor": grams[at[begin]].view(np.int64), "whole": whole.view(np.int64)}


def sort_suffixes(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The suffix array of some strings; equal suffixes stay in order of place.

    ``ends`` says where the string of each suffix ends. Ranks by a prefix are
    refined with the ranks of the suffixes that follow the prefix; suffixes
    whose place is settled are not sorted again.
    """
    n = len(data)
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    key = np.zeros(n, np.uint64)
    for i in range(4):  # a byte and whether it is there: 9 bits
        there = np.arange(n) + i < ends
        key = key << np.uint64(9) | np.where(there, padded[i:n + i] + np.uint64(1), np.uint64(0))
    order = np.argsort(key, kind="stable")
    sorted_key = key[order]
    new = np.append(True, sorted_key[1:] != sorted_key[:-1])
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    known, depth = 4, int((ends - np.arange(n)).max(initial=0))
    open_ = np.flatnonzero(~(new & np.append(new[1:], True)))
    while known < depth and len(open_):
        step = min(known, depth - known)
        some = order[open_]
        follow = some + step
        behind = np.where(follow < ends[some], rank[np.minimum(follow, n - 1)] + 1, 0)
        group = rank[some]
        by = np.argsort(group * np.int64(n + 1) + behind, kind="stable")
        some, group, behind = some[by], group[by], behind[by]
        order[open_] = some
        new = np.append(True, (group[1:] != group[:-1]) | (behind[1:] != behind[:-1]))
        fresh = np.maximum.accumulate(np.where(new, open_, 0))
        rank[some] = fresh
        open_ = open_[~(new & np.append(new[1:], True))]
        known += step
    return order


def common_prefixes(data: np.ndarray, first: np.ndarray, ends: np.ndarray, order: np.ndarray,
                    depth: int) -> np.ndarray:
    """For each suffix, the bytes it shares with the one before it in ``order``
    (at most ``depth``).

    Going through a string, the shared length falls by one at most from one
    suffix to the next. All strings (from ``first`` to ``ends``) go in step.
    """
    n = len(data)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    stop = np.repeat(ends, ends - first)
    shared = np.zeros(n, np.int64)
    at, length = first.copy(), np.zeros(len(first), np.int64)
    live = np.flatnonzero(at < ends)
    while len(live):
        i, h = at[live], length[live]
        j = before[i]
        a, b = i + h, j + h
        more = (j >= 0) & (h < depth) & (a < ends[live])
        more &= np.where(more, b < stop[np.maximum(j, 0)], False)
        more[more] = data[a[more]] == data[b[more]]
        shared[i[~more]] = h[~more]
        length[live] = np.where(more, h + 1, np.maximum(h - 1, 0))
        at[live] += ~more
        live = live[at[live] < ends[live]]
    return shared


def repeated_windows(pieces: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(string, offset, repeated) for every window of some strings, which come
    in order of their first byte's place. A window is repeated if it also is
    in an earlier string, or earlier in the same one."""
    data = np.frombuffer(b"".join(pieces), np.uint8)
    ends = np.cumsum([len(p) for p in pieces])
    first = ends - [len(p) for p in pieces]
    owner = np.repeat(np.arange(len(pieces)), ends - first)
    order = sort_suffixes(data, ends[owner])
    shared = common_prefixes(data, first, ends, order, length)
    new = shared[order] < length
    group = np.cumsum(new) - 1
    earliest = np.full(group[-1] + 1, len(data))
    np.minimum.at(earliest, group, order)
    repeated = np.empty(len(data), bool)
    repeated[order] = order != earliest[group]
    whole = np.arange(len(data)) + length <= ends[owner]
    at = np.flatnonzero(whole)
    return owner[at], at - first[owner[at]], repeated[at]


def _identity(doc_id: Column, text: Column) -> list[Column]:
    """Key of a document that is never null; ``version`` tells texts with the
    same id apart."""
    return [F.coalesce(doc_id.cast("long"), F.lit(-2 ** 63)).alias("doc"),
            F.xxhash64(F.coalesce(text, F.lit(""))).alias("version")]


def without_repeats(docs: DataFrame, plan: Repeats = Repeats()) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every row of ``docs``
    (doc_id, text). ``kept`` holds the remaining bytes.

    All strings are judged on the input. Null texts are empty; texts shorter
    than ``length`` are kept whole, and one over 256 MB raises an error. A null
    id counts as the smallest one. Rows
    that repeat an id and its text are the same document and do not remove
    each other.
    """
    texts = docs.select(*_identity(F.col("doc_id"), F.col("text")),
                        F.coalesce("text", F.lit("")).alias("text"), "doc_id")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for chunk in chunks(batch.column(2)):
                found = stretches(*text_bytes(chunk), plan)
                rows = pa.array(found["text"] + done)
                done += len(chunk)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found["anchor"]), pa.array(found["whole"]),
                     batch.column(0).take(rows), batch.column(1).take(rows),
                     pa.array(found["start"], pa.int32()), pa.array(found["end"], pa.int32())],
                    ["anchor", "whole", "doc", "version", "first", "last"])

    places = "doc long, version long, first int, last int"
    all_stretches = texts.select("doc", "version", "text").mapInArrow(
        cut, f"anchor long, whole long, {places}")

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Equal stretches lie side by side: all but the first are repeated. The
        first ones are open if their anchor has other stretches too."""
        kept: pa.RecordBatch | None = None  # first stretch of an anchor seen once so far
        last = (None, None, None, None, None)
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([kept, batch] if kept is not None else [batch]) \
                .combine_chunks().to_batches()[0]
            held = int(kept is not None)
            anchor, whole, doc, version, first = (np.asarray(table.column(i)) for i in range(5))
            before = lambda column, i: np.append(
                last[i] if last[i] is not None else column[0], column[:-1])
            begun = last[0] is not None
            p_anchor, p_whole = before(anchor, 0), before(whole, 1)
            if held:  # the row carried over stands before the first new one
                p_anchor[1], p_whole[1] = last[0], last[1]
            old = (anchor == p_anchor)
            same = old & (whole == p_whole)
            if not begun:
                old[0] = same[0] = False
            if held:
                old[0] = same[0] = False
            twin = same & (doc == before(doc, 2)) & (version == before(version, 3)) \
                & (first == before(first, 4))
            if held:
                twin[1:2] = same[1:2] & (doc[1:2] == last[2]) & (version[1:2] == last[3]) \
                    & (first[1:2] == last[4])
            # a first stretch is open if another first stretch of its anchor follows or went before
            leads = np.flatnonzero(~same)
            lead_anchor = anchor[leads]
            joined = old[leads].copy()
            joined[:-1] |= lead_anchor[1:] == lead_anchor[:-1]
            pending = len(leads) and not joined[-1]
            kind = np.where(same, np.where(twin, 2, 0), 2)
            kind[leads[joined]] = 1
            last = (anchor[-1], whole[-1], doc[-1], version[-1], first[-1])
            kept = table.slice(int(leads[-1]), 1) if pending else None
            some = np.flatnonzero(kind < 2)
            out = table.take(pa.array(some))
            yield pa.RecordBatch.from_arrays(
                [pa.array(kind[some] == 1), out.column(0), *out.columns[2:]],
                ["open", "anchor", "doc", "version", "first", "last"])

    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    settled = stored(
        all_stretches.repartition(n, "anchor")
        .sortWithinPartitions("anchor", "whole", "doc", "first", "version")
        .mapInArrow(settle, f"open boolean, anchor long, {places}"), "stretches")

    wanted = (settled.where("open").groupBy("doc", "version")
              .agg(F.collect_list(F.struct("anchor", "first", "last")).alias("cuts"))
              .withColumnsRenamed({"doc": "d", "version": "v"}))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, version, text, cuts in zip(*(c.to_pylist() for c in batch.columns)):
                raw = text.encode()
                rows += [(c["anchor"], doc, version, c["first"], raw[c["first"]:c["last"]])
                         for c in cuts]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(
                    zip(*rows) if rows else [[]] * 5,
                    (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()))],
                ["anchor", "doc", "version", "first", "bytes"])

    pieces = (texts.select("doc", "version", "text")
              .join(wanted, (F.col("doc") == F.col("d")) & (F.col("version") == F.col("v")))
              .select("doc", "version", "text", "cuts")
              .mapInArrow(fetch, "anchor long, doc long, version long, first int, bytes binary"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        size, earlier, going = 0, [], None

        def search(more: bool) -> pa.RecordBatch:
            """Settle the held rows; with ``more`` to come of the last anchor,
            keep its sorted windows for the parts that follow."""
            nonlocal earlier
            owner, offset, repeated = repeated_windows([r[4] for r in rows], plan.length)
            if earlier or more:
                data = np.frombuffer(b"".join(r[4] for r in rows), np.uint8)
                begins = np.cumsum([0] + [len(r[4]) for r in rows])
                windows = np.lib.stride_tricks.sliding_window_view(data, plan.length)
                keys = np.ascontiguousarray(windows[begins[owner] + offset]) \
                    .view(f"V{plan.length}").ravel()
                keys = keys.view(f"S{plan.length}")  # whole windows, so padding cannot mislead
                for known in earlier:
                    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
                    repeated |= known[at] == keys
                of_last = np.array([r[0] == rows[-1][0] for r in rows])[owner]
                earlier = (earlier if rows[0][0] == rows[-1][0] else []) + \
                    [np.unique(keys[of_last & ~repeated])] if more else []
                earlier = [k for k in earlier if len(k)]
            at = np.flatnonzero(repeated)
            jump = np.append(True, (owner[at][1:] != owner[at][:-1])
                             | (offset[at][1:] != offset[at][:-1] + 1)) if len(at) else at
            begin = at[np.flatnonzero(jump)] if len(at) else at
            end = at[np.append(np.flatnonzero(jump)[1:] - 1, len(at) - 1)] if len(at) else at
            of = [rows[i] for i in owner[begin]]
            start = np.array([r[3] for r in of], np.int64)
            return pa.RecordBatch.from_arrays(
                [pa.array([r[1] for r in of], pa.int64()), pa.array([r[2] for r in of], pa.int64()),
                 pa.array(start + offset[begin], pa.int32()),
                 pa.array(start + offset[end] + plan.length, pa.int32())],
                ["doc", "version", "first", "last"])

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size >= plan.shard_bytes:
                    yield search(more=row[0] == rows[-1][0])
                    rows, size = [], 0
                rows.append(row)
                size += len(row[4])
        if rows:
            yield search(more=False)

    at_edges = (pieces.repartition(n, "anchor")
                .sortWithinPartitions("anchor", "doc", "first", "version")
                .mapInArrow(compare, places))
    removed = (settled.where("not open").select("doc", "version", "first", "last")
               .union(at_edges).groupBy("doc", "version")
               .agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("removed"))
               .withColumnsRenamed({"doc": "d", "version": "v"}))

    def trim(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, gone, spans, left = [], [], [], []
            for text, cuts in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                raw = text.encode()
                parts, at, n_spans, lost = [], 0, 0, 0
                for cut_ in cuts or []:
                    if cut_["first"] > at or not n_spans:
                        parts.append(raw[at:cut_["first"]])
                        n_spans, at = n_spans + 1, cut_["first"]
                    if cut_["last"] > at:
                        lost, at = lost + cut_["last"] - at, cut_["last"]
                parts.append(raw[at:])
                sizes.append(len(raw))
                gone.append(lost)
                spans.append(n_spans)
                left.append(b"".join(parts))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(gone, pa.int64()),
                 pa.array(spans, pa.int64()), pa.array(left, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (texts.join(removed, (F.col("doc") == F.col("d")) & (F.col("version") == F.col("v")),
                       "left")
            .select(F.col("doc_id").cast("long").alias("doc_id"), "text", "removed")
            .mapInArrow(trim, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))
